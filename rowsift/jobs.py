"""The named jobs, each a function of (spark, data_dir) returning a DataFrame."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from rowsift.plans import models, mortality, name_profiles, names, pollution, quality, sensors
from rowsift.streaming import alerts, board, feed, restart, windows

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [quality, names, name_profiles, mortality, sensors, pollution, models, windows, feed, board, alerts, restart]
_PREFIXES = ("ingest_", "names_", "deaths_", "sensor_", "pollution_")


def all_jobs() -> dict[str, Job]:
    """Every public job function of the plan and streaming modules, by name."""
    jobs: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and name.startswith(_PREFIXES) and getattr(fn, "__module__", "") == module.__name__:
                jobs[name] = fn
    return jobs
