"""Outputs that can be written again: numbered versions in one folder.

Every write goes to the next version (``v000001``, ``v000002``, ...) and the newest one
that was written to its end counts. So a new run replaces an earlier result as a whole, a
reader never meets a half-written one, and a run that fails leaves the earlier one as it
was. Nothing is deleted; versions no longer needed can be removed by hand.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rowsift.sources.sinks import list_dirs, path_exists


def _versions(spark: SparkSession, path: str) -> list[str]:
    return [d for d in list_dirs(spark, path) if d.startswith("v") and d[1:].isdigit()]


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest version that was written to its end."""
    for name in sorted(_versions(spark, path), key=lambda d: int(d[1:]), reverse=True):
        if path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    return None


def next_version(spark: SparkSession, path: str) -> str:
    """The folder for the next write; the number of an interrupted one is not used again."""
    number = max((int(d[1:]) for d in _versions(spark, path)), default=0) + 1
    return f"{path}/v{number:06d}"
