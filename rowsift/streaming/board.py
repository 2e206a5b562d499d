"""A board of the live station feed that is kept up to date until the job is told to stop."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsift.functions.times import floor_to
from rowsift.session import work_path
from rowsift.sources import ingest as I
from rowsift.sources.sinks import path_exists
from rowsift.streaming.feed import feed_stream
from rowsift.streaming.sinks import KeyedUpsert, table_rows
from rowsift.streaming.windows import run_to_end

BOARD_DDL = ("station_id int, hour_start timestamp, n_readings bigint, n_late bigint, "
             "min_voltage float, max_current float")
BOARD_KEY = ["station_id", "hour_start"]
LATE_SECONDS = 60


def sensor_live_board(spark: SparkSession, data_dir: str, out_dir: str | None = None, interval: str = "5 seconds",
                      stop_file: str | None = None) -> DataFrame:
    """Keep an hourly board of each station's readings, delays, voltage and current until told to stop.

    At every ``interval`` the job takes in what is new in the feed. It ends once there is a file
    at ``stop_file`` (by default ``<out_dir>/stop``) and returns the board; started again with
    the same folder, it continues where it stopped.
    """
    out_dir = out_dir or work_path(spark, "sensor_live_board")
    query = start_live_board(feed_stream(spark, data_dir), out_dir, interval)
    try:
        while query.isActive and not path_exists(spark, stop_file or f"{out_dir}/stop"):
            time.sleep(1)
        if query.exception():
            raise query.exception()
    finally:
        query.stop()
    return live_board(spark, out_dir)


def start_live_board(feed: DataFrame, out_dir: str, interval: str) -> StreamingQuery:
    """Starts the board on a feed stream. No state is kept in memory: each batch is summed up
    by station and hour and added to the rows of the board, so no reading comes too late."""
    late = F.unix_micros("received_at") > (F.col("epoch_s").cast("bigint") + LATE_SECONDS) * 1_000_000
    readings = I.ingest_feed(feed).select(
        "station_id", F.timestamp_seconds(floor_to(F.col("epoch_s"), 3600)).alias("hour_start"),
        F.lit(1).cast("bigint").alias("n_readings"), F.coalesce(late.cast("bigint"), F.lit(0)).alias("n_late"),
        F.col("primary_buffer_voltage").alias("min_voltage"), F.col("solar_panel_current").alias("max_current"))
    day = F.floor(F.unix_seconds("hour_start") / 86400).cast("bigint")
    return run_to_end(readings, KeyedUpsert(f"{out_dir}/board", BOARD_KEY, day, policy=add_up), f"{out_dir}/_checkpoint",
                      mode="append", interval=interval)


def add_up(rows: DataFrame) -> DataFrame:
    """Rows of the same station and hour as one."""
    others = [c for c in rows.columns if c not in (*BOARD_KEY, "n_readings", "n_late", "min_voltage", "max_current")]
    return rows.groupBy(*BOARD_KEY, *others).agg(
        F.sum("n_readings").alias("n_readings"), F.sum("n_late").alias("n_late"),
        F.min("min_voltage").alias("min_voltage"), F.max("max_current").alias("max_current"))


def live_board(spark: SparkSession, out_dir: str) -> DataFrame:
    """The board as it stands, also while the job runs."""
    return table_rows(spark, f"{out_dir}/board", BOARD_DDL)
