"""Jobs on the live station feed (received_at, line), read as a stream.

Every job keeps its progress and state in a checkpoint folder under its
output folder, and writes with idempotent ``foreachBatch`` sinks, so stopping
and restarting it from the same folder neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift.session import work_path
from rowsift.sources import ingest as I
from rowsift.sources import lines as L
from rowsift.sources.records import SENSOR
from rowsift.streaming.sinks import BatchFolders, KeyedUpsert, table_rows
from rowsift.streaming.windows import SENSOR_SLIDE, SENSOR_WINDOW, run_to_end, sliding_extreme

FEED_READING_DDL = "received_at timestamp, " + SENSOR.ddl()
QUARANTINE_DDL = "received_at timestamp, line string"


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed table of ``data_dir`` as a file stream."""
    return L.stream_table(spark, data_dir, L.SENSOR_FEED, L.FEED_DDL)


class _SplitFeed:
    """Per batch: valid readings to one table, unparseable lines to another."""

    def __init__(self, readings_dir: str, quarantine_dir: str):
        self.readings = BatchFolders(readings_dir)
        self.quarantine = BatchFolders(quarantine_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid = batch.filter(F.col(I.VALID)).select("received_at", *SENSOR.columns)
            bad = batch.filter(~F.col(I.VALID)).select("received_at", "line")
            self.readings(valid, batch_id)
            self.quarantine(bad, batch_id)
        finally:
            batch.unpersist()


def run_feed_ingest(spark: SparkSession, feed: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load a streaming feed into ``<out_dir>/readings`` and quarantine
    unparseable lines, unchanged, into ``<out_dir>/quarantine``."""
    staged = feed.select("received_at", "line", F.col("line").alias("__line"))
    flagged = I.flag_records(staged, SENSOR, carry=["received_at", "line"], line_col="__line")
    run_to_end(flagged, _SplitFeed(f"{out_dir}/readings", f"{out_dir}/quarantine"),
               f"{out_dir}/_checkpoint", mode="append")
    return (_batches(spark, f"{out_dir}/readings", FEED_READING_DDL),
            _batches(spark, f"{out_dir}/quarantine", QUARANTINE_DDL))


def _batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    from rowsift.streaming.sinks import read_table

    stored = read_table(spark, path)
    if stored is None:
        return spark.createDataFrame([], ddl)
    names = [f.name for f in spark.createDataFrame([], ddl).schema.fields]
    return stored.select(*names)


def ingest_sensor_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continuously load the feed into a readings table (returned) and a
    quarantine table of unparseable lines."""
    out_dir = out_dir or work_path(spark, "sensor_feed_ingest")
    readings, _ = run_feed_ingest(spark, feed_stream(spark, data_dir), out_dir)
    return readings


def _feed_readings(feed: DataFrame) -> DataFrame:
    return I.ingest_feed(feed)


def sensor_feed_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed readings with re-sent duplicates removed: per (station, epoch,
    sequence) the earliest arrival (ties: smallest line text) is kept."""
    out_dir = out_dir or work_path(spark, "sensor_feed_dedup")
    r = _feed_readings(feed_stream(spark, data_dir)).select(
        "station_id", "epoch_s", "sequence_number", "received_at", "primary_buffer_voltage",
        "solar_panel_current", "line")
    sink = KeyedUpsert(f"{out_dir}/table", ["station_id", "epoch_s", "sequence_number"],
                       F.floor(F.col("epoch_s") / F.lit(86400)).cast("bigint"),
                       policy="earliest", order=["received_at", "line"])
    run_to_end(r, sink, f"{out_dir}/_checkpoint", mode="append")
    return table_rows(spark, f"{out_dir}/table",
                      "station_id int, epoch_s int, sequence_number int, received_at timestamp, "
                      "primary_buffer_voltage float, solar_panel_current float")


def sensor_stream_latest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         buckets: int = 64) -> DataFrame:
    """A continuously upserted table of each station's latest feed reading
    (largest epoch, then sequence, arrival time and line text)."""
    out_dir = out_dir or work_path(spark, "sensor_stream_latest")
    r = _feed_readings(feed_stream(spark, data_dir)).select(
        "station_id", "epoch_s", "sequence_number", "received_at", "solar_panel_current", "line")
    sink = KeyedUpsert(f"{out_dir}/table", ["station_id"], F.pmod(F.col("station_id"), F.lit(buckets)),
                       policy="latest", order=["epoch_s", "sequence_number", "received_at", "line"])
    run_to_end(r, sink, f"{out_dir}/_checkpoint", mode="append")
    return table_rows(spark, f"{out_dir}/table",
                      "station_id int, epoch_s int, sequence_number int, received_at timestamp, "
                      "solar_panel_current float")


def sensor_rolling_max_arrival(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Highest solar current per station over 60 s windows of arrival time."""
    out_dir = out_dir or work_path(spark, "sensor_rolling_max_arrival")
    r = _feed_readings(feed_stream(spark, data_dir))
    agg = sliding_extreme(r, F.col("received_at"), ["station_id"], "solar_panel_current", "max",
                          SENSOR_WINDOW, SENSOR_SLIDE, "max_current", end_as_seconds=False)
    sink = KeyedUpsert(f"{out_dir}/table", ["station_id", "window_end"],
                       F.floor(F.unix_seconds("window_end") / F.lit(3600)).cast("bigint"))
    run_to_end(agg, sink, f"{out_dir}/_checkpoint")
    return table_rows(spark, f"{out_dir}/table", "station_id int, window_end timestamp, max_current float")


def sensor_rolling_max_watermarked(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   delay: str = "10 minutes") -> DataFrame:
    """Rolling maximum on the feed in event time, emitted once per window when
    the watermark (latest event time minus ``delay``) passes its end.

    Readings older than the watermark are dropped and state is freed, so
    memory stays bounded on an endless feed. Windows still open when the
    input ends are not emitted.
    """
    out_dir = out_dir or work_path(spark, "sensor_rolling_max_watermarked")
    r = _feed_readings(feed_stream(spark, data_dir)).withColumn("__t", F.timestamp_seconds("epoch_s")) \
        .withWatermark("__t", delay)
    agg = sliding_extreme(r, F.col("__t"), ["station_id"], "solar_panel_current", "max",
                          SENSOR_WINDOW, SENSOR_SLIDE, "max_current")
    run_to_end(agg, BatchFolders(f"{out_dir}/table"), f"{out_dir}/_checkpoint", mode="append")
    return _batches(spark, f"{out_dir}/table", "station_id int, window_end bigint, max_current float")
