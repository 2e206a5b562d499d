"""Low-battery alerts of the live station feed, corrected when readings come late.

An alert opens at a voltage below ``low`` and ends at the next of at least ``recovered``.
So the readings of a station fall into stretches, each begun by a recovered reading, and
a stretch has one alert at most, whatever happened before it. Readings are kept by day. After
each batch, the days that it touched are summed up again to a few rows for each station,
and the alerts are put together from these rows, across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsift.session import work_path
from rowsift.sources import ingest as I
from rowsift.streaming.feed import feed_stream
from rowsift.streaming.sinks import KeyedUpsert, table_rows
from rowsift.streaming.table import PART, PartitionedTable
from rowsift.streaming.windows import run_to_end

_STRETCHES = ("station_id int, day bigint, start int, recovered boolean, ended int, n bigint, lowest float, "
              "low_start int, n_low bigint, lowest_low float")


def sensor_battery_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          low: float = 3.5, recovered: float = 3.7) -> DataFrame:
    """One row for each time a station's battery ran low: start, end (null while open), readings and lowest voltage.

    Takes in what is new in the feed; with the same ``out_dir``, it continues where it stopped.
    """
    out_dir = out_dir or work_path(spark, "sensor_battery_alerts")
    follow_batteries(feed_stream(spark, data_dir), out_dir, float(low), float(recovered))
    return battery_alerts(spark, out_dir)


def follow_batteries(feed: DataFrame, out_dir: str, low: float = 3.5, recovered: float = 3.7, interval: str | None = None):
    """Runs the stream behind the alerts, once or at every ``interval``, and returns its query."""
    if low > recovered:
        raise ValueError(f"an alert that opens below {low} V can't end at {recovered} V")
    readings = I.ingest_feed(feed).filter(~F.isnan("primary_buffer_voltage")) \
        .select("station_id", "epoch_s", F.col("primary_buffer_voltage").alias("voltage"))
    day = F.floor(F.col("epoch_s") / 86400).cast("bigint")

    def sum_up(days: DataFrame) -> None:
        table = PartitionedTable(feed.sparkSession, f"{out_dir}/stretches")
        stretches = day_stretches(days.withColumn("day", day), low, recovered)
        touched = {row[0] for row in days.select(day).distinct().collect()}
        table.replace(stretches.withColumn(PART, F.col("day")), touched, table.state()[1] + 1)

    sink = KeyedUpsert(f"{out_dir}/readings", ["station_id", "epoch_s"], day, policy=_lowest, after=sum_up)
    return run_to_end(readings, sink, f"{out_dir}/_checkpoint", mode="append", interval=interval)


def _lowest(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*[c for c in rows.columns if c != "voltage"]).agg(F.min("voltage").alias("voltage"))


def battery_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts as they stand, also while the stream runs."""
    return join_stretches(table_rows(spark, f"{out_dir}/stretches", _STRETCHES))


def day_stretches(readings: DataFrame, low: float, recovered: float) -> DataFrame:
    """The stretches of each station and day (station_id, day, epoch_s, voltage): those with a low
    voltage, and the first and last of the day, which may go on in another."""
    in_order = Window.partitionBy("station_id", "day").orderBy("epoch_s")
    well, is_low = F.col("voltage") >= recovered, F.col("voltage") < low
    part = readings.withColumn("stretch", F.sum(well.cast("int")).over(in_order))
    opened = F.max(is_low).over(Window.partitionBy("station_id", "day", "stretch").orderBy("epoch_s"))
    found = part.withColumn("opened", opened).groupBy("station_id", "day", "stretch").agg(
        F.min("epoch_s").alias("start"), (F.col("stretch") > 0).alias("recovered"),
        F.count(F.lit(1)).alias("n"), F.min("voltage").alias("lowest"),
        F.min(F.when(F.col("opened"), F.col("epoch_s"))).alias("low_start"),
        F.count(F.when(F.col("opened"), 1)).alias("n_low"), F.min(F.when(F.col("opened"), F.col("voltage"))).alias("lowest_low"))
    stretches = Window.partitionBy("station_id", "day").orderBy("start")
    return found.withColumn("ended", F.lead("start").over(stretches)).withColumn("before", F.lag("start").over(stretches)) \
        .filter("low_start is not null or ended is null or before is null") \
        .select(*[field.split()[0] for field in _STRETCHES.split(", ")])


def join_stretches(stretches: DataFrame) -> DataFrame:
    """The alerts in the stretches of all days; one that no recovery began continues that of an earlier day."""
    in_order = Window.partitionBy("station_id").orderBy("start")
    whole = stretches.withColumn("stretch", F.sum(F.col("recovered").cast("int")).over(in_order)) \
        .withColumn("ended", F.coalesce("ended", F.when(F.lead("recovered").over(in_order), F.lead("start").over(in_order))))
    before = Window.partitionBy("station_id", "stretch").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    is_open = F.coalesce(F.max(F.col("low_start").isNotNull()).over(before), F.lit(False))
    return whole.withColumn("is_open", is_open).groupBy("station_id", "stretch").agg(
        F.min("low_start").alias("alert_start"), F.max("ended").alias("alert_end"),
        F.sum(F.when(F.col("is_open"), F.col("n")).otherwise(F.col("n_low"))).alias("n_times"),
        F.min(F.when(F.col("is_open"), F.col("lowest")).otherwise(F.col("lowest_low"))).alias("min_voltage")) \
        .filter("alert_start is not null").drop("stretch")
