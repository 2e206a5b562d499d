"""Weather-station batch jobs.

Input is the station line table ingested by ``ingest_sensor`` (19 fields,
floats kept at 32-bit precision). ``epoch_s`` is the reading's own time; UTC
days and windows are derived from it arithmetically. Float maxima treat NaN
as larger than every number, and minima ignore NaN unless all values are
NaN, which is how Spark orders floats.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsift.functions.numbers import float_text, int_text
from rowsift.functions.times import floor_to, utc_day
from rowsift.operators import scans
from rowsift.operators.upsert import merge_into_table
from rowsift.session import work_path
from rowsift.sources import ingest as I
from rowsift.sources.records import SENSOR
from rowsift.sources.lines import read_text_folder
from rowsift.sources.sinks import read_ordered_text, write_ordered_text
from rowsift.sources.versions import next_version

_INT_FIELDS = [n for n, _ in SENSOR.fields[:9]]
READING_KEY = ["station_id", "epoch_s", "sequence_number"]


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def reading_line(df: DataFrame) -> Column:
    """The 19 parsed values joined by commas: plain integers, shortest floats."""
    parts = [int_text(F.col(n)) if n in _INT_FIELDS else float_text(F.col(n)) for n in SENSOR.columns]
    return F.concat_ws(",", *parts)


MERGE_ORDER = ["epoch_s", "station_id", "sequence_number"] + \
    [c for c in SENSOR.columns if c not in ("epoch_s", "station_id", "sequence_number")]


def sensor_merge(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                 single_file: bool = False) -> DataFrame:
    """Merge every station file into one time-ordered comma-separated dataset.

    Valid readings are sorted by epoch_s, station_id, sequence_number and the
    other fields in column order, and written as text part files whose name
    order is the row order (a range-partitioned sort, no single task). They are
    a new version in ``output_dir`` and take the place of an earlier run's. The
    returned rows are the written lines read back and parsed, in that order.
    """
    output_dir = output_dir or work_path(spark, "sensor_merge")
    return merge_readings_to_text(spark, I.sensor_readings(spark, data_dir), output_dir, single_file)


def merge_station_folder(spark: SparkSession, folder: str, output_dir: str,
                         single_file: bool = False) -> DataFrame:
    """``sensor_merge`` over a folder of plain station text files.

    Every regular file directly in ``folder`` is read; subfolders are not.
    """
    lines = read_text_folder(spark, folder).withColumn("line_no", F.lit(None).cast("bigint"))
    return merge_readings_to_text(spark, I.ingest_sensor(lines), output_dir, single_file)


def merge_readings_to_text(spark: SparkSession, readings: DataFrame, output_dir: str,
                           single_file: bool = False) -> DataFrame:
    """Write ingested readings as ordered comma-separated lines; read them back."""
    typed, version = readings.select(*SENSOR.columns), next_version(spark, output_dir)
    # Spark reads what it sorts twice, first to find the ranges; the lines are parsed only once.
    typed.persist(StorageLevel.DISK_ONLY)
    try:
        write_ordered_text(typed, version, MERGE_ORDER, line=reading_line(typed), single_file=single_file)
    finally:
        typed.unpersist()
    return read_merged(spark, version)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Parse a merged output folder back into readings with their line, in file order."""
    raw = read_ordered_text(spark, path)
    toks = F.split(F.col("line"), ",")
    typed = [F.get(toks, i).cast("int" if n in _INT_FIELDS else "float").alias(n)
             for i, n in enumerate(SENSOR.columns)]
    return raw.select(*typed, "line")


def sensor_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: readings, files, first/last epoch, peak current, mean voltage."""
    return I.sensor_readings(spark, data_dir).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_distinct("source_file").alias("n_files"),
        F.min("epoch_s").alias("first_epoch"), F.max("epoch_s").alias("last_epoch"),
        F.max("solar_panel_current").alias("max_current"),
        F.avg(F.col("primary_buffer_voltage").cast("double")).alias("mean_primary_voltage"))


def sensor_daily_max_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest solar current and reading count per station and UTC day."""
    return I.sensor_readings(spark, data_dir).groupBy("station_id", utc_day(F.col("epoch_s")).alias("day")) \
        .agg(F.max("solar_panel_current").alias("max_current"), F.count(F.lit(1)).alias("n_readings"))


def sensor_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's most recent reading (ties: larger sequence, later line)."""
    r = I.sensor_readings(spark, data_dir)
    best = F.max_by(F.struct("epoch_s", "sequence_number", "primary_buffer_voltage", "solar_panel_current"),
                    F.struct("epoch_s", "sequence_number", "source_file", "line_no"))
    return r.groupBy("station_id").agg(best.alias("__b")).select(
        "station_id", "__b.epoch_s", "__b.sequence_number", "__b.primary_buffer_voltage",
        "__b.solar_panel_current")


def sensor_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (file, station): sequence numbers missing between the first and last."""
    agg = I.sensor_readings(spark, data_dir).groupBy("source_file", "station_id").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_distinct("sequence_number").alias("n_distinct"),
        F.min("sequence_number").alias("min_seq"), F.max("sequence_number").alias("max_seq"))
    missing = (F.col("max_seq").cast("bigint") - F.col("min_seq").cast("bigint") + 1) - F.col("n_distinct")
    return agg.withColumn("n_missing", missing)


def sensor_outages(spark: SparkSession, data_dir: str, min_gap: int = 600) -> DataFrame:
    """Silences longer than ``min_gap`` seconds between a station's readings."""
    r = I.sensor_readings(spark, data_dir).select("station_id", "epoch_s")
    return scans.gaps(r, ["station_id"], "epoch_s", min_gap)


def sensor_out_of_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings written after a later reading of the same file."""
    r = I.sensor_readings(spark, data_dir).select("source_file", "line_no", "station_id", "epoch_s")
    marked = scans.prior_max(r, ["source_file"], "line_no", "epoch_s", "max_earlier_epoch")
    return marked.filter(F.col("epoch_s") < F.col("max_earlier_epoch")) \
        .select("source_file", "line_no", "station_id", "epoch_s", "max_earlier_epoch")


def sensor_low_voltage(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    """Per station and UTC day with a low reading: low readings and all readings."""
    low = F.col("primary_buffer_voltage") < F.lit(threshold).cast("float")
    agg = I.sensor_readings(spark, data_dir).groupBy("station_id", utc_day(F.col("epoch_s")).alias("day")) \
        .agg(F.count(F.when(low, 1)).alias("n_low"), F.count(F.lit(1)).alias("n_readings"))
    return agg.filter(F.col("n_low") > 0)


def sensor_current_outliers(spark: SparkSession, data_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Readings whose solar current is more than ``sigmas`` standard deviations
    (population) from the station mean over its finite currents.

    The statistics side has one row per station; AQE broadcasts it at run
    time when it is small and keeps a shuffle join otherwise.
    """
    r = I.sensor_readings(spark, data_dir).filter(_finite(F.col("solar_panel_current"))) \
        .select("source_file", "line_no", "station_id", "epoch_s", "solar_panel_current")
    x = F.col("solar_panel_current").cast("double")
    stats = r.groupBy("station_id").agg(F.avg(x).alias("__m"), F.stddev_pop(x).alias("__s"))
    joined = r.join(stats, "station_id")
    dev = x - F.col("__m")
    return joined.filter((F.col("__s") > 0) & (F.abs(dev) > F.lit(sigmas) * F.col("__s"))).select(
        "source_file", "line_no", "station_id", "epoch_s", "solar_panel_current",
        (dev / F.col("__s")).alias("z"))


def sensor_ema_voltage(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """Exponential moving average of each station's primary voltage in time order."""
    r = I.sensor_readings(spark, data_dir).select(
        "source_file", "line_no", "station_id", "epoch_s", "sequence_number", "primary_buffer_voltage")
    ema = scans.exponential_average(
        r, "station_id", ["epoch_s", "sequence_number", "source_file", "line_no"],
        "primary_buffer_voltage", alpha, alias="ema_voltage")
    return ema.select("source_file", "line_no", "station_id", "epoch_s", "ema_voltage")


def sensor_approx_current_quantiles(spark: SparkSession, data_dir: str,
                                    quantiles: tuple[float, ...] = (0.5, 0.95),
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of non-NaN solar current per station."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = I.sensor_readings(spark, data_dir).filter(~F.isnan("solar_panel_current")) \
        .groupBy("station_id").agg(F.percentile_approx("solar_panel_current", list(quantiles), accuracy).alias("__v"))
    return est.select("station_id", F.inline(F.arrays_zip(qs.alias("q"), F.col("__v").alias("current_q"))))


def sensor_session_activity(spark: SparkSession, data_dir: str, gap: int = 300) -> DataFrame:
    """Activity sessions per station, split by silences of ``gap`` seconds or more."""
    r = I.sensor_readings(spark, data_dir).select("station_id", "epoch_s")
    return scans.sessions(r, ["station_id"], "epoch_s", gap)


def sensor_tumbling_stats(spark: SparkSession, data_dir: str, width: int = 600) -> DataFrame:
    """Per station and ``width``-second window: count and voltage min/max/mean."""
    v = F.col("primary_buffer_voltage")
    return I.sensor_readings(spark, data_dir).groupBy(
        "station_id", floor_to(F.col("epoch_s"), width).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.min(v).alias("min_voltage"), F.max(v).alias("max_voltage"),
        F.avg(v.cast("double")).alias("mean_voltage"))


def sensor_readings_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge station lines into a table keyed by (station, epoch, sequence); the
    last line wins and re-sent lines collapse. Re-merging changes nothing."""
    table_dir = table_dir or work_path(spark, "sensor_readings")
    return merge_readings(spark, I.sensor_readings(spark, data_dir), table_dir).select(*SENSOR.columns)


def merge_readings(spark: SparkSession, readings: DataFrame, table_dir: str) -> DataFrame:
    """Upsert ingested readings into the versioned table at ``table_dir``."""
    return merge_into_table(spark, readings.select("source_file", "line_no", *SENSOR.columns),
                            table_dir, key=READING_KEY, order=["source_file", "line_no"])


def sensor_feed_latency(spark: SparkSession, data_dir: str, late_after: float = 60.0) -> DataFrame:
    """Per station on the feed: rows, mean and max arrival delay, rows later than a minute."""
    f = I.feed_readings(spark, data_dir)
    delay = F.unix_micros("received_at") / F.lit(1e6) - F.col("epoch_s").cast("double")
    return f.select("station_id", delay.alias("d")).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("d").alias("mean_delay_s"),
        F.max("d").alias("max_delay_s"), F.count(F.when(F.col("d") > late_after, 1)).alias("n_late"))


def sensor_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC hour of day (0-23): readings, and the mean and
    maximum of the finite solar currents, a daily production profile."""
    r = I.sensor_readings(spark, data_dir)
    x = F.col("solar_panel_current")
    hour = (F.pmod(F.col("epoch_s").cast("bigint"), F.lit(86400)) / 3600).cast("int").alias("hour_of_day")
    finite = F.when(_finite(x), x)
    return r.groupBy("station_id", hour).agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg(finite.cast("double")).alias("mean_current"),
        F.max(finite).alias("max_current"))


def sensor_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solar charge per station and UTC day, in mAh."""
    return daily_charge(I.sensor_readings(spark, data_dir))


def daily_charge(readings: DataFrame) -> DataFrame:
    """The area under each station's current over time, by UTC day.

    Between two times the current follows a straight line, however far they are apart; a line
    over midnight is cut there. Readings of one time count as one with the mean of their
    distinct currents. Neighbours are found within a day; only the first and last time of each
    day meet those of other days, so no station is ordered in one task.
    """
    current = F.col("solar_panel_current")
    points = readings.filter(_finite(current)).select("station_id", F.col("epoch_s").cast("bigint").alias("t"), current.alias("c")) \
        .distinct().groupBy("station_id", "t").agg(F.avg("c").alias("c")).withColumn("d", F.floor(F.col("t") / 86400))
    point = F.struct("t", "c")
    inside = points.withColumn("a", F.lag(point).over(Window.partitionBy("station_id", "d").orderBy("t"))) \
        .filter(F.col("a").isNotNull()).select("station_id", "d", "a", point.alias("b"))

    ends = points.groupBy("station_id", "d").agg(F.min(point).alias("first"), F.max(point).alias("last"))
    before = F.lag("last").over(Window.partitionBy("station_id").orderBy("d"))
    between = ends.withColumn("a", before).filter(F.col("a").isNotNull()).select(
        "station_id", F.explode(F.sequence(F.floor(F.col("a.t") / 86400), "d")).alias("d"), "a", F.col("first").alias("b"))

    start, end = F.greatest("a.t", F.col("d") * 86400), F.least("b.t", (F.col("d") + 1) * 86400)
    middle = (F.col("start") + F.col("end")) / 2 - F.col("a.t")
    slope = (F.col("b.c") - F.col("a.c")) / (F.col("b.t") - F.col("a.t"))
    parts = inside.unionByName(between).withColumn("start", start).withColumn("end", end).filter("end > start")
    return parts.groupBy("station_id", F.date_from_unix_date(F.col("d").cast("int")).alias("day")).agg(
        F.sum((F.col("a.c") + slope * middle) * (F.col("end") - F.col("start")) / 3600).alias("charge_mah"))
