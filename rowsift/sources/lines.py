"""Line sources: the stored line tables and plain text folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift.sources.versions import current_version

NAME_LINES = "name_lines"
DEATH_LINES = "death_lines"
INQUEST_LINES = "inquest_lines"
SENSOR_LINES = "sensor_lines"
POLLUTION_LINES = "pollution_lines"
SENSOR_FEED = "sensor_feed"

BATCH_BYTES = 64 << 30

LINE_TABLE_DDL = "source_file string, line_no bigint, line string"
FEED_DDL = "received_at timestamp, line string"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def table_location(spark: SparkSession, data_dir: str, table: str) -> str:
    """Where the table's rows are: its newest version, or the table itself if it has none."""
    path = table_path(data_dir, table)
    return current_version(spark, path) or path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One stored table of the data folder (Parquet)."""
    return spark.read.parquet(table_location(spark, data_dir, table))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed table (received_at, line), spread over the cores."""
    return spread(read_table(spark, data_dir, SENSOR_FEED).select("received_at", "line"))


def read_line_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A line table: (source_file, line_no, line), one row per raw line."""
    return spread(read_table(spark, data_dir, table).select("source_file", "line_no", "line"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over all cores when it has fewer splits than cores.

    Parsing is CPU-bound, and a small file stored as one row group is read by
    a single task. Large inputs already have at least one split per core and
    are returned unchanged, so no shuffle is added at scale.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (Spark Connect) keep the scan as is.
        return df
    return df.repartition(cores) if splits < cores else df


def stream_table(spark: SparkSession, data_dir: str, table: str, ddl: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a file stream.

    The table may be one file or a folder of part files: the path is a pattern that
    only the table's own name matches, which lets the source watch either.
    A micro-batch takes in BATCH_BYTES at most, or ``max_files_per_trigger`` files
    if given, and one file at least.
    """
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    path = table_location(spark, data_dir, table)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every regular file directly in ``folder`` as (source_file, line)."""
    return read_text_files(spark, folder).select(F.input_file_name().alias("source_file"), F.col("value").alias("line"))


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines (value) of every regular file directly in ``folder``.

    Subfolders are not read. Spark's partition discovery would treat a
    subfolder named like ``k=v`` as a partition and silently skip the
    top-level files, so any column besides ``value`` is an error.
    """
    raw = spark.read.option("recursiveFileLookup", "false").text(folder)
    extra = [c for c in raw.columns if c != "value"]
    if extra:
        raise ValueError(f"{folder} holds partition-like subfolders {extra}; "
                         "point the reader at a folder of plain files")
    return raw
