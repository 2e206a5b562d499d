"""Loads folders of plain text files into the line tables that all jobs read."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsift.sources import lines as L
from rowsift.sources.sinks import path_exists
from rowsift.sources.versions import next_version

#: File splits whose first line numbers are sent to all tasks (some 100 MB); with more, rows are joined by file.
BROADCAST_SPLITS = 1_000_000


def load_line_tables(spark: SparkSession, folders: Mapping[str, str], data_dir: str, replace: bool = False) -> DataFrame:
    """Writes each folder of ``folders`` (by table name) as a line table of ``data_dir``.

    A table that exists is an error, or gets a new version with ``replace``. Returns the rows
    of all tables written, with their table_name.
    """
    existing = [table for table in folders if path_exists(spark, L.table_path(data_dir, table))]
    if existing and not replace:
        raise FileExistsError(f"{data_dir} has {', '.join(existing)} already; pass replace=True to replace them")
    for table, folder in folders.items():
        numbered_lines(spark, folder).write.parquet(next_version(spark, L.table_path(data_dir, table)))
    tables = [L.read_table(spark, data_dir, table).select(F.lit(table).alias("table_name"), "source_file", "line_no", "line")
              for table in folders]
    return reduce(DataFrame.unionByName, tables)


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the regular files in ``folder``: source_file, line_no (from 1 in each file) and line.

    A line ends at a line feed, a carriage return or both. ``source_file`` is the file's name
    with percent codes decoded, so it can hold characters that file names can't. Files are read
    in splits: lines are numbered within their split and moved on by the lines of earlier ones.
    """
    raw = L.read_text_files(spark, folder)
    rows = raw.select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                      F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    # Names are decoded once for each split, not for each line. Files whose names become equal are numbered as one.
    splits = rows.groupBy("file", "split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")) \
        .withColumn("source_file", _decoded(_decoded(F.col("file"))))
    earlier = Window.partitionBy("source_file").orderBy("split").rangeBetween(Window.unboundedPreceding, -1)
    first = F.min("first").over(Window.partitionBy("source_file", "split"))
    # Most names stay as they are and need not be sent along.
    shifts = splits.select("file", "split", F.nullif("source_file", "file").alias("renamed"),
                           (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - first + 1).alias("shift"))
    if len(raw.inputFiles()) + raw.rdd.getNumPartitions() <= BROADCAST_SPLITS:
        shifts = F.broadcast(shifts)
    return rows.join(shifts, ["file", "split"]).select(
        F.coalesce("renamed", "file").alias("source_file"), (F.col("row") + F.col("shift")).alias("line_no"), "line")


def _decoded(name: Column) -> Column:
    # A plus sign stands for itself in file names; names with other uses of % stay as they are.
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
