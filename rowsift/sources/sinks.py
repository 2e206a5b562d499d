"""Text sinks: ordered comma-separated record files.

No header, no quoting. Output goes into a new folder: an existing folder is
never deleted or replaced. Jobs that run again write a new version each time
(``rowsift.sources.versions``).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnLike = Column | str


def ordered(df: DataFrame, order: Sequence[ColumnLike], single_file: bool = False) -> DataFrame:
    """``df`` sorted by ``order``: a distributed range-partitioned sort, or
    with ``single_file`` one task (only for results of bounded size)."""
    if single_file:
        return df.repartition(1).sortWithinPartitions(*order)
    return df.orderBy(*order)


def write_ordered_text(df: DataFrame, path: str, order: Sequence[ColumnLike],
                       line: ColumnLike = "line", single_file: bool = False) -> None:
    """Write ``line`` of ``df`` sorted by ``order`` as text part files.

    Part file k holds the k-th key range of a range-partitioned sort, so the
    order of the part names is the row order; ``single_file`` sends every
    row through one task (only for results of bounded size). A ``line`` given as an
    expression is made after the sort, so its text is not shuffled.
    """
    ordered(df, order, single_file).select(line).write.mode("errorifexists").text(path)


def read_ordered_text(spark: SparkSession, path: str) -> DataFrame:
    """The lines (``line``) of a folder written by ``write_ordered_text``, in their order.

    ``spark.read`` deals files out to tasks by size, so rows would have to be sorted again.
    A text RDD keeps the part files in name order.
    """
    sc = spark.sparkContext
    parts = path.replace(",", "{\\,}") + "/part-*"  # a plain comma would separate two paths
    lines = sc._jsc.sc().textFile(parts, sc.defaultMinPartitions)
    rows = spark._jsparkSession.createDataset(lines, sc._jvm.org.apache.spark.sql.Encoders.STRING())
    return DataFrame(rows, spark).toDF("line")


def write_single_text(df: DataFrame, path: str, order: Sequence[ColumnLike],
                      line: str = "line") -> None:
    """One ordered text file (for small, bounded results such as a per-year series)."""
    write_ordered_text(df, path, order, line=line, single_file=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path`` on any Hadoop file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system knows it, or None on other file systems than the machine's."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` on any Hadoop file system ([] if absent)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text output folder with the part file they came from."""
    return spark.read.text(path).select(F.input_file_name().alias("part"),
                                        F.col("value").alias("line"))
