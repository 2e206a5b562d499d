"""A day-by-day archive of station readings that follows the station files, also when they come again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift.functions.times import utc_day
from rowsift.session import work_path
from rowsift.sources import ingest as I
from rowsift.sources.records import SENSOR
from rowsift.streaming.table import PART, PartitionedTable

ARCHIVE_DDL = f"source_file string, line_no bigint, archive_day date, {SENSOR.ddl()}"


def refresh_archive(spark: SparkSession, delivery: DataFrame, archive_dir: str) -> None:
    """Takes one delivery of station files (source_file, line_no, line) into the archive.

    A file that comes again replaces all that its earlier version put there, also when it
    has no valid line any more; other files keep their readings. Only days with readings of
    a delivered file, old or new, are written again. They count all at once, when the last
    is complete, so a delivery that fails can simply be given again.
    """
    archive = PartitionedTable(spark, archive_dir)
    day = F.unix_date("archive_day").cast("bigint")
    # A delivery can be costly to make and to parse, so its lines are written once, where the
    # archive keeps them. Those that aren't valid belong to no day, but tell which files came.
    lines = I.flag_records(delivery, SENSOR).withColumn("archive_day", utc_day(F.col("epoch_s")))
    folder, touched = archive.stage(lines.withColumn(PART, F.when(F.col(I.VALID), day)).drop(I.VALID))
    stored, kept = archive.read(), None
    if stored is not None:
        path = work_path(spark, "delivered_files")
        spark.read.schema("source_file string").parquet(folder).select(F.col("source_file").alias("delivered")).distinct().write.parquet(path)
        files = spark.read.parquet(path)
        again = F.col("source_file").eqNullSafe(F.col("delivered"))
        came = F.col("came").isNotNull()
        days = stored.select("source_file", day.alias(PART)).join(files.withColumn("came", F.lit(True)), again, "left") \
            .groupBy(PART).agg(F.every(came).alias("whole"), F.some(came).alias("some")).filter("some").collect()  # a row for each day
        touched = touched.union(row[PART] for row in days)
        # A day whose files all came again keeps nothing.
        kept = archive.read(touched.difference(row[PART] for row in days if row["whole"]))
        if kept is not None:
            kept = kept.withColumn(PART, day).join(files, again, "left_anti")
    if touched:
        archive.replace(kept, touched, archive.state()[1] + 1, folder)


def archived_readings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archive as it stands: every valid line of the newest version of each file."""
    columns = [field.split()[0] for field in ARCHIVE_DDL.split(", ")]
    rows = PartitionedTable(spark, archive_dir).read()
    return spark.createDataFrame([], ARCHIVE_DDL) if rows is None else rows.select(*columns)
