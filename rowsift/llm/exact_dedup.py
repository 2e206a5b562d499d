"""Exact duplicates by merging sorted runs of digests in a tree.

Every scan task leaves a run: one row for each digest it met, with the best document
and the number of copies. Runs then merge in groups of ``fan_in``, level by level.
A text copied a billion times is one row of each run, so it never gathers in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsift.session import work_path

#: Characters that don't count when texts are compared: space and \t \n \v \f \r.
BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"


def without_blanks(text: Column) -> Column:
    """The text without BLANKS; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Finds texts that are identical apart from white space.

    Of each group the row with the most code points stays, then the one with the
    smallest doc_id (null last), then the first of repeated rows. Returns a row for
    each row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256 (of the
    text without blanks; null counts as empty). Texts are equal if their SHA-256, a
    second hash and their length agree. Other columns are not read; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    path = work_path(spark, "digests")
    text = without_blanks(F.col("text"))
    (docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("chars"), text.alias("bare"))
     .select("doc_id", "chars", F.unhex(F.sha2("bare", 256)).alias("digest"),
             F.struct(F.xxhash64("bare").alias("hash"), F.length("bare").alias("length")).alias("proof"),
             F.monotonically_increasing_id().alias("row"))
     .write.parquet(path))
    rows = spark.read.parquet(path)

    best = F.struct((-F.col("chars")).alias("rank"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    runs = rows.select(F.shiftright("row", 33).alias("run"), "digest", "proof",
                       best.alias("best"), F.lit(1).cast("long").alias("copies"))
    runs = _merge(runs)
    last = rows.agg(F.max(F.shiftright("row", 33))).first()[0] or 0
    while last > 0:
        runs = _merge(runs.withColumn("run", F.expr(f"run div {fan_in}")))
        last //= fan_in
    groups = runs.select("digest", "proof", F.col("best.doc_id").alias("keep_id"),
                         F.col("best.row").alias("keep_row"), F.col("copies").alias("group_size"))
    return rows.join(groups, ["digest", "proof"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def _merge(runs: DataFrame) -> DataFrame:
    # The best row is a struct, which Spark can't update in a hash table: it sorts
    # what each task has and what it gets by digest, and merges equal neighbours.
    return runs.groupBy("run", "digest", "proof").agg(
        F.min("best").alias("best"), F.sum("copies").alias("copies"))
