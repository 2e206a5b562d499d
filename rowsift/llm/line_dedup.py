"""Lines that repeat across documents, also with a word changed, by deletion neighbourhoods.

Two lines are alike if leaving out at most one word of each makes them equal: one word
changed, added, missing or moved. Each line gives a key for itself and for each word
left out, so lines are alike exactly if they share a key; no pairs are tried.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsift.session import work_path

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2 ** 64)


def repeated_lines(docs: DataFrame, least_words: int = 3) -> DataFrame:
    """Finds lines of which an earlier line, by doc_id and position, is alike.

    Returns doc_id, line_no (from 0), line, first_doc_id, first_line_no and distance
    (words to add and leave out, 0 to 2) for each line that is not the earliest of
    its kind. Lines of fewer than ``least_words`` words are alike only if equal, and
    blank ones are not reported. Equal lines are compared as one. Null texts have no
    lines; rows with a null doc_id come last.
    """
    spark = docs.sparkSession
    lines = docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line_no", "line")) \
        .withColumn("line", F.btrim("line", F.lit(" \t\r"))).filter("line != ''")
    lines = lines.withColumn("hash", F.xxhash64("line"))
    # The hash tells apart different lines of rows with the same doc_id.
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "line_no", "hash")
    digest = F.unhex(F.md5("line"))
    own = lines.select(digest.alias("digest"), place.alias("own")).groupBy("digest").agg(F.min("own").alias("own"), F.count("*").alias("n"))
    near = _sharing_a_third(lines, least_words).select("hash", F.lit(True).alias("near"))
    wanted = own.withColumn("hash", F.col("own.hash")).join(near, "hash", "left").filter("near or n > 1").select("digest", "own", "near")
    path = work_path(spark, "lines")
    lines.withColumn("digest", digest).join(wanted, "digest").drop("digest").write.option("compression", "zstd").parquet(path)
    found = spark.read.parquet(path)
    distinct_path = work_path(spark, "distinct")
    found.filter(F.col("near") & (place == F.col("own"))).select(F.col("own").alias("place"), "line") \
        .dropDuplicates(["place"]).write.option("compression", "zstd").parquet(distinct_path)
    distinct = spark.read.parquet(distinct_path)

    def keys(of: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [deletion_keys(line, least_words) for line in of]
        return np.repeat(np.arange(len(of)), [len(k) for k in found]), np.concatenate(found)

    variants = distinct.mapInArrow(_for_each_line(keys), f"place {dict(distinct.dtypes)['place']}, key long")
    firsts_path = work_path(spark, "firsts")
    variants.withColumn("first", F.min("place").over(Window.partitionBy("key"))).filter("first < place") \
        .groupBy("place").agg(F.min("first").alias("first")).write.parquet(firsts_path)
    earlier = spark.read.parquet(firsts_path)
    pairs = distinct.join(earlier, "place") \
        .join(distinct.select(F.col("place").alias("first"), F.col("line").alias("first_line")), "first")
    distance = F.pandas_udf(word_distance, "int")(F.col("line"), F.col("first_line"))
    kinds = pairs.select(F.col("place").alias("own"), "first", distance.alias("distance")).filter("distance <= 2")
    first = found.join(kinds, "own", "left").withColumn("first", F.coalesce("first", "own"))
    return first.filter(place.dropFields("hash") != F.col("first").dropFields("hash")).select(
        "doc_id", "line_no", "line", F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.line_no").alias("first_line_no"), F.coalesce("distance", F.lit(0)).alias("distance"))


def _sharing_a_third(lines: DataFrame, least_words: int) -> DataFrame:
    """The hashes of lines that have a third of their words in common with a different line."""
    def keys(of: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return third_keys(of, least_words)

    thirds = lines.select("hash", "line").mapInArrow(_for_each_line(keys), "hash long, key long")
    of_key = Window.partitionBy("key")
    return thirds.withColumn("other", F.min("hash").over(of_key) != F.max("hash").over(of_key)).filter("other") \
        .select("hash").distinct()


def _for_each_line(keys: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) \
        -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes of rows (name, line) the rows (name, key); equal lines of a batch count once."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 2000):
                part = batch.slice(first, 2000)
                at = {line: i for i, line in enumerate(part.column(1).to_pylist())}
                lines, found = keys(list(at))
                rows = np.fromiter(at.values(), np.int64, len(at))[lines]
                yield pa.record_batch([part.column(0).take(pa.array(rows)), pa.array(found.view(np.int64))],
                                      [batch.schema.names[0], "key"])
    return emit


def deletion_keys(line: str, least_words: int) -> np.ndarray:
    """Hashes of the words of a line, and of the words without each one in turn."""
    return _deletions(_word_hashes(line.split()), least_words)


def third_keys(lines: list[str], least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which lines that share a deletion key always share one, too, and the place of each one's line.

    Before the words left out, between them and after them, two such lines are equal, and
    one of these parts has a third of the words or more. The part between them lies one
    word further on in one line. A line can be one word longer than the other, so each
    gives its keys also for the number of words below its own.
    """
    split = [line.split() for line in lines]
    n = np.array([len(words) for words in split], np.int64)
    words = _word_hashes([word for line in split for word in line])
    at = np.cumsum(n) - n
    ahead = np.append(np.uint64(0), np.cumsum(words * _powers(len(words))))
    # The same words give the same number wherever they stand.
    back = np.cumprod(np.append(np.uint64(1), np.full(len(words), _INVERSE, np.uint64)))
    rows = np.flatnonzero(n >= 3)
    start, size = at[rows], n[rows]
    less = np.maximum(size - 1, 3)
    parts = [(start + size // 3, size // 3, 4 * size), (start + size // 3 + 1, size // 3, 4 * size)]
    for length in (size, less):
        parts += [(start, length // 3, 4 * length + 1), (start + size - length // 3, length // 3, 4 * length + 2)]
    keys = [(ahead[first + many] - ahead[first]) * back[first] + kind.astype(np.uint64) for first, many, kind in parts]
    found = [rows] * len(keys)
    for i in np.flatnonzero(n <= 3):
        keys.append(_deletions(words[at[i]:at[i] + n[i]], least_words))
        found.append(np.full(len(keys[-1]), i))
    return np.concatenate(found), np.concatenate(keys)


def _word_hashes(words: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, object), categorize=False)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _FACTOR, np.uint64))


def _deletions(words: np.ndarray, least_words: int) -> np.ndarray:
    n = len(words)
    powers = _powers(n + 1)
    ahead = np.cumsum(words * powers[:n])
    if n < least_words:
        return ahead[-1:] + np.uint64(n)
    # Words after the one left out move up by one place.
    behind = np.cumsum((words[1:] * powers[:n - 1])[::-1])[::-1]
    without = np.append(behind, np.uint64(0)) + np.append(np.uint64(0), ahead[:-1])
    return np.unique(np.append(without + np.uint64(n - 1), ahead[-1] + np.uint64(n)))


def word_distance(lines: pd.Series, others: pd.Series) -> pd.Series:
    """Words to leave out of one line and add to it to get the other; 3 stands for more than 2."""
    return pd.Series([_distance(a.split(), b.split()) if a and b else 3 for a, b in zip(lines, others)])


def _distance(a: list[str], b: list[str]) -> int:
    if a == b:
        return 0
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    if a[1:] == b or b[1:] == a:
        return 1
    if len(a) != len(b):
        return 3
    if a[1:] == b[1:]:
        return 2
    # A moved word: leave out the first word of one and a later one of the other.
    for x, y in ((a[1:], b), (b[1:], a)):
        cut = next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), len(x))
        if x[cut:] == y[cut + 1:]:
            return 2
    return 3
