"""Near-duplicate documents by order MinHash and banded alignment.

A text is a sequence of shingles of five words, each labelled with how often it has
occurred before. A sketch takes the labelled shingles with the smallest hashes and
keeps them in text order, so texts share it if they have these passages in the same
order. The first text of each sketch is aligned with the others, and similar ones are
linked. Those that stay apart are aligned if they share a rare shingle that similar texts
must share, so the work doesn't grow with the square of a group of copies. Tables that
grow with the documents are joined by sorting, so the driver never holds one.
"""

from __future__ import annotations

import functools
import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsift.operators.graph import component_labels
from rowsift.session import work_path

WORDS = 5
#: Shingles in a sketch, and sketches of a text: texts of similarity 0.8 share one
#: with a probability over 0.995, texts of 0.4 with one of about 0.005.
KEPT, SKETCHES = 10, 48
#: Texts of fewer shingles than the first are too short for this, and are met by those
#: of up to the second: these have as sketches all that is left without a fifth of them.
SHORT, MEETS_SHORT = 12, 14
_MIX = np.uint64(0x9E3779B97F4A7C15)


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Groups documents whose texts are alike, directly or through others.

    Two texts are linked if the shingles that they have in the same order are at
    least ``similarity`` of all their shingles; case and white space don't count.
    Returns a row for each row of ``docs``: doc_id, group_id (the smallest doc_id of
    the group), group_size (rows) and kept (true for one row of each group). Equal
    texts are handled once. Texts without words (null, empty, blank) form one group.
    Rows with a null doc_id are grouped too, and stay only if no other can. Other
    columns are not read.
    """
    spark = docs.sparkSession
    path = work_path(spark, "sketches")
    (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("hash"))
     .mapInArrow(_sketch, "doc_id long, row long, hash long, text_key binary, sketches array<long>").write.parquet(path))
    rows = spark.read.parquet(path)

    # One row stands for all equal texts; the number of texts is what joins see.
    one = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    texts_path = work_path(spark, "texts")
    (rows.groupBy("text_key").agg(F.min(one).alias("one"), F.count("*").alias("copies"))
     .select("text_key", "one", "copies").write.parquet(texts_path))
    texts = spark.read.parquet(texts_path)
    own = rows.join(texts.select(F.col("one.row").alias("row")).hint("merge"), "row")

    # In each sketch, the first text is compared with all others.
    shared = _shared_sketches(own.select(F.explode("sketches").alias("sketch"), "row"))
    first = shared.groupBy("sketch").agg(F.min("member").alias("centre"))
    met = _written(shared.join(first.hint("merge"), "sketch").filter("member > centre").select(
        "sketch", F.col("centre.row").alias("centre"), F.col("member.row").alias("member")), "met")
    pairs = met.select("centre", "member").distinct()
    candidates = _texts_of(pairs, own, docs)
    labels = component_labels(_alike(pairs, candidates, similarity))

    # Those of a sketch that are not in one group by then may be alike all the same.
    labelled = _with_labels(met.select("sketch", F.col("member").alias("row")), labels)
    apart = labelled.join(_of_several_groups(labelled, "sketch").hint("merge"), "sketch").select("row").distinct()
    waiting = _rare_passages(candidates.join(apart.hint("merge"), "row"), similarity)
    most = 16
    while True:
        # In each passage, texts of small groups are compared with all of other groups. The
        # rest goes on, with more texts in the first place, so few turns are needed.
        labelled = _with_labels(waiting, labels)
        sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
        member = F.struct("longer", F.coalesce("size", F.lit(1).cast("long")).alias("size"), "row").alias("member")
        place = F.row_number().over(Window.partitionBy("passage").orderBy("member")).alias("place")
        waiting = _written(labelled.join(_of_several_groups(labelled, "passage").hint("merge"), "passage")
                           .join(sizes.hint("merge"), "label", "left").select("passage", "label", member)
                           .select("*", place), "waiting")
        if waiting.isEmpty():
            break
        centres = waiting.filter((F.col("place") <= most) & ~F.col("member.longer")) \
            .select("passage", F.col("label").alias("centre_label"), F.col("member").alias("centre"))
        pairs = waiting.join(centres.hint("merge"), "passage").filter("member > centre and label != centre_label") \
            .select(F.col("centre.row").alias("centre"), F.col("member.row").alias("member")).distinct()
        alike = _alike(pairs, candidates, similarity)
        if not alike.isEmpty():
            labels = component_labels(labels.toDF("a", "b").unionByName(alike))
        waiting = waiting.filter(F.col("place") > most).select("passage", "member.longer", "member.row")
        most *= 16

    labelled = texts.join(labels.hint("merge"), F.col("one.row") == F.col("node"), "left") \
        .withColumn("label", F.coalesce("label", "one.row"))
    groups = labelled.groupBy("label").agg(F.min("one").alias("first"), F.sum("copies").alias("group_size"))
    of_text = labelled.select("text_key", "label").join(groups.hint("merge"), "label")
    return rows.select("doc_id", "row", "text_key").join(of_text.hint("merge"), "text_key").select(
        "doc_id", F.col("first.doc_id").alias("group_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"))


def _shared_sketches(sketches: DataFrame) -> DataFrame:
    """Sketches that several texts have, and in each its texts, led by the one that shares most.

    Copies share more with their original than with each other, so it comes first in
    every sketch of the group, and one comparison each joins them all.
    """
    path = work_path(sketches.sparkSession, "shared")
    several = sketches.groupBy("sketch").agg(F.count("*").alias("n")).filter("n > 1")
    sketches.join(several.hint("merge"), "sketch").write.parquet(path)
    shared = sketches.sparkSession.read.parquet(path)
    most = shared.groupBy("row").agg((-F.sum("n")).alias("first"))
    return shared.join(most.hint("merge"), "row").select("sketch", F.struct("first", "row").alias("member"))


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds the group of each row; a text without links is one of its own."""
    return rows.join(labels.toDF("row", "label").hint("merge"), "row", "left").withColumn("label", F.coalesce("label", "row"))


def _of_several_groups(labelled: DataFrame, by: str) -> DataFrame:
    """The values of ``by`` whose texts are in more than one group."""
    return labelled.groupBy(by).agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high").select(by)


def _rare_passages(texts: DataFrame, similarity: float) -> DataFrame:
    """The rare shingles by which texts must meet if they are alike.

    Texts that are alike differ in so few shingles that the rarest ones of each, some more
    than may differ, have one in common. Copies with many changes of their own have only
    these there, so they meet no other copy of the original. How many shingles count
    depends on the lengths of both texts. So there is a passage for each shingle and class
    of lengths, with the texts of this class and ``longer`` ones, which need not meet
    each other there.
    """
    split = _written(texts.select("row", "text").mapInArrow(_split, "row long, shingles array<long>"), "shingles")
    each = split.select("row", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    several = each.groupBy("shingle").agg(F.count("*").alias("texts")).filter("texts > 1")
    common = each.join(several.hint("merge"), "shingle").groupBy("row", "n") \
        .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("common"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, longer, rows = [np.zeros(0, np.uint64)], [], []
            for row, n, found in zip(*(column.to_pylist() for column in batch.columns)):
                found, own = np.array(found, np.int64).view(np.uint64), _length_class(n)
                for kind, counted in _counted_shingles(n, similarity):
                    # Shingles that no other text has come first, and meet none.
                    rare = found[:max(0, counted - (n - len(found)))]
                    keys.append((rare ^ np.uint64(kind)) * _MIX)
                    longer += [kind < own] * len(rare)
                    rows += [row] * len(rare)
            yield pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(longer, pa.bool_()),
                                   pa.array(rows, pa.int64())], ["passage", "longer", "row"])

    passages = _written(common.select("row", "n", "common.shingle")
                        .mapInArrow(meet, "passage long, longer boolean, row long"), "passages")
    needed = passages.groupBy("passage").agg(F.count("*").alias("n"), F.min("longer").alias("none")).filter("n > 1 and not none")
    return passages.join(needed.select("passage").hint("merge"), "passage")


def _length_class(n: int) -> int:
    return int(math.log(n) / math.log(1.02) + 1e-9)


@functools.lru_cache(maxsize=4096)
def _counted_shingles(n: int, similarity: float) -> list[tuple[int, int]]:
    """For a text of ``n`` shingles: each class of texts as long or shorter that can be like
    it, and how many of its rarest shingles must have one in common with these."""
    counts = []
    shortest = max(1, math.ceil(similarity * n - 1e-9))
    for kind in range(_length_class(shortest), _length_class(n) + 1):
        least = max(shortest, math.ceil(1.02 ** kind - 1e-6))
        if _length_class(least) == kind:
            common = math.ceil(similarity / (1 + similarity) * (n + least) - 1e-9)
            counts.append((kind, n - common + 1))
    return counts


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 1024):
            part = batch.slice(first, 1024)
            found = [shingles(text.as_py()).view(np.int64) for text in part.column(1)]
            yield pa.record_batch([part.column(0), pa.array(found, pa.list_(pa.int64()))], ["row", "shingles"])


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the labelled shingles of a text, in order; a shorter text is one shingle."""
    words = (text or "").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    n = max(1, len(words) - WORDS + 1)
    out = np.full(n, len(words) if len(words) < WORDS else 0, np.uint64)
    for i in range(min(WORDS, len(words))):
        out = (out ^ hashes[i:i + n]) * _MIX
        out ^= out >> np.uint64(29)
    order = np.argsort(out, kind="stable")
    new = np.diff(out[order], prepend=~out[order[:1]]) != 0
    if not new.all():
        starts = np.flatnonzero(new)
        nth = np.arange(n) - np.repeat(starts, np.diff(starts, append=n))
        out[order] += nth.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return out


def order_sketches(labelled: np.ndarray) -> np.ndarray:
    """The distinct sketches of a text, each one number."""
    found = []
    if len(labelled) <= MEETS_SHORT:
        found = [_fold(labelled[left]) for left in _parts(len(labelled))]
        if len(labelled) < SHORT:
            return np.unique(np.concatenate(found))
    chosen = np.empty((SKETCHES, KEPT), np.int64)
    for i in range(SKETCHES):
        mixed = (labelled ^ np.uint64(i * 0x632BE59BD9B4E019 % 2 ** 64)) * _MIX
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        chosen[i] = np.argpartition(mixed, KEPT)[:KEPT]
    chosen.sort(axis=1)  # back to text order
    return np.unique(np.concatenate([*found, _fold(labelled[chosen]) * np.uint64(2) + np.uint64(1)]))


@functools.cache
def _parts(n: int) -> list[np.ndarray]:
    """The places that stay when up to a fifth of ``n`` are left out, in all ways."""
    return [np.array(list(combinations(range(n), n - out)), np.int64) for out in range(n // 5 + 1)]


def _fold(values: np.ndarray) -> np.ndarray:
    out = np.full(len(values), values.shape[1], np.uint64)
    for column in values.T:
        out = (out ^ column) * _MIX
        out ^= out >> np.uint64(31)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 1024):
            part = batch.slice(first, 1024)
            keys, found = [], []
            for text in part.column(1):
                labelled = shingles(text.as_py())
                sketches = order_sketches(labelled)
                found.append(sketches.view(np.int64))
                keys.append(_text_key(labelled))
            yield pa.record_batch([part.column(0).cast(pa.int64()), part.column(2), part.column(3), pa.array(keys, pa.binary()),
                                   pa.array(found, pa.list_(pa.int64()))], ["doc_id", "row", "hash", "text_key", "sketches"])


def _text_key(labelled: np.ndarray) -> bytes:
    # Equal shingles in equal order are equal words in equal order.
    return hashlib.blake2b(labelled.tobytes(), digest_size=16).digest()


def _texts_of(pairs: DataFrame, rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The texts of all rows in ``pairs``, written to the shared folder."""
    path = work_path(docs.sparkSession, "candidates")
    wanted = pairs.select(F.explode(F.array("centre", "member")).alias("row")).distinct() \
        .join(rows.select("row", F.col("doc_id").alias("id"), F.col("hash").alias("h")).hint("merge"), "row")
    (docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
     .join(wanted.hint("merge"), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("h") == F.col("hash")))
     .groupBy("row").agg(F.first("text").alias("text")).write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between the texts of those pairs that are alike, written to the shared folder."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, of_last = None, None
        for batch in batches:
            alike = []
            centres = batch.column(0).to_pylist()
            for i, centre in enumerate(centres):
                if centre != last:
                    last, of_last = centre, shingles(batch.column(2)[i].as_py())
                alike.append(alignment_similarity(of_last, shingles(batch.column(3)[i].as_py()), similarity) >= similarity)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(alike, pa.bool_())], ["a", "b", "alike"])

    members = pairs.join(texts.toDF("member", "member_text").hint("merge"), "member")
    return _written(members.join(texts.toDF("centre", "centre_text").hint("merge"), "centre")
                    .select("centre", "member", "centre_text", "member_text")
                    .mapInArrow(align, "a long, b long, alike boolean").filter("alike").select("a", "b"), "alike")


def alignment_similarity(a: np.ndarray, b: np.ndarray, similarity: float = 0.8) -> float:
    """Shingles in the best alignment of two texts, as a share of all their shingles.

    Only matches in a band around the diagonal count: beyond it, too many shingles
    would be skipped for texts of ``similarity``. Labelled shingles are distinct, so
    the best alignment is the longest rising run of matched positions.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    _, at, other = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - similarity) * (len(a) + len(b))
    near = np.abs(at - other) <= band
    at, other = at[near], other[near]
    other = other[np.argsort(at)]
    matched = len(other)
    if matched and (np.diff(other) < 0).any():
        ends: list[int] = []
        for position in other.tolist():
            place = bisect_left(ends, position)
            ends[place:place + 1] = [position]
        matched = len(ends)
    return matched / (len(a) + len(b) - matched)
