"""Ranked search for many items at once, by scanning the documents for the items' terms.

The terms of all items form one Aho-Corasick automaton, each with a space on both sides so
that it only matches whole terms. Two scans of the texts need no index of them: the first
counts in how many documents each term occurs, the second scores every document for every
item and keeps the best of each.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Terms are runs of letters, digits and characters beyond ASCII; only A to Z are lowered.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CLEAN = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i > 127 else 32 for i in range(256))
#: Characters of item texts in one automaton; further items are searched in a scan of their own.
BLOCK_CHARS = 50_000_000
_CELLS = 1 << 21


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 50) -> DataFrame:
    """The ``best`` documents for each item: item_id, rank (from 1), doc_id and score.

    A document's score for an item is the sum over the item's terms, once each, of the term's
    weight times a count that saturates, sooner in short documents. It is made of whole
    numbers, so it doesn't depend on the order of summing. Equal scores rank by doc_id,
    documents without a term of the item have no rank. Null texts have no terms, and rows of
    ``items`` with the same item_id are one item. Columns other than doc_id, item_id and text
    are not read.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    items = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    found = [_rank_block(docs, items.filter(F.pmod(F.hash("item_id"), F.lit(blocks)) == block), best) for block in range(blocks)]
    if not found:
        return _ranked(docs.join(items, F.lit(False)).select("item_id", "doc_id", F.lit(0).cast("long").alias("score")), best)
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionByName(more)
    return ranked


def _rank_block(docs: DataFrame, items: DataFrame, best: int) -> DataFrame:
    spark = docs.sparkSession
    rows = items.orderBy("item_id").collect()  # at most BLOCK_CHARS characters, and one item
    terms: dict[bytes, int] = {}
    of_items = [sorted({terms.setdefault(term, len(terms)) for term in clean(row["text"].encode()).split()}) for row in rows]
    scan = spark.sparkContext.broadcast(list(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = term_automaton(scan.value)
        holding, n_docs, n_terms = Counter(), 0, 0
        for batch in batches:
            for text in batch.column(1):
                size, found = count_terms(automaton, text.as_py())
                holding.update(found.keys())
                n_docs += size > 0
                n_terms += size
        # Two more numbers travel as terms of their own: documents with a term, and all their terms.
        holding.update({-1: n_docs, -2: n_terms})
        yield pa.record_batch([pa.array(list(holding), pa.int64()), pa.array(list(holding.values()), pa.int64())], ["term", "n"])

    counted = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {row["term"]: row["n"] for row in counted.collect()}  # at most a row for each term of the items
    n_docs, n_terms = counts.get(-1, 0), counts.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(term, 0) + 1))) for term in range(len(terms))]
    board = spark.sparkContext.broadcast((np.array(weights, np.int64), of_items))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = term_automaton(scan.value)
        weights, items = board.value
        scores, size = ItemScores(weights, items, best), max(1, _CELLS // max(1, len(items)))
        for batch in batches:
            for first in range(0, len(batch), size):
                part = batch.slice(first, size)
                counted = [count_terms(automaton, text.as_py()) for text in part.column(1)]
                lengths = 50 + 50 * np.array([size for size, _ in counted], np.int64) * n_docs // max(n_terms, 1)
                scores.add(part.column(0).to_numpy(zero_copy_only=False), lengths, [found for _, found in counted])
        item, doc, total = scores.top()
        for first in range(0, len(item), 1 << 16):
            part = slice(first, first + (1 << 16))
            yield pa.record_batch([pa.array(item[part]), pa.array(doc[part]), pa.array(total[part])], ["item", "doc_id", "score"])

    found = docs.filter(F.col("doc_id").isNotNull()).mapInArrow(score, "item int, doc_id long, score long")
    ids = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)],
                                f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return _ranked(found, best, "item").join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def _ranked(found: DataFrame, best: int, item: str = "item_id") -> DataFrame:
    """The best rows of each item. Every task brings up to ``best`` rows for each, so the
    best of 1000 tasks are chosen before those of all."""
    order = (F.desc("score"), F.asc("doc_id"))
    found = found.withColumn("tasks", (F.spark_partition_id() / 1000).cast("int"))
    for keys in ([item, "tasks"], [item]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= best)
    return found.select(item, "rank", "doc_id", "score")


def clean(text: bytes) -> bytes:
    """UTF-8 text with lowered terms and spaces between them."""
    return text.translate(_CLEAN)


def term_automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    """Finds every term that stands alone, and says which it is."""
    automaton = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        automaton.add_word(f" {term.decode()} ", i)
    if terms:
        automaton.make_automaton()
    return automaton


def count_terms(automaton: ahocorasick.Automaton, text: bytes | None) -> tuple[int, Counter]:
    """How many terms a text has, and how often it has each term of the automaton."""
    cleaned = clean(text or b"")
    size = len(cleaned.split())
    if not size or not len(automaton):
        return size, Counter()
    return size, Counter(map(itemgetter(1), automaton.iter(f" {cleaned.decode()} ")))


class ItemScores:
    """The best documents of each item among those added; ties are kept until the end."""

    def __init__(self, weights: np.ndarray, items: list[list[int]], best: int):
        self._weights, self._n_items, self._best = weights, len(items), best
        # The items of each term, one after another.
        term = np.array([t for terms in items for t in terms], np.int64)
        order = np.argsort(term, kind="stable")
        self._items = np.repeat(np.arange(len(items)), [len(terms) for terms in items])[order]
        self._ends = np.searchsorted(term[order], np.arange(len(weights)), side="right")
        self._sizes = np.diff(self._ends, prepend=0)
        self._least = np.ones(len(items), np.int64)
        self._found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, counts: list[Counter]) -> None:
        """Scores documents by their counts of terms; ``lengths`` are in hundredths of the mean length, and smoothed."""
        doc = np.repeat(np.arange(len(counts)), [len(found) for found in counts])
        term = np.array([t for found in counts for t in found.keys()], np.int64)
        times = np.array([n for found in counts for n in found.values()], np.int64)
        part = self._weights[term] * (1_000_000_000 * times // (1000 * times + 20 * lengths[doc]))
        sizes = self._sizes[term]
        at = np.arange(sizes.sum()) + np.repeat(self._ends[term] - np.cumsum(sizes), sizes)
        scores = np.zeros(len(counts) * self._n_items, np.int64)
        np.add.at(scores, np.repeat(doc, sizes) * self._n_items + self._items[at], np.repeat(part, sizes))
        scores = scores.reshape(len(counts), self._n_items)
        doc, item = np.nonzero(scores >= self._least)
        self._found.append((item.astype(np.int32), doc_ids[doc].astype(np.int64), scores[doc, item]))
        if sum(len(found[0]) for found in self._found) > _CELLS:
            self._keep_best()

    def _keep_best(self) -> None:
        item, doc, score = (np.concatenate(columns) for columns in zip(*self._found))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self._best - 1
        self._least[item[last]] = score[last]
        kept = place < self._best
        self._found = [(item[kept], doc[kept], score[kept])]

    def top(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items, documents and scores, the best first within each item."""
        if not self._found:
            return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._keep_best()
        return self._found[0]
