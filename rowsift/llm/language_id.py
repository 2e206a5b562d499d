"""Language identification with interpolated Kneser-Ney character models.

Texts are read as lower-case letters with one blank between words. A model gives
each letter a probability from the three characters before it, mixed with shorter
contexts by Kneser-Ney weights. The language with the least cross-entropy for each
letter wins; a text that is far less regular than the texts the winner was fitted to
is rejected.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4
#: Characters that are read at a time, which bounds the memory of a task.
CHUNK = 400_000
UNKNOWN = "und"
_BITS = np.uint64(16)


@dataclass
class LanguageModels:
    """Models of all languages over shared, sorted arrays of n-grams.

    An n-gram is its characters' codes in one 64-bit number. For each order:
    ``grams``, ``logs`` (for each n-gram and language, the log probability of its
    last character) and ``backoff`` (for each n-gram as a context and language, the
    log weight of the shorter context). ``usual`` has, for each language, the mean
    cross-entropy of texts and its spread: between long texts, and for one letter.
    """

    languages: list[str]
    grams: list[np.ndarray]
    logs: list[np.ndarray]
    backoff: list[np.ndarray]
    unseen: np.ndarray
    usual: np.ndarray


def fit_language_models(labelled: DataFrame, rows_per_language: int = 2000) -> LanguageModels:
    """Learns from the text and lang of ``labelled``; rows with a null in either are ignored.

    At most about ``rows_per_language`` different texts of each language are used,
    chosen by a hash of the text: four fifths for the models, one for calibration.
    A language of which no text would be left for its model has all of them in it, and one
    without a letter in any text is not learned. Counting is distributed; n-grams of the
    chosen texts are gathered on the driver.
    """
    rows = labelled.filter("text is not null and lang is not null").select("text", "lang")
    different = rows.select("lang", F.xxhash64("text").alias("hash")).distinct()
    counts = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    nothing = LanguageModels([], [], [], [], np.zeros(0), np.zeros((0, 3)))
    if not counts:
        return nothing
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows_per_language / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    chosen = rows.filter(draw < share[F.col("lang")]).distinct() \
        .withColumn("fit", F.pmod(F.xxhash64("text", F.lit("fit")), F.lit(5)) > 0)

    def count(texts: DataFrame) -> pd.DataFrame:
        return texts.select("lang", "text").mapInArrow(_count_grams, "lang string, gram long, n long") \
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()

    grams = count(chosen.filter("fit"))
    left_out = [lang for lang in counts if lang not in set(grams["lang"])]
    if left_out:
        grams = pd.concat([grams, count(chosen.filter(F.col("lang").isin(left_out)))])
    if grams.empty:
        return nothing
    models = _estimate({lang: (g["gram"].to_numpy().view(np.uint64), g["n"].to_numpy(float))
                        for lang, g in grams.groupby("lang")})
    held = chosen.filter(~F.col("fit") & F.col("lang").isin(models.languages)).select("lang", "text").mapInArrow(
        lambda batches: _measure(batches, models), "lang string, letters long, nats double")
    spread = held.filter("letters >= 200").groupBy("lang").agg(F.avg("nats"), F.stddev_pop("nats")).collect()
    found = {r[0]: r[1:] for r in spread}
    overall = np.mean([*found.values()] or [(2.5, 0.3)], axis=0)
    # One letter's surprise varies by about 1.7 nats; neighbours are not independent.
    models.usual = np.array([(*found.get(lang, overall), 3.0) for lang in models.languages])
    return models


def predict_language(docs: DataFrame, models: LanguageModels, tolerance: float = 8.0) -> DataFrame:
    """Predicts the language of each row's whole text from the text alone.

    Returns doc_id, lang_pred, score and accepted. lang_pred is ``und`` for a text
    that is null or has no letter, or if no language was learned. Equal scores go to
    the language that comes first in the alphabet. score (0 to 1) is the winner's
    share of the evidence of up to 40 letters, halved where the text is at the limit.
    accepted is false for ``und`` and for texts whose cross-entropy lies more than
    ``tolerance`` standard deviations above the usual. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                letters, nats = text_entropy(part.column(1).to_pylist(), models)
                if models.languages:
                    best = nats.argmin(axis=1)
                    least = nats[np.arange(len(best)), best]
                    mean, long, short = models.usual[best].T
                    size = np.maximum(letters, 1)
                    above = (least - mean) / np.sqrt(long ** 2 + short ** 2 / size)
                    share = 1 / np.exp(np.minimum(size, 40)[:, None] * (least[:, None] - nats)).sum(axis=1)
                    score = share / (1 + np.exp(np.clip(above - tolerance, -50, 50)))
                    known = letters > 0
                else:
                    known = np.zeros(len(part), bool)
                    best, score, above = np.zeros(len(part), int), np.zeros(len(part)), np.zeros(len(part))
                names = [models.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())]
                yield pa.record_batch([part.column(0), pa.array(names, pa.string()),
                                       pa.array(np.where(known, score, 0.0)), pa.array(known & (above <= tolerance))],
                                      ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean")


@functools.cache
def _letter_codes() -> np.ndarray:
    """For each code point its 16-bit code, or 0 if it is no letter."""
    codes = np.zeros(0x110000, np.uint16)
    letters = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000 and chr(c).isalpha()]
    codes[letters] = np.array([c % 0xFFFF + 1 for c in letters], np.uint16)
    return codes


def _grams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of ORDER characters that end at each character of the texts, and
    the text of each, a chunk at a time. Every text begins after blanks."""
    table = _letter_codes()
    parts, owners, size = [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text or ""), CHUNK):
            piece = text[start:start + CHUNK].lower()
            codes = table[np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)]
            codes = codes[(codes > 0) | (np.roll(codes, 1) > 0)]
            parts += [np.zeros(ORDER, np.uint16), codes]
            owners += [np.full(ORDER, -1), np.full(len(codes), i)]
            size += len(codes)
            if size >= CHUNK:
                yield _joined(parts, owners)
                parts, owners, size = [], [], 0
    if parts:
        yield _joined(parts, owners)


def _joined(parts: list[np.ndarray], owners: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    codes, owner = np.concatenate(parts).astype(np.uint64), np.concatenate(owners)
    grams = codes[ORDER - 1:].copy()
    for back in range(1, ORDER):
        grams |= codes[ORDER - 1 - back:len(codes) - back] << (_BITS * np.uint64(back))
    owner = owner[ORDER - 1:]
    return grams[owner >= 0], owner[owner >= 0]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lang in sorted(set(langs)):
            for grams, _ in _grams([t for l, t in zip(langs, texts) if l == lang]):
                seen, n = np.unique(grams, return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(seen), pa.string()), pa.array(seen.view(np.int64)), pa.array(n)],
                                      ["lang", "gram", "n"])


def _measure(batches: Iterator[pa.RecordBatch], models: LanguageModels) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        letters, nats = text_entropy(batch.column(1).to_pylist(), models)
        own = [models.languages.index(x) if x in models.languages else 0 for x in batch.column(0).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array(letters), pa.array(nats[np.arange(len(own)), own])],
                              ["lang", "letters", "nats"])


def _tail(grams: np.ndarray, order: int) -> np.ndarray:
    return grams & np.uint64((1 << 16 * order) - 1)


def _find(sorted_grams: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_grams, grams), len(sorted_grams) - 1)
    return at, sorted_grams[at] == grams


def _estimate(counted: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Kneser-Ney: full counts for the longest n-grams, and for shorter ones the
    number of different characters seen before them."""
    languages = sorted(counted)
    by_order: list[dict[str, tuple[np.ndarray, np.ndarray]]] = [{} for _ in range(ORDER)]
    for lang in languages:
        order = np.argsort(counted[lang][0])
        grams, n = counted[lang][0][order], counted[lang][1][order]
        for k in range(ORDER, 0, -1):
            by_order[k - 1][lang] = grams, n
            grams, n = np.unique(_tail(grams, k - 1), return_counts=True)
            n = n.astype(float)
    union = [np.unique(np.concatenate([g for g, _ in level.values()])) for level in by_order]
    logs = [np.zeros((len(g), len(languages)), np.float32) for g in union]
    backoff = [np.zeros((len(g), len(languages)), np.float32) for g in union]
    unseen = np.zeros(len(languages), np.float32)
    for column, lang in enumerate(languages):
        for k in range(1, ORDER + 1):
            own, n = by_order[k - 1][lang]
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, group = np.unique(own >> _BITS, return_inverse=True)
            total = np.bincount(group, n)
            weight = discount * np.bincount(group) / total
            if k == 1:
                # What is left for letters never seen is spread over a thousand of them.
                lower = np.full(len(union[0]), weight[0] / 1000)
                unseen[column] = np.log(weight[0] / 1000)
            else:
                at, known = _find(contexts, union[k - 1] >> _BITS)
                shorter, _ = _find(union[k - 2], _tail(union[k - 1], k - 1))
                lower = np.where(known, weight[at], 1.0) * np.exp(logs[k - 2][shorter, column])
                at, known = _find(union[k - 2], contexts)
                backoff[k - 2][at[known], column] = np.log(weight[known])
            at, _ = _find(union[k - 1], own)
            lower[at] += (n - discount) / total[group]
            logs[k - 1][:, column] = np.log(lower)
    return LanguageModels(languages, union, logs, backoff, unseen, np.zeros((len(languages), 3)))


def _log_probabilities(grams: np.ndarray, order: int, models: LanguageModels) -> np.ndarray:
    """For each n-gram and language, the log probability of its last character."""
    if not order:
        return np.broadcast_to(models.unseen, (len(grams), len(models.languages)))
    at, known = _find(models.grams[order - 1], grams)
    out = models.logs[order - 1][at]
    if not known.all():
        new = grams[~known]
        out[~known] = _log_probabilities(_tail(new, order - 1), order - 1, models)
        if order > 1:
            at, seen = _find(models.grams[order - 2], new >> _BITS)
            out[~known] += np.where(seen[:, None], models.backoff[order - 2][at], 0)
    return out


def text_entropy(texts: list[str | None], models: LanguageModels) -> tuple[np.ndarray, np.ndarray]:
    """Letters of each text, and for each language its nats for each character."""
    letters, size = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    nats = np.zeros((len(texts), len(models.languages)))
    for grams, owner in _grams(texts):
        if not len(grams):
            continue
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        rows = owner[first]
        letters[rows] += np.add.reduceat((_tail(grams, 1) > 0).astype(np.int64), first)
        size[rows] += np.diff(first, append=len(grams))
        if models.languages:
            nats[rows] -= np.add.reduceat(_log_probabilities(grams, ORDER, models), first, axis=0, dtype=np.float64)
    return letters, nats / np.maximum(size, 1)[:, None]
