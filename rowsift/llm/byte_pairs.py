"""Byte-level BPE encoding and decoding from a table of ranks.

A text is split by a pattern, and in each match the adjacent pair of tokens with the
lowest rank is joined, the leftmost first, until no pair has a rank. The pairs wait in
a queue with a bucket for each rank. Two levels of bitmaps say which buckets are in use,
so the next rank is the first bit set, whatever the number of pairs. Joins only unlink
tokens from a list; entries of pairs that no longer exist are skipped when met. The work
for a match grows with its length alone, also where it is a whole text without a break.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split for the public byte-level vocabularies. The possessive marks only
#: save steps back. White space is the Unicode property, which has no separators U+001C to U+001F.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_WORD_BITS = 8  # bits of a rank within one bitmap word


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a Base64 token and a rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encode_texts(docs: DataFrame, ranks_path: str, split: str = SPLIT) -> DataFrame:
    """Adds ``ids``, the token ids of every whole text, to doc_id.

    Strings of special tokens count as ordinary text; a null or empty text has no ids.
    Returns a row for each row of ``docs``; columns other than doc_id and text are not read.
    """
    with open(ranks_path, "rb") as file:
        table = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _shared_encoder(table.value, split)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                ids = encoder.encode(part.column(1).to_pylist())
                ends = np.cumsum([0, *map(len, ids)]) // 4
                flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                                      ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes that the array ``ids`` stands for, to all columns; null has none."""
    with open(ranks_path, "rb") as file:
        table = encoded.sparkSession.sparkContext.broadcast(file.read())
    columns = [c for c in encoded.columns if c != "decoded"]
    at = columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = np.array([*_shared_tokens(table.value), None])[:-1]
        for batch in batches:
            texts = []
            for first in range(0, len(batch), 64):
                lists = batch.column(at).slice(first, 64)
                found = tokens[lists.flatten().to_numpy()].tolist()
                ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy()).tolist()
                texts += [b"".join(found[start:end]) for start, end in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*columns, "decoded"])

    kept = encoded.select(*columns)
    return kept.mapInArrow(decode, kept.withColumn("decoded", F.lit(b"")).schema)


@functools.lru_cache(maxsize=1)
def _shared_tokens(table: bytes) -> list[bytes]:
    found = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, table.splitlines())}
    return [found.get(i, b"") for i in range(max(found) + 1)]


@functools.lru_cache(maxsize=1)
def _shared_encoder(table: bytes, split: str) -> Encoder:
    # One for this Python process, kept from one task to the next.
    return Encoder({token: rank for rank, token in enumerate(_shared_tokens(table)) if token}, split)


class Encoder:
    """Encodes texts to packed 32-bit ids; ``remembered`` bounds the words kept, and with them the memory."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT, remembered: int = 500_000):
        self._ranks = ranks
        self._matches = regex.compile(split).findall
        # The rank of a pair is that of its joined bytes, however these are divided.
        self._pairs = {(ranks[token[:i]] << 32) | ranks[token[i:]]: rank for token, rank in ranks.items()
                       for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self._bytes = np.array([*(ranks[bytes([i])] for i in range(256)), _END])
        self._byte_pairs = np.full((257, 257), -1)
        for a in range(256):
            for b in range(256):
                self._byte_pairs[a, b] = ranks.get(bytes([a, b]), -1)
        self._words: dict[str, bytes] = {}
        self._remembered = remembered
        self._cuts_at_spaces = split == SPLIT

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The packed ids of each text, in order; null counts as empty."""
        words = self._words
        if len(words) > self._remembered:
            words.clear()
        cut = [self._cut(text or "") for text in texts]
        self._learn(set(chain.from_iterable(cut)).difference(words))
        return [b"".join(map(words.__getitem__, parts)) for parts in cut]

    def _cut(self, text: str) -> list[str]:
        # A lone space always starts a match and a lone line break is one, so a text
        # without longer white space can be cut there before its matches are known.
        if not self._cuts_at_spaces or "\x00" in text or _TWO_SPACES(text):
            return self._matches(text)
        return text.replace("\n", "\x00\n\x00").replace(" ", "\x00 ").split("\x00")

    def _learn(self, parts: set[str]) -> None:
        words = self._words
        single, several = set(), []
        for part in parts:
            matches = self._matches(part)
            if len(matches) == 1:
                single.add(part)
            else:
                several.append((part, matches))
        new = [*single, *set(chain.from_iterable(matches for _, matches in several)).difference(words, single)]
        units = [match.encode() for match in new]
        whole = {unit: self._ranks[unit].to_bytes(4, "little") for unit in units if unit in self._ranks}
        split = [unit for unit in units if unit not in whole]
        whole.update(zip(split, self.merge(split)))
        words.update(zip(new, map(whole.__getitem__, units)))
        words.update((part, b"".join(map(words.__getitem__, matches))) for part, matches in several)

    def merge(self, units: list[bytes]) -> list[bytes]:
        """The packed ids of each unit; one queue serves all, as no pair reaches over a unit's end."""
        data = np.frombuffer(b"".join(units), np.uint8)
        values = np.full(len(data) + len(units), 256)
        values[np.arange(len(data)) + np.repeat(np.arange(len(units)), [len(unit) for unit in units])] = data
        first_ranks = np.append(self._byte_pairs[values[:-1], values[1:]], -1)
        queue = RankQueue(first_ranks)
        ids, ranks, pairs = self._bytes[values].tolist(), first_ranks.tolist(), self._pairs.get
        before, after = list(range(-1, len(ids))), list(range(1, len(ids) + 2))
        while (rank := queue.lowest()) is not None:
            bucket, lower = queue.bucket(rank), False
            while bucket and not lower:
                at = heappop(bucket)
                if ranks[at] != rank:
                    continue
                gone = after[at]
                left, right = before[at], after[gone]
                ids[at], ids[gone], ranks[gone] = rank, _GONE, -1
                after[at], before[right] = right, at
                ranks[at] = joined = pairs(rank << 32 | ids[right], -1)
                if joined >= 0:
                    queue.add(joined, at)
                    lower = joined < rank
                # The first unit has the last one's end before it.
                ranks[left] = joined = pairs(ids[left] << 32 | rank, -1)
                if joined >= 0:
                    queue.add(joined, left)
                    lower = lower or joined < rank
            if not bucket:
                queue.remove(rank)
        kept = np.array(ids, "<i4")
        kept = kept[kept != _GONE]
        packed, ends = kept.tobytes(), (np.flatnonzero(kept == _END) * 4).tolist()
        return [packed[first:end] for first, end in zip([0, *(end + 4 for end in ends)], ends)]


_TWO_SPACES = regex.compile(r"\p{White_Space}{2}").search
_END, _GONE = (1 << 31) - 1, -1


class RankQueue:
    """Positions by rank: the lowest rank first, and of one rank the leftmost position."""

    def __init__(self, ranks: np.ndarray):
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0):]
        found, first = np.unique(ranks[order], return_index=True)
        # Positions in ascending order are a heap.
        self._buckets = dict(zip(found.tolist(), (bucket.tolist() for bucket in np.split(order, first[1:]))))
        self._words: dict[int, int] = {}
        self._used = 0  # the bitmap words that have a bit set
        for rank in found.tolist():
            self._mark(rank)

    def _mark(self, rank: int) -> None:
        word = rank >> _WORD_BITS
        self._words[word] = self._words.get(word, 0) | 1 << (rank & (1 << _WORD_BITS) - 1)
        self._used |= 1 << word

    def add(self, rank: int, position: int) -> None:
        bucket = self._buckets.get(rank)
        if bucket is None:
            self._buckets[rank] = [position]
            self._mark(rank)
        else:
            heappush(bucket, position)

    def lowest(self) -> int | None:
        """The lowest rank in use; None if there is none."""
        if not self._used:
            return None
        word = (self._used & -self._used).bit_length() - 1
        bits = self._words[word]
        return word << _WORD_BITS | (bits & -bits).bit_length() - 1

    def bucket(self, rank: int) -> list[int]:
        """The positions of a rank in use, as a heap."""
        return self._buckets[rank]

    def remove(self, rank: int) -> None:
        """Ends the use of a rank whose bucket is empty."""
        del self._buckets[rank]
        word = rank >> _WORD_BITS
        self._words[word] ^= 1 << (rank & (1 << _WORD_BITS) - 1)
        if not self._words[word]:
            self._used ^= 1 << word
