"""Packs tokenized documents into as few fixed-size training sequences as possible.

Only the lengths of pieces matter for packing, and there are at most ``capacity``
of them. So the search runs on the counts by length, whatever the number of
documents: it yields patterns (lengths that share a sequence) and how often each is
used. Pieces sorted by length then take their places by their position in that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsift.llm.word_encoder import ID_TYPE, read_vocabulary, shared_encoder
from rowsift.session import work_path

#: Lengths that share a sequence, as (length, how many of it), and the number of such sequences.
Pattern = tuple[list[tuple[int, int]], int]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenizes every whole text and cuts what is longer than ``capacity``.

    Returns doc_id, piece (from 0), start (the document's ids before it), length
    and ids (packed unsigned 32-bit integers). Each document ends with ``end_id``,
    so a null or empty text gives one piece of that id alone. Other columns of
    ``docs`` are not read.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    end = np.array([end_id], ID_TYPE).tobytes()
    step = capacity * ID_TYPE.itemsize

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary)
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1)
            for first in range(0, len(batch), 256):
                rows = [(doc, at // step, at // ID_TYPE.itemsize, all_ids[at:at + step])
                        for doc, found in zip(doc_ids[first:first + 256].to_pylist(),
                                              encoder.encode(t.as_py() for t in texts[first:first + 256]))
                        for all_ids in [found + end] for at in range(0, len(all_ids), step)]
                doc, piece, start, ids = zip(*rows)
                yield pa.record_batch(
                    [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([len(i) // ID_TYPE.itemsize for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def pack_best_fit(pieces: DataFrame, capacity: int = 2048, search_steps: int = 20_000) -> DataFrame:
    """Adds sequence_id and offset (place in the sequence, gapless from 0) to pieces.

    ``pieces`` has doc_id, piece and length (1 to ``capacity``); other columns are
    kept. Ties in length are broken by doc_id and piece, and rows that repeat are
    packed one by one. The pieces are written to the shared folder twice, as they
    come and in order of length, so that a lost executor can't change their order.
    An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    as_they_come, in_order = work_path(spark, "pieces"), work_path(spark, "pieces-by-length")
    pieces.write.option("compression", "zstd").parquet(as_they_come)
    (spark.read.parquet(as_they_come)
     .repartitionByRange(F.desc("length"), "doc_id", "piece").sortWithinPartitions(F.desc("length"), "doc_id", "piece")
     .withColumn("_row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(in_order))
    ordered = spark.read.parquet(in_order)

    # A row for each part file and length: how many rows there are.
    sizes = ordered.groupBy(F.shiftright("_row", 33).alias("part")).count().orderBy("part").collect()
    lengths = {r["length"]: r["count"] for r in ordered.groupBy("length").count().collect()}
    before = np.zeros(sizes[-1]["part"] + 1 if sizes else 1, np.int64)
    for row, start in zip(sizes, np.cumsum([0, *(r["count"] for r in sizes)])):
        before[row["part"]] = start
    places = spark.sparkContext.broadcast((before, _places(fill_sequences(lengths, capacity, search_steps), lengths)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, (first, each, sequence, offset) = places.value
        for batch in batches:
            row = batch.column("_row").to_numpy()
            rank = before[row >> 33] + (row & ((1 << 33) - 1))
            slot = np.searchsorted(first, rank, "right") - 1
            nth = rank - first[slot]
            found = [sequence[slot] + nth // each[slot],
                     offset[slot] + nth % each[slot] * batch.column("length").to_numpy()]
            kept = [n for n in batch.schema.names if n != "_row"]
            yield pa.record_batch([*(batch.column(n) for n in kept), *map(pa.array, found)],
                                  [*kept, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ordered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def _places(patterns: list[Pattern], lengths: dict[int, int]) -> tuple[np.ndarray, ...]:
    """Runs of pieces, in descending order of length, that take like places.

    For each run: the position of its first piece, the pieces that each sequence
    takes of it, the first sequence, and the first offset in each sequence.
    """
    longest_first = sorted(lengths, reverse=True)
    free = dict(zip(longest_first, np.cumsum([0, *(lengths[n] for n in longest_first)]).tolist()))
    runs, sequence = [], 0
    for members, repeats in patterns:
        offset = 0
        for length, each in members:
            runs.append((free[length], each, sequence, offset))
            free[length] += each * repeats
            offset += each * length
        sequence += repeats
    return tuple(np.array(sorted(runs) or [(0, 1, 0, 0)], np.int64).T)


def fill_sequences(lengths: dict[int, int], capacity: int, search_steps: int = 20_000) -> list[Pattern]:
    """Bin completion: packs counts of lengths into as few sequences as it finds.

    Depth-first branch and bound. Each level takes the largest length left and
    tries its undominated fillings, least waste first; the first descent is the
    best-fit solution and the incumbent. A branch ends when its waste leaves no
    room to beat the incumbent; the search ends when the incumbent meets the lower
    bound or, after the first descent, at ``search_steps`` levels.
    """
    total = sum(n * c for n, c in lengths.items())
    least = max(-(-total // capacity), sum(c for n, c in lengths.items() if 2 * n > capacity))
    best: list[Pattern] = []
    fewest = None
    left = dict(lengths)
    path: list[Pattern] = []
    used = waste = 0
    levels = [_fillings(left, capacity)]
    steps = 0
    while levels and (fewest is None or steps < search_steps):
        steps += 1
        members = next(levels[-1], None)
        if members is None:  # this level has no other filling: take back the one above
            levels.pop()
            if not path:
                break
            members, repeats = path.pop()
            used -= repeats
            waste -= repeats * (capacity - sum(n * k for n, k in members))
            for n, k in members:
                left[n] = left.get(n, 0) + k * repeats
            continue
        repeats = min(left[n] // k for n, k in members)
        more = repeats * (capacity - sum(n * k for n, k in members))
        if fewest is not None and -(-(total + waste + more) // capacity) >= fewest:
            continue
        for n, k in members:
            left[n] -= k * repeats
            if not left[n]:
                del left[n]
        path.append((members, repeats))
        used += repeats
        waste += more
        if left:
            levels.append(_fillings(left, capacity))
            continue
        if fewest is None or used < fewest:
            best, fewest = list(path), used
        if fewest <= least:
            break
        levels.append(iter(()))
    return best


def _fillings(left: dict[int, int], capacity: int, tried: int = 400, kept: int = 4) -> Iterator[list[tuple[int, int]]]:
    """The best undominated fillings around the largest length left, least waste first.

    A filling is dominated if another piece would still fit, or if one longer
    piece could take the place of some of its pieces. Long pieces are taken first,
    and a piece that fills the rest exactly before all others.
    """
    order = sorted(left, reverse=True)
    found: list[tuple[int, list[tuple[int, int]]]] = []
    steps = 0

    def extend(room: int, start: int, chosen: list[tuple[int, int]]) -> bool:
        """Completes the filling in all ways until one wastes nothing or the tries are used up."""
        nonlocal steps
        steps += 1
        if room and room < order[start - 1] and room in left:
            found.append((0, [*chosen, (room, 1)]))
            return True
        fits = False
        for i in range(start, len(order)):
            n = order[i]
            for k in range(min(left[n], room // n), 0, -1):
                fits = True
                if extend(room - n * k, i + 1, [*chosen, (n, k)]) or steps > tried:
                    return True
        if not fits:
            found.append((room, chosen))
        return room == 0

    if order:
        for k in range(min(left[order[0]], capacity // order[0]), 0, -1):
            if extend(capacity - order[0] * k, 1, [(order[0], k)]):
                break
    yield from (chosen for _, chosen in sorted(found, key=lambda f: (f[0], len(f[1])))[:kept])
