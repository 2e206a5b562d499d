"""Token ids in compact files: canonical Huffman codes in independent blocks.

A folder holds two Parquet tables. ``code`` has the bits of each id's code; as the
codes are canonical, nothing else is needed to rebuild them. ``blocks`` has runs of
whole documents in ascending order of doc_id: the position of the first id in the
whole corpus, the ids of each document, the packed codes, and the bit at which every
STRIDE-th id starts. Blocks are read independently, in any order, and within a block
all strides are decoded side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift.llm.word_encoder import ID_TYPE, read_vocabulary, shared_encoder
from rowsift.session import work_path

STRIDE = 128
LONGEST_CODE = 20
BLOCK_IDS = 1 << 18


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Tokenizes every whole text and writes the ids to the new folder ``path``.

    Each document ends with ``end_id``; a null or empty text has that id alone.
    Documents are in ascending order of doc_id (null first; repeated ids stay, in any
    order). An empty table gives empty files. Other columns are not read.
    """
    spark = docs.sparkSession
    vocabulary = read_vocabulary(tokenizer_path)
    end = np.array([end_id], ID_TYPE).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, done = shared_encoder(vocabulary), 0
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                ids = [found + end for found in encoder.encode(t.as_py() for t in part.column(1))]
                sizes = np.array([len(i) // ID_TYPE.itemsize for i in ids], np.int64)
                starts = done + np.cumsum(sizes) - sizes
                done += int(sizes.sum())
                yield pa.record_batch([part.column(0), part.column(2), pa.array(starts), pa.array(sizes),
                                       pa.array(ids, pa.binary())], ["doc_id", "part", "start", "n_ids", "ids"])

    encoded = work_path(spark, "token-ids")
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .withColumn("part", F.spark_partition_id())
     .mapInArrow(tokenize, "doc_id long, part int, start long, n_ids long, ids binary")
     .write.option("compression", "zstd").parquet(encoded))
    tokens = spark.read.parquet(encoded)

    counted = tokens.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = counted.toPandas()  # at most a row for each id of the vocabulary
    bits = code_lengths(counts["n"].to_numpy(np.int64), LONGEST_CODE)
    code = spark.createDataFrame(list(zip(counts["id"].tolist(), bits.tolist())), "id long, bits int")
    code.coalesce(1).write.parquet(f"{path}/code")

    # A row for each range of documents: where its first id stands in the corpus.
    ends = tokens.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    before = dict(zip((r["part"] for r in ends), np.cumsum([0, *(r["n"] for r in ends)]).tolist()))
    book = spark.sparkContext.broadcast((before, *_codes(counts["id"].to_numpy(np.int64), bits)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, codes, widths = book.value
        for batch in batches:
            part, size = batch.column(1).to_numpy(), batch.column(3).to_numpy()
            start = batch.column(2).to_numpy() + np.array([before[p] for p in part.tolist()], np.int64)
            first = 0
            for i in range(1, len(batch) + 1):
                follows = i < len(batch) and start[i] == start[i - 1] + size[i - 1]
                if follows and start[i] + size[i] - start[first] <= BLOCK_IDS:
                    continue
                ids = np.frombuffer(b"".join(batch.column(4)[first:i].to_pylist()), ID_TYPE)
                payload, marks = pack_codes(codes[ids], widths[ids])
                yield pa.record_batch(
                    [pa.array([int(start[first])]), pa.array([batch.column(0)[first:i].to_pylist()], pa.list_(pa.int64())),
                     pa.array([size[first:i].tolist()], pa.list_(pa.int64())), pa.array([payload], pa.binary()),
                     pa.array([marks.tolist()], pa.list_(pa.int64()))],
                    ["first_id", "doc_ids", "n_ids", "payload", "marks"])
                first = i

    tokens.mapInArrow(encode, "first_id long, doc_ids array<long>, n_ids array<long>, payload binary, "
                              "marks array<long>").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder: doc_id, start (ids of all documents before it) and ids (packed)."""
    code = spark.read.parquet(f"{path}/code").toPandas()
    table = spark.sparkContext.broadcast(_decoding_table(code["id"].to_numpy(np.int64), code["bits"].to_numpy(np.int64)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                sizes = np.array(block["n_ids"], np.int64)
                ids = unpack_codes(block["payload"], np.array(block["marks"], np.int64), int(sizes.sum()), *table.value)
                ends = np.cumsum(sizes)
                packed, at = ids.tobytes(), (ends * ID_TYPE.itemsize).tolist()
                yield pa.record_batch(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(block["first_id"] + ends - sizes),
                     pa.array([packed[a:b] for a, b in zip([0, *at], at)], pa.binary())], ["doc_id", "start", "ids"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(decode, "doc_id long, start long, ids binary")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for first in range(0, len(batch), 512):
            ids = np.frombuffer(b"".join(batch.column(0)[first:first + 512].to_pylist()), ID_TYPE)
            found = np.bincount(ids, minlength=len(total))
            found[:len(total)] += total
            total = found
    seen = np.flatnonzero(total)
    yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["id", "n"])


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Bits of each symbol in an optimal prefix code of at most ``longest`` bits (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols don't fit codes of {longest} bits")
    order = np.argsort(counts, kind="stable")
    leaves = level = counts[order]
    is_leaf = []
    for _ in range(longest - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        by_weight = np.argsort(both, kind="stable")
        is_leaf.append(by_weight < n)
        level = both[by_weight]
    bits, take = np.zeros(n, np.int64), 2 * n - 2
    for flags in reversed(is_leaf):
        own = int(flags[:take].sum())
        bits[:own] += 1
        take = 2 * (take - own)
    bits[:take] += 1
    out = np.empty(n, np.int64)
    out[order] = bits
    return out


def _canonical(ids: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids by length of code, then by id; their bits; their codes."""
    order = np.lexsort((ids, bits))
    ids, bits = ids[order], bits[order]
    room = np.left_shift(1, LONGEST_CODE - bits)
    return ids, bits, (np.cumsum(room) - room) >> (LONGEST_CODE - bits)


def _codes(ids: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = int(ids.max()) + 1 if len(ids) else 0
    codes, widths = np.zeros(size, np.uint64), np.zeros(size, np.uint8)
    ids, bits, values = _canonical(ids, bits)
    codes[ids], widths[ids] = values, bits
    return codes, widths


def _decoding_table(ids: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the next LONGEST_CODE bits of a payload: the id and the bits of its code."""
    ids, bits, _ = _canonical(ids, bits)
    room = np.left_shift(1, LONGEST_CODE - bits)
    unused = (1 << LONGEST_CODE) - int(room.sum())
    return (np.concatenate([np.repeat(ids, room), np.zeros(unused, np.int64)]).astype(ID_TYPE),
            np.concatenate([np.repeat(bits, room), np.ones(unused, np.int64)]).astype(np.uint8))


def pack_codes(codes: np.ndarray, widths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes one after another, and the bit at which every STRIDE-th one starts."""
    ends = np.cumsum(widths, dtype=np.int64)
    at = ends - widths
    # Each code lies in one or two 32-bit words; sums join them, as no bits overlap.
    placed = codes << (64 - (at & 31) - widths).astype(np.uint64)
    word = at >> 5
    first = np.flatnonzero(np.diff(word, prepend=-1))
    words = np.zeros(int(ends[-1] >> 5) + 2, np.uint64)
    words[word[first]] += np.add.reduceat(placed >> np.uint64(32), first)
    words[word[first] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), first)
    return words.astype(">u4").tobytes()[:int(ends[-1] + 7) // 8], at[::STRIDE]


def unpack_codes(payload: bytes, marks: np.ndarray, n: int, ids: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Decodes ``n`` ids; every stride takes one step at a time, all strides at once."""
    data = np.frombuffer(payload + bytes(STRIDE * LONGEST_CODE // 8 + 8), np.uint8).astype(np.uint32)
    window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    at, out = marks.copy(), np.empty((STRIDE, len(marks)), ID_TYPE)
    for step in range(STRIDE):
        ahead = (window[at >> 3] >> (32 - LONGEST_CODE - (at & 7)).astype(np.uint32)) & ((1 << LONGEST_CODE) - 1)
        out[step] = ids[ahead]
        at += widths[ahead]
    return out.T.reshape(-1)[:n]
