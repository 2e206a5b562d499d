"""Byte-pair encoding against the tiktoken library, on texts made up for the tests."""

import base64
import random

import numpy as np
import pytest
import tiktoken

from rowsift.llm.byte_pairs import Encoder, RankQueue, decode_ids, encode_texts, read_ranks
from rowsift.llm.word_encoder import tokenizer_file

# The public split pattern of these vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = tokenizer_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})


def test_ids_equal_the_library(library):
    encoder, draw = Encoder(read_ranks(RANKS), remembered=500), random.Random(1)
    parts = ["a", "e", "th", "ing", " ", "  ", "\n", "\r\n", "\t", "'s", "'", "É", "日本", " ", "　", "\x1c", "\x85", "\x00",
             "1", "½", "!", "😀", "́", "ß", "​", "<|endoftext|>"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 30))) for _ in range(4000)]
    for first in range(0, len(texts), 100):
        for text, ids in zip(texts[first:], encoder.encode(texts[first:first + 100])):
            assert np.frombuffer(ids, "<i4").tolist() == library.encode_ordinary(text), text


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefghijklmnopqrstuvwxyz"])
def test_text_without_a_break(library, letters):
    draw = random.Random(2)
    text = "".join(draw.choice(letters) for _ in range(100_000))
    assert np.frombuffer(Encoder(read_ranks(RANKS)).encode([text])[0], "<i4").tolist() == library.encode_ordinary(text)


def test_queue_gives_lowest_rank_and_leftmost_position():
    queue = RankQueue(np.array([700, -1, 3, 700]))
    queue.add(300, 9)
    queue.add(3, 1)
    assert queue.lowest() == 3 and queue.bucket(3)[0] == 1
    queue.remove(3)
    assert queue.lowest() == 300
    queue.remove(300)
    assert queue.bucket(queue.lowest()) == [0, 3]
    queue.remove(700)
    assert queue.lowest() is None


def test_another_table_of_ranks(tmp_path, spark):
    tokens = [bytes([i]) for i in range(256)] + [b"ab", b"abc", b"bc", b"  "]
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(token) + b" %d\n" % i for i, token in enumerate(tokens)))
    docs = spark.createDataFrame([("x", "xabcbc")], "doc_id string, text string")
    assert encode_texts(docs, str(path), split=r"[\s\S]+").first()["ids"] == [120, 257, 258]


def test_texts_come_back(spark):
    texts = ["It's  two\n\n lines, É \x00", "", None, "word " * 5000, "x" * 20_000, "word " * 5000]
    docs = spark.createDataFrame([(None if i == 1 else i % 5, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    rows = decode_ids(encode_texts(docs, RANKS), RANKS).collect()
    assert sorted((r.doc_id or -1, bytes(r.decoded).decode()) for r in rows) == \
        sorted((-1 if i % 5 in (0, 1) and i < 5 else i % 5 or -1, text or "") for i, text in enumerate(texts))
    assert decode_ids(encode_texts(docs.limit(0), RANKS), RANKS).count() == 0
