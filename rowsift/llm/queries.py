"""Jobs on the document tables: each takes (spark, data_dir) and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift.llm import (byte_pairs, chat_format, exact_dedup, language_id, lexical_search, licence_scan, line_dedup, mixing,
                         near_dedup, packing, token_files)
from rowsift.llm.word_encoder import tokenizer_file
from rowsift.session import work_path


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which of its equal texts stays, and how many there are."""
    return exact_dedup.exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of a document with its place in the training sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return packing.pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as Huffman-coded token files and checks what is read back from them."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path,
                                  tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    models = language_id.fit_language_models(docs.filter(~held_out))
    return language_id.predict_language(docs, models).withColumn("held_out", held_out) \
        .select("doc_id", "held_out", "lang_pred", "score", "accepted")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its group of near copies, and whether it is the one that stays."""
    return near_dedup.near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the probability that its source, language and topic give it, and its draw."""
    return mixing.mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of every conversation with its repaired role and its part of the training text."""
    return chat_format.repair_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in a document, with its place and how much of it is there."""
    return licence_scan.scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of a document that an earlier line repeats, up to one changed word."""
    return line_dedup.repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every benchmark item: the 50 documents that match its terms best."""
    return lexical_search.rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                         spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def byte_pair_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the number and digest of its byte-pair ids, and the digest of what they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_pairs.encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
    return byte_pairs.decode_ids(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
