"""The way from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
the columns of ``docs``; the last returns the pieces of documents in their training
sequences. ``run`` writes what a stage returns to the shared folder and hands it on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsift.llm import exact_dedup, language_id, mixing, near_dedup, packing
from rowsift.session import work_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents in a language that the labelled ones among them teach."""
    models = language_id.fit_language_models(docs)
    return _keep(docs, language_id.predict_language(docs, models).filter("accepted"))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text, white space apart; rows that repeat become one."""
    return _keep(docs, exact_dedup.exact_duplicates(docs).filter("kept")).dropDuplicates(["doc_id", "text"])


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return _keep(docs, near_dedup.near_duplicates(docs).filter("kept"))


def target_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draws documents so that sources, languages and topics have their target weights.

    Up to a tenth of all weight may go to other cells than the targets say, so that rare
    ones don't hold back the corpus.
    """
    return _keep(docs, mixing.mix_documents(docs, share=None, slack=0.1).filter("sampled"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' token ids into sequences of 2048."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_best_fit(packing.token_pieces(docs, path))


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", one_of_equal_texts),
    ("near_dedup", one_of_near_copies),
    ("source_mixing", target_mixture),
    ("best_fit_packing", packed_sequences),
]


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``; null is an id like any other.

    They are joined by sorting, as the ids grow with the corpus and the driver would hold them all.
    """
    wanted = kept.select(F.col("doc_id").alias("_kept")).hint("merge")
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["_kept"]), "left_semi")


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takes the documents of ``data_dir`` through all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
