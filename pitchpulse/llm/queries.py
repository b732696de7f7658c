"""The corpus operators over a folder of tables, with the parameters for production runs.

Every function takes the session and a folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchpulse.llm import (
    byte_bpe,
    importance,
    language_crf,
    near_duplicates,
    packing,
    page_text,
    permutation_index,
    quality_mil,
    quality_rules,
    repeated_passages,
    secret_scan,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the smallest doc_id among its near duplicates."""
    return near_duplicates.group(_table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in packed sequences of 4096 tokens."""
    return packing.packed_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned without the fold that is held out."""
    docs = _table(spark, folder, "documents")
    model = language_crf.learn(docs, _fold(4) != 2)
    return language_crf.predict(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and rule-based verdict for each document."""
    return quality_rules.judge(_table(spark, folder, "documents").select("doc_id", "text", "lang")).drop("text", "lang")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return page_text.extract(_table(spark, folder, "pages"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the text decoded from them."""
    return byte_bpe.round_trip_digests(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for each vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return permutation_index.search(vectors, F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned without the fold that is held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality_mil.learn(docs, _table(spark, folder, "labels"), _fold(3) != 1)
    return quality_mil.score(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because a window of 35 words repeats elsewhere."""
    return repeated_passages.digests(_table(spark, folder, "documents"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of known kinds, and the place of each secret and random string."""
    return secret_scan.digests(_table(spark, folder, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each document for the distribution of the benchmark texts, and the rank of those drawn."""
    return importance.draw(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
