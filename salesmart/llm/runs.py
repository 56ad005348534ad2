"""One job over a folder of tables for each corpus operator,
``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe, embedding_dedup, exact_dedup, language, licenses, mixing, near_dedup, pages, passages, privacy, quality


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(id_column: str = "doc_id") -> Column:
    """A fifth of the documents, which no model learns from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    network = language.train_language_model(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.language_of(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of all sources by weight takes each document."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.repeats")).alias("taken"), "mix.repeats"
    )


def identical_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and checksums of every document's ids and decoded text."""
    spec = bpe.read_tokenizer(os.environ["TOKENIZER_DIR"])
    return bpe.encode_texts(_table(spark, data_dir, "documents"), spec).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it stays."""
    return near_dedup.near_duplicate_groups(_table(spark, data_dir, "documents")).drop("text_hash")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from heuristics alone."""
    docs = _table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.train_quality_scorer(docs))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents."""
    return licenses.license_notices(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of fifty words or more that documents share."""
    return passages.shared_passages(_table(spark, data_dir, "documents"))


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.  The counts and
    the checksum are of the strict spans alone."""
    found = privacy.personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [privacy.count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in privacy.KINDS]
    return found.select(
        "doc.doc_id", *counts, F.sha2(privacy.listed(F.col("base")), 256).alias("base_sha256"), privacy.listed(F.col("spans")).alias("spans")
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95 or more."""
    return embedding_dedup.vector_links(_table(spark, data_dir, "embeddings"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return pages.page_texts(_table(spark, data_dir, "pages"))
