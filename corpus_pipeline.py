"""From raw documents to token ids for training, in five stages.

Each stage reads what the one before it kept.  ``run`` stores every stage, so a
lost executor costs a part of the current one.  Given a folder, it also takes
up a run that ended early after its last complete stage.

Every stage keeps all columns, whatever their names, and accepts an empty
table, null ids and texts, and repeated rows; each says what becomes of them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe, exact_dedup, language, mixing, near_dedup
from salesmart.llm.scratch import Scratch
from salesmart.sources.workbook import complete_copies

#: Below this mean probability a text is taken for none of the languages.
LEAST_LANGUAGE_SCORE = 0.35


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose text is in one of the labelled languages.

    Null texts and texts without a letter go.  If no document has a label,
    there is no language to tell, and all documents stay."""
    network = language.train_language_model(docs)
    if not network.labels:
        return docs
    found = language.language_of(docs["text"], network)
    kept = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), found.alias("found"))
    return kept.where((F.col("found.lang") != language.UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)).select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of all with the same text, the one with the largest
    id.  A null text equals an empty one."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the
    smallest id.  Texts without a word are in no group and stay."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights.
    Null is a source too; texts without a word count for nothing."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and the text they decode to; a
    null text has none."""
    return bpe.encode_texts(docs, bpe.read_tokenizer(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("language", identify_language),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Token ids of the deduplicated and mixed documents of ``sf_dir``.

    With ``folder`` the stages stay there, and a later call with the same
    folder does only what is missing.  Otherwise each goes when the next one is
    complete."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        if folder is None:
            work = Scratch(spark, f"corpus-{name}")
            docs = work.keep(stage(spark, docs, sf_dir))
            if before:
                before.remove()
            before = work
            continue
        complete = complete_copies(spark, f"{folder}/{name}")
        path = complete[0] if complete else f"{folder}/{name}/{uuid.uuid4().hex[:12]}"
        if not complete:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
