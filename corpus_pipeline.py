"""From raw documents to packed training sequences, one stage after the other.

Every stage takes ``(spark, docs, base)`` and returns a DataFrame that is
written as Parquet before the next stage reads it. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adwright.llm import language, lines, mixing, near_duplicates, packing
from adwright.session import workspace
from adwright.sources.tables import read_table


READ_COLUMNS = ["doc_id", "text", "lang", "source"]


def with_own_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(docs)`` with the columns of ``docs`` alone, none of which the step's own columns can replace."""
    aside = {name: f"document_{i}" for i, name in enumerate(docs.columns) if name not in READ_COLUMNS}
    return step(docs.withColumnsRenamed(aside)).select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that no learned language explains better than chance, and fill in missing languages."""
    model = language.train_language_model(docs)
    return with_own_columns(docs, lambda known: (
        language.predict_languages(known, model).where(F.col("lang_pred") != language.UNKNOWN).where("fit > 0")
        .withColumn("lang", F.coalesce("lang", "lang_pred"))))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop lines found in ten different texts or more.

    Near-duplicates count as one text, so the next stage gets them whole and can
    still tell them. Texts made up of shared lines only stay whole too.
    """
    classes = near_duplicates.group_near_duplicates(docs, threshold=0.8).withColumnRenamed("class_id", "group_id")
    cleaned = with_own_columns(docs, lambda known: lines.drop_shared_lines(
        known, min_documents=10, spare_copies=True, groups=classes))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    classes = near_duplicates.group_near_duplicates(docs, threshold=0.8)
    return docs.join(classes.where("not kept"), "doc_id", "left_anti").select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Even out the sources as far as no source repeats more than twice; every document stays."""
    return with_own_columns(docs, lambda known: mixing.mix_sources(known, max_repeats=2.0))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenise all documents and place their pieces in sequences of 2048 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_pieces(packing.tokenize_documents(docs, ranks))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("source mixing", balance_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``base``."""
    docs = read_table(spark, base, "documents")
    folder = workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
