"""Whole-table queries of the training-data operators: ``(spark, base) -> DataFrame``.

``base`` is the folder holding the tables as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adwright.llm import (filter_audit, language, lines, mixing, near_duplicates, ngram_model, packing, periodic_runs,
                          quality, toxicity, vector_links, vector_search, web_archive)
from adwright.sources.tables import read_table
from adwright.session import workspace


def _remainder(column: str, divisor: int) -> Column:
    """Stable split of rows: the CRC-32 of the id's text, modulo ``divisor``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of all embeddings of equal label with a cosine of at least 0.93."""
    return vector_links.link_vectors(read_table(spark, base, "embeddings"), threshold=0.93)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = (read_table(spark, base, "documents").select("doc_id", "text", "lang")
                 .withColumn("held_out", _remainder("doc_id", 4) == 2))
    model = language.train_language_model(documents.where("not held_out"))
    return language.predict_languages(documents.select("doc_id", "held_out", "text"), model).drop("text")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten best other embeddings, by integer inner product, of every hundredth one."""
    return vector_search.top_matches(read_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of them."""
    documents = (read_table(spark, base, "documents").select("doc_id", "text")
                 .withColumn("held_out", _remainder("doc_id", 3) == 1))
    labels = read_table(spark, base, "labels").select("doc_id", "quality")
    model = quality.train_quality_model(documents.where("not held_out").join(labels, "doc_id"))
    return quality.score_quality(documents, model).drop("text")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    documents = (read_table(spark, base, "documents").select("doc_id", "text")
                 .withColumn("held_out", _remainder("doc_id", 4) == 2))
    labels = read_table(spark, base, "labels").select("doc_id", "toxic")
    model = toxicity.train_toxicity_model(documents.where("not held_out").join(labels, "doc_id"))
    return toxicity.score_toxicity(documents, model).drop("text")


def documents_without_shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's line counts and the digest of the text left after dropping shared lines."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    return (lines.drop_shared_lines(documents, min_documents=10)
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))


def document_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them."""
    documents = (read_table(spark, base, "documents").select("doc_id", "text")
                 .withColumn("held_out", _remainder("doc_id", 7) == 2))
    return ngram_model.score_texts(documents, learns=~F.col("held_out"))


def packed_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens.

    The tokenizer's rank file is read from ``tokenizer_dir``, by default ``TOKENIZER_DIR``.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.tokenize_documents(read_table(spark, base, "documents"), ranks)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every use of every document in a mix of sources in which none repeats more than twice."""
    documents = read_table(spark, base, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(documents, max_repeats=2.0).drop("text")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates of every document, at four fifths of equal five-word shingles."""
    return near_duplicates.group_near_duplicates(read_table(spark, base, "documents"), threshold=0.8)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page as read back from the web archives it was written to."""
    archives = web_archive.write_archives(read_table(spark, base, "pages"), workspace(spark, "warc"))
    return web_archive.read_archives(archives).drop("payload")


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five quality filters remove from each source, in every order they can be applied in."""
    counts = filter_audit.count_masks(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
    return filter_audit.audit_filters(counts)


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the longest one, and digests of all runs and of the text without them."""
    found = periodic_runs.collapse_runs(documents.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -longest["start"], longest["length"], -longest["period"]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
