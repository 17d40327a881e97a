"""Jobs of the ad ingest: detail decoding, topic records and documents.

Each job takes ``(spark, base)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adwright.functions.json import parse_json_value
from adwright.operators import ads, topic, trace
from adwright.session import workspace
from adwright.sources.tables import read_table


def decode_ads_job(spark: SparkSession, base: str) -> DataFrame:
    """Accepted detail payloads as strict 25-leaf ads."""
    return ads.decode_ads(read_table(spark, base, "detail_responses"))


def reject_bad_records_job(spark: SparkSession, base: str) -> DataFrame:
    """Detail responses kept out of the store, each with a reason."""
    return ads.reject_bad_records(read_table(spark, base, "detail_responses"))


def lookup_details_job(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct sighted id with its latest accepted detail payload."""
    return ads.lookup_details(read_table(spark, base, "ad_sightings"),
                              read_table(spark, base, "detail_responses"))


def encode_topic_records_job(spark: SparkSession, base: str) -> DataFrame:
    """Stored ads encoded as keyed, framed topic records."""
    return topic.encode_topic_records(read_table(spark, base, "ad_documents"))


def decode_topic_records_job(spark: SparkSession, base: str) -> DataFrame:
    """Topic records decoded back into keyed ads."""
    return topic.decode_topic_records(read_table(spark, base, "topic_records"))


def to_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Decodable topic records as documents with fresh, stable ids."""
    return topic.to_documents(read_table(spark, base, "topic_records")) \
        .select("_id", "partition", "offset", "document")


def to_keyed_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Decodable topic records as documents keyed by the record key."""
    return topic.to_keyed_documents(read_table(spark, base, "topic_records")) \
        .select("_id", "partition", "offset", "document")


def reject_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Per input source, records seen and records kept out of the store."""
    polls = read_table(spark, base, "search_polls")
    parses = F.coalesce((F.col("http_status") == 200) & parse_json_value(F.col("body")).isNotNull(), F.lit(False))
    search = (polls.select("poll_id", parses.alias("_ok")).groupBy("poll_id").agg(F.bool_or("_ok").alias("_ok"))
              .agg(F.count(F.lit(1)).alias("total"), F.count_if(~F.col("_ok")).alias("rejected")))
    details = ads.decode_details(read_table(spark, base, "detail_responses")
                                 .select("fetch_id", "requested_id", "http_status", "body"))
    detail = details.agg(F.count(F.lit(1)).alias("total"),
                         F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    records = topic.decode_records(read_table(spark, base, "topic_records")
                                   .select("key", "value", "partition", "offset"))
    topic_counts = records.agg(F.count(F.lit(1)).alias("total"),
                               F.count_if(F.col("error").isNotNull()).alias("rejected"))
    return (search.select(F.lit("search").alias("source"), "*")
            .unionByName(detail.select(F.lit("detail").alias("source"), "*"))
            .unionByName(topic_counts.select(F.lit("topic").alias("source"), "*"))
            .select("source", F.col("total").cast("bigint"), F.col("rejected").cast("bigint")))


def topic_quarantine_job(spark: SparkSession, base: str) -> DataFrame:
    """Undecodable topic records with the reason each was kept out."""
    return topic.topic_rejects(read_table(spark, base, "topic_records"))


def audit_keyed_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    """The outcome of every topic record under keyed ingest."""
    return topic.audit_keyed_ingest(read_table(spark, base, "topic_records"))


def backfill_archive(records: DataFrame, archive: str) -> DataFrame:
    """Append to the ads stored at ``archive`` those on the topic that never got there.

    Returns their records and ads. A second run finds and appends nothing.
    ``seq`` goes on after the archive's last, with gaps.
    """
    spark = records.sparkSession
    stored = spark.read.parquet(archive)
    staged = workspace(spark, "missing-ads")
    topic.ads_not_archived(records, stored).write.parquet(staged)
    missing = spark.read.parquet(staged)
    last = stored.agg(F.max("seq")).first()[0] or 0
    documents = missing.select(topic.record_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("_id"),
                               (F.monotonically_increasing_id() + last + 1).alias("seq"),
                               F.current_timestamp().alias("ingested_at"), "ad.*")
    types = {field.name: field.dataType for field in stored.schema}
    documents.select(*[F.col(c).cast(types[c]) for c in stored.columns]).write.mode("append").parquet(archive)
    return missing.select("topic", "partition", "offset", "ad_json")


def backfill_archive_job(spark: SparkSession, base: str) -> DataFrame:
    """Ads of the topic appended to a working copy of the archive, which lacked them."""
    archive = workspace(spark, "archive")
    read_table(spark, base, "ad_documents").write.parquet(archive)
    return backfill_archive(read_table(spark, base, "topic_records"), archive)


def trace_ads_job(spark: SparkSession, base: str) -> DataFrame:
    """Every ad's first time in each stage from sighting to archive, and the stage it reached."""
    return trace.trace_ads(*(read_table(spark, base, name) for name in
                             ("ad_sightings", "detail_responses", "topic_records", "ad_documents")))
