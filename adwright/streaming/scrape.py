"""Scrape cycle over a stream of fetched listing pages.

Each micro-batch extracts organic result cards, types them, keeps the first
card per link (by fetch time, page and card position), drops links of the
stored collection and writes the rest as candidates, with the number of
listings fetched per search. Reading the result takes the first candidate of
each link over all batches, so the order in which pages arrive is irrelevant.

Fetching pages on each saved search's interval is the job of a scheduler
outside this package; here pages arrive as landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adwright.operators import listings
from adwright.schemas import LISTING_COLUMNS
from adwright.streaming.common import file_stream, read_batches, run_batches, write_batch

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("job_id", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType())])

COUNTER_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("fetched", T.LongType())])

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("ad_link", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("card_index", T.IntegerType()), T.StructField("job_id", T.StringType()),
    T.StructField("make", T.StringType()), T.StructField("model", T.StringType()),
    T.StructField("mileage", T.IntegerType()), T.StructField("fuel_type", T.StringType()),
    T.StructField("first_registration", T.StringType()), T.StructField("price", T.IntegerType()),
    T.StructField("zip", T.IntegerType()), T.StructField("location", T.StringType()),
    T.StructField("createdAt", T.TimestampType())])


def scrape_stream(spark: SparkSession, source: str, searches: DataFrame, stored: DataFrame,
                  state: str, checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Run scrape cycles over everything available in ``source``."""
    stream = file_stream(spark, source, PAGE_SCHEMA, files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        normalized = listings.normalize_listings(listings.extract_listings(batch), searches).persist()
        fresh = listings.new_listings(normalized, stored)
        write_batch(fresh.select(*CANDIDATE_SCHEMA.names), f"{state}/candidates", batch_id)
        write_batch(normalized.groupBy("job_id").agg(F.count(F.lit(1)).alias("fetched")), f"{state}/counters", batch_id)
        normalized.unpersist()

    run_batches(stream, handle, checkpoint)


def _added(spark: SparkSession, state: str) -> DataFrame:
    first = listings.first_per_link(read_batches(spark, f"{state}/candidates", CANDIDATE_SCHEMA))
    return first.withColumn("_id", listings.listing_id(F.col("ad_link")))


def listings_after(spark: SparkSession, stored: DataFrame, state: str) -> DataFrame:
    """The listings collection after the cycles: originals plus new links."""
    return stored.select(*LISTING_COLUMNS).unionByName(listings.storable(_added(spark, state)))


def counters_after(spark: SparkSession, searches: DataFrame, state: str) -> DataFrame:
    """Per saved search: listings fetched and newly saved over all cycles."""
    saved = _added(spark, state).groupBy("job_id").agg(F.count(F.lit(1)).alias("documentsSaved"))
    totals = (read_batches(spark, f"{state}/counters", COUNTER_SCHEMA)
              .groupBy("job_id").agg(F.sum("fetched").alias("documentsFetched")).join(saved, "job_id", "left"))
    return (searches.select("job_id", "make", "model", "interval")
            .join(totals, "job_id", "left")
            .select("job_id", "make", "model", "interval",
                    F.coalesce("documentsFetched", F.lit(0)).cast("bigint").alias("documentsFetched"),
                    F.coalesce("documentsSaved", F.lit(0)).cast("bigint").alias("documentsSaved")))
