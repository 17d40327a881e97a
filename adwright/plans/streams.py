"""Streaming jobs run to completion over the landed tables.

Each job takes ``(spark, base)``, streams one landed table with
``availableNow`` into sinks under a fresh folder of the checkpoint root,
and returns the sink's contents. Run again with the same folders, a job
resumes from its checkpoint and adds nothing for input already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adwright.operators import topic
from adwright.plans.archive import FEED_FILTER
from adwright.session import workspace
from adwright.sources.tables import read_table, table_path
from adwright.streaming import arrivals, feed, ingest, scrape
from adwright.streaming.common import make_folder


def read_topic_job(spark: SparkSession, base: str) -> DataFrame:
    """The ad topic from its earliest offset, raw and complete."""
    root = workspace(spark, "read-topic")
    ingest.read_topic(ingest.landed_topic(spark, table_path(base, "topic_records")), f"{root}/records",
                      f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/records")


def live_feed_job(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows streamed from the archive through a user's feed filter."""
    root = workspace(spark, "live-feed")
    feed.live_feed(spark, table_path(base, "ad_documents"), FEED_FILTER, f"{root}/feed",
                   f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/feed")


def live_window_job(spark: SparkSession, base: str) -> DataFrame:
    """The capped live window after streaming the whole archive."""
    root = workspace(spark, "live-window")
    feed.live_window(spark, table_path(base, "ad_documents"), f"{root}/window", f"{root}/checkpoint")
    return feed.current_window(spark, f"{root}/window")


def discover_ids_job(spark: SparkSession, base: str) -> DataFrame:
    """Sighted ids streamed from the landed search responses."""
    root = workspace(spark, "discover-ids")
    ingest.discover_ids_stream(spark, table_path(base, "search_polls"), f"{root}/ids",
                               f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/ids")


def suppress_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Passed sightings of the streaming one-hour suppression."""
    root = workspace(spark, "suppress")
    ingest.suppress_stream(spark, table_path(base, "ad_sightings"), f"{root}/state",
                           f"{root}/checkpoint")
    return ingest.suppressed_passes(spark, f"{root}/state")


def _consume(spark: SparkSession, base: str, keyed: bool) -> DataFrame:
    root = workspace(spark, "consumer")
    ingest.consume_topic(ingest.landed_topic(spark, table_path(base, "topic_records")), f"{root}/store",
                         f"{root}/checkpoint", keyed=keyed)
    return ingest.stored_documents(spark, f"{root}/store")


def consumer_fresh_ids_job(spark: SparkSession, base: str) -> DataFrame:
    """Archive documents stored by the consumer, ids from record positions."""
    return _consume(spark, base, keyed=False).select("_id", "topic", "partition", "offset", "ad_json")


def consumer_keyed_ids_job(spark: SparkSession, base: str) -> DataFrame:
    """Archive documents stored by the consumer, ids from record keys."""
    return _consume(spark, base, keyed=True).select("_id", "partition", "offset", "ad_json")


def scrape_cycle_job(spark: SparkSession, base: str) -> DataFrame:
    """The listings collection after scrape cycles over the fetched pages."""
    root = workspace(spark, "scrape")
    stored = read_table(spark, base, "listings")
    searches = read_table(spark, base, "saved_searches")
    scrape.scrape_stream(spark, table_path(base, "listing_pages"), searches, stored,
                         f"{root}/state", f"{root}/checkpoint")
    return scrape.listings_after(spark, stored, f"{root}/state")


def write_topic_job(spark: SparkSession, base: str) -> DataFrame:
    """The stored ads published again as framed topic records, read back from the Parquet sink."""
    path = workspace(spark, "topic")
    ingest.write_topic(topic.encode_topic_records(read_table(spark, base, "ad_documents")), path=path)
    return spark.read.parquet(path)


def producer_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    """Framed ad records that the producer publishes for the landed polls and captured details."""
    root = workspace(spark, "producer")
    details = read_table(spark, base, "detail_responses")
    ingest.producer_stream(spark, table_path(base, "search_polls"), details, root)
    ingest.finish_producer(spark, details, root)
    return ingest.published_records(spark, root)


def run_ingest(spark: SparkSession, polls: str, details: DataFrame, root: str, rules: dict, last: bool = True) -> DataFrame:
    """Take everything landed at ``polls`` from search response to feed row, one stream after the other.

    The producer publishes framed records, the consumer follows that topic and stores
    them, the feed follows the live table. Every stage keeps its place under ``root``:
    run again after a stop, or as more polls land, it goes on from there. ``last``
    says that no more will land, so passes that wait for late sightings are published too.
    """
    producer, store = f"{root}/producer", f"{root}/store"
    ingest.producer_stream(spark, polls, details, producer)
    if last:
        ingest.finish_producer(spark, details, producer)
    records = ingest.landed_topic(spark, make_folder(spark, f"{producer}/topic"))
    ingest.consume_topic(records, store, f"{root}/consumer")
    feed.stored_feed(spark, make_folder(spark, f"{store}/live"), rules, f"{root}/feed", f"{root}/feed-checkpoint")
    return spark.read.parquet(f"{root}/feed").drop("seq")


def ingest_to_feed_job(spark: SparkSession, base: str) -> DataFrame:
    """A user's feed of the ads that the landed search responses lead to."""
    return run_ingest(spark, table_path(base, "search_polls"), read_table(spark, base, "detail_responses"),
                      workspace(spark, "ingest-to-feed"), FEED_FILTER)


def publish_arriving_details_job(spark: SparkSession, base: str) -> DataFrame:
    """Topic records of passed ads, each published when the detail it waited for arrived."""
    root = workspace(spark, "arrivals")
    arrivals.answer_arriving(spark, table_path(base, "ad_sightings"), table_path(base, "detail_responses"), root)
    arrivals.finish_answers(spark, root)
    return arrivals.answered_records(spark, root)
