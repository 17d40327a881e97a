"""Streaming jobs equal their batch counterparts, across several
micro-batches and a restart from the checkpoint."""

import time

import pytest
from pyspark.sql import functions as F

from adwright.operators import ordering, searches, suppression, topic
from adwright.plans import archive, sightings
from adwright.session import workspace
from adwright.streaming import feed, ingest
from tests.compare import same_rows, spark_rows, first_difference


def split_into_files(spark, source, folder, parts):
    """Write a table into ``parts`` files in its stored row order."""
    df = spark.read.parquet(source).coalesce(1).withColumn("_i", F.monotonically_increasing_id())
    n = df.count()
    step = max(1, -(-n // parts))
    for k in range(parts):
        chunk = df.where((F.col("_i") >= k * step) & (F.col("_i") < (k + 1) * step)).drop("_i")
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{k:03d}")
        time.sleep(0.05)
    return [f"{folder}/part{k:03d}" for k in range(parts)]


def landed(spark, base, name, parts):
    """A landing folder fed in two rounds: first half of the files, then the rest."""
    root = workspace(spark, f"land-{name}")
    chunks = split_into_files(spark, f"{base}/{name}.parquet", f"{root}/chunks", parts)
    land = f"{root}/landing"
    def publish(selected):
        for path in selected:
            spark.read.parquet(path).coalesce(1).write.mode("append").parquet(land)
            time.sleep(0.05)
    return root, land, chunks, publish


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def test_live_feed_resumes_without_repeats(spark, base):
    root, land, chunks, publish = landed(spark, base, "ad_documents", 4)
    publish(chunks[:2])
    feed.live_feed(spark, land, archive.FEED_FILTER, f"{root}/feed", f"{root}/ckpt", files_per_trigger=1)
    publish(chunks[2:])
    feed.live_feed(spark, land, archive.FEED_FILTER, f"{root}/feed", f"{root}/ckpt", files_per_trigger=1)
    feed.live_feed(spark, land, archive.FEED_FILTER, f"{root}/feed", f"{root}/ckpt", files_per_trigger=1)
    got = spark_rows(spark.read.parquet(f"{root}/feed"))
    want = spark_rows(archive.feed_job(spark, base))
    assert same_rows(got, want), first_difference(got, want)


def test_live_window_equals_retain_latest(spark, base):
    root, land, chunks, publish = landed(spark, base, "ad_documents", 5)
    publish(chunks[:3])
    feed.live_window(spark, land, f"{root}/window", f"{root}/ckpt", files_per_trigger=1)
    publish(chunks[3:])
    feed.live_window(spark, land, f"{root}/window", f"{root}/ckpt", files_per_trigger=1)
    got = spark_rows(feed.current_window(spark, f"{root}/window"))
    want = spark_rows(ordering.retain_latest(spark.read.parquet(f"{base}/ad_documents.parquet"))
                      .select("_id", "seq", "bytes", "rank"))
    assert same_rows(got, want), first_difference(got, want)


def test_discover_ids_equals_batch(spark, base):
    root, land, chunks, publish = landed(spark, base, "search_polls", 3)
    publish(chunks[:1])
    ingest.discover_ids_stream(spark, land, f"{root}/ids", f"{root}/ckpt", files_per_trigger=1)
    publish(chunks[1:])
    ingest.discover_ids_stream(spark, land, f"{root}/ids", f"{root}/ckpt", files_per_trigger=1)
    got = spark_rows(spark.read.parquet(f"{root}/ids"))
    want = spark_rows(searches.explode_search_ids(spark.read.parquet(f"{base}/search_polls.parquet"))
                      .select("poll_id", "position", "ad_id", F.col("polled_at").alias("observed_at")))
    assert same_rows(got, want), first_difference(got, want)


def test_stream_suppression_equals_backfill(spark, base):
    root, land, chunks, publish = landed(spark, base, "ad_sightings", 4)
    # The newest sightings land first; the job restarts before the last file.
    publish(chunks[:0:-1])
    ingest.suppress_stream(spark, land, f"{root}/state", f"{root}/ckpt", files_per_trigger=1)
    publish(chunks[:1])
    ingest.suppress_stream(spark, land, f"{root}/state", f"{root}/ckpt", files_per_trigger=1)
    got = spark_rows(ingest.suppressed_passes(spark, f"{root}/state"))
    want = spark_rows(suppression.suppress_repeats(spark.read.parquet(f"{base}/ad_sightings.parquet")))
    assert same_rows(got, want), first_difference(got, want)


def test_read_topic_copies_every_record(spark, base):
    root, land, chunks, publish = landed(spark, base, "topic_records", 3)
    publish(chunks[:2])
    ingest.read_topic(ingest.landed_topic(spark, land, 1), f"{root}/out", f"{root}/ckpt")
    publish(chunks[2:])
    ingest.read_topic(ingest.landed_topic(spark, land, 1), f"{root}/out", f"{root}/ckpt")
    got = spark_rows(spark.read.parquet(f"{root}/out"))
    want = spark_rows(spark.read.parquet(f"{base}/topic_records.parquet"))
    assert same_rows(got, want), first_difference(got, want)


@pytest.mark.parametrize("keyed", [False, True])
def test_consumer_stores_live_and_archive(spark, base, keyed):
    root, land, chunks, publish = landed(spark, base, "topic_records", 3)
    # The newest records land first.
    publish(chunks[:0:-1])
    ingest.consume_topic(ingest.landed_topic(spark, land, 1), f"{root}/store", f"{root}/ckpt", keyed=keyed)
    publish(chunks[:1])
    ingest.consume_topic(ingest.landed_topic(spark, land, 1), f"{root}/store", f"{root}/ckpt", keyed=keyed)
    archive_rows = spark_rows(ingest.stored_documents(spark, f"{root}/store"))
    live_rows = spark_rows(ingest.stored_documents(spark, f"{root}/store", "live"))
    assert same_rows(archive_rows, live_rows)
    records = spark.read.parquet(f"{base}/topic_records.parquet")
    batch = topic.to_keyed_documents(records) if keyed else topic.to_documents(records)
    want = spark_rows(batch.select("_id", "topic", "partition", "offset", "timestamp",
                                   F.to_json("ad", {"ignoreNullFields": "false"}).alias("ad_json")))
    assert same_rows(archive_rows, want), first_difference(archive_rows, want)
    reasons = spark.read.parquet(f"{root}/store/quarantine")
    outcomes = topic.audit_keyed_ingest(records)
    assert reasons.where("reason = 'invalid key'").count() == (outcomes.where("outcome = 'bad_key'").count() if keyed else 0)
    assert reasons.where("reason <> 'invalid key'").count() == outcomes.where("outcome = 'bad_value'").count() > 0


def batch_records(spark, base):
    """What the producer must publish, computed in one batch."""
    return sightings.produce_records(spark.read.parquet(f"{base}/search_polls.parquet"),
                                     spark.read.parquet(f"{base}/detail_responses.parquet"))


def test_write_topic_appends_records(spark, base):
    path = workspace(spark, "topic-test")
    records = topic.encode_topic_records(spark.read.parquet(f"{base}/ad_documents.parquet")).select("key", "value")
    ingest.write_topic(records, path=path)
    ingest.write_topic(records, path=path)
    want = spark_rows(records) * 2
    got = spark_rows(spark.read.parquet(path))
    assert same_rows(got, want), first_difference(got, want)
    with pytest.raises(ValueError):
        ingest.write_topic(records)


def test_producer_stream_equals_batch_records(spark, base):
    root, land, chunks, publish = landed(spark, base, "search_polls", 3)
    details = spark.read.parquet(f"{base}/detail_responses.parquet")
    publish(chunks[:1])
    ingest.producer_stream(spark, land, details, f"{root}/producer", files_per_trigger=1)
    publish(chunks[1:])
    ingest.producer_stream(spark, land, details, f"{root}/producer", files_per_trigger=1)
    for _ in range(2):
        ingest.finish_producer(spark, details, f"{root}/producer")
    got = spark_rows(ingest.published_records(spark, f"{root}/producer"))
    want = spark_rows(batch_records(spark, base))
    assert same_rows(got, want), first_difference(got, want)
    assert spark.read.parquet(f"{root}/producer/quarantine").count() > 0


def test_producer_starts_and_stops_on_command(spark, base):
    root, land, chunks, publish = landed(spark, base, "search_polls", 2)
    details = spark.read.parquet(f"{base}/detail_responses.parquet")
    publish(chunks)
    query = ingest.producer_stream(spark, land, details, f"{root}/producer", trigger_seconds=1)
    try:
        assert query.isActive
        query.processAllAvailable()
    finally:
        query.stop()
    assert not query.isActive
    # Stopped before the waiting passes were published, so at most the full result.
    published = ingest.published_records(spark, f"{root}/producer").count()
    assert 0 < published <= batch_records(spark, base).count()
