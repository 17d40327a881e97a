"""Streaming ingest: topic read, id discovery, repeat suppression, consumer, producer.

* ``read_topic`` copies raw topic records, from the earliest offset, into
  an exactly-once Parquet sink.
* ``discover_ids`` turns landed search responses into sighted ids, each
  response once however many copies of it arrive.
* ``suppress_stream`` runs the one-hour repeat suppression on sightings that
  arrive in any order. Each batch decides its ids again from the batch's first
  sighting of them on, continuing from the pass before; these decisions
  replace the earlier ones.
* ``consume_topic`` decodes framed records and writes each decodable ad to
  the live and the archive table under the same ``_id``, one folder per
  batch in each, with rejected records quarantined with a reason.
* ``producer_stream`` turns search polls into framed records on the topic.

Topic records come as a streaming DataFrame: ``common.kafka_stream``, or
``landed_topic`` over Parquet files with the same columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adwright.functions.avro import with_encoded_ad
from adwright.functions.json import full_json
from adwright.operators import searches, suppression, topic
from adwright.session import path_exists
from adwright.streaming.common import (batch_number, complete_batches, file_stream, latest_version, read_batches,
                                       publish_batch, run_batches, run_to_parquet, write_batch)

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType())])

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("passed_at", T.TimestampType())])

POLL_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()), T.StructField("polled_at", T.TimestampType()),
    T.StructField("region_id", T.IntegerType()), T.StructField("page", T.IntegerType()),
    T.StructField("request_url", T.StringType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType())])

SIGHTING_SCHEMA = T.StructType([
    T.StructField("ad_id", T.StringType()), T.StructField("observed_at", T.TimestampType()),
    T.StructField("region_id", T.IntegerType()), T.StructField("page", T.IntegerType()),
    T.StructField("position", T.IntegerType())])


# ---------------------------------------------------------------- topic

def landed_topic(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Topic records landed as Parquet, as a stream with a Kafka source's columns."""
    return file_stream(spark, source, TOPIC_SCHEMA, files_per_trigger)


def read_topic(records: DataFrame, target: str, checkpoint: str) -> None:
    """Copy every raw record, byte for byte, from the earliest offset."""
    run_to_parquet(records, target, checkpoint)


# ---------------------------------------------------------------- discovery

def discover_ids(polls: DataFrame) -> DataFrame:
    """Sighted ids of a stream of landed responses.

    A copy of a response is recognised however late it arrives, so the state
    holds the id of every response seen.
    """
    ids = F.try_variant_get(F.col("_body"), "$.result.search_result.ids", "array<string>")
    listed = (searches.valid_responses(polls).select("poll_id", "polled_at", ids.alias("ids"))
              .dropDuplicates(["poll_id"]))
    return (listed.select("poll_id", "polled_at", F.posexplode("ids").alias("position", "ad_id"))
            .select("poll_id", F.col("position").cast("int"), "ad_id",
                    F.col("polled_at").alias("observed_at")))


def discover_ids_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                        files_per_trigger: int | None = None) -> None:
    stream = file_stream(spark, source, POLL_SCHEMA, files_per_trigger)
    run_to_parquet(discover_ids(stream), target, checkpoint)


# ---------------------------------------------------------------- suppression

SEEN_SCHEMA = T.StructType([T.StructField("ad_id", T.StringType()),
                            T.StructField("observed_at", T.TimestampType())])
PASS_SCHEMA = T.StructType([*SEEN_SCHEMA.fields, T.StructField("decided_in", T.LongType())])
DECISION_SCHEMA = T.StructType([T.StructField("ad_id", T.StringType()), T.StructField("since", T.TimestampType()),
                                T.StructField("decided_in", T.LongType())])


def take_in_sightings(spark: SparkSession, state: str, sightings: DataFrame, batch_id: int) -> None:
    """Add a batch of sightings to ``state`` and decide its ids again.

    An id's decisions stand up to the batch's first sighting of it. From there
    on they are made anew, over all sightings so far and the last pass before.
    Only files with sightings since the batch's earliest one (less an hour) are
    read, so batches that arrive on time touch recent files alone.
    """
    write_batch(sightings.select("ad_id", "observed_at").dropna(), f"{state}/seen", batch_id)
    arrived = spark.read.schema(SEEN_SCHEMA).parquet(f"{state}/seen/batch={batch_id}")
    write_batch(arrived.groupBy("ad_id").agg(F.min("observed_at").alias("since"))
                .withColumn("decided_in", F.lit(batch_id).cast("long")), f"{state}/decisions", batch_id)
    if complete_batches(spark, f"{state}/seen", before=batch_id):
        passes = _decided_again(spark, state, arrived, batch_id)
    else:
        passes = suppression.suppress_repeats(arrived)
    write_batch(passes.select("ad_id", "observed_at", F.lit(batch_id).cast("long").alias("decided_in")),
                f"{state}/passes", batch_id)


def _decided_again(spark: SparkSession, state: str, arrived: DataFrame, batch_id: int) -> DataFrame:
    """Passes of the batch's ids from its first sighting of each on, earlier batches' sightings included."""
    touched = spark.read.schema(DECISION_SCHEMA).parquet(f"{state}/decisions/batch={batch_id}").drop("decided_in")
    earliest = touched.agg(F.unix_micros(F.min("since"))).first()[0] or 0
    hour = F.expr(f"INTERVAL {suppression.TTL_SECONDS} SECONDS")
    later = (read_batches(spark, f"{state}/seen", SEEN_SCHEMA, before=batch_id)
             .where(F.col("observed_at") >= F.timestamp_micros(F.lit(earliest)))
             .join(touched, "ad_id").where("observed_at >= since"))
    last = (suppressed_passes(spark, state, before=batch_id)
            .where(F.col("observed_at") >= F.timestamp_micros(F.lit(earliest)) - hour)
            .join(touched, "ad_id").where((F.col("observed_at") < F.col("since"))
                                          & (F.col("observed_at") >= F.col("since") - hour)))
    sightings = arrived.unionByName(later.unionByName(last).select(*SEEN_SCHEMA.names))
    return suppression.suppress_repeats(sightings).join(touched, "ad_id").where("observed_at >= since")


def suppress_stream(spark: SparkSession, source: str, state: str, checkpoint: str,
                    files_per_trigger: int | None = None) -> None:
    """Decide the sightings landed in ``source``; ``suppressed_passes`` reads the result."""
    run_batches(file_stream(spark, source, SIGHTING_SCHEMA, files_per_trigger),
                lambda batch, batch_id: take_in_sightings(spark, state, batch, batch_id), checkpoint)


def suppressed_passes(spark: SparkSession, state: str, before: int | None = None) -> DataFrame:
    """The passes that stand: those that no later batch has decided again."""
    passes = read_batches(spark, f"{state}/passes", PASS_SCHEMA, before).alias("p")
    oldest = min(map(batch_number, complete_batches(spark, f"{state}/passes", before)), default=None)
    again = read_batches(spark, f"{state}/decisions", DECISION_SCHEMA, before, after=oldest).alias("d")
    replaced = ((F.col("p.ad_id") == F.col("d.ad_id")) & (F.col("d.decided_in") > F.col("p.decided_in"))
                & (F.col("d.since") <= F.col("p.observed_at")))
    return passes.join(again, replaced, "left_anti").select("ad_id", "observed_at")


# ---------------------------------------------------------------- consumer

DOCUMENT_ROW = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("ad_json", T.StringType())])


def consume_topic(records: DataFrame, store: str, checkpoint: str, keyed: bool = False) -> None:
    """Store each decodable ad of a stream of topic records in ``store/live`` and ``store/archive``.

    With ``keyed`` the ``_id`` is the record key (zero-padded to 24 digits);
    each batch keeps its first record of a key, and ``stored_documents`` takes
    the first of all batches. Otherwise the ``_id`` is a stable hash of the
    record's position. Undecodable records, and with ``keyed`` those without
    a valid key, go to ``store/quarantine`` with a reason.
    """
    spark = records.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = topic.to_keyed_documents(batch) if keyed else topic.to_documents(batch)
        rows = docs.select("_id", "topic", "partition", "offset", "timestamp", full_json(F.col("ad")).alias("ad_json"))
        write_batch(rows, f"{store}/archive", batch_id)
        written = spark.read.parquet(f"{store}/archive/batch={batch_id}")
        publish_batch(written, f"{store}/live", batch_id)
        write_batch(topic.topic_rejects(batch, keyed), f"{store}/quarantine", batch_id)

    run_batches(records, handle, checkpoint)


def stored_documents(spark: SparkSession, store: str, table: str = "archive") -> DataFrame:
    """The stored documents, one per ``_id``: the first by timestamp, partition
    and offset, in whatever order the records arrived."""
    rows = read_batches(spark, f"{store}/{table}", DOCUMENT_ROW)
    kept = [c for c in rows.columns if c != "_id"]
    first = F.min_by(F.struct(*kept), F.struct("timestamp", "partition", "offset"))
    return rows.groupBy("_id").agg(first.alias("_f")).select("_id", "_f.*")


# ---------------------------------------------------------------- producer

def write_topic(records: DataFrame, servers: str | None = None, topic_name: str = "ads",
                path: str | None = None) -> None:
    """Publish keyed, framed records (``key``, ``value``) to a Kafka topic, or append them as Parquet to ``path``."""
    framed = records.select("key", "value")
    if servers:
        framed.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic_name).save()
    elif path:
        framed.write.mode("append").parquet(path)
    else:
        raise ValueError("give Kafka servers or a path for the records")


def _staged_details(spark: SparkSession, details: DataFrame, root: str) -> DataFrame:
    """Decode the captured details once per producer: the quarantine of
    rejects (with reasons) and the latest accepted detail per requested id,
    framed as a topic ``value``, are both written under ``root`` and read from
    there afterwards."""
    from adwright.operators import ads
    decoded_path, quarantine, found_path = (f"{root}/decoded", f"{root}/quarantine",
                                            f"{root}/details")
    if not path_exists(spark, f"{found_path}/_SUCCESS"):
        ads.decode_details(details.select("fetch_id", "requested_id", "fetched_at", "http_status",
                                          "body")).drop("body") \
            .write.mode("overwrite").parquet(decoded_path)
        decoded = spark.read.parquet(decoded_path)
        (decoded.where(F.col("reason").isNotNull())
         .select("fetch_id", "requested_id", "http_status", "reason")
         .write.mode("overwrite").parquet(quarantine))
        order = F.struct("fetched_at", "fetch_id")
        latest = (decoded.where(F.col("reason").isNull()).groupBy("requested_id")
                  .agg(F.max_by(F.struct("fetch_id", "ad"), order).alias("_d"))
                  .select("requested_id", "_d.fetch_id", "_d.ad"))
        with_encoded_ad(latest, "value", prefix="ad.").write.mode("overwrite").parquet(found_path)
    return spark.read.parquet(found_path)


def with_positions(records: DataFrame, batch: int | str) -> DataFrame:
    """Records with the columns a topic gives them, unique per batch and row.

    Each task appends to the partition of its number; offsets grow from batch to batch.
    """
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return records.withColumns({
        "topic": F.lit("ads"), "partition": F.spark_partition_id(),
        "offset": row + int(2 * batch_number(str(batch))) * (1 << 33), "timestamp": F.col("passed_at")})


def _publish(spark: SparkSession, root: str, details: DataFrame, passes: DataFrame, batch: int | str,
             servers: str | None) -> None:
    """Publish the records of those passes that no earlier batch has published."""
    from adwright.plans.sightings import encode_passes

    earlier = read_batches(spark, f"{root}/published", SEEN_SCHEMA, before=batch_number(str(batch)))
    write_batch(passes.join(earlier, ["ad_id", "observed_at"], "left_anti"), f"{root}/published", batch)
    records = encode_passes(spark.read.schema(SEEN_SCHEMA).parquet(f"{root}/published/batch={batch}"), details)
    publish_batch(with_positions(records, batch), f"{root}/topic", batch)
    if servers:
        write_topic(spark.read.parquet(f"{root}/topic/batch={batch}"), servers)


def producer_stream(spark: SparkSession, polls_source: str, details: DataFrame, root: str,
                    lateness: dt.timedelta = dt.timedelta(hours=4), files_per_trigger: int | None = None,
                    trigger_seconds: int | None = None, servers: str | None = None):
    """The producer: landed search polls in, framed ad records out.

    Each micro-batch adds its polls' ids to the sightings, decides them with
    the one-hour suppression, attaches the latest accepted captured detail to
    each passed id and publishes the framed records, as Parquet in
    ``root/topic`` and, with ``servers``, to Kafka. A published record cannot be
    taken back, so passes wait until sightings ``lateness`` newer have
    arrived; one that turns up later still is published when it passes.
    Captured details are decoded once: undecodable ones are quarantined,
    with reasons, in ``root/quarantine``. With ``trigger_seconds`` the query
    keeps polling and the returned handle's ``stop()`` stops it; otherwise
    it processes what is available and returns None. A restart resumes from
    ``root/checkpoint``; a retried batch publishes its Parquet records once, so
    ``landed_topic`` can follow ``root/topic``, while Kafka may get them twice.
    """
    found = _staged_details(spark, details, root)
    wait = F.expr(f"INTERVAL {int(lateness.total_seconds())} SECONDS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        ids = searches.explode_search_ids(batch).select("ad_id", F.col("polled_at").alias("observed_at"))
        take_in_sightings(spark, f"{root}/state", ids, batch_id)
        arrived = spark.read.schema(SEEN_SCHEMA).parquet(f"{root}/state/seen/batch={batch_id}")
        newest = arrived.agg(F.unix_micros(F.max("observed_at"))).first()[0] or 0
        settled = suppressed_passes(spark, f"{root}/state").where(
            F.col("observed_at") <= F.timestamp_micros(F.lit(newest)) - wait)
        _publish(spark, root, found, settled, batch_id, servers)

    stream = file_stream(spark, polls_source, POLL_SCHEMA, files_per_trigger)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
    if trigger_seconds:
        return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def finish_producer(spark: SparkSession, details: DataFrame, root: str, servers: str | None = None) -> None:
    """Publish the passes that still wait, once the input has ended and the producer has stopped."""
    latest = latest_version(spark, f"{root}/topic")
    if latest and not latest.endswith("-end"):
        _publish(spark, root, _staged_details(spark, details, root), suppressed_passes(spark, f"{root}/state"),
                 f"{latest.rsplit('=', 1)[1]}-end", servers)


def published_records(spark: SparkSession, root: str) -> DataFrame:
    """The records that a producer has published: ``key``, ``value``, ``passed_at``."""
    return read_batches(spark, f"{root}/topic", RECORD_SCHEMA)
