"""Passed ads that wait for their detail: two streams that answer each other.

Sightings and detail responses arrive as streams of their own. A sighting that
the one-hour suppression passes waits until a usable response for its id
arrives, however long that takes; the first response at or after the pass
answers it, and each answering response becomes one record on the topic.

Published records cannot be taken back, so answers are worked out up to a
horizon only: the time that both streams have passed by ``lateness``. Each batch
goes on from the horizon before it, with the passes that were still waiting there
and what both streams brought since, so its work does not grow with the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adwright.functions.avro import int32_bytes, with_encoded_ad
from adwright.functions.ints import digits_to_int
from adwright.operators import ads
from adwright.session import path_exists
from adwright.streaming.common import (batch_number, complete_batches, file_stream, latest_version, publish_batch,
                                       read_batches, run_batches, write_batch)
from adwright.streaming.ingest import SEEN_SCHEMA, SIGHTING_SCHEMA, suppressed_passes, take_in_sightings

DETAIL_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("requested_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType())])
PROGRESS = "until long, newest_detail long, newest_sighting long, sightings_batch long"
RECORDS = "fetch_id long, key binary, value binary, passed_at timestamp, passes long"
# The first and the last second that a timestamp can hold, in microseconds.
EARLIEST, LATEST = -62_135_596_800_000_000, 253_402_300_799_000_000


def first_answers(passes: DataFrame, responses: DataFrame) -> DataFrame:
    """``ad_id, observed_at, fetch_id``: the first response for the same id text at or after each pass, or null.

    Responses of one instant are taken by ``fetch_id``. An id passes once an hour at most,
    so its passes and responses are few even where its sightings are many.
    """
    asked = passes.select("ad_id", "observed_at", F.col("observed_at").alias("at"), F.lit(1).alias("asks"),
                          F.lit(None).cast("long").alias("fetch_id"))
    given = responses.select(F.col("requested_id").alias("ad_id"), F.lit(None).cast("timestamp").alias("observed_at"),
                             F.col("fetched_at").alias("at"), F.lit(0).alias("asks"), "fetch_id")
    later = (Window.partitionBy("ad_id").orderBy(F.desc("at"), "asks", F.desc("fetch_id"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (asked.unionByName(given).withColumn("fetch_id", F.last("fetch_id", ignorenulls=True).over(later))
            .where("asks = 1").select("ad_id", "observed_at", "fetch_id"))


def take_in_details(root: str, responses: DataFrame, batch_id: int) -> None:
    """Decode a batch of responses once: usable ones wait in ``root/details``, others go to ``root/quarantine``."""
    decoded = ads.decode_details(responses.select(*DETAIL_SCHEMA.names)).drop("body").persist()
    write_batch(decoded.where("reason is null").drop("reason"), f"{root}/details", batch_id)
    write_batch(decoded.where("reason is not null").drop("ad"), f"{root}/quarantine", batch_id)
    decoded.unpersist()


def _newest(spark: SparkSession, table: str, column: str, after: float) -> int:
    """Latest time, in microseconds, in the batches after a given one."""
    paths = [p for p in complete_batches(spark, table) if batch_number(p) > after]
    found = spark.read.parquet(*paths).agg(F.unix_micros(F.max(column))).first()[0] if paths else None
    return EARLIEST if found is None else found


def _advance(spark: SparkSession, root: str, batch: int | str, before: Row, lateness: dt.timedelta | None) -> Row:
    """How far both streams have come. A repeated batch keeps the horizon that it had at first."""
    place = f"{root}/progress/batch={batch}"
    if not path_exists(spark, f"{place}/_SUCCESS"):
        done = latest_version(spark, f"{root}/state/passes")
        detail = max(before.newest_detail, _newest(spark, f"{root}/details", "fetched_at", batch_number(str(batch)) - 1))
        sighting = max(before.newest_sighting, _newest(spark, f"{root}/state/seen", "observed_at", before.sightings_batch))
        until = LATEST if lateness is None else min(detail, sighting) - int(lateness.total_seconds() * 1_000_000)
        row = (max(until, before.until), detail, sighting, int(batch_number(done)) if done else -1)
        write_batch(spark.createDataFrame([row], PROGRESS), f"{root}/progress", batch)
    return spark.read.parquet(place).first()


def publish_answers(spark: SparkSession, root: str, batch: int | str, lateness: dt.timedelta | None) -> None:
    """Publish, up to the new horizon (without ``lateness``: all), one record per response that answers a pass."""
    number = batch_number(str(batch))
    earlier = latest_version(spark, f"{root}/progress", before=number)
    before = spark.read.parquet(earlier).first() if earlier else Row(
        until=EARLIEST, newest_detail=EARLIEST, newest_sighting=EARLIEST, sightings_batch=-1)
    now = _advance(spark, root, batch, before, lateness)

    def fresh(rows: DataFrame, column: str) -> DataFrame:
        return rows.where((F.col(column) > F.timestamp_micros(F.lit(before.until)))
                          & (F.col(column) <= F.timestamp_micros(F.lit(now.until))))

    passes = fresh(suppressed_passes(spark, f"{root}/state", before=now.sightings_batch + 1), "observed_at")
    passes = passes.where(digits_to_int(F.col("ad_id")).isNotNull())
    last = latest_version(spark, f"{root}/answers", before=number)
    if last:
        passes = passes.unionByName(spark.read.parquet(last).where("fetch_id is null").select(*SEEN_SCHEMA.names))
    details = complete_batches(spark, f"{root}/details")
    responses = fresh(spark.read.parquet(*details), "fetched_at")
    write_batch(first_answers(passes, responses), f"{root}/answers", batch)
    answers = (spark.read.parquet(f"{root}/answers/batch={batch}").where("fetch_id is not null").groupBy("fetch_id")
               .agg(F.min("observed_at").alias("passed_at"), F.count("*").alias("passes")))
    keyed = responses.join(answers, "fetch_id").withColumn("key", int32_bytes(digits_to_int(F.col("requested_id"))))
    publish_batch(with_encoded_ad(keyed, "value", prefix="ad.").select("fetch_id", "key", "value", "passed_at", "passes"),
                  f"{root}/topic", batch)


def answer_arriving(spark: SparkSession, sightings: str, details: str, root: str,
                    lateness: dt.timedelta = dt.timedelta(hours=4), trigger_seconds: int | None = None):
    """Follow landed sightings and detail responses and publish the ads that both lead to, in ``root/topic``.

    With ``trigger_seconds`` both streams go on until the returned queries are stopped;
    otherwise they take in what is there. Either way they go on from ``root`` when started
    again. Rows may arrive up to ``lateness`` late; later sightings no longer count.
    """
    def take_in(batch: DataFrame, batch_id: int) -> None:
        take_in_details(root, batch, batch_id)
        publish_answers(spark, root, batch_id, lateness)

    streams = [(file_stream(spark, sightings, SIGHTING_SCHEMA), f"{root}/sightings-checkpoint",
                lambda batch, batch_id: take_in_sightings(spark, f"{root}/state", batch, batch_id)),
               (file_stream(spark, details, DETAIL_SCHEMA), f"{root}/details-checkpoint", take_in)]
    if trigger_seconds:
        return [stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
                .trigger(processingTime=f"{trigger_seconds} seconds").start() for stream, checkpoint, handle in streams]
    for stream, checkpoint, handle in streams:
        run_batches(stream, handle, checkpoint)
    return []


def finish_answers(spark: SparkSession, root: str) -> None:
    """Publish what the horizon still held back, once both inputs have ended and their streams have stopped."""
    last = latest_version(spark, f"{root}/progress")
    if last and not last.endswith("-end"):
        publish_answers(spark, root, f"{int(batch_number(last))}-end", None)


def answered_records(spark: SparkSession, root: str) -> DataFrame:
    """The published records: ``fetch_id, key, value, passed_at, passes``."""
    return read_batches(spark, f"{root}/topic", RECORDS)
