"""Live feed and capped live window over the stream of stored documents.

``live_feed`` filters documents as they arrive with a filter fixed when the
feed opens (each feed keeps its own) and emits flat feed rows into an
exactly-once Parquet sink; a restart resumes after the last committed
batch without repeating rows.

``live_window`` keeps the capped live collection: after every micro-batch
it holds the newest documents whose compact JSON sizes add up to at most
the byte budget. The window is bounded by the budget, so each batch merges
at most (window + batch) rows and rewrites a version of the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adwright.functions.json import document_bytes
from adwright.operators.filters import filter_feed
from adwright.operators.ordering import LIVE_BUDGET_BYTES, retain_latest
from adwright.operators.projection import project_feed
from adwright.schemas import DOCUMENT_SCHEMA
from adwright.streaming.common import (file_stream, latest_version, run_batches,
                                       run_to_parquet, write_batch)


def feed_stream(documents: DataFrame, rules: dict) -> DataFrame:
    """Flat feed rows of the documents that pass the feed filter."""
    return project_feed(filter_feed(documents, dict(rules)))


def live_feed(spark: SparkSession, source: str, rules: dict, target: str,
              checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Run the feed over everything available in ``source`` into ``target``."""
    stream = file_stream(spark, source, DOCUMENT_SCHEMA, files_per_trigger)
    run_to_parquet(feed_stream(stream, rules), target, checkpoint)


def stored_feed(spark: SparkSession, live: str, rules: dict, target: str, checkpoint: str) -> None:
    """Run the feed over the consumer's live table; ``seq`` is the offset of an ad's topic record."""
    ad = T.StructType([field for field in DOCUMENT_SCHEMA if field.name not in ("_id", "seq", "ingested_at")])
    stored = file_stream(spark, live, T.StructType([T.StructField("offset", T.LongType()), T.StructField("ad_json", T.StringType())]))
    documents = stored.select(F.col("offset").alias("seq"), F.from_json("ad_json", ad).alias("ad")).select("seq", "ad.*")
    run_to_parquet(feed_stream(documents, rules), target, checkpoint)


WINDOW_COLUMNS = ["_id", "seq", "bytes", "rank"]


def live_window(spark: SparkSession, source: str, window_table: str, checkpoint: str,
                budget: int = LIVE_BUDGET_BYTES, files_per_trigger: int | None = None) -> None:
    """Maintain the byte-capped window of newest documents in ``window_table``.

    Each micro-batch merges the previous window version with the batch's
    documents, keeps the newest within the budget and writes the result as
    the batch's version. Versions are keyed by batch id, so a retried batch
    rewrites its own version from the same previous one.
    """
    stream = file_stream(spark, source, DOCUMENT_SCHEMA, files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrivals = batch.select("_id", "seq", document_bytes().alias("bytes"))
        previous = latest_version(spark, window_table, before=batch_id)
        if previous is not None:
            arrivals = arrivals.unionByName(spark.read.parquet(previous).select("_id", "seq", "bytes"))
        kept = retain_latest(arrivals, budget, size=F.col("bytes"))
        write_batch(kept.select(*WINDOW_COLUMNS), window_table, batch_id)

    run_batches(stream.select("_id", "seq", *[c for c in DOCUMENT_SCHEMA.fieldNames()
                                              if c not in ("_id", "seq", "ingested_at")]),
                handle, checkpoint)


def current_window(spark: SparkSession, window_table: str) -> DataFrame:
    """The newest complete version of the window."""
    latest = latest_version(spark, window_table)
    if latest is None:
        return spark.createDataFrame([], "_id string, seq long, bytes long, rank int")
    return spark.read.parquet(latest).select(*WINDOW_COLUMNS)
