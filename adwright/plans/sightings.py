"""Jobs over the ad id sighting stream and the producer side of the ingest.

Each job takes ``(spark, base)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adwright.functions.avro import int32_bytes, with_encoded_ad
from adwright.functions.ints import digits_to_int
from adwright.operators import ads, searches, suppression
from adwright.sources.tables import read_table


def backfill_job(spark: SparkSession, base: str) -> DataFrame:
    """Passed sightings of the one-hour suppression over the whole history."""
    return suppression.suppress_repeats(read_table(spark, base, "ad_sightings"))


SUPPRESS_SQL = """
WITH RECURSIVE passed(id, observed_at) AS (
  SELECT ad_id, min(observed_at) FROM ad_sightings GROUP BY ad_id
  UNION ALL
  SELECT id, (SELECT min(s.observed_at) FROM ad_sightings s
              WHERE s.ad_id = passed.id
                AND s.observed_at > passed.observed_at + INTERVAL 1 HOUR)
  FROM passed WHERE observed_at IS NOT NULL)
SELECT id AS ad_id, observed_at FROM passed WHERE observed_at IS NOT NULL"""


def repeat_counters_job(spark: SparkSession, base: str) -> DataFrame:
    """Hits and misses of the one-hour repeat cache over all sightings."""
    sightings = read_table(spark, base, "ad_sightings")
    return suppression.repeat_counters(sightings, suppression.suppress_repeats(sightings))


REPEAT_COUNTERS_SQL = f"""
WITH p AS ({SUPPRESS_SQL})
SELECT (SELECT count(*) FROM ad_sightings) - (SELECT count(*) FROM p) AS hits,
       (SELECT count(*) FROM p) AS misses"""


def details_to_fetch(passes: DataFrame, details: DataFrame) -> DataFrame:
    """Passed sightings whose id has no accepted captured detail."""
    accepted = (ads.decode_details(details.select("fetch_id", "requested_id", "http_status", "body"))
                .where(F.col("reason").isNull()).select("requested_id").distinct())
    return passes.join(accepted, passes["ad_id"] == accepted["requested_id"], "left_anti")


def details_to_fetch_job(spark: SparkSession, base: str) -> DataFrame:
    """Passed sightings that must be fetched: no usable captured detail."""
    passes = suppression.suppress_repeats(read_table(spark, base, "ad_sightings"))
    return details_to_fetch(passes, read_table(spark, base, "detail_responses"))


def encode_passes(passes: DataFrame, found: DataFrame) -> DataFrame:
    """Framed records of passed sightings whose id is a 32-bit decimal
    number with an accepted detail: ``key, value, passed_at``.

    ``found`` holds each id's framed ad as ``value``, encoded once however often the id passes.
    """
    numeric = passes.withColumn("id_int", digits_to_int(F.col("ad_id"))).where(F.col("id_int").isNotNull())
    joined = numeric.join(found, numeric["ad_id"] == found["requested_id"])
    return joined.select(int32_bytes(F.col("id_int")).alias("key"), "value", F.col("observed_at").alias("passed_at"))


def produce_records(polls: DataFrame, details: DataFrame,
                    ttl_seconds: int = suppression.TTL_SECONDS) -> DataFrame:
    """Keyed, framed ad records from search polls and captured details.

    Ids listed in valid search responses are sightings at ``polled_at``;
    the one-hour suppression passes some; a passed id that is a 32-bit
    decimal number and has an accepted detail becomes one record: ``key``
    (4 big-endian bytes), ``value`` (framed Avro ad) and ``passed_at``.
    """
    ids = searches.explode_search_ids(polls).select("ad_id", F.col("polled_at").alias("observed_at"))
    passes = suppression.suppress_repeats(ids, ttl_seconds)
    return encode_passes(passes, with_encoded_ad(ads.latest_accepted(details), "value", prefix="ad."))
