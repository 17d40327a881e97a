"""How far every ad got on its way from sighting to archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adwright.functions.ints import digits_to_int
from adwright.operators.ads import decode_details
from adwright.operators.topic import decode_records

STAGES = ["sighted", "fetched", "published", "archived"]


def trace_ads(sightings: DataFrame, details: DataFrame, records: DataFrame, documents: DataFrame) -> DataFrame:
    """``ad_id``, its earliest time in each stage (``sighted_at`` to ``archived_at``) and the last stage ``reached``.

    Ids are compared as 32-bit numbers, so ``7`` and ``007`` are one ad; ids that are no such
    number are left out. Only usable details and decodable records count. Each table shrinks to
    one row an ad before the shuffle, so an ad sighted all the time costs no more than others.
    """
    def stage(rows: DataFrame, ad_id: Column, seen_at: str) -> DataFrame:
        return rows.select(ad_id.alias("ad_id"), F.col(seen_at).alias("at")).where("ad_id is not null and at is not null")

    usable = decode_details(details.select("requested_id", "fetched_at", "http_status", "body")).where("reason is null")
    decoded = decode_records(records.select("key", "value", "timestamp")).where("error is null")
    found = [stage(sightings, digits_to_int(F.col("ad_id"), allow_minus=True), "observed_at"),
             stage(usable, digits_to_int(F.col("requested_id"), allow_minus=True), "fetched_at"),
             stage(decoded, F.col("key_int"), "timestamp"), stage(documents, F.col("autoData.autoId"), "ingested_at")]
    times = [rows.select("ad_id", *(F.col("at").alias(f"{name}_at") if i == n else F.lit(None).cast("timestamp").alias(f"{name}_at")
                                    for n, name in enumerate(STAGES))) for i, rows in enumerate(found)]
    every = times[0].union(times[1]).union(times[2]).union(times[3])
    reached = F.coalesce(*(F.when(F.col(f"{name}_at").isNotNull(), name) for name in reversed(STAGES)))
    return (every.groupBy("ad_id").agg(*(F.min(f"{name}_at").alias(f"{name}_at") for name in STAGES))
            .withColumn("reached", reached))
