"""Live fetch jobs: detail payloads for passed ids, result pages per search.

Both land raw responses in the shape of the captured tables, so the decode
and scrape jobs read live and captured responses alike. They need a
reachable service; pass a ``fetcher`` to point them at a mirror.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adwright.operators import searches, suppression
from adwright.sources.pages import Fetcher, detail_urls, fetch_urls
from adwright.sources.tables import read_table


def fetch_live_details(spark: SparkSession, base: str, detail_base_url: str,
                       fetcher: Fetcher | None = None, tasks: int = 4,
                       rate_per_task: float = 1.0) -> DataFrame:
    """Fetch the detail payload of every passed sighting's id.

    Returns ``fetch_id, requested_id, fetched_at, http_status, body, error``.
    """
    passes = suppression.suppress_repeats(read_table(spark, base, "ad_sightings"))
    landed = fetch_urls(detail_urls(passes, detail_base_url), fetcher, tasks=tasks,
                        rate_per_task=rate_per_task)
    fetch_id = F.conv(F.substring(F.sha2(F.concat_ws("|", "ad_id", F.col("observed_at").cast("string")),
                                         256), 1, 15), 16, 10).cast("long")
    return landed.select(fetch_id.alias("fetch_id"), F.col("ad_id").alias("requested_id"),
                         "fetched_at", "http_status", "body", "error")


def fetch_live_listing_pages(spark: SparkSession, base: str, pages: int = 3,
                             fetcher: Fetcher | None = None, tasks: int = 4,
                             rate_per_task: float = 1.0) -> DataFrame:
    """Fetch the planned result pages of every distinct saved search.

    Returns ``job_id, page, url, fetched_at, html, http_status, error``.
    """
    planned = searches.plan_listing_pages(
        searches.distinct_searches(read_table(spark, base, "saved_searches")), pages)
    landed = fetch_urls(planned, fetcher, tasks=tasks, rate_per_task=rate_per_task)
    return landed.select("job_id", "page", "url", "fetched_at", F.col("body").alias("html"),
                         "http_status", "error")
