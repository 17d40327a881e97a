"""Fetching remote pages and payloads as a distributed, polite job.

``fetch_urls`` spreads a table of URLs over tasks and fetches each task's
URLs one after another, at most ``rate_per_task`` requests a second, with
exponential backoff on connection errors, 429 and 5xx replies. The
fetcher is injectable (``url -> (status, body)``), so the same job runs
against the live service, a mirror, or captured responses. Each URL yields
one landed row: status, body, fetch time and the last error, if any.

The total request rate is ``tasks x rate_per_task``; choose ``tasks`` with
the remote service's limits in mind, not the cluster's size.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adwright.session import ship_package

Fetcher = Callable[[str], tuple[int, str | None]]

LANDED_FIELDS = [
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
]


def http_fetcher(timeout: float = 10.0, user_agent: str = "adwright-fetcher") -> Fetcher:
    """Plain HTTP GET returning (status, body text)."""
    def fetch(url: str) -> tuple[int, str | None]:
        request = urllib.request.Request(url, headers={"User-Agent": user_agent})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
            return exc.code, body
    return fetch


def _retryable(status: int) -> bool:
    return status == 429 or status >= 500


def _fetch_partition(url_col: str, fetcher: Fetcher, rate_per_task: float, retries: int,
                     backoff_seconds: float):
    gap = 1.0 / rate_per_task if rate_per_task > 0 else 0.0

    def run(batches):
        last_call = 0.0
        for pdf in batches:
            statuses, bodies, times, errors = [], [], [], []
            for url in pdf[url_col]:
                status, body, error = None, None, None
                for attempt in range(retries + 1):
                    wait = last_call + gap - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    last_call = time.monotonic()
                    try:
                        status, body = fetcher(url)
                        error = None
                        if not _retryable(status):
                            break
                    except Exception as exc:  # network failures are landed, not raised
                        status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                    if attempt < retries:
                        time.sleep(backoff_seconds * (2 ** attempt))
                statuses.append(status)
                bodies.append(body)
                times.append(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                errors.append(error)
            out = pdf.copy()
            out["http_status"] = pd.Series(statuses, dtype="Int32")
            out["body"] = bodies
            out["fetched_at"] = pd.to_datetime(times)
            out["error"] = errors
            yield out
    return run


def fetch_urls(urls: DataFrame, fetcher: Fetcher | None = None, url_col: str = "url",
               tasks: int | None = None, rate_per_task: float = 1.0, retries: int = 3,
               backoff_seconds: float = 1.0) -> DataFrame:
    """Land one response row per URL row (input columns kept)."""
    ship_package(urls.sparkSession)
    spread = urls.repartition(tasks) if tasks else urls
    schema = T.StructType(list(urls.schema.fields) + LANDED_FIELDS)
    run = _fetch_partition(url_col, fetcher or http_fetcher(), rate_per_task, retries, backoff_seconds)
    return spread.mapInPandas(run, schema)


def detail_urls(passes: DataFrame, base_url: str) -> DataFrame:
    """Detail request URL per passed id: ``base_url`` with the id appended."""
    return passes.select("ad_id", "observed_at",
                         F.concat(F.lit(base_url), F.url_encode(F.col("ad_id"))).alias("url"))
