"""The polite fetcher: one landed row per URL, retries, rate and errors."""

import time

from adwright.sources.pages import fetch_urls


def test_fetch_lands_every_url_with_retries(spark):
    calls = {}

    def fake(url):
        # Made-up service: 'flaky' fails twice with 503, 'down' raises.
        calls[url] = calls.get(url, 0) + 1
        if "down" in url:
            raise ConnectionError("refused")
        if "flaky" in url and calls[url] < 3:
            return 503, "busy"
        return 200, f"body of {url}"

    urls = spark.createDataFrame([("a", "http://x/ok"), ("b", "http://x/flaky"), ("c", "http://x/down")],
                                 "job_id string, url string")
    start = time.time()
    rows = {r.url: r for r in fetch_urls(urls, fake, tasks=1, rate_per_task=20.0, retries=2,
                                         backoff_seconds=0.01).collect()}
    assert time.time() - start < 60
    assert rows["http://x/ok"].http_status == 200 and rows["http://x/ok"].body == "body of http://x/ok"
    assert rows["http://x/flaky"].http_status == 200
    assert rows["http://x/down"].http_status is None and "refused" in rows["http://x/down"].error
    assert all(r.fetched_at is not None for r in rows.values())


def test_live_fetch_plans_land_one_row_per_request(spark, data_dir):
    from adwright.operators import searches, suppression
    from adwright.plans import fetching

    base = f"{data_dir}/sf0.001"

    def fake(url):
        # Made-up service answering every request with a tiny body.
        return 200, f"<html>{len(url)}</html>"

    pages = fetching.fetch_live_listing_pages(spark, base, pages=2, fetcher=fake, tasks=2,
                                              rate_per_task=1000.0)
    kept = searches.distinct_searches(spark.read.parquet(f"{base}/saved_searches.parquet")).count()
    rows = pages.collect()
    assert len(rows) == 2 * kept and all(r.http_status == 200 and r.html for r in rows)
    details = fetching.fetch_live_details(spark, base, "http://details.invalid/ad/", fetcher=fake,
                                          tasks=4, rate_per_task=1000.0)
    passes = suppression.suppress_repeats(spark.read.parquet(f"{base}/ad_sightings.parquet")).count()
    landed = details.collect()
    assert len(landed) == passes
    assert len({r.fetch_id for r in landed}) == passes
