"""Passes that wait for their detail, against a plain search over both tables."""

import os
import re
from bisect import bisect_left
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adwright.functions.json import full_json
from adwright.operators import ads, suppression, topic
from adwright.plans import streams
from adwright.session import workspace
from adwright.streaming import arrivals
from tests.test_ingest_to_feed import forget_last_commit
from tests.test_suppression import made_up_sightings, stored_rows


def expected(spark, base):
    """Answering responses with the earliest pass they answer, the number of passes and the ad."""
    sightings, details = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("ad_sightings", "detail_responses"))
    usable = ads.decode_details(details).where("reason is null").select(
        "fetch_id", "requested_id", "fetched_at", full_json(F.col("ad")).alias("ad_json")).collect()
    by_id = defaultdict(list)
    for r in usable:
        by_id[r.requested_id].append((r.fetched_at, r.fetch_id, r.ad_json))
    found = defaultdict(list)
    for ad_id, seen in suppression.suppress_repeats(sightings).collect():
        if re.fullmatch("[0-9]+", ad_id) and int(ad_id) < 1 << 31:
            answers = sorted(by_id[ad_id])
            at = bisect_left(answers, (seen,))
            if at < len(answers):
                found[answers[at][1], int(ad_id), answers[at][2]].append(seen)
    return {key: (min(passes), len(passes)) for key, passes in found.items()}


def published(records):
    decoded = topic.decode_records(records)
    rows = decoded.select("fetch_id", "key_int", full_json(F.col("ad")).alias("ad"), "passed_at", "passes").collect()
    found = {(r.fetch_id, r.key_int, r.ad): (r.passed_at, r.passes) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_everything_at_once(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    want = expected(spark, base)
    assert want and published(streams.publish_arriving_details_job(spark, base)) == want


def test_streams_that_take_turns(spark, data_dir):
    """Either side may be ahead, streams stop and go on, and a batch may run twice; records are published once."""
    base = os.path.join(data_dir, "sf0.001")
    sightings, details = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("ad_sightings", "detail_responses"))
    landing, root = workspace(spark, "test-landing"), workspace(spark, "test-arrivals")
    parts = [("ad_sightings", sightings, "observed_at", "2026-10-01", "2026-11-10"), ("detail_responses", details, "fetched_at", "2026-10-01", "2026-10-20"),
             ("detail_responses", details, "fetched_at", "2026-10-20", "2026-12-10"), ("ad_sightings", sightings, "observed_at", "2026-11-10", "2027-02-01"),
             ("detail_responses", details, "fetched_at", "2026-12-10", "2027-02-01")]
    counts = []
    for turn, (name, table, column, since, until) in enumerate(parts):
        table.where(f"{column} >= '{since}' and {column} < '{until}'").coalesce(1).write.mode("append").parquet(f"{landing}/{name}")
        if turn:
            arrivals.answer_arriving(spark, f"{landing}/ad_sightings", f"{landing}/detail_responses", root)
            counts.append(arrivals.answered_records(spark, root).count())
        if turn == 2:
            forget_last_commit(f"{root}/details-checkpoint")
    assert 0 < counts[0] < counts[1] and counts[1] <= counts[2] < counts[3]
    arrivals.finish_answers(spark, root)
    assert published(arrivals.answered_records(spark, root)) == expected(spark, base)


def test_ids_long_in_view_are_stored_about_twice(spark):
    # One made-up response that cannot be used, so every pass waits on.
    landing, root = workspace(spark, "test-landing"), workspace(spark, "test-arrivals")
    made_up_sightings(spark).selectExpr("*", "1 region_id", "0 page", "0 position").write.parquet(f"{landing}/sightings")
    spark.sql("select 1L fetch_id, '0' requested_id, timestamp'2026-10-01' fetched_at, 404 http_status, cast(null as string) body") \
        .write.parquet(f"{landing}/details")
    _, stored = stored_rows(spark, lambda: arrivals.answer_arriving(spark, f"{landing}/sightings", f"{landing}/details", root))
    assert stored < 2.5 * spark.read.parquet(f"{landing}/sightings").count()
