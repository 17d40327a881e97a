"""Repeat suppression against the recursive SQL and a plain walk in time order."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from adwright.operators import suppression
from adwright.plans import sightings
from adwright.session import checkpoint_root, list_dirs, workspace
from adwright.streaming import ingest
from tests.compare import duck_rows, first_difference, same_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_recursive_sql(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    df = spark.read.parquet(f"{base}/ad_sightings.parquet")
    got = spark_rows(suppression.suppress_repeats(df))
    want = duck_rows(base, ["ad_sightings"], sightings.SUPPRESS_SQL)
    assert same_rows(got, want), first_difference(got, want)


def test_small_cases(spark):
    # Made-up sightings: a burst, an exact repeat, ties at an instant, a
    # pass exactly one hour later (suppressed), then one just after.
    base = dt.datetime(2026, 10, 1, 0, 0, 0)
    rows = [("a", base), ("a", base), ("a", base + dt.timedelta(minutes=30)),
            ("a", base + dt.timedelta(hours=1)), ("a", base + dt.timedelta(hours=1, microseconds=1)),
            ("a", base + dt.timedelta(hours=1, minutes=50)),
            ("a", base + dt.timedelta(hours=2, minutes=1)),
            (" a", base), ("b", base + dt.timedelta(days=3)), (None, base), ("c", None)]
    df = spark.createDataFrame(rows, "ad_id string, observed_at timestamp")
    want = {("a", base), ("a", base + dt.timedelta(hours=1, microseconds=1)),
            ("a", base + dt.timedelta(hours=2, minutes=1, microseconds=0)),
            (" a", base), ("b", base + dt.timedelta(days=3))}
    passes = suppression.suppress_repeats(df)
    got = [(r.ad_id, r.observed_at) for r in passes.collect()]
    assert len(got) == len(want) and set(got) == want
    counters = suppression.repeat_counters(df, passes).first()
    assert (counters.hits, counters.misses) == (len(rows) - len(want), len(want))
    assert suppression.suppress_repeats(df.limit(0)).count() == 0


def test_long_and_broken_chains_match_a_plain_walk(spark):
    # Made-up sightings on both sides of 1970: one id in view without a break, others with gaps near an hour.
    rng = random.Random(5)
    rows = []
    for ad, gap in [("dense", 3), ("near", 61), ("sparse", 100)]:
        at = -2_000_000
        for _ in range(1500 if ad == "dense" else 300):
            at += rng.choice([0, 1, gap * 60 - 1, gap * 60, gap * 60 + 1, rng.randrange(gap * 90)])
            rows.append((ad, at))
    want, last = [], {}
    for ad, at in sorted(rows):
        if ad not in last or at > last[ad] + 3600:
            want.append((ad, at))
            last[ad] = at
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "ad_id string, s long").selectExpr("ad_id", "timestamp_seconds(s) observed_at")
    got = suppression.suppress_repeats(df).selectExpr("ad_id", "unix_seconds(observed_at) s").collect()
    assert sorted(map(tuple, got)) == want


def made_up_sightings(spark, ids=3, days=12, every=60):
    """Made-up sightings of ids that stay in view, about ``every`` seconds apart."""
    seconds = F.expr(f"id div {ids} * {every} + pmod(hash(id), {every})")
    return (spark.range(ids * days * 86400 // every)
            .select(F.expr(f"cast(id % {ids} as string)").alias("ad_id"), F.timestamp_seconds(seconds).alias("observed_at")))


def walked(df):
    """The passes of a plain walk in time order."""
    last, passes = {}, []
    for ad_id, at in sorted((r.ad_id, r.observed_at) for r in df.collect()):
        if ad_id not in last or at - last[ad_id] > dt.timedelta(hours=1):
            last[ad_id] = at
            passes.append((ad_id, at))
    return passes


def stored_rows(spark, job):
    """What ``job`` returns, and how many rows it left under the checkpoint folder."""
    before = set(list_dirs(spark, checkpoint_root(spark)))
    result = job()
    folders = [f"{checkpoint_root(spark)}/{name}" for name in set(list_dirs(spark, checkpoint_root(spark))) - before]
    tables = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    return result, tables.schema("ad_id string").parquet(*folders).count()


def test_ids_long_in_view_are_stored_about_once(spark):
    df = made_up_sightings(spark)
    passes, stored = stored_rows(spark, lambda: suppression.suppress_repeats(df).collect())
    assert sorted(map(tuple, passes)) == walked(df)
    assert stored < 1.5 * df.count()


def test_counters_of_ids_long_in_view(spark):
    df = made_up_sightings(spark, ids=2)
    counters, stored = stored_rows(spark, lambda: suppression.repeat_counters(df, suppression.suppress_repeats(df)).first())
    misses = len(walked(df))
    assert tuple(counters) == (df.count() - misses, misses)
    assert stored < 1.5 * df.count()


def test_details_to_fetch_of_ids_long_in_view(spark):
    df = made_up_sightings(spark, ids=2)
    # A made-up response that cannot be used: all passes are still to be fetched.
    details = spark.sql("select 1L fetch_id, '0' requested_id, 404 http_status, cast(null as string) body")
    passes, stored = stored_rows(spark, lambda: sightings.details_to_fetch(suppression.suppress_repeats(df), details).collect())
    assert sorted(map(tuple, passes)) == walked(df)
    assert stored < 1.5 * df.count()


def test_first_batch_is_decided_without_joins(spark):
    df = made_up_sightings(spark, ids=2, days=3)
    state = workspace(spark, "test-first-batch")
    ingest.take_in_sightings(spark, state, df, 0)
    passes = ingest.suppressed_passes(spark, state)
    assert sorted(map(tuple, passes.collect())) == walked(df)
    assert "Join" not in passes._jdf.queryExecution().optimizedPlan().toString()
