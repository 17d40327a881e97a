"""The chained streams from search response to feed row, with stops, restarts and repeated batches in between."""

import os
from collections import Counter

from pyspark.sql import functions as F

from adwright.operators import topic
from adwright.operators.filters import filter_feed
from adwright.operators.projection import project_feed
from adwright.plans import sightings, streams
from adwright.plans.archive import FEED_FILTER
from adwright.session import workspace
from adwright.streaming import common


def forget_last_commit(checkpoint):
    """As after a crash before the commit: the stream runs its last batch again."""
    folder = os.path.join(checkpoint.removeprefix("file:"), "commits")
    last = max((name for name in os.listdir(folder) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(folder, name)):
            os.remove(os.path.join(folder, name))


def test_every_stage_can_stop_and_go_on(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    polls, details = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("search_polls", "detail_responses"))
    records = sightings.produce_records(polls, details).select("key", "value")
    ads = topic.decode_records(records).select(F.lit(0).alias("seq"), "ad.*")
    want = Counter(map(tuple, project_feed(filter_feed(ads, dict(FEED_FILTER))).drop("seq").collect()))

    root, landing = workspace(spark, "test-ingest"), workspace(spark, "test-landing")
    times = [r[0] for r in polls.select("polled_at").distinct().orderBy("polled_at").collect()]
    edges = [times[0], times[len(times) // 3], times[2 * len(times) // 3], None]
    for turn, (since, until) in enumerate(zip(edges, edges[1:])):
        part = polls.where(F.col("polled_at") >= since)
        (part if until is None else part.where(F.col("polled_at") < until)).coalesce(1).write.mode("append").parquet(landing)
        found = streams.run_ingest(spark, landing, details, root, FEED_FILTER, last=until is None)
        found.count()
        if turn == 1:
            for checkpoint in ("producer/checkpoint", "consumer"):
                forget_last_commit(f"{root}/{checkpoint}")
    assert Counter(map(tuple, found.collect())) == want
    live, archive = (spark.read.parquet(f"{root}/store/{table}") for table in ("live", "archive"))
    assert {r[0] for r in live.select("_id").collect()} == {r[0] for r in archive.select("_id").collect()}
    assert live.count() == live.select("_id").distinct().count() == records.count()


def test_a_published_batch_stays_as_it_is(spark):
    table = workspace(spark, "test-published")
    common.publish_batch(spark.range(3), table, 0)
    common.publish_batch(spark.range(5), table, 0)
    common.publish_batch(spark.range(2), table, "0-end")
    assert spark.read.parquet(f"{table}/batch=0").count() == 3 and spark.read.parquet(table).count() == 5
