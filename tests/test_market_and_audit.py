import json
import os
import re
from collections import Counter

import pytest

from adwright.operators import topic
from adwright.plans import archive, ingest
from adwright.schemas import AD_FIELDS
from adwright.session import workspace
from tests.compare import duck_rows, first_difference, same_rows, spark_rows


def rounded(rows):
    return [{k: round(v, 6) if isinstance(v, float) else v for k, v in row.items()} for row in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_market_report_matches_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = rounded(spark_rows(archive.market_report_job(spark, base)))
    want = rounded(duck_rows(base, ["ad_documents"], archive.MARKET_REPORT_SQL))
    assert same_rows(got, want), first_difference(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_record_has_one_outcome(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    rows = spark_rows(ingest.audit_keyed_ingest_job(spark, base))
    records = spark.read.parquet(f"{base}/topic_records.parquet")
    assert len(rows) == records.count()
    stored = {(r["_id"], r["partition"], r["offset"]) for r in spark_rows(topic.to_keyed_documents(records))}
    assert {(r["_id"], r["partition"], r["offset"]) for r in rows if r["outcome"] == "stored"} == stored
    assert {r["_id"] for r in rows if r["outcome"] == "repeated"} <= {r[0] for r in stored}
    assert Counter(r["outcome"] for r in rows)["bad_value"] == topic.topic_rejects(records).count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_appends_missing_ads_once(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    records = spark.read.parquet(f"{base}/topic_records.parquet")
    documents = spark.read.parquet(f"{base}/ad_documents.parquet")
    archive = workspace(spark, "backfill-test")
    documents.write.parquet(archive)

    def plain(ad):
        return json.dumps(ad, sort_keys=True)
    stored = {plain({k: v for k, v in row.items() if k in AD_FIELDS}) for row in spark_rows(documents)}
    times = {(r["topic"], r["partition"], r["offset"]): r["timestamp"] for r in spark_rows(records)}
    firsts = {}
    for r in spark_rows(topic.to_documents(records).select("topic", "partition", "offset", "ad")):
        place = (times[r["topic"], r["partition"], r["offset"]], r["partition"], r["offset"])
        firsts[plain(r["ad"])] = min(place, firsts.get(plain(r["ad"]), place))
    want = {ad: place[1:] for ad, place in firsts.items() if ad not in stored}
    added = spark_rows(ingest.backfill_archive(records, archive))
    assert {plain(json.loads(r["ad_json"])): (r["partition"], r["offset"]) for r in added} == want
    assert len(added) == len(want) and len(want) < len(firsts)
    after = spark.read.parquet(archive)
    assert after.count() == after.select("_id").distinct().count() == documents.count() + len(want)
    assert ingest.backfill_archive(records, archive).count() == 0


def first_times(rows):
    """Earliest time per ad number; texts that are no 32-bit number are left out."""
    found = {}
    for ad_id, at in rows:
        if ad_id is not None and re.fullmatch("-?[0-9]+", str(ad_id)) and -2**31 <= int(ad_id) < 2**31:
            found[int(ad_id)] = min(at, found.get(int(ad_id), at))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_traces_match_the_stages(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    tables = {name: spark.read.parquet(f"{base}/{name}.parquet") for name in ("ad_sightings", "detail_responses", "topic_records", "ad_documents")}
    usable = {r.fetch_id for r in ingest.decode_ads_job(spark, base).collect()}
    decoded = {(r.partition, r.offset): r.key for r in ingest.decode_topic_records_job(spark, base).collect()}
    stages = [first_times(tables["ad_sightings"].select("ad_id", "observed_at").collect()),
              first_times((r.requested_id, r.fetched_at) for r in tables["detail_responses"].collect() if r.fetch_id in usable),
              first_times((decoded.get((r.partition, r.offset)), r.timestamp) for r in tables["topic_records"].collect()),
              first_times((r.autoData.autoId, r.ingested_at) for r in tables["ad_documents"].collect())]
    names = ["sighted", "fetched", "published", "archived"]
    want = {ad: (*(s.get(ad) for s in stages), [n for n, s in zip(names, stages) if ad in s][-1]) for ad in set().union(*stages)}
    assert {r.ad_id: tuple(r)[1:] for r in ingest.trace_ads_job(spark, base).collect()} == want
