"""Window, preview, size estimate, lookup, reject counts and producer output
against plain-Python computations over the same rows."""

import datetime as dt
import json
import math
import re

import duckdb
import pytest

from adwright.functions.avro import decode_framed
from adwright.plans import archive, ingest, sightings, streams
from adwright.schemas import AD_FIELDS
from adwright.session import workspace
from adwright.streaming import ingest as producer
from tests.compare import first_difference, normalize, same_rows, spark_rows
from tests.test_ingest_codecs import expected_decode, framed_ad

TABLE_ORDER = ["_id", "seq", "ingested_at"] + AD_FIELDS


def compact(value):
    """Compact JSON with null fields omitted, keys in stored order."""
    def strip(v):
        if isinstance(v, dict):
            return {k: strip(x) for k, x in v.items() if x is not None}
        return v
    return json.dumps(strip(value), ensure_ascii=False, separators=(",", ":"))


def documents(base):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{base}/ad_documents.parquet') ORDER BY seq")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, [normalize(v) for v in row])) for row in cur.fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retain_latest_and_feed_snapshot(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    docs = documents(base)
    kept, total = [], 0
    for doc in reversed(docs):
        size = len(compact({k: doc[k] for k in ["_id"] + AD_FIELDS}).encode("utf-8"))
        if total + size > 100_000:
            break
        total += size
        kept.append((doc["_id"], doc["seq"], size, len(kept) + 1))
    got = sorted((r["_id"], r["seq"], r["bytes"], r["rank"])
                 for r in spark_rows(archive.retain_latest_job(spark, base)))
    assert got == sorted(kept)
    window = {k[0] for k in kept}
    feed = {r["seq"] for r in spark_rows(archive.feed_job(spark, base))}
    snapshot = [r["seq"] for r in archive.feed_snapshot_job(spark, base).collect()]
    assert snapshot == sorted((d["seq"] for d in docs if d["_id"] in window and d["seq"] in feed),
                              reverse=True)


def _projected(doc):
    out = {"_id": doc["_id"], "USD": doc["USD"], "autoData": {"year": doc["autoData"]["year"]},
           "modelNameEng": doc["modelNameEng"]}
    return compact(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_preview_and_estimate(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    matching = [d for d in documents(base) if d["markNameEng"] == "kestrel"]
    row = archive.preview_job(spark, base).first()
    if matching:
        sample = _projected(matching[0])
        size = len(sample.encode("utf-8"))
        assert (row["count"], row.sample, row.sample_bytes) == (len(matching), sample, size)
        assert row.estimated_mb == math.floor(len(matching) * size / 1024 / 1024)
    else:
        assert (row["count"], row.sample, row.sample_bytes, row.estimated_mb) == \
            (0, "No matching documents", 21, 0)
    true_size = sum(len(_projected(d).encode("utf-8")) + 1 for d in matching)
    est = archive.estimate_size_job(spark, base).first()
    assert abs(est.est_bytes - true_size) <= 0.02 * true_size
    assert abs(est.est_mb - true_size / 1048576) <= 0.02 * true_size / 1048576 + 1e-12


def latest_details(base):
    """Per requested id, the latest payload that decodes: its order, fetch id and ad."""
    con = duckdb.connect()
    best = {}
    for fetch_id, req, fetched_at, status, body in con.execute(
            f"SELECT fetch_id, requested_id, fetched_at, http_status, body FROM read_parquet('{base}/detail_responses.parquet')").fetchall():
        ad = expected_decode(status, body)
        if ad is None:
            continue
        key = (normalize(fetched_at), fetch_id)
        if req not in best or key > best[req][0]:
            best[req] = (key, fetch_id, ad)
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lookup_details(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    best = latest_details(base)
    ids = {r[0] for r in duckdb.sql(f"SELECT DISTINCT ad_id FROM read_parquet('{base}/ad_sightings.parquet')").fetchall()}
    got = {r["ad_id"]: r for r in spark_rows(ingest.lookup_details_job(spark, base))}
    assert set(got) == ids
    for ad_id, row in got.items():
        as_int = int(ad_id) if re.fullmatch(r"-?[0-9]+", ad_id) and -2**31 <= int(ad_id) < 2**31 else None
        assert row["id_int"] == as_int
        if ad_id in best:
            assert row["fetch_id"] == best[ad_id][1] and json.loads(row["ad_json"]) == best[ad_id][2]
        else:
            assert row["fetch_id"] is None and row["ad_json"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reject_counts(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    con = duckdb.connect()
    polls = con.execute(f"SELECT DISTINCT poll_id, http_status, body FROM read_parquet('{base}/search_polls.parquet')").fetchall()

    def complete_object(body):
        if body is None:
            return False
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False
    search_rejected = sum(1 for _p, s, b in polls if s != 200 or not complete_object(b))
    details = con.execute(f"SELECT http_status, body FROM read_parquet('{base}/detail_responses.parquet')").fetchall()
    records = con.execute(f"SELECT value FROM read_parquet('{base}/topic_records.parquet')").fetchall()
    want = {"search": (len(polls), search_rejected),
            "detail": (len(details), sum(1 for s, b in details if expected_decode(s, b) is None)),
            "topic": (len(records), sum(1 for (v,) in records
                                        if decode_framed(None if v is None else bytes(v))[1]))}
    got = {r["source"]: (r["total"], r["rejected"]) for r in spark_rows(ingest.reject_counts_job(spark, base))}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_producer_publishes_passed_ads(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    polls = duckdb.sql(f"SELECT polled_at, body FROM read_parquet('{base}/search_polls.parquet') WHERE http_status = 200")
    seen = set()
    for polled_at, body in polls.fetchall():
        try:
            ids = json.loads(body)["result"]["search_result"]["ids"]
        except (TypeError, ValueError, KeyError):
            continue
        seen |= {(ad_id, normalize(polled_at)) for ad_id in ids if isinstance(ad_id, str)}
    want, last, best = [], {}, latest_details(base)
    for ad_id, at in sorted(seen):
        if ad_id not in last or at - last[ad_id] > dt.timedelta(hours=1):
            last[ad_id] = at
            if ad_id in best and re.fullmatch("-?[0-9]+", ad_id) and -2**31 <= int(ad_id) < 2**31:
                want.append({"key": int(ad_id).to_bytes(4, "big", signed=True).hex(),
                             "value": framed_ad(best[ad_id][2]).hex(), "passed_at": at})
    got = spark_rows(streams.producer_ingest_job(spark, base))
    assert want and same_rows(got, want), first_difference(got, want)


def test_ads_are_framed_once_however_often_they_pass(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    root = workspace(spark, "test-framed")
    details = spark.read.parquet(f"{base}/detail_responses.parquet")
    producer.producer_stream(spark, f"{base}/search_polls.parquet", details, root)
    producer.finish_producer(spark, details, root)
    framed = spark.read.parquet(f"{root}/details").select("requested_id", "value")
    assert framed.count() == framed.select("requested_id").distinct().count() > 0
    assert producer.published_records(spark, root).join(framed, "value", "left_anti").isEmpty()


def test_details_to_fetch(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    to_fetch = spark_rows(sightings.details_to_fetch_job(spark, base))
    passes = spark_rows(sightings.backfill_job(spark, base))
    accepted = {r["requested_id"] for r in spark_rows(ingest.decode_ads_job(spark, base))}
    assert sorted((r["ad_id"], r["observed_at"]) for r in to_fetch) == \
        sorted((r["ad_id"], r["observed_at"]) for r in passes if r["ad_id"] not in accepted)


def test_retain_latest_widens_and_handles_small_tables(spark):
    from pyspark.sql import functions as F
    from adwright.operators.ordering import retain_latest
    # Made-up rows with explicit sizes.
    rows = [(i, 10 * i) for i in range(1, 21)]
    df = spark.createDataFrame(rows, "seq long, size long")
    for guess in (1, 3, 256):
        kept = retain_latest(df, budget=570, size=F.col("size"), first_guess=guess).collect()
        assert [r.seq for r in sorted(kept, key=lambda r: r.rank)] == [20, 19, 18]
        everything = retain_latest(df, budget=10**9, size=F.col("size"), first_guess=guess).count()
        assert everything == 20
    empty = spark.createDataFrame([], "seq long, size long")
    assert retain_latest(empty, size=F.col("size")).count() == 0
