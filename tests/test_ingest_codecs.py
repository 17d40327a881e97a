"""Detail decoding and topic codecs against plain-Python versions."""

import json
import re

import duckdb
import pandas as pd
import pytest

from adwright.functions import avro
from adwright.functions.avro import decode_framed
from adwright.operators import ads
from adwright.plans import ingest
from adwright.schemas import AD_LEAVES
from tests.compare import spark_rows


def _typed(value, kind):
    if kind == "int":
        if isinstance(value, bool):
            return None
        if isinstance(value, int):
            return value if -2**31 <= value < 2**31 else None
        if isinstance(value, str) and re.fullmatch(r"[0-9]+", value):
            number = int(value)
            return number if number < 2**31 else None
        return None
    if kind == "bool":
        return value if isinstance(value, bool) else None
    return value if isinstance(value, str) else None


def expected_decode(status, body):
    """Plain-Python statement of the acceptance rules."""
    if status != 200 or body is None:
        return None
    text = body.strip(" \t\r\n")
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    out = {}
    for path, dtype, required in AD_LEAVES:
        kind = {"IntegerType()": "int", "BooleanType()": "bool"}.get(repr(dtype), "str")
        node = doc
        for part in path.split("."):
            node = node.get(part) if isinstance(node, dict) else None
        if node is None:
            if required:
                return None
            value = None
        else:
            value = _typed(node, kind)
            if value is None:
                return None
        parent = path.split(".")[0] if "." in path else None
        if parent:
            out.setdefault(parent, {})[path.split(".")[1]] = value
        else:
            out[path] = value
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_ads_matches_plain_rules(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = duckdb.connect().execute(
        f"SELECT fetch_id, http_status, body FROM read_parquet('{base}/detail_responses.parquet')").fetchall()
    want = {f: expected_decode(s, b) for f, s, b in rows}
    got = {r["fetch_id"]: json.loads(r["ad_json"]) for r in spark_rows(ingest.decode_ads_job(spark, base))}
    rejected = {r["fetch_id"]: r["reason"] for r in spark_rows(ingest.reject_bad_records_job(spark, base))}
    assert set(got) | set(rejected) == set(want)
    assert not set(got) & set(rejected)
    assert all(rejected.values())
    for fetch_id, ad in want.items():
        assert got.get(fetch_id) == ad, (fetch_id, rejected.get(fetch_id))


def test_decode_edge_payloads(spark):
    # Made-up payloads covering each acceptance rule.
    good = ('{"USD": "41049", "addDate": "2005-01-01 10:00:00", "soldDate": "null", "extra": [1],'
            ' "autoData": {"year": 2005, "isSold": false, "autoId": 1, "bodyId": 2, "raceInt": 232,'
            ' "fuelId": 1, "categoryId": 1, "gearBoxId": null}, "markId": 5, "modelId": 6,'
            ' "linkToView": "/a", "stateData": {"stateId": 1, "cityId": 2}}')
    cases = [
        (1, 200, "  " + good + "\n", True),
        (2, 200, good.replace('"isSold": false', '"isSold": "false"'), False),
        (3, 200, good.replace('"raceInt": 232', '"raceInt": 1.5'), False),
        (4, 200, good.replace('"raceInt": 232', '"raceInt": 3000000000'), False),
        (5, 200, good[:-10], False),
        (6, 404, good, False),
        (7, 200, None, False),
        (8, 200, good.replace('"markId": 5, ', ''), False),
        (9, 200, good.replace('"linkToView": "/a"', '"linkToView": 7'), False),
        (10, 200, good.replace('"USD": "41049"', '"USD": " 41049"'), False),
    ]
    df = spark.createDataFrame([(f, str(f), s, b) for f, s, b, _ in cases],
                               "fetch_id long, requested_id string, http_status int, body string")
    accepted = {r["fetch_id"]: json.loads(r["ad_json"]) for r in spark_rows(ads.decode_ads(df))}
    assert set(accepted) == {f for f, *_rest, ok in cases if ok}
    ad = accepted[1]
    assert ad["USD"] == 41049 and ad["soldDate"] == "null" and ad["autoData"]["gearBoxId"] is None
    assert len(ad) == 10 and len(ad["autoData"]) == 14 and len(ad["stateData"]) == 3


def avro_int(n):
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b, z = z & 0x7F, z >> 7
        out.append(b | 0x80 if z else b)
        if not z:
            return bytes(out)


def avro_string(s):
    data = s.encode("utf-8")
    return avro_int(len(data)) + data


def test_avro_spec_vectors():
    # Zigzag varints from the Avro specification.
    assert [avro_int(n).hex() for n in (0, -1, 1, -2, 2, -64, 64)] == \
        ["00", "01", "02", "03", "04", "7f", "8001"]


def framed_ad(doc):
    """The topic value of an ad: frame, schema id 7 and its leaves in Avro binary."""
    body = b""
    for path, dtype, required in AD_LEAVES:
        value = doc
        for part in path.split("."):
            value = value[part]
        if value is None:
            piece = None
        elif repr(dtype) == "BooleanType()":
            piece = b"\x01" if value else b"\x00"
        elif repr(dtype) == "IntegerType()":
            piece = avro_int(value)
        else:
            piece = avro_string(value)
        if not required:
            piece = b"\x00" if value is None else b"\x02" + piece
        body += piece
    return b"\x00\x00\x00\x00\x07" + body


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encode_matches_plain_encoder_and_round_trips(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    docs = {r["seq"]: r for r in spark_rows(spark.read.parquet(f"{base}/ad_documents.parquet"))}
    encoded = spark_rows(ingest.encode_topic_records_job(spark, base))
    assert len(encoded) == len(docs)
    for row in encoded:
        doc = docs[row["seq"]]
        value = bytes.fromhex(row["value"])
        assert value == framed_ad(doc)
        key = doc["autoData"]["autoId"]
        assert bytes.fromhex(row["key"]) == key.to_bytes(4, "big", signed=True)
        leaves, error = decode_framed(value)
        assert error is None and len(leaves) == 25


def test_decoder_rejects_corrupt_frames():
    good = b"\x00\x00\x00\x00\x07" + avro_int(1) + avro_string("x") + b"\x00"
    assert decode_framed(None)[1]
    assert decode_framed(b"{\"USD\": 1}")[1]
    assert decode_framed(b"\x00\x00\x00\x27\x0f")[1]
    assert decode_framed(good)[1]  # cut off after three leaves


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_documents(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    raw = duckdb.connect().execute(
        f"SELECT key, value, topic, partition, \"offset\", timestamp FROM read_parquet('{base}/topic_records.parquet')").fetchall()
    decodable = {}
    for key, value, tpc, part, off, ts in raw:
        leaves, error = decode_framed(None if value is None else bytes(value))
        if error is None:
            k = int.from_bytes(bytes(key), "big", signed=True) if key is not None and len(key) == 4 else None
            decodable[(part, off)] = (k, ts, tpc)
    got = spark_rows(ingest.decode_topic_records_job(spark, base))
    assert {(r["partition"], r["offset"]) for r in got} == set(decodable)
    assert all(r["key"] == decodable[(r["partition"], r["offset"])][0] for r in got)
    docs = spark_rows(ingest.to_documents_job(spark, base))
    assert len({d["_id"] for d in docs}) == len(docs) == len(decodable)
    assert all(re.fullmatch(r"[0-9a-f]{24}", d["_id"]) for d in docs)
    keyed = spark_rows(ingest.to_keyed_documents_job(spark, base))
    firsts = {}
    for (part, off), (k, ts, tpc) in decodable.items():
        if k is not None and k >= 0:
            cur = firsts.get(k)
            if cur is None or (ts, part, off) < cur:
                firsts[k] = (ts, part, off)
    assert {d["_id"]: (d["partition"], d["offset"]) for d in keyed} == \
        {f"{k:024d}": (v[1], v[2]) for k, v in firsts.items()}


def test_equal_values_are_decoded_once(monkeypatch):
    # Made-up values: none is a framed ad, so each gives an error.
    seen = []
    monkeypatch.setattr(avro, "decode_framed", lambda value: (seen.append(value), ([], f"bad {value}"))[1])
    decoded = avro.decode_framed_ads.func(pd.Series([b"a", None, b"b", b"a", None]))
    assert seen == [b"a", None, b"b"]
    assert list(decoded["error"]) == ["bad b'a'", "bad None", "bad b'b'", "bad b'a'", "bad None"]
