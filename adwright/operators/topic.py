"""Ad topic records: encode, decode and turn into stored documents.

A topic record has a 4-byte big-endian key (the ad id) and a framed Avro
value (see ``functions.avro``). Decoding keeps only values that decode
completely under the registered ad schema; corrupt and foreign messages
yield no ad and are reported with a reason instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwright.functions.avro import (bytes_to_int32, decode_framed_ads, int32_bytes,
                                     nest_decoded, with_encoded_ad)
from adwright.functions.json import compact_json, full_json
from adwright.schemas import AD_FIELDS
from adwright.session import ship_package


def encode_topic_records(documents: DataFrame) -> DataFrame:
    """Stored ads as topic records: ``seq, key, value``.

    The key is ``autoData.autoId`` as 4 big-endian bytes; the value is the
    framed Avro binary ad.
    """
    keyed = documents.withColumn("key", int32_bytes(F.col("autoData.autoId")))
    return with_encoded_ad(keyed, "value").select("seq", "key", "value")


def decode_records(records: DataFrame) -> DataFrame:
    """Every record with ``ad`` (null when undecodable), ``error`` and the
    key as ``key_int`` (null unless exactly 4 bytes)."""
    ship_package(records.sparkSession)
    decoded = records.withColumn("_d", decode_framed_ads(F.col("value")))
    return (decoded.withColumn("ad", nest_decoded(F.col("_d")))
            .withColumn("error", F.col("_d.error"))
            .withColumn("key_int", bytes_to_int32(F.col("key")))
            .drop("_d"))


def decode_topic_records(records: DataFrame) -> DataFrame:
    """Decodable records: ``partition, offset, key, ad_json``."""
    decoded = decode_records(records.select("key", "value", "partition", "offset"))
    return (decoded.where(F.col("error").isNull())
            .select("partition", "offset", F.col("key_int").alias("key"),
                    full_json(F.col("ad")).alias("ad_json")))


def record_id(topic, partition, offset):
    """24 lower-case hex digits, unique per (topic, partition, offset) and
    the same on every rerun."""
    position = F.concat_ws("/", topic, partition.cast("string"), offset.cast("string"))
    return F.substring(F.sha2(position, 256), 1, 24)


def to_documents(records: DataFrame) -> DataFrame:
    """Each decodable record as a document with a fresh, stable ``_id``.

    A re-sent ad becomes a new document. ``document`` is the compact JSON
    of the ad, null fields omitted.
    """
    decoded = decode_records(records.select("key", "value", "topic", "partition", "offset", "timestamp"))
    return (decoded.where(F.col("error").isNull())
            .select(record_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("_id"),
                    "partition", "offset", compact_json(F.col("ad")).alias("document"),
                    "topic", "timestamp", "ad"))


def keyed_id(key_int) -> F.Column:
    """The key in decimal, zero-padded to 24 digits; null for invalid keys."""
    return F.when(key_int >= 0, F.format_string("%024d", key_int))


def to_keyed_documents(records: DataFrame) -> DataFrame:
    """Each decodable record with a valid key as a document keyed by it.

    Null, non-4-byte or negative keys yield no row. When records share an
    ``_id`` only the first by ``(timestamp, partition, offset)`` is kept; a
    partial aggregation, so a key repeated by producer retries collapses
    map-side.
    """
    decoded = decode_records(records.select("key", "value", "topic", "partition", "offset",
                                            "timestamp"))
    valid = (decoded.where(F.col("error").isNull())
             .withColumn("_id", keyed_id(F.col("key_int")))
             .where(F.col("_id").isNotNull()))
    order = F.struct("timestamp", "partition", "offset")
    first = F.min_by(F.struct("partition", "offset", "topic", "timestamp", "ad"), order).alias("_f")
    return (valid.groupBy("_id").agg(first)
            .select("_id", "_f.partition", "_f.offset", compact_json(F.col("_f.ad")).alias("document"),
                    "_f.topic", "_f.timestamp", "_f.ad"))


def topic_rejects(records: DataFrame, keyed: bool = False) -> DataFrame:
    """Records kept out of the store, with the reason: ``topic, partition, offset, reason``.

    Those are the undecodable ones and, where the key gives the ``_id``
    (``keyed``), those whose key is null, negative or not 4 bytes long.
    """
    decoded = decode_records(records.select("key", "value", "topic", "partition", "offset"))
    bad_key = F.when(keyed_id(F.col("key_int")).isNull() & F.lit(keyed), "invalid key")
    return (decoded.select("topic", "partition", "offset", F.coalesce("error", bad_key).alias("reason"))
            .where(F.col("reason").isNotNull()))


def ads_not_archived(records: DataFrame, archive: DataFrame) -> DataFrame:
    """The distinct ads on the topic that equal no archived one: ``topic, partition, offset, ad_json, ad``.

    Ads are equal if all their fields are, nulls included; the record is the
    ad's first by timestamp, partition and offset.
    """
    decoded = decode_records(records.select("key", "value", "topic", "partition", "offset", "timestamp"))
    first = F.min_by(F.struct("topic", "partition", "offset", "ad"), F.struct("timestamp", "partition", "offset"))
    sent = decoded.where(F.col("error").isNull()).groupBy(full_json(F.col("ad")).alias("ad_json")).agg(first.alias("_f"))
    stored = archive.select(full_json(F.struct(*AD_FIELDS)).alias("ad_json"))
    return sent.join(stored, "ad_json", "left_anti").select("_f.topic", "_f.partition", "_f.offset", "ad_json", "_f.ad")


def audit_keyed_ingest(records: DataFrame) -> DataFrame:
    """What keyed ingest does with each record: ``topic, partition, offset, outcome, _id``.

    ``bad_value`` and ``bad_key`` records are kept out of the store, as are
    ``repeated`` ones, whose key an earlier record (by timestamp, partition and
    offset) already has; the others are ``stored``.
    """
    place = F.struct("timestamp", "partition", "offset")
    decoded = (decode_records(records.select("key", "value", "topic", "partition", "offset", "timestamp"))
               .select("topic", "partition", "offset", place.alias("place"), "error",
                       F.when(F.col("error").isNull(), keyed_id(F.col("key_int"))).alias("_id")))
    firsts = decoded.where("_id is not null").groupBy("_id").agg(F.min("place").alias("first"))
    outcome = (F.when(F.col("error").isNotNull(), "bad_value").when(F.col("_id").isNull(), "bad_key")
               .when(F.col("place") != F.col("first"), "repeated").otherwise("stored"))
    return decoded.join(firsts, "_id", "left").select("topic", "partition", "offset", outcome.alias("outcome"), "_id")
