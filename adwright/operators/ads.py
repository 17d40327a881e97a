"""Strict decoding of ad detail payloads and the detail lookup.

A detail payload is a wide JSON object; only the 25 ad leaves are read and
every other key is ignored. A payload is accepted when it is one complete
JSON object (surrounding white space aside), the response status is 200,
every required leaf is present and non-null, and every leaf has its type:

* integers: a JSON integer, or a string of decimal digits, within 32-bit
  range (fractions, exponents and out-of-range values reject);
* booleans: JSON ``true`` / ``false`` only (the string ``"false"`` rejects);
* text: JSON strings only (``"null"`` stays that text).

The body is parsed once with each leaf read as a variant, so its JSON type
stays visible; the checks then run JVM-side on each leaf's JSON text.
Rejected responses keep a reason naming the first problem found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adwright.functions.ints import INT32_MAX, INT32_MIN, digits_to_int
from adwright.functions.json import full_json, parse_json_object, with_evaluated_once
from adwright.schemas import AD_LEAVES


def _payload_schema() -> str:
    """``from_json`` schema reading each ad leaf as a variant."""
    top: list[str] = []
    nested: dict[str, list[str]] = {}
    for path, _dtype, _required in AD_LEAVES:
        if "." in path:
            parent, child = path.split(".")
            if parent not in nested:
                nested[parent] = []
                top.append(parent)
            nested[parent].append(f"`{child}`: VARIANT")
        else:
            top.append(path)
    fields = [f"`{n}` STRUCT<{', '.join(nested[n])}>" if n in nested else f"`{n}` VARIANT"
              for n in top]
    return ", ".join(fields + ["`_corrupt` STRING"])


PAYLOAD_SCHEMA = _payload_schema()


def _int_value(raw: Column, json: Column) -> Column:
    number = F.when(F.schema_of_variant(raw) == "BIGINT", F.try_variant_get(raw, "$", "bigint"))
    from_number = F.when(number.between(INT32_MIN, INT32_MAX), number.cast("int"))
    text = F.when(json.startswith('"'), F.try_variant_get(raw, "$", "string"))
    return F.coalesce(from_number, digits_to_int(text))


def _text_value(raw: Column, json: Column) -> Column:
    return F.when(json.startswith('"'), F.try_variant_get(raw, "$", "string"))


def _bool_value(raw: Column, json: Column) -> Column:
    return F.when(json == "true", F.lit(True)).when(json == "false", F.lit(False))


_KINDS = {"IntegerType()": (_int_value, "not a 32-bit integer"),
          "StringType()": (_text_value, "not a string"),
          "BooleanType()": (_bool_value, "not a boolean")}


def _checked(paths: list[tuple[str, bool]], read, wrong: str) -> Column:
    """``value`` and ``problem`` of same-typed leaves, as one array.

    The leaves are checked over an array of their raw variants, so each check's
    expression exists once however many leaves share the type. A leaf's JSON
    type shows in the shape of its JSON text (a quote, digits, ``true``,
    ``null``), which is cheaper to test than describing the variant's type.
    Text and value are made in transforms of their own, so once per leaf.
    """
    leaves = F.array(*[F.struct(F.col("_p." + path).alias("raw"), F.lit(path).alias("name"), F.lit(required).alias("required"))
                       for path, required in paths])
    texts = F.transform(leaves, lambda leaf: F.struct(
        leaf["raw"].alias("raw"), F.nullif(F.to_json(leaf["raw"]), F.lit("null")).alias("json"),
        leaf["name"].alias("name"), leaf["required"].alias("required")))
    values = F.transform(texts, lambda leaf: F.struct(
        F.when(leaf["json"].isNotNull(), read(leaf["raw"], leaf["json"])).alias("value"),
        leaf["json"].isNull().alias("absent"), leaf["name"].alias("name"), leaf["required"].alias("required")))

    def problem(leaf: Column) -> Column:
        return (F.when(leaf["absent"] & leaf["required"], F.concat(leaf["name"], F.lit(" missing or null")))
                .when(~leaf["absent"] & leaf["value"].isNull(), F.concat(leaf["name"], F.lit(f" {wrong}"))))
    return F.transform(values, lambda leaf: F.struct(leaf["value"].alias("value"), problem(leaf).alias("problem")))


def decode_details(details: DataFrame) -> DataFrame:
    """Every response with its decoded ``ad`` struct and a ``reason``.

    The body is parsed once, with only the 25 ad leaves read (each as a
    variant, so its JSON type stays visible); every other key is skipped by
    the parser. ``reason`` is null exactly for accepted responses; ``ad``
    is null for rejected ones. Input columns are kept.
    """
    text = F.trim(F.col("body"), F.lit(" \t\r\n"))
    parsed = with_evaluated_once(details, F.from_json(
        text, PAYLOAD_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}), "_p")
    complete = (F.col("_p").isNotNull() & F.col("_p._corrupt").isNull()
                & text.startswith("{") & parse_json_object(F.col("body")).isNotNull())
    parsed = parsed.withColumn("_ok", complete)
    groups: dict[str, list[tuple[str, bool]]] = {}
    for path, dtype, required in AD_LEAVES:
        groups.setdefault(repr(dtype), []).append((path, required))
    checks = []
    for kind, paths in groups.items():
        checks.append(_checked(paths, *_KINDS[kind]).alias(kind[:-6]))
    checked = with_evaluated_once(parsed, F.struct(*checks), "_l")
    values = {}
    for kind, paths in groups.items():
        for i, (path, _required) in enumerate(paths):
            values[path] = F.col(f"_l.{kind[:-6]}")[i]["value"]
    found = F.flatten(F.array(*[F.col(f"_l.{kind[:-6]}.problem") for kind in groups]))
    first_problem = F.try_element_at(F.filter(found, lambda p: p.isNotNull()), F.lit(1))
    status = F.col("http_status")
    reason = (F.when(status.isNull() | (status != 200),
                     F.concat(F.lit("http status "), F.coalesce(status.cast("string"), F.lit("null"))))
              .when(F.col("body").isNull(), F.lit("empty body"))
              .when(~F.col("_ok"), F.lit("body is not one complete JSON object"))
              .otherwise(first_problem))
    ordered = {path: values[path] for path, _t, _r in AD_LEAVES}
    return (checked.withColumn("reason", reason)
            .withColumn("ad", F.when(F.col("reason").isNull(), _nest(ordered)))
            .drop("_p", "_ok", "_l"))


def _nest(values: dict[str, Column]) -> Column:
    top: list[tuple[str, Column | None]] = []
    groups: dict[str, list[Column]] = {}
    for path, value in values.items():
        if "." in path:
            parent, child = path.split(".")
            if parent not in groups:
                groups[parent] = []
                top.append((parent, None))
            groups[parent].append(value.alias(child))
        else:
            top.append((path, value))
    return F.struct(*[(F.struct(*groups[n]) if c is None else c).alias(n) for n, c in top])


def decode_ads(details: DataFrame) -> DataFrame:
    """Accepted responses: ``fetch_id, requested_id, ad_json`` (all 25 leaves)."""
    decoded = decode_details(details.select("fetch_id", "requested_id", "http_status", "body"))
    return (decoded.where(F.col("reason").isNull())
            .select("fetch_id", "requested_id", full_json(F.col("ad")).alias("ad_json")))


def reject_bad_records(details: DataFrame) -> DataFrame:
    """Rejected responses with a reason: ``fetch_id, requested_id, http_status,
    reason``. Accepted and rejected rows partition the input."""
    decoded = decode_details(details.select("fetch_id", "requested_id", "http_status", "body"))
    return (decoded.where(F.col("reason").isNotNull())
            .select("fetch_id", "requested_id", "http_status", "reason"))


def latest_accepted(details: DataFrame) -> DataFrame:
    """Per requested id, the accepted response with the latest ``fetched_at``
    (ties to the larger ``fetch_id``): ``requested_id, fetch_id, ad``.

    A partial aggregation: an id fetched many times collapses map-side.
    """
    decoded = decode_details(details.select("fetch_id", "requested_id", "fetched_at",
                                            "http_status", "body"))
    order = F.struct("fetched_at", "fetch_id")
    return (decoded.where(F.col("reason").isNull())
            .groupBy("requested_id")
            .agg(F.max_by(F.struct("fetch_id", "ad"), order).alias("_d"))
            .select("requested_id", "_d.fetch_id", "_d.ad"))


def lookup_details(ids: DataFrame, details: DataFrame) -> DataFrame:
    """Attach the latest accepted detail to each distinct id text.

    ``id_int`` is the id as a 32-bit integer when it is ASCII digits with an
    optional leading minus, within range; the match is on the requested id
    text, not the payload's own ``autoId``.
    """
    distinct_ids = ids.select("ad_id").distinct()
    found = latest_accepted(details)
    joined = distinct_ids.join(found, distinct_ids["ad_id"] == found["requested_id"], "left")
    return joined.select("ad_id", digits_to_int(F.col("ad_id"), allow_minus=True).alias("id_int"),
                         "fetch_id", full_json(F.col("ad")).alias("ad_json"))
