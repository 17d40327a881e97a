"""JSON rendering and sizing of ad documents, all JVM-side.

``to_json`` writes compact JSON: no white space, keys in struct order, only
quote, backslash and control characters escaped, non-ASCII text and ``/``
left as they are. By default it omits null fields, which is how a document
store keeps them; ``full_json`` keeps them as explicit nulls instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adwright.schemas import AD_FIELDS


def compact_json(col: Column) -> Column:
    """Compact JSON of a struct with null fields omitted."""
    return F.to_json(col)


def full_json(col: Column) -> Column:
    """Compact JSON of a struct with null fields written as null."""
    return F.to_json(col, {"ignoreNullFields": "false"})


def json_bytes(col: Column) -> Column:
    """UTF-8 byte length of the compact JSON of a struct."""
    return F.octet_length(compact_json(col)).cast("bigint")


def ad_struct(df: DataFrame | None = None) -> Column:
    """The 25-leaf ad of a stored document as one struct, in schema order."""
    return F.struct(*[F.col(f"`{name}`") for name in AD_FIELDS])


def document_struct(with_id: bool = True) -> Column:
    """``_id`` followed by the ad fields: the stored form of a document."""
    cols = ([F.col("_id")] if with_id else []) + [F.col(f"`{n}`") for n in AD_FIELDS]
    return F.struct(*cols)


def document_bytes() -> Column:
    """Size of a stored document: UTF-8 length of its compact JSON."""
    return json_bytes(document_struct())


_LAST = "end of the text"


def parse_json_value(text: Column) -> Column:
    """Variant of a text holding exactly one complete JSON value, else null.

    ``try_parse_json`` alone reads the first value and ignores what follows.
    Here the text becomes the first element of a list that a marker closes, so
    cut-off text, a second value or trailing characters break the list's shape.
    The parse is evaluated once per row.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_LAST}"]')))
    return F.transform(F.array(listed), lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "string") == _LAST) & F.try_variant_get(v, "$[2]", "variant").isNull(),
        F.try_variant_get(v, "$[0]", "variant")))[0]


def parse_json_object(text: Column) -> Column:
    """Variant of a text holding exactly one complete JSON object, else null."""
    return F.transform(F.array(parse_json_value(text)), lambda v: F.when(
        F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), v))[0]


def with_evaluated_once(df: DataFrame, col: Column, name: str) -> DataFrame:
    """Add ``col`` as column ``name``, computed once per row.

    Catalyst inlines an expression into every later reference when it
    collapses projections, and rewrites field reads of ``from_json`` into
    one narrowed parse per field. For a parse read by dozens of fields that
    means dozens of parses per row. Producing the value through a one-row
    ``inline`` keeps it a plain column that later projections only read.
    """
    return df.select("*", F.inline(F.array(F.struct(col.alias(name)))))
