"""Predicates over nested ad documents.

Filters arrive as document-store style filter documents
(``{"autoData.year": {"$gte": 2015}}``), as the five-rule feed filter, or as
an export form of per-field texts. All of them become one Spark ``Column``
so the predicate stays inside whole-stage code generation and Catalyst can
push its simple parts into the Parquet scan, nested fields included.

Null handling follows the document store: a null or missing field fails
every comparison except ``$ne`` / ``$nin`` (which keep it) and
``$exists: false``. Every predicate built here is two-valued (never null),
so negation and ``$or`` compose without SQL's three-valued surprises.
"""

from __future__ import annotations

import logging
import re
from functools import reduce
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adwright.functions.ints import parse_int_text

log = logging.getLogger(__name__)


def _true() -> Column:
    return F.lit(True)


def _false() -> Column:
    return F.lit(False)


# ---------------------------------------------------------------- paths

def resolve_type(schema: T.StructType, path: str) -> T.DataType:
    """Type of a dotted path, matched case-sensitively; raises if absent."""
    current: T.DataType = schema
    for part in path.split("."):
        if not isinstance(current, T.StructType):
            raise ValueError(f"unknown field path: {path!r}")
        match = [f for f in current.fields if f.name == part]
        if not match:
            raise ValueError(f"unknown field path: {path!r}")
        current = match[0].dataType
    return current


def has_path(schema: T.StructType, path: str) -> bool:
    try:
        resolve_type(schema, path)
        return True
    except ValueError:
        return False


def path_col(path: str) -> Column:
    """Column for a dotted path, each segment quoted."""
    return F.col(".".join(f"`{p}`" for p in path.split(".")))


def _two_valued(c: Column, cond: Column) -> Column:
    """``cond`` (a comparison of ``c`` with non-null literals) made
    two-valued: false where ``c`` is null. Written as ``isnotnull(c) AND
    cond`` rather than ``coalesce(cond, false)`` so both parts stay simple
    predicates the Parquet scan can apply."""
    return c.isNotNull() & cond


# ---------------------------------------------------------------- literals

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def _compatible(dtype: T.DataType, value) -> bool:
    """Whether a JSON value can equal a column of this type (no coercion)."""
    if isinstance(dtype, T.BooleanType):
        return isinstance(value, bool)
    if isinstance(dtype, _NUMERIC):
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if isinstance(dtype, T.StringType):
        return isinstance(value, str)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return isinstance(value, (str, datetime))
    return False


def _lit(dtype: T.DataType, value) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)) and isinstance(value, str):
        return F.lit(parse_instant(value))
    return F.lit(value)


def parse_instant(text: str) -> datetime:
    """ISO-8601 instant; an offset in the text counts, none means UTC."""
    moment = datetime.fromisoformat(text.strip().replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


# ---------------------------------------------------------------- operators

def _equals(c: Column, dtype: T.DataType, value) -> Column:
    if value is None:
        return c.isNull()
    if not _compatible(dtype, value):
        return _false()
    return _two_valued(c, c == _lit(dtype, value))


def _in(c: Column, dtype: T.DataType, values) -> Column:
    if not isinstance(values, (list, tuple)):
        raise ValueError("$in and $nin take a list")
    keep = [v for v in dict.fromkeys(values)
            if v is not None and _compatible(dtype, v)]
    cond = _two_valued(c, c.isin([_lit(dtype, v) for v in keep])) if keep else _false()
    if any(v is None for v in values):
        cond = cond | c.isNull()
    return cond


def _compare(c: Column, dtype: T.DataType, op: str, value) -> Column:
    if value is None or not _compatible(dtype, value):
        return _false()
    lit = _lit(dtype, value)
    cond = {"$gt": c > lit, "$gte": c >= lit, "$lt": c < lit, "$lte": c <= lit}[op]
    return _two_valued(c, cond)


def _regex(c: Column, dtype: T.DataType, pattern, options: str = "") -> Column:
    if not isinstance(dtype, T.StringType):
        return _false()
    flags = "".join(f for f in options if f in "imsx")
    if flags:
        pattern = f"(?{flags}){pattern}"
    return _two_valued(c, c.rlike(pattern))


_FIELD_OPS = {"$eq", "$ne", "$gt", "$gte", "$lt", "$lte", "$in", "$nin",
              "$exists", "$regex", "$options", "$not"}


def _field_condition(schema: T.StructType, path: str, spec) -> Column:
    dtype = resolve_type(schema, path)
    c = path_col(path)
    if isinstance(spec, dict) and spec and all(k.startswith("$") for k in spec):
        parts = []
        for op, arg in spec.items():
            if op not in _FIELD_OPS:
                raise ValueError(f"unsupported operator {op!r} on {path!r}")
            if op == "$eq":
                parts.append(_equals(c, dtype, arg))
            elif op == "$ne":
                parts.append(~_equals(c, dtype, arg))
            elif op in ("$gt", "$gte", "$lt", "$lte"):
                parts.append(_compare(c, dtype, op, arg))
            elif op == "$in":
                parts.append(_in(c, dtype, arg))
            elif op == "$nin":
                parts.append(~_in(c, dtype, arg))
            elif op == "$exists":
                parts.append(c.isNotNull() if arg else c.isNull())
            elif op == "$regex":
                parts.append(_regex(c, dtype, arg, spec.get("$options", "")))
            elif op == "$not":
                parts.append(~_field_condition(schema, path, arg))
        return reduce(lambda a, b: a & b, parts, _true())
    if isinstance(spec, dict):
        if any(k.startswith("$") for k in spec):
            raise ValueError(f"cannot mix operators and fields under {path!r}")
        # An embedded document: match each of its fields under this path.
        return reduce(lambda a, b: a & b,
                      [_field_condition(schema, f"{path}.{k}", v) for k, v in spec.items()],
                      _true())
    if isinstance(spec, (list, tuple)):
        raise ValueError(f"array equality is not supported on {path!r}")
    return _equals(c, dtype, spec)


def document_predicate(schema: T.StructType, doc: dict | None) -> Column:
    """Compile a filter document into one two-valued predicate.

    Top-level entries are ANDed and ``{}`` keeps every row. Supported:
    implicit equality, ``$eq $ne $gt $gte $lt $lte $in $nin $exists $regex
    $not`` on fields, and ``$and $or $nor`` over sub-documents. Any other
    operator, or a path the schema does not hold, raises ``ValueError``.
    """
    if not doc:
        return _true()
    if not isinstance(doc, dict):
        raise ValueError("a filter document must be a mapping")
    parts = []
    for key, spec in doc.items():
        if key in ("$and", "$or", "$nor"):
            if not isinstance(spec, (list, tuple)) or not spec:
                raise ValueError(f"{key} takes a non-empty list")
            subs = [document_predicate(schema, s) for s in spec]
            if key == "$and":
                parts.append(reduce(lambda a, b: a & b, subs))
            elif key == "$or":
                parts.append(reduce(lambda a, b: a | b, subs))
            else:
                parts.append(~reduce(lambda a, b: a | b, subs))
        elif key.startswith("$"):
            raise ValueError(f"unsupported operator {key!r}")
        else:
            parts.append(_field_condition(schema, key, spec))
    return reduce(lambda a, b: a & b, parts)


def filter_document(df: DataFrame, doc: dict | None) -> DataFrame:
    """Rows of ``df`` that match a filter document."""
    return df.where(document_predicate(df.schema, doc))


# ---------------------------------------------------------------- simple filters

def filter_equals(df: DataFrame, path: str, value) -> DataFrame:
    """Exact, case-sensitive match on a top-level or dotted path."""
    return filter_document(df, {path: value})


def filter_in(df: DataFrame, path: str, values: list) -> DataFrame:
    """Value is one of a list; a null member also admits null values."""
    return filter_document(df, {path: {"$in": list(values)}})


def filter_not_equal(df: DataFrame, path: str, value) -> DataFrame:
    """Excludes one value and keeps nulls."""
    return filter_document(df, {path: {"$ne": value}})


def filter_not_in(df: DataFrame, path: str, values: list) -> DataFrame:
    """Excludes a list and keeps nulls (unless the list holds null)."""
    return filter_document(df, {path: {"$nin": list(values)}})


def filter_bounds(df: DataFrame, bounds: dict[str, dict]) -> DataFrame:
    """Inclusive ``$gte`` / ``$lte`` bounds per path; 0 is a real bound."""
    doc = {}
    for path, spec in bounds.items():
        unknown = set(spec) - {"$gte", "$lte"}
        if unknown:
            raise ValueError(f"bounds take only $gte and $lte, got {sorted(unknown)}")
        doc[path] = {k: v for k, v in spec.items() if v is not None}
    return filter_document(df, doc)


def range_bounds(bounds) -> tuple[int, int] | None:
    """Two integer bounds from texts or integers; None drops the range.

    A list shorter than two raises. A bound that is not a plain integer
    drops the whole range, with a warning.
    """
    if not isinstance(bounds, (list, tuple)):
        log.warning("range %r is not a pair; ignored", bounds)
        return None
    if len(bounds) < 2:
        raise ValueError(f"a range needs two bounds, got {bounds!r}")
    lo, hi = parse_int_text(bounds[0]), parse_int_text(bounds[1])
    if lo is None or hi is None:
        log.warning("range %r has a non-integer bound; dropped", bounds)
        return None
    return lo, hi


def range_predicate(path: str, bounds) -> Column:
    parsed = range_bounds(bounds)
    if parsed is None:
        return _true()
    lo, hi = parsed
    if lo > hi:
        return _false()
    c = path_col(path)
    return _two_valued(c, (c >= lo) & (c <= hi))


def filter_range(df: DataFrame, path: str, bounds) -> DataFrame:
    """Inclusive range from two integer texts; a bad bound drops the range."""
    resolve_type(df.schema, path)
    return df.where(range_predicate(path, bounds))


def filter_created_after(df: DataFrame, instant: str, column: str = "createdAt") -> DataFrame:
    """Rows whose timestamp is at or after an ISO-8601 instant."""
    c = F.col(column)
    return df.where(_two_valued(c, c >= F.lit(parse_instant(instant))))


# ---------------------------------------------------------------- feed filter

FEED_RULES = {
    "excludedVendors": "markNameEng",
    "excludedModels": "modelNameEng",
    "yearRange": "autoData.year",
    "priceRange": "USD",
    "raceRange": "autoData.raceInt",
}


def feed_predicate(rules: dict | None) -> Column:
    """The five-rule feed filter as one predicate.

    ``excludedVendors`` / ``excludedModels`` drop exact matches on the make
    and model names; a single text acts as a one-item list, any other type
    is ignored, and null names are never dropped (unless the list holds
    null). ``yearRange``, ``priceRange`` and ``raceRange`` keep values
    between two integer texts inclusive; mileage stays in thousands of km.
    Other keys are ignored.
    """
    rules = rules or {}
    parts = []
    for key in ("excludedVendors", "excludedModels"):
        if key not in rules:
            continue
        value = rules[key]
        if isinstance(value, str):
            value = [value]
        if isinstance(value, (list, tuple)):
            c = path_col(FEED_RULES[key])
            texts = [v for v in value if isinstance(v, str)]
            cond = c.isNull() | ~c.isin(texts) if texts else _true()
            if any(v is None for v in value):
                cond = cond & c.isNotNull()
            parts.append(cond)
        else:
            log.warning("%s of type %s ignored", key, type(value).__name__)
    for key in ("yearRange", "priceRange", "raceRange"):
        if key in rules and rules[key] is not None:
            parts.append(range_predicate(FEED_RULES[key], rules[key]))
    return reduce(lambda a, b: a & b, parts, _true())


def filter_feed(df: DataFrame, rules: dict | None) -> DataFrame:
    """Rows that pass the feed filter; works on batch and streaming frames."""
    return df.where(feed_predicate(rules))


# ---------------------------------------------------------------- export form

def _form_path(schema: T.StructType, key: str) -> str | None:
    if has_path(schema, key):
        return key
    dotted = key.replace("_", ".")
    return dotted if has_path(schema, dotted) else None


def _form_literal(dtype: T.DataType, text: str):
    """Convert form text to the column's type; a marker when impossible."""
    if isinstance(dtype, T.StringType):
        return text
    text = text.strip()
    if isinstance(dtype, T.BooleanType):
        return {"true": True, "false": False}.get(text.lower(), _NO_MATCH)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else _NO_MATCH
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        try:
            return float(text)
        except ValueError:
            return _NO_MATCH
    return text


_NO_MATCH = object()


def form_to_query(schema: T.StructType, form: dict[str, str],
                  ticked: list[str]) -> tuple[dict, dict]:
    """Turn an export form into a filter document and a projection.

    Blank values are skipped. A key ending ``_min`` / ``_max`` bounds the
    path before the suffix, inclusively. Text holding a comma is a list of
    trimmed items; other text is equality. A key names a path by its exact
    name when one exists, else with every ``_`` read as a dot. Literals take
    the column's type, so ``'10'`` matches an integer 10. Ticked leaves
    form an inclusion projection.
    """
    doc: dict = {}
    for key, value in form.items():
        if value is None or not str(value).strip():
            continue
        value = str(value)
        path = _form_path(schema, key)
        bound = None
        if path is None and (key.endswith("_min") or key.endswith("_max")):
            path = _form_path(schema, key[:-4])
            bound = "$gte" if key.endswith("_min") else "$lte"
        if path is None:
            raise ValueError(f"form field {key!r} names no path")
        dtype = resolve_type(schema, path)
        if bound:
            lit = _form_literal(dtype, value)
            spec = {"$in": []} if lit is _NO_MATCH else {bound: lit}
        elif "," in value:
            items = [_form_literal(dtype, v.strip()) for v in value.split(",") if v.strip()]
            spec = {"$in": [v for v in items if v is not _NO_MATCH]}
        else:
            lit = _form_literal(dtype, value)
            spec = {"$in": []} if lit is _NO_MATCH else {"$eq": lit}
        merged = doc.setdefault(path, {})
        if "$in" in merged and "$in" in spec:
            spec = {"$in": [v for v in spec["$in"] if v in merged["$in"]]}
        merged.update(spec)
    projection = {path: 1 for path in ticked}
    return doc, projection
