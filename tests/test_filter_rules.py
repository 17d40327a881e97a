"""Filter and projection rules on small made-up rows, including a
property test of filter documents against a plain-Python matcher."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adwright.operators import filters, projection

SCHEMA = "id int, name string, price int, info struct<year:int,fuel:string>"

# Made-up rows with nulls at every level.
ROWS = [
    (1, "orvik", 100, (2010, "Diesel")),
    (2, "Talmar", None, (2018, None)),
    (3, None, 15000, (None, "Gas")),
    (4, "orvik ", 0, None),
    (5, "pexa", 50001, (2020, "Gas/Petrol")),
    (6, None, None, None),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def value_of(row, path):
    value = {"id": row[0], "name": row[1], "price": row[2],
             "info": None if row[3] is None else {"year": row[3][0], "fuel": row[3][1]}}
    for part in path.split("."):
        value = None if value is None else value.get(part)
    return value


def matches(row, doc):
    """Plain-Python statement of the filter-document semantics."""
    for key, spec in doc.items():
        if key == "$or":
            if not any(matches(row, d) for d in spec):
                return False
            continue
        if key == "$and":
            if not all(matches(row, d) for d in spec):
                return False
            continue
        v = value_of(row, key)
        if not isinstance(spec, dict):
            spec = {"$eq": spec}
        for op, arg in spec.items():
            ok = {
                "$eq": lambda: v == arg if arg is not None else v is None,
                "$ne": lambda: not (v == arg if arg is not None else v is None),
                "$gt": lambda: v is not None and v > arg,
                "$gte": lambda: v is not None and v >= arg,
                "$lt": lambda: v is not None and v < arg,
                "$lte": lambda: v is not None and v <= arg,
                "$in": lambda: (v is None and None in arg) or (v is not None and v in arg),
                "$nin": lambda: not ((v is None and None in arg) or (v is not None and v in arg)),
                "$exists": lambda: (v is not None) == arg,
                "$regex": lambda: v is not None and re.search(arg, v) is not None,
            }[op]()
            if not ok:
                return False
    return True


def ids(df):
    return sorted(r.id for r in df.collect())


NUMBERS = st.sampled_from([0, 100, 2010, 2018, 15000, 50000])
TEXTS = st.sampled_from(["orvik", "Talmar", "talmar", "pexa", "orvik ", "Gas"])
FIELD_SPECS = st.one_of(
    st.tuples(st.just("price"), st.sampled_from(["$gt", "$gte", "$lt", "$lte", "$ne"]), NUMBERS),
    st.tuples(st.just("info.year"), st.sampled_from(["$gt", "$lte", "$eq", "$ne"]), NUMBERS),
    st.tuples(st.just("name"), st.sampled_from(["$eq", "$ne"]), TEXTS),
    st.tuples(st.just("name"), st.sampled_from(["$in", "$nin"]),
              st.lists(st.one_of(TEXTS, st.none()), min_size=1, max_size=3)),
    st.tuples(st.just("info.fuel"), st.just("$regex"), st.sampled_from(["^Gas", "sel$", "a"])),
    st.tuples(st.sampled_from(["name", "info.fuel", "info"]), st.just("$exists"), st.booleans()),
)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.lists(FIELD_SPECS, min_size=1, max_size=3), use_or=st.booleans())
def test_filter_document_matches_plain_matcher(rows, parts, use_or):
    docs = [{path: {op: arg}} for path, op, arg in parts]
    doc = {"$or": docs} if use_or else {k: v for d in docs for k, v in d.items()}
    want = sorted(r[0] for r in ROWS if matches(r, doc))
    assert ids(filters.filter_document(rows, doc)) == want


def test_unknown_operator_or_path_raises(rows):
    with pytest.raises(ValueError):
        filters.filter_document(rows, {"price": {"$mod": [2, 0]}})
    with pytest.raises(ValueError):
        filters.filter_document(rows, {"Price": 1})
    with pytest.raises(ValueError):
        filters.filter_document(rows, {"$where": "1"})


def test_range_rules(rows):
    assert ids(filters.filter_range(rows, "price", ["0", "15000"])) == [1, 3, 4]
    assert ids(filters.filter_range(rows, "price", [" 0", "15000"])) == [1, 2, 3, 4, 5, 6]
    assert ids(filters.filter_range(rows, "price", ["5e1", "9"])) == [1, 2, 3, 4, 5, 6]
    assert ids(filters.filter_range(rows, "price", ["15000", "0"])) == []
    assert ids(filters.filter_range(rows, "price", [0, 100])) == [1, 4]
    with pytest.raises(ValueError):
        filters.filter_range(rows, "price", ["1"])


def test_feed_rules_keep_null_names(spark):
    df = spark.createDataFrame(
        [(1, "a", "m", 100, (2010, 50)), (2, None, None, 100, (2010, 50)),
         (3, "b", "m", 100, (None, 50)), (4, "a", "x", 100, (2010, 50))],
        "seq int, markNameEng string, modelNameEng string, USD int, autoData struct<year:int,raceInt:int>")
    rules = {"excludedVendors": "a", "excludedModels": ["x"], "yearRange": ["2000", "2020"],
             "priceRange": ["0", "200"], "raceRange": ["0", "bad"], "other": 1}
    assert sorted(r.seq for r in filters.filter_feed(df, rules).collect()) == [2]


def test_projection_rules(rows):
    assert projection.project(rows, {"price": 1, "info.year": 1}).columns == ["price", "info"]
    kept = {r.id: r for r in projection.project(rows, {"id": 1, "info.year": 1}).collect()}
    assert kept[4].info is None and kept[3].info.year is None
    assert projection.project(rows, {"info.year": 0, "info.fuel": 0}).columns == ["id", "name", "price"]
    assert projection.project(rows, {}).columns == ["id", "name", "price", "info"]
    with pytest.raises(ValueError):
        projection.project(rows, {"price": 1, "name": 0})
    with pytest.raises(ValueError):
        projection.project(rows, {"missing": 0})


def test_form_types_literals_and_lists(rows):
    doc, proj = filters.form_to_query(rows.schema, {"name": "orvik, pexa ", "price_min": "50",
                                                    "info_year": "2020", "price_max": " "},
                                      ["name"])
    assert doc == {"name": {"$in": ["orvik", "pexa"]}, "price": {"$gte": 50},
                   "info.year": {"$eq": 2020}}
    assert ids(filters.filter_document(rows, doc)) == [5]
    bad, _ = filters.form_to_query(rows.schema, {"price": "cheap"}, [])
    assert ids(filters.filter_document(rows, bad)) == []
