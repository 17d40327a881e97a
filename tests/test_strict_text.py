"""Strict reading of JSON bodies, numbers, character references and links. All inputs are made up for the tests."""

import pytest
from pyspark.sql import functions as F
from adwright.functions.ints import digits_to_int
from adwright.functions.json import parse_json_object, parse_json_value
from adwright.operators.searches import plan_search_pages


def each(spark, values, function):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in rows.orderBy("i").select(function(F.col("v"))).collect()]


def test_only_one_complete_json_value_counts(spark):
    bodies = ['{"a": 1}', ' {"a": [1, 2]}\n', '[]', 'null', '{"a": 1}{"b": 2}', '{"a": 1} x}', "{'a': 1}", '{"a": NaN}',
              '{"a": 1', '{"a": 1}, {"b": 2}', '', None]
    assert each(spark, bodies, lambda c: parse_json_value(c).isNotNull()) == [True] * 4 + [False] * 8
    assert each(spark, bodies, lambda c: parse_json_object(c).isNotNull()) == [True] * 2 + [False] * 10


def test_digits(spark):
    texts = ["123", "0" * 21 + "123", "123\n", " 1", "2147483648", "000", "1.0", "-5", "", None]
    assert each(spark, texts, digits_to_int) == [123, 123, None, None, None, 0, None, None, None, None]


def test_an_impossible_count_does_not_stop_the_plan(spark):
    body = '{"result": {"search_result": {"ids": [], "count": %s}}}'
    polls = spark.createDataFrame([(1, 0, 200, "https://h.example/s?page=0", body % 150),
                                   (2, 0, 200, "https://h.example/s?page=0", body % 999_999_999_999)],
                                  "poll_id long, page int, http_status int, request_url string, body string")
    assert [(r.poll_id, r.page) for r in plan_search_pages(polls).orderBy("page").collect()] == [(1, 0), (1, 1)]
