"""Price changes against a walk over every offer's observations."""

import os

import pytest
from pyspark.sql import functions as F

from adwright.operators import prices


def walk(observations):
    """Changes of ``(offer, order, seen_at, price)`` observations, one by one."""
    last = {}
    for offer, _, seen_at, price in sorted(observations, key=lambda o: (o[0], o[1])):
        if offer in last and last[offer] != price:
            yield offer, seen_at, last[offer], price
        last[offer] = price


def test_changes_across_stretches(spark):
    """A price that returns, stretches without a change, null prices, and a change at the border of two stretches."""
    rows = [(1, 5), (2, 5), (3, None), (10, 5), (11, 6), (20, 5), (30, 5), (31, None), (40, 7)]
    observed = spark.createDataFrame([("a", p, i) for i, p in rows] + [(None, 1, 1), (None, 2, 2)], "offer string, price int, seen_at int")
    found = prices.find_changes(observed, ["seen_at"], F.floor(F.col("seen_at") / 10)).collect()
    assert sorted(tuple(r)[1:] for r in found) == [(11, 5, 6), (20, 6, 5), (40, 5, 7)]
