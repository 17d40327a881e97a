"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwright.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two star steps until nothing changes: each node's larger
    neighbours, then its smaller ones, are re-linked to its smallest neighbour.
    The number of links never grows, hub nodes are handled by aggregates and
    skew-splitting joins, and every round is checkpointed. Links with a null
    end are ignored; self-links make a component of one.
    """
    checkpoint_root(links.sparkSession)
    known = links.where("a is not null and b is not null")
    stars = (known.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
             .distinct().checkpoint())
    seen = None
    while True:
        both = stars.union(stars.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        large = (both.where("other >= node").join(least, "node")
                 .select(F.col("other").alias("hi"), F.col("root").alias("lo")).distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = large.join(least, "hi").select(
            F.explode(F.array(F.struct("hi", F.col("root").alias("lo")),
                              F.struct(F.col("lo").alias("hi"), F.col("root").alias("lo")))).alias("s"))
        stars = small.select("s.*").distinct().checkpoint()
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component"))
        seen = state
