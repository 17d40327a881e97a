"""How quality filters interact: what each one removes in every order they can be applied in.

Documents are counted by the set of filters they fail, its mask. In a given
order a document goes at the first filter of its mask. All orders that share
their first letters are neighbours in the alphabet, so the orders in which a
mask goes at a certain step by a certain filter form a few intervals of order
numbers (Lehmer ranks). Adding a mask's count at the start of each interval,
taking it off behind the end and summing along the ranks gives the removals of
every order and step at once, without going through the orders mask by mask.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, MARKUP, COPY = (1 << i for i in range(5))
WORD = r"[^\x20\x09-\x0D]+"
MEASURES = ["n", "good", "toxic"]


def failed_filters() -> Column:
    """Mask of the filters that judge ``text`` by itself; null texts count as empty.

    Fewer than 200 words; fewer different words than half of all; more than 2 in 100
    characters from A to Z; any of the characters ``#$%&*|``.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    sizes = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("own")))[0]
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    word_mask = F.transform(F.array(sizes), lambda s: F.when(s["all"] < 200, SHORT).otherwise(0)
                            + F.when(100 * s["own"] < 50 * s["all"], REPETITIVE).otherwise(0))[0]
    return (word_mask + F.when(100 * capitals > 2 * F.length(text), CAPITALS).otherwise(0)
            + F.when(text.rlike(r"[#$%&*|]"), MARKUP).otherwise(0))


def count_masks(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, n, good, toxic``: documents per source and set of failed filters.

    The last filter removes a document whose text another one with a smaller ``doc_id``
    has. Rows without an id pass it, and rows that share the smallest id all do. Null
    sources are the part ``''``. ``labels(doc_id, quality, toxic)`` may lack documents;
    of repeated labels the highest counts.

    Copies of a text collapse before the shuffle: per text and kind of document only
    the number and the smallest id are kept, with the rows that have that id.
    """
    marks = (labels.where("doc_id is not null").groupBy("doc_id")
             .agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")))
    judged = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_filters().alias("own"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("key"))
    kind = ["key", "part", "own", "good", "toxic", "unnumbered"]
    single = (judged.join(marks, "doc_id", "left")
              .select("key", "part", "own", "doc_id", F.col("doc_id").isNull().alias("unnumbered"),
                      *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
              .groupBy(*kind, "doc_id").count())
    kinds = single.groupBy(*kind).agg(F.sum("count").alias("n"), F.min(F.struct("doc_id", "count")).alias("first"))
    smallest = F.min(F.when(~F.col("unnumbered"), F.col("first.doc_id"))).over(Window.partitionBy("key"))
    passed = (F.when(F.col("unnumbered"), F.col("n"))
              .when(F.col("first.doc_id") == F.col("smallest"), F.col("first.count")).otherwise(0))
    split = F.explode(F.array(F.struct(F.col("own").alias("mask"), passed.alias("n")),
                              F.struct((F.col("own") + COPY).alias("mask"), (F.col("n") - passed).alias("n"))))
    return (kinds.withColumn("smallest", smallest).select("part", "good", "toxic", split.alias("s"))
            .groupBy("part", "s.mask").agg(F.sum("s.n").alias("n"),
                                           *(F.sum(F.when(F.col(c), F.col("s.n")).otherwise(0)).alias(c)
                                             for c in ("good", "toxic"))))


def removal_intervals(filters: str = FILTERS) -> list[tuple[int, int, int, int]]:
    """``mask, step, start, stop``: the ranks of the orders in which a mask goes at a step.

    An order starts with letters outside the mask and then has one of it; the orders
    with the same start are ``(filters left)!`` consecutive ranks.
    """
    size, found = len(filters), []
    for step in range(1, size + 1):
        width = factorial(size - step)
        for place, start in enumerate(permutations(range(size), step)):
            spared, last = sum(1 << i for i in start[:-1]), 1 << start[-1]
            found.extend((mask, step, place * width, (place + 1) * width)
                         for mask in range(1 << size) if mask & last and not mask & spared)
    return found


def audit_filters(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter removes, for every part, order of the filters and step.

    ``counts(part, mask, n, good, toxic)`` has the number of documents by the filters
    they fail: bit ``i`` of the mask stands for letter ``i`` of ``filters``, which must
    be in alphabetical order. Returns, per ``part, filter_order, step``, the documents
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but
    gone before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``, all removals by this filter over
    all orders. Without documents there are no parts and no rows.
    """
    spark: SparkSession = counts.sparkSession
    size, orders = len(filters), ["".join(p) for p in permutations(filters)]
    intervals = F.broadcast(spark.createDataFrame(removal_intervals(filters), "mask int, step int, start int, stop int"))
    ends = F.explode(F.array(F.struct(F.col("start").alias("rank"), *MEASURES),
                             F.struct(F.col("stop").alias("rank"), *((-F.col(c)).alias(c) for c in MEASURES))))
    changes = counts.join(intervals, "mask").select("part", "step", ends.alias("e")).select("part", "step", "e.*")
    totals = counts.groupBy("part").agg(
        F.sum("n").alias("total"),
        F.array(*(F.sum(F.when(F.col("mask").bitwiseAND(1 << i) != 0, F.col("n")).otherwise(0)) for i in range(size))).alias("fails"),
        F.array(*(F.sum(F.when(F.col("mask") == 1 << i, F.col("n")).otherwise(0)) for i in range(size))).alias("only"))
    zero = F.lit(0).cast("long")
    every = (totals.select("part", F.explode(F.sequence(F.lit(1), F.lit(size))).alias("step"))
             .select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"),
                     *(zero.alias(c) for c in MEASURES)))
    along = Window.partitionBy("part", "step").orderBy("rank")
    removed = (changes.unionByName(every).groupBy("part", "step", "rank").agg(*(F.sum(c).alias(c) for c in MEASURES))
               .select("part", "step", "rank", *(F.sum(c).over(along).alias(c) for c in MEASURES))
               .where(F.col("rank") < len(orders)))
    order = F.element_at(F.array(*map(F.lit, orders)), F.col("rank") + 1)
    letter = F.substring(F.col("filter_order"), F.col("step"), F.lit(1))
    named = (removed.withColumn("filter_order", order).withColumn("letter", letter).join(totals, "part")
             .withColumn("at", F.instr(F.lit(filters), F.col("letter"))))
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return named.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("n").over(so_far)).alias("kept"), F.col("n").alias("removed"),
        (F.element_at("fails", F.col("at")) - F.col("n")).alias("redundant"), F.element_at("only", F.col("at")).alias("unique_fails"),
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "letter")).alias("shapley"))
