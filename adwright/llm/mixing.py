"""Mixing sources to target weights by temperature, in DataFrame operations only.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources equal) and 1 (as they are). The exponent is narrowed down until
the mix is as even as a limit on its entropy or on repetition allows. The
weights are then realised as budgets: each source passes through its blocks of
documents, in a new order each epoch, until its budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adwright.session import checkpoint_root

GRID = 32
SALTS = 64
STEPS = 5


def _find_exponent(shares: DataFrame, size: float | None, max_entropy: float | None, max_repeats: float | None) -> float:
    """The smallest exponent that keeps within both limits, to within ``GRID ** -STEPS``.

    Each step bisects many times at once: a grid of exponents is tried in one
    aggregation over the sources.
    """
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        grid = [low + (high - low) * i / GRID for i in range(GRID + 1)]
        tried = (shares.withColumn("e", F.explode(F.array(*map(F.lit, grid))))
                 .groupBy("e").agg(F.sum(F.pow("share", "e")).alias("z"),
                                   F.sum(F.pow("share", "e") * F.col("e") * F.log("share")).alias("s"),
                                   F.max(F.pow("share", F.col("e") - 1)).alias("most"),
                                   F.min(F.pow("share", F.col("e") - 1)).alias("least")))
        entropy = F.log("z") - F.col("s") / F.col("z")
        repeats = F.col("most") / (F.col("least") if size is None else F.col("z") / size)
        fits = F.lit(True)
        if max_entropy is not None:
            fits &= entropy <= max_entropy + 1e-12
        if max_repeats is not None:
            fits &= repeats <= max_repeats + 1e-12
        best = tried.where(fits).agg(F.min("e")).first()[0]
        if best is None:
            return 1.0
        if best == low:
            return low
        low, high = max(e for e in grid if e < best), best
    return high


def mix_sources(documents: DataFrame, budget: int | None = None, max_entropy: float | None = None,
                max_repeats: float | None = None, tokens: Column | None = None, seed: int = 0) -> DataFrame:
    """Documents drawn so that sources have their target weights, one row per use of a document.

    Adds ``source_weight``, ``epoch`` (from 0), ``block`` (a number that
    sorts the epoch's blocks) and ``slot`` (the turn inside the block); earlier columns of these
    names are replaced, and those whose names start with ``mix_`` are dropped. Reading a source's rows in that order gives its stream.

    ``budget`` is the number of tokens of the whole mix. Without one it is the
    smallest at which every document is used at least once, so nothing is
    lost and smaller sources repeat. ``max_entropy`` (in nats) and
    ``max_repeats`` (average uses of a source's tokens) limit how even the mix
    becomes; without limits all sources weigh the same. If even the natural mix
    exceeds a limit, it is used. A source may exceed its budget by the rest of
    one document.

    ``tokens`` counts a document's tokens (words by default); texts without any
    count as one. Null and empty sources are one source. Repeated rows are
    documents of their own. An empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    plain = documents.drop("source_weight", "epoch", "block", "slot", *(c for c in documents.columns if c.startswith("mix_")))
    counted = tokens if tokens is not None else F.regexp_count("text", F.lit(r"\S+"))
    sized = plain.withColumns({"mix_source": F.coalesce(F.col("source").cast("string"), F.lit("")),
                               "mix_tokens": F.greatest(F.coalesce(counted, F.lit(0)), F.lit(1)).cast("long"),
                               "mix_hash": F.xxhash64(F.lit(seed), F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
                                                      .otherwise(F.xxhash64("doc_id")))})
    totals = sized.groupBy("mix_source").agg(F.sum("mix_tokens").alias("mix_total"), F.count("*").alias("rows")).checkpoint()
    everything = totals.agg(F.sum("mix_total")).first()[0] or 1
    shares = totals.withColumn("share", F.col("mix_total") / everything)
    exponent = _find_exponent(shares, None if budget is None else budget / everything, max_entropy, max_repeats)
    powers = shares.agg(F.sum(F.pow("share", F.lit(exponent))), F.min(F.pow("share", F.lit(exponent - 1)))).first()
    size = budget if budget is not None else everything * (powers[0] or 1) / (powers[1] or 1)
    weights = shares.select(
        "mix_source", "mix_total", F.ceil(F.sqrt("rows")).alias("mix_blocks"),
        (F.pow("share", F.lit(exponent)) / (powers[0] or 1)).alias("source_weight"),
        F.round(F.pow("share", F.lit(exponent)) / (powers[0] or 1) * size).cast("long").alias("mix_budget"))
    # A source may hold a large share of all rows, so its weight is joined in SALTS copies.
    salted = weights.withColumn("mix_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = (sized.withColumn("mix_salt", F.pmod(F.hash("mix_hash"), F.lit(SALTS)))
             .join(salted, ["mix_source", "mix_salt"])
             .withColumn("mix_block", F.pmod("mix_hash", F.col("mix_blocks"))))
    # Of the last epoch only a part is used: its blocks are added up in that epoch's order.
    last = F.floor(F.col("mix_budget") / F.col("mix_total"))
    turn = Window.partitionBy("mix_source").orderBy(F.xxhash64(F.lit(seed), last, "mix_block"), "mix_block")
    blocks = (dealt.groupBy("mix_source", "mix_block", "mix_budget", "mix_total").agg(F.sum("mix_tokens").alias("mix_part"))
              .withColumn("mix_start", F.sum("mix_part").over(turn.rowsBetween(Window.unboundedPreceding, 0)) - F.col("mix_part"))
              .select("mix_source", "mix_block", "mix_start"))
    inside = Window.partitionBy("mix_source", "mix_block").orderBy("mix_hash", "mix_tokens")
    placed = (dealt.join(blocks, ["mix_source", "mix_block"])
              .withColumn("slot", F.row_number().over(inside) - 1)
              .withColumn("mix_spent", F.col("mix_start") - F.col("mix_tokens")
                          + F.sum("mix_tokens").over(inside.rowsBetween(Window.unboundedPreceding, 0))))
    uses = last + (F.col("mix_spent") < F.col("mix_budget") - last * F.col("mix_total")).cast("int")
    return (placed.withColumn("mix_uses", uses.cast("int")).where("mix_uses > 0")
            .withColumn("epoch", F.explode(F.expr("sequence(0, mix_uses - 1)")))
            .withColumn("block", F.xxhash64(F.lit(seed), F.col("epoch").cast("long"), "mix_block"))
            .select(*plain.columns, "source_weight", "epoch", "block", "slot"))
