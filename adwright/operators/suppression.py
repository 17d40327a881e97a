"""One-hour repeat suppression of ad sightings.

Per ad id (exact text), sightings are taken in time order. The first one
passes; a later one passes only when it is more than ``ttl`` after the id's
last *passed* sighting. Suppressed sightings never extend the hour, and at
most one sighting per id and instant passes.

The passes form chains: after a pass at ``t`` comes the first instant later
than ``t + ttl``. An instant with no other one in the ``ttl`` before it always
passes, so it starts a chain of its own. An id's time is cut into spans of
``SPAN`` hours (of length ``ttl``), and each span is followed by itself, in one
shuffle of the sightings. What precedes a span is not known there, so chains are
followed from each instant at which an earlier one can enter it. Which of these
entries do pass is found by pointer jumping from span to span: each round joins on
``(id, instant)`` and reaches four times as far. Few instants are entries and the
rounds grow with the logarithm of the spans an id stays in view without a break;
no task ever holds all instants of an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwright.session import ship_package, workspace

TTL_SECONDS = 3600
SPAN = 48
FOLLOWED = "ad_id string, t long, entry long"


def spans_of(sightings: DataFrame, ttl_us: int) -> DataFrame:
    """``ad_id, span, t`` (microseconds), in order, each id's span within one partition.

    A span also gets the first two hours of the next one: a pass that follows
    one of its own lies there, or starts a chain.
    """
    length = SPAN * ttl_us
    instants = (sightings.select("ad_id", F.unix_micros("observed_at").alias("t"))
                .where(F.col("ad_id").isNotNull() & F.col("t").isNotNull()))
    span = f"(t - pmod(t, {length})) div {length}"
    spans = F.expr(f"explode(if(pmod(t, {length}) < {2 * ttl_us}, array({span}, {span} - 1), array({span})))")
    return (instants.select("ad_id", spans.alias("span"), "t").repartition("ad_id", "span")
            .sortWithinPartitions("ad_id", "span", "t"))


def whole_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, cut only where an id's span ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held:
            ends = np.flatnonzero(_changes(pa.Table.from_batches([held[-1].slice(held[-1].num_rows - 1), batch])))
        else:
            ends = np.flatnonzero(_changes(pa.Table.from_batches([batch]))) + 1
        if len(ends):
            yield pa.Table.from_batches([*held, batch.slice(0, ends[-1])])
            held = []
            batch = batch.slice(ends[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _changes(rows: pa.Table) -> np.ndarray:
    """Whether each row but the first is of another id or span than the row before."""
    ids, spans = rows["ad_id"].combine_chunks(), rows["span"].to_numpy()
    return pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False) | (spans[1:] != spans[:-1])


def follow_spans(batches: Iterator[pa.RecordBatch], ttl_us: int) -> Iterator[pa.RecordBatch]:
    """Passes of each span: for certain (no ``entry``), or if the instant ``entry`` of that span passes."""
    for rows in whole_spans(batches):
        t, length = rows["t"].to_numpy(), SPAN * ttl_us
        first = np.concatenate([[True], _changes(rows)])
        fresh = np.flatnonzero(first | (np.diff(t, prepend=t[0]) != 0))
        t, first = t[fresh], first[fresh]
        since = t - rows["span"].to_numpy()[fresh] * length
        # One growing number for span and time; spans lie too far apart for an hour to reach the next.
        at = (np.cumsum(first) - 1) * (length + 4 * ttl_us) + since
        starts = first | (np.diff(at, prepend=at[0]) > ttl_us)
        # The instant after each pass; -1 where there is none or it starts a chain of its own.
        after = np.append(np.where(starts, -1, np.arange(len(t))), -1)[np.searchsorted(at, at + ttl_us, side="right")]
        inside, known = since < length, since >= ttl_us
        enters = ~known | (known & ~starts & ~np.roll(known, 1))
        certain = np.flatnonzero(starts & known & (since < length + ttl_us))
        found, entries = [certain], [np.full(len(certain), -1)]
        now = np.concatenate([certain, np.flatnonzero(enters)])
        entry = np.concatenate([entries[0], np.flatnonzero(enters)])
        while len(now):
            on = inside[now] & (after[now] >= 0)
            now, entry = after[now[on]], entry[on]
            found.append(now)
            entries.append(entry)
        found, entry = np.concatenate(found), np.concatenate(entries)
        yield pa.RecordBatch.from_arrays(
            [rows["ad_id"].combine_chunks().take(pa.array(fresh[found])), pa.array(t[found]),
             pa.array(t[entry], mask=entry < 0)], ["ad_id", "t", "entry"])


def four_jumps(jumps: DataFrame) -> DataFrame:
    """The three ``steps`` that follow each instant on its chain, and the fourth as ``next`` (null where it ends before)."""
    onward = jumps.select("ad_id", F.col("t").alias("one"), F.col("next").alias("two"))
    pairs = jumps.withColumnRenamed("next", "one").join(onward, ["ad_id", "one"], "left")
    further = pairs.select("ad_id", F.col("t").alias("two"), F.col("one").alias("three"), F.col("two").alias("next"))
    return pairs.join(further, ["ad_id", "two"], "left").select(
        "ad_id", "t", F.array_compact(F.array("one", "two", "three")).alias("steps"), "next")


def suppress_repeats(sightings: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Passed sightings of ``sightings`` (``ad_id, observed_at``), with the same two columns.

    What the spans give, and every round over their entries, is written as tables
    of its own under the checkpoint folder.
    """
    spark, ttl_us = sightings.sparkSession, ttl_seconds * 1_000_000
    folder = workspace(spark, "suppression")
    ship_package(spark)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    followed = written(spans_of(sightings, ttl_us).mapInArrow(lambda rows: follow_spans(rows, ttl_us), FOLLOWED), "followed")
    certain, depending = followed.where("entry is null"), followed.where("entry is not null")
    length = SPAN * ttl_us
    jumps = written(depending.where(f"t - pmod(t, {length}) > entry").select(
        "ad_id", F.col("entry").alias("t"), F.col("t").alias("next")), "jumps")
    written(certain.where(f"pmod(t, {length}) < {2 * ttl_us}").select("ad_id", "t"), "entries/0")

    def entries_of(rounds: int) -> DataFrame:
        return spark.read.schema("ad_id string, t long").parquet(*[f"{folder}/entries/{n}" for n in range(rounds + 1)])

    def follow(ahead: DataFrame, number: int) -> None:
        found = entries_of(number - 1).join(ahead, ["ad_id", "t"])
        written(found.select("ad_id", F.explode("steps").alias("t")), f"entries/{number}")

    rounds = []
    # Chains are followed, in order, while the next round's longer jumps are worked out.
    with ThreadPoolExecutor(1) as beside:
        while not jumps.isEmpty():
            ahead = written(four_jumps(jumps), f"ahead/{len(rounds)}")
            rounds.append(beside.submit(follow, ahead, len(rounds) + 1))
            jumps = ahead.where("next is not null").select("ad_id", "t", "next")
        for step in rounds:
            step.result()
    entered = entries_of(len(rounds)).withColumnRenamed("t", "entry")
    passes = certain.unionByName(depending.join(entered, ["ad_id", "entry"], "left_semi"))
    return passes.select("ad_id", F.timestamp_micros("t").alias("observed_at"))


def repeat_counters(sightings: DataFrame, passes: DataFrame) -> DataFrame:
    """One row: ``hits`` and ``misses`` of the repeat cache.

    Every sighting row is one lookup; passes are misses, the rest hits.
    """
    total = sightings.agg(F.count(F.lit(1)).alias("n"))
    misses = passes.agg(F.count(F.lit(1)).alias("m"))
    both = (total.select("n", F.lit(0).cast("bigint").alias("m"))
            .unionByName(misses.select(F.lit(0).cast("bigint").alias("n"), "m"))
            .agg(F.sum("n").alias("n"), F.sum("m").alias("m")))
    return both.select((F.col("n") - F.col("m")).cast("bigint").alias("hits"),
                       F.col("m").cast("bigint").alias("misses"))
