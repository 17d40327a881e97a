"""Saved searches run on their interval, and what each launch of them fetches and saves.

A launch runs its search every ``interval`` minutes, for the first time one
interval after it was launched and for the last time before it is stopped; a run
that falls due at the instant of the stop does not take place. Each launch keeps
its own schedule, also while an earlier launch of the same search goes on.

A run asks for the search's result pages. A page is answered by its latest
capture at the time of the run, so one capture answers all runs until the next
capture. Runs are therefore never listed one by one: how many of them fall into
a stretch of time, and when the first one does, follows from the interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adwright.functions.ints import digits_to_int
from adwright.operators.listings import listing_id, zip_location
from adwright.operators.searches import plan_listing_pages

MINUTE = 60_000_000
# Launches and captures of one page meet day by day, so a much-used search is spread over its days.
DAY = 1440 * MINUTE


def floor_div(value: Column, by: Column) -> Column:
    """Integer division that rounds down, exact for any pair of longs."""
    return F.call_function("div", value - F.pmod(value, by), by)


def plan_launches(launches: DataFrame, searches: DataFrame) -> DataFrame:
    """``launch_id, job_id, zip, start, every, runs`` of the launches of known searches.

    Times are in microseconds; run ``k`` of ``runs`` takes place at ``start + k * every``.
    A search without a positive interval never runs.
    """
    known = searches.select("job_id", "zip", (F.col("interval").cast("long") * MINUTE).alias("every"))
    start, stop = F.unix_micros("launched_at"), F.unix_micros("stopped_at")
    runs = F.when(F.col("every") > 0, F.greatest(F.lit(0), floor_div(stop - start - 1, F.col("every"))))
    return launches.join(known, "job_id").select(
        "launch_id", "job_id", "zip", start.alias("start"), "every", F.coalesce(runs, F.lit(0)).cast("long").alias("runs"))


def answered_pages(planned: DataFrame, searches: DataFrame, captures: DataFrame, pages: int) -> DataFrame:
    """Which captures answer the runs of each launch: ``launch_id, page, page_id, answers, first_run``.

    ``answers`` is the number of runs that a capture answers within a day, ``first_run`` the
    time of the first of them. A launch and a capture meet once for every day they share.
    """
    active = planned.where("runs > 0").withColumn("stop", F.col("start") + F.col("runs") * F.col("every"))
    end = active.agg(F.max("stop")).first()[0] or 0
    days = lambda first, last: F.explode(F.sequence(floor_div(first, F.lit(DAY)), floor_div(last, F.lit(DAY))))
    asked = (active.withColumn("day", days(F.col("start") + F.col("every"), F.col("stop")))
             .join(plan_listing_pages(searches, pages), "job_id"))
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    seen = (captures.select("url", "page_id", "fetched_at", F.unix_micros("fetched_at").alias("since"))
            .withColumn("until", F.coalesce(F.lead("since").over(order), F.lit(end + 1)))
            .where("until > since").select("url", "page_id", "since", "until")
            .withColumn("day", days(F.col("since"), F.col("until") - 1)))
    low = F.greatest("since", F.col("day") * DAY) - F.col("start")
    high = F.least("until", (F.col("day") + 1) * DAY) - F.col("start")
    first = F.greatest(F.lit(1), floor_div(low + F.col("every") - 1, F.col("every")))
    last = F.least("runs", floor_div(high - 1, F.col("every")))
    return (asked.join(seen, ["url", "day"])
            .select("launch_id", "page", "page_id", (last - first + 1).alias("answers"),
                    (F.col("start") + first * F.col("every")).alias("first_run"))
            .where("answers > 0"))


def find_new(answers: DataFrame, cards: DataFrame, planned: DataFrame, stored: DataFrame) -> DataFrame:
    """Listings to save: cards whose link is not stored, as the first run that met them saw them.

    Runs are taken by time, ``launch_id``, page and card position. ``launch_id`` stays on the rows.
    """
    first = (answers.groupBy("page_id").agg(F.min(F.struct("first_run", "launch_id", "page")).alias("met"))
             .select("page_id", "met.*"))
    content = F.struct("make", "model", "mileage_text", "fuel_type", "first_registration", "price_text", "zip_text")
    fresh = (cards.join(first, "page_id").groupBy("ad_link")
             .agg(F.min_by(F.struct("first_run", "launch_id", content.alias("card")),
                           F.struct("first_run", "launch_id", "page", "card_index")).alias("met"))
             .select("ad_link", "met.first_run", "met.launch_id", "met.card.*")
             .join(stored.select("ad_link"), "ad_link", "left_anti"))
    return fresh.join(planned.select("launch_id", "zip"), "launch_id").select(
        listing_id(F.col("ad_link")).alias("_id"), "make", "model", digits_to_int(F.col("mileage_text")).alias("mileage"),
        "fuel_type", "first_registration", digits_to_int(F.col("price_text")).alias("price"),
        digits_to_int(F.col("zip_text")).alias("zip"), "ad_link", zip_location(F.col("zip")).alias("location"),
        F.timestamp_micros("first_run").alias("createdAt"), "launch_id")


def launch_counters(planned: DataFrame, answers: DataFrame, cards: DataFrame, saved: DataFrame) -> DataFrame:
    """``launch_id, job_id, runs, documentsFetched, documentsSaved`` for every launch."""
    sizes = cards.groupBy("page_id").agg(F.count("*").alias("cards"))
    fetched = (answers.join(sizes, "page_id").groupBy("launch_id")
               .agg(F.sum(F.col("answers") * F.col("cards")).alias("fetched")))
    kept = saved.groupBy("launch_id").agg(F.count("*").alias("saved"))
    return planned.join(fetched, "launch_id", "left").join(kept, "launch_id", "left").select(
        "launch_id", "job_id", "runs", F.coalesce("fetched", F.lit(0)).cast("long").alias("documentsFetched"),
        F.coalesce("saved", F.lit(0)).cast("long").alias("documentsSaved"))
