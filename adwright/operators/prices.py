"""Price history of offers: every change of an asking price, and prices against those of similar ads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adwright.functions.ints import digits_to_int

# Ads arrive in ``seq`` order; so many of them share a stretch of it.
ADS_PER_STRETCH = 100_000


def find_changes(observed: DataFrame, order: list[str], stretch: Column) -> DataFrame:
    """Observations whose price differs from the offer's price just before: ``offer, seen_at, old_price, new_price``.

    ``observed(offer, price, seen_at, ...)`` is ordered by ``order`` within an offer. ``stretch``
    grows with that order and cuts an offer's history into parts that different tasks compare;
    each part starts from the last price of the part before it, so an offer observed very
    often is not gathered in one task. Rows with a null offer or price do not count.
    """
    known = observed.where("offer is not null and price is not null").withColumn("stretch", stretch)
    position = F.struct(*order)
    before = Window.partitionBy("offer").orderBy("stretch")
    starts = (known.groupBy("offer", "stretch").agg(F.max_by("price", position).alias("last"))
              .select("offer", "stretch", F.lag("last").over(before).alias("start")))
    inside = Window.partitionBy("offer", "stretch").orderBy(*order)
    previous = known.withColumns({"previous": F.lag("price").over(inside), "nth": F.row_number().over(inside)})
    # Only the first observation of a stretch needs the price that the stretch starts from.
    opening = previous.where("nth = 1").drop("previous").join(starts, ["offer", "stretch"]).withColumnRenamed("start", "previous")
    both = previous.where("nth > 1").unionByName(opening)
    return both.where("previous != price").select(
        "offer", "seen_at", F.col("previous").alias("old_price"), F.col("price").alias("new_price"))


def ad_price_changes(documents: DataFrame) -> DataFrame:
    """Price changes of stored ads, one offer per ad id, in the order in which the ads were stored."""
    observed = documents.select(F.col("autoData.autoId").cast("string").alias("offer"), F.col("USD").alias("price"),
                                F.col("ingested_at").alias("seen_at"), "seq")
    return find_changes(observed, ["seq"], F.floor(F.col("seq") / ADS_PER_STRETCH))


def listing_price_changes(cards: DataFrame) -> DataFrame:
    """Price changes of scraped listings, one offer per link, in the order in which the pages were fetched."""
    observed = cards.select(F.col("ad_link").alias("offer"), digits_to_int(F.col("price_text")).alias("price"),
                            F.col("fetched_at").alias("seen_at"), "page_id", "card_index")
    return find_changes(observed, ["seen_at", "page_id", "card_index"], F.unix_date(F.to_date("seen_at")))


def price_changes(documents: DataFrame, cards: DataFrame) -> DataFrame:
    """``source, offer, changed_at, old_price, new_price`` of stored ads (``ad``) and scraped cards (``listing``).

    A first observation is no change, a return to an earlier price is one. Prices keep their source's currency.
    """
    parts = [changes.select(F.lit(source).alias("source"), "offer", F.col("seen_at").alias("changed_at"), "old_price", "new_price")
             for source, changes in (("ad", ad_price_changes(documents)), ("listing", listing_price_changes(cards)))]
    return parts[0].union(parts[1])
