"""Market figures of the stored ads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _instant(text: Column) -> Column:
    """Seconds since 1970 of a real time written ``yyyy-MM-dd HH:mm:ss``, else null."""
    written = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.unix_seconds(F.when(written, F.concat(text, F.lit("Z"))).try_cast("timestamp"))


def market_report(documents: DataFrame) -> DataFrame:
    """Ads, typical price and mileage, share sold and days until sale per make, model and year.

    A re-sent ad counts once, as its document with the largest ``seq`` has it;
    documents without an ad id are left out. Medians ignore nulls and times
    that are not real. Each ad shrinks to its latest state before the shuffle.
    """
    ad = F.struct("markId", "modelId", "markNameEng", "modelNameEng", "USD", "autoData.year", "autoData.raceInt",
                  "autoData.isSold", (_instant(F.col("soldDate")) - _instant(F.col("addDate"))).alias("seconds"))
    latest = (documents.where("autoData.autoId is not null").groupBy("autoData.autoId")
              .agg(F.max_by(ad, "seq").alias("ad")).select("ad.*"))
    sold = F.coalesce("isSold", F.lit(False))
    return latest.groupBy("markId", "modelId", "year").agg(
        F.min("markNameEng").alias("make"), F.min("modelNameEng").alias("model"), F.count("*").alias("ads"),
        F.median("USD").alias("median_usd"), F.median("raceInt").alias("median_race"),
        (F.count_if(sold) / F.count("*")).alias("sold_share"),
        F.median(F.when(sold, F.col("seconds") / 86_400)).alias("median_days"))
