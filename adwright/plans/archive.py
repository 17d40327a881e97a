"""Jobs over the ad archive: feed rows, filters, projections and previews.

Each job takes ``(spark, base)``, where ``base`` is the folder holding the
tables, reads ``ad_documents`` and returns a lazy DataFrame. The request
each job answers (filter, projection, page) is a module constant so the
same job can be re-run with another request through the operator it wraps.

The ``*_SQL`` constants state the same results in plain SQL over the
tables; the tests compare each job with its statement in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adwright.operators import aggregates, filters, listings, market, ordering, prices, projection
from adwright.sources.tables import read_table

ARCHIVE = "ad_documents"

# The feed filter a user sets when opening the feed. ``color`` is not one of
# the five rules and is ignored.
FEED_FILTER = {"excludedVendors": ["vandora", "kestrel"], "excludedModels": ["Corvo GT"],
               "yearRange": ["2005", "2020"], "priceRange": ["3000", "40000"],
               "raceRange": ["0", "200"], "color": "red"}

FEED_ROWS = "seq, model, brand, year, mileage, price, published"

FEED_PREDICATE_SQL = """
  (markNameEng IS NULL OR markNameEng NOT IN ('vandora', 'kestrel'))
  AND (modelNameEng IS NULL OR modelNameEng <> 'Corvo GT')
  AND autoData.year BETWEEN 2005 AND 2020
  AND USD BETWEEN 3000 AND 40000
  AND autoData.raceInt BETWEEN 0 AND 200"""


def archive(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, ARCHIVE)


# ---------------------------------------------------------------- feed

def feed_filter_job(spark: SparkSession, base: str) -> DataFrame:
    """Archive documents passing the user's feed filter: ``_id, seq``."""
    return filters.filter_feed(archive(spark, base), FEED_FILTER).select("_id", "seq")


FEED_FILTER_SQL = f"SELECT _id, seq FROM ad_documents WHERE {FEED_PREDICATE_SQL}"


def feed_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """Every archive document as a flat feed row."""
    return projection.project_feed(archive(spark, base))


FEED_ROWS_SQL = """
SELECT seq, modelNameEng AS model, markNameEng AS brand, autoData.year AS year,
       autoData.raceInt AS mileage, USD AS price, addDate AS published
FROM ad_documents"""


def feed_snapshot_job(spark: SparkSession, base: str) -> DataFrame:
    """Start of a newly opened feed: retained live-window ads that pass the
    filter, newest first, as flat feed rows."""
    window = ordering.retain_latest(archive(spark, base))
    passing = filters.filter_feed(window, FEED_FILTER)
    return projection.project_feed(passing).orderBy(F.col("seq").desc())


# ---------------------------------------------------------------- filters

def equals_job(spark: SparkSession, base: str) -> DataFrame:
    """Documents whose region name is exactly ``'Nadrichne '`` (trailing space)."""
    df = filters.filter_equals(archive(spark, base), "stateData.regionNameEng", "Nadrichne ")
    return df.select("_id", "seq", F.col("stateData.regionNameEng").alias("regionNameEng"))


EQUALS_SQL = """
SELECT _id, seq, stateData.regionNameEng AS regionNameEng FROM ad_documents
WHERE stateData.regionNameEng = 'Nadrichne '"""


def in_list_job(spark: SparkSession, base: str) -> DataFrame:
    """Documents whose make is one of a list that also admits null."""
    df = filters.filter_in(archive(spark, base), "markNameEng", ["orvik", "Talmar", "pexa", None])
    return df.select("_id", "seq", "markNameEng")


IN_LIST_SQL = """
SELECT _id, seq, markNameEng FROM ad_documents
WHERE markNameEng IN ('orvik', 'Talmar', 'pexa') OR markNameEng IS NULL"""


def not_equal_job(spark: SparkSession, base: str) -> DataFrame:
    """Documents whose model is not ``'Corvo GT'``; null models kept."""
    df = filters.filter_not_equal(archive(spark, base), "modelNameEng", "Corvo GT")
    return df.select("_id", "seq", "modelNameEng")


NOT_EQUAL_SQL = """
SELECT _id, seq, modelNameEng FROM ad_documents
WHERE modelNameEng IS NULL OR modelNameEng <> 'Corvo GT'"""


def not_in_job(spark: SparkSession, base: str) -> DataFrame:
    """Documents whose fuel is neither Diesel nor Gas; null fuel kept."""
    df = filters.filter_not_in(archive(spark, base), "autoData.fuelNameEng", ["Diesel", "Gas"])
    return df.select("_id", "seq", F.col("autoData.fuelNameEng").alias("fuelNameEng"))


NOT_IN_SQL = """
SELECT _id, seq, autoData.fuelNameEng AS fuelNameEng FROM ad_documents
WHERE autoData.fuelNameEng IS NULL OR autoData.fuelNameEng NOT IN ('Diesel', 'Gas')"""


def range_job(spark: SparkSession, base: str) -> DataFrame:
    """Documents with mileage between the texts '50' and '150' inclusive."""
    df = filters.filter_range(archive(spark, base), "autoData.raceInt", ["50", "150"])
    return df.select("_id", "seq", F.col("autoData.raceInt").alias("raceInt"))


RANGE_SQL = """
SELECT _id, seq, autoData.raceInt AS raceInt FROM ad_documents
WHERE autoData.raceInt BETWEEN 50 AND 150"""


def bounds_job(spark: SparkSession, base: str) -> DataFrame:
    """Documents priced 0..15000 with year at least 2018."""
    df = filters.filter_bounds(archive(spark, base),
                               {"USD": {"$gte": 0, "$lte": 15000},
                                "autoData.year": {"$gte": 2018}})
    return df.select("_id", "seq", "USD", F.col("autoData.year").alias("year"))


BOUNDS_SQL = """
SELECT _id, seq, USD, autoData.year AS year FROM ad_documents
WHERE USD BETWEEN 0 AND 15000 AND autoData.year >= 2018"""


DOCUMENT_FILTER = {
    "$or": [{"markNameEng": {"$in": ["orvik", "talmar"]}}, {"USD": {"$gt": 50000}}],
    "autoData.fuelNameEng": {"$exists": True},
    "modelNameEng": {"$regex": "^Lumen"},
    "stateData.stateId": {"$ne": 10},
}


def document_filter_job(spark: SparkSession, base: str) -> DataFrame:
    """Documents matching a filter document with logical, existence, pattern
    and comparison operators."""
    return filters.filter_document(archive(spark, base), DOCUMENT_FILTER).select("_id", "seq")


DOCUMENT_FILTER_SQL = """
SELECT _id, seq FROM ad_documents
WHERE (markNameEng IN ('orvik', 'talmar') OR USD > 50000)
  AND autoData.fuelNameEng IS NOT NULL
  AND regexp_matches(modelNameEng, '^Lumen')
  AND (stateData.stateId IS NULL OR stateData.stateId <> 10)"""


EXPORT_FORM = {"markNameEng": "orvik, talmar ", "autoData_year_min": "2010",
               "autoData_year_max": "", "USD_max": "30000", "stateData_stateId": "10",
               "autoData_isSold": ""}
EXPORT_FORM_TICKED = ["markNameEng", "USD", "autoData.year"]


def select_by_form_job(spark: SparkSession, base: str) -> DataFrame:
    """Documents selected and projected by an export form."""
    df = archive(spark, base)
    doc, proj = filters.form_to_query(df.schema, EXPORT_FORM, EXPORT_FORM_TICKED)
    return (projection.project(filters.filter_document(df, doc), proj)
            .select("_id", "markNameEng", "USD", "autoData"))


SELECT_BY_FORM_SQL = """
SELECT _id, USD, struct_pack(year := autoData.year) AS autoData, markNameEng
FROM ad_documents
WHERE markNameEng IN ('orvik', 'talmar') AND autoData.year >= 2010
  AND USD <= 30000 AND stateData.stateId = 10"""


# ---------------------------------------------------------------- projections

INCLUDE_PROJECTION = {"USD": 1, "autoData.year": 1, "autoData.fuelNameEng": 1,
                      "stateData.regionNameEng": 1}


def include_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document cut down to price, year, fuel and region, plus ``_id``."""
    return projection.project(archive(spark, base), INCLUDE_PROJECTION)


INCLUDE_SQL = """
SELECT _id, USD,
       struct_pack(year := autoData.year, fuelNameEng := autoData.fuelNameEng) AS autoData,
       struct_pack(regionNameEng := stateData.regionNameEng) AS stateData
FROM ad_documents"""

EXCLUDE_PROJECTION = {"linkToView": 0, "autoData.categoryNameEng": 0,
                      "autoData.subCategoryNameEng": 0, "stateData": 0}


def exclude_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document without its link, category names and location."""
    return projection.project(archive(spark, base), EXCLUDE_PROJECTION)


EXCLUDE_SQL = """
SELECT _id, seq, ingested_at, USD, addDate, soldDate,
       struct_pack(year := autoData.year, isSold := autoData.isSold,
                   autoId := autoData.autoId, bodyId := autoData.bodyId,
                   raceInt := autoData.raceInt, fuelId := autoData.fuelId,
                   fuelNameEng := autoData.fuelNameEng, gearBoxId := autoData.gearBoxId,
                   gearboxName := autoData.gearboxName, driveId := autoData.driveId,
                   driveName := autoData.driveName, categoryId := autoData.categoryId)
         AS autoData,
       markId, markNameEng, modelId, modelNameEng
FROM ad_documents"""


# ---------------------------------------------------------------- counts, order

COUNT_FILTER = {"stateData.stateId": 10, "USD": {"$lte": 20000}}


def count_job(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of documents in state 10 priced at most 20000."""
    df = archive(spark, base)
    return aggregates.count_matching(df, filters.document_predicate(df.schema, COUNT_FILTER))


COUNT_SQL = """
SELECT count(*) AS n FROM ad_documents
WHERE stateData.stateId = 10 AND USD <= 20000"""

FIRST_MATCH_FILTER = {"markNameEng": "orvik", "autoData.year": {"$gte": 2015}}


def first_match_job(spark: SparkSession, base: str) -> DataFrame:
    """First document in arrival order from make orvik, 2015 or newer."""
    df = archive(spark, base)
    pred = filters.document_predicate(df.schema, FIRST_MATCH_FILTER)
    return ordering.first_match(df, pred).select("_id", "seq")


FIRST_MATCH_SQL = """
SELECT _id, seq FROM ad_documents
WHERE seq = (SELECT min(seq) FROM ad_documents
             WHERE markNameEng = 'orvik' AND autoData.year >= 2015)"""


def page_job(spark: SparkSession, base: str) -> DataFrame:
    """Page 3 of 25 documents in arrival order, with each row's rank."""
    return ordering.paginate(archive(spark, base), page=3, page_size=25) \
        .select("_id", "seq", "position")


PAGE_SQL = """
SELECT _id, seq, position FROM (
  SELECT _id, seq, row_number() OVER (ORDER BY seq) AS position FROM ad_documents)
WHERE position BETWEEN 51 AND 75"""


def retain_latest_job(spark: SparkSession, base: str) -> DataFrame:
    """The capped live window: newest documents within 100,000 bytes."""
    return ordering.retain_latest(archive(spark, base)).select("_id", "seq", "bytes", "rank")


PREVIEW_FILTER = {"markNameEng": "kestrel"}
PREVIEW_PROJECTION = {"USD": 1, "autoData.year": 1, "modelNameEng": 1}


def preview_job(spark: SparkSession, base: str) -> DataFrame:
    """Count, sample, sample size and estimated MB of a planned export."""
    df = archive(spark, base)
    pred = filters.document_predicate(df.schema, PREVIEW_FILTER)
    return aggregates.preview_export(df, pred, PREVIEW_PROJECTION)


def estimate_size_job(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and MiB a JSON-lines export of the preview selection takes."""
    df = archive(spark, base)
    pred = filters.document_predicate(df.schema, PREVIEW_FILTER)
    return aggregates.estimate_export_size(df, pred, PREVIEW_PROJECTION)


def feed_job(spark: SparkSession, base: str) -> DataFrame:
    """Which ads pass the feed filter, as flat feed rows (batch form of the
    live feed)."""
    return projection.project_feed(filters.filter_feed(archive(spark, base), FEED_FILTER))


FEED_SQL = f"""
SELECT seq, modelNameEng AS model, markNameEng AS brand, autoData.year AS year,
       autoData.raceInt AS mileage, USD AS price, addDate AS published
FROM ad_documents WHERE {FEED_PREDICATE_SQL}"""


# ---------------------------------------------------------------- market

def price_changes_job(spark: SparkSession, base: str) -> DataFrame:
    """Every change of an asking price, of stored ads and of scraped listings."""
    cards = listings.extract_listings(read_table(spark, base, "listing_pages"))
    return prices.price_changes(read_table(spark, base, "ad_documents"), cards)


def market_report_job(spark: SparkSession, base: str) -> DataFrame:
    """The archived market per make, model and year."""
    return market.market_report(archive(spark, base))


MARKET_REPORT_SQL = """
WITH latest AS (
  SELECT * FROM ad_documents WHERE autoData.autoId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY autoData.autoId ORDER BY seq DESC) = 1),
timed AS (
  SELECT *, epoch(try_strptime(soldDate, '%Y-%m-%d %H:%M:%S')) - epoch(try_strptime(addDate, '%Y-%m-%d %H:%M:%S')) AS seconds
  FROM latest)
SELECT markId, modelId, autoData.year AS year, min(markNameEng) AS make, min(modelNameEng) AS model,
       count(*) AS ads, median(USD)::DOUBLE AS median_usd, median(autoData.raceInt)::DOUBLE AS median_race,
       count(*) FILTER (autoData.isSold) / count(*) AS sold_share,
       median(seconds / 86400) FILTER (autoData.isSold) AS median_days
FROM timed GROUP BY ALL"""
