"""Search planning: search-API polls and saved listing searches.

Search responses are JSON: ``result.search_result.ids`` lists the ad ids of
one page (100 a page) and ``result.search_result.count`` counts all pages.
Promoted entries under ``result.search_result_common`` are not ids. A
response counts only with status 200 and a body that is one complete JSON
object. Landed polls may repeat as identical rows; they count once.

Saved searches are registered for periodic scraping. Their identity is the
eleven search parameters; the repeat interval is not part of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwright.functions.json import parse_json_object, with_evaluated_once
from adwright.schemas import SEARCH_PARAMS

IDS_PER_PAGE = 100

# Page numbers are 32-bit integers. Long plans are made out stretch by stretch.
LAST_PAGE = (1 << 31) - 1
PAGES_PER_STRETCH = 100_000

LISTING_HOST = "https://www.motorplatz.example"

# Fixed query pairs of a listing result page, in URL order, with the saved
# search column whose value fills each parameterised pair.
LISTING_QUERY = [
    ("atype", "C"), ("cy", "D"), ("damaged_listing", "exclude"), ("desc", "0"),
    ("fregfrom", "col:yearFrom"), ("fregto", "col:yearTo"),
    ("powerfrom", "col:powerFrom"), ("powerto", "col:powerTo"),
    ("powertype", "col:powerType"), ("priceto", "col:priceTo"),
    ("sort", "standard"), ("source", "homepage_search-mask"), ("ustate", "N%2CU"),
    ("zip", "col:zip"), ("zipr", "col:zipRadius"),
]

# Appended to pages 2 and above, after the page number.
PAGINATION_SUFFIX = "&sort=standard&source=listpage_pagination&ustate=N%2CU"


def valid_responses(polls: DataFrame) -> DataFrame:
    """Polls with status 200 and a completely parsing body, with ``_body``."""
    ok = polls.where(F.col("http_status") == 200)
    return with_evaluated_once(ok, parse_json_object(F.col("body")), "_body") \
        .where(F.col("_body").isNotNull())


def explode_search_ids(polls: DataFrame) -> DataFrame:
    """One row per listed ad id: ``poll_id, polled_at, position, ad_id``.

    Identical repeated polls count once. Ids are exploded first and
    deduplicated on ``(poll_id, position)`` after, so the shuffle moves ids,
    not whole response bodies.
    """
    ids = F.try_variant_get(F.col("_body"), "$.result.search_result.ids", "array<string>")
    exploded = (valid_responses(polls)
                .select("poll_id", "polled_at", F.posexplode(ids).alias("position", "ad_id")))
    return (exploded.dropDuplicates(["poll_id", "position"])
            .select("poll_id", "polled_at", F.col("position").cast("int"), "ad_id"))


def counted_searches(polls: DataFrame) -> DataFrame:
    """First-page responses, copies once, with their ``count`` and a ``problem`` where no pages follow from it."""
    count_value = F.try_variant_get(F.col("_body"), "$.result.search_result.count", "variant")
    count = F.try_variant_get(F.col("_body"), "$.result.search_result.count", "bigint")
    is_integer = F.coalesce(F.schema_of_variant(count_value) == "BIGINT", F.lit(False))
    problem = (F.when(~is_integer | count.isNull(), "count is no integer").when(count < 0, "count is negative")
               .when(count >= (LAST_PAGE + 1) * IDS_PER_PAGE, "more pages than can be numbered"))
    return (valid_responses(polls.where(F.col("page") == 0))
            .select("poll_id", "request_url", count.alias("count"), problem.alias("problem")).dropDuplicates(["poll_id"]))


def unplanned_searches(polls: DataFrame) -> DataFrame:
    """Valid first-page responses that no pages are planned for, with the reason: ``poll_id, count, problem``."""
    return counted_searches(polls).where("problem is not null").select("poll_id", "count", "problem")


def plan_search_pages(polls: DataFrame) -> DataFrame:
    """Per first-page response, one request per result page, last page first.

    Pages run from ``floor(count / 100)`` down to 0 inclusive. The URL is
    the poll's request URL with its ``page`` value replaced, every other
    parameter unchanged and in place. Responses without a count that can be
    planned give no row; ``unplanned_searches`` reports them.
    """
    first_pages = counted_searches(polls).where("problem is null").select(
        "poll_id", "request_url", F.expr(f"cast(count div {IDS_PER_PAGE} as int)").alias("last"))
    stretch = PAGES_PER_STRETCH
    planned = (first_pages.withColumn("stretch", F.explode(F.expr(f"sequence(last div {stretch}, 0L, -1L)")))
               .withColumn("page", F.explode(F.expr(
                   f"sequence(cast(least(last, (stretch + 1) * {stretch} - 1) as int), cast(stretch * {stretch} as int), -1)"))))
    url = F.when(F.col("request_url").rlike(r"[?&]page=[^&#]*"),
                 F.regexp_replace(F.col("request_url"), F.lit(r"([?&])page=[^&#]*"),
                                  F.concat(F.lit("$1page="), F.col("page").cast("string"))))
    appended = F.concat(F.col("request_url"),
                        F.when(F.col("request_url").contains("?"), F.lit("&")).otherwise(F.lit("?")),
                        F.lit("page="), F.col("page").cast("string"))
    return planned.select("poll_id", "page", F.coalesce(url, appended).alias("url"))


def distinct_searches(searches: DataFrame) -> DataFrame:
    """The first saved search per combination of its eleven parameters.

    Nulls equal nulls and text compares exactly. The earliest registration
    wins, ties to the smaller ``job_id``. One partial aggregation: a
    parameter combination registered very often collapses map-side.
    """
    order = F.struct("registered_at", "job_id")
    pick = F.min_by(F.struct("job_id", "interval"), order).alias("_first")
    return (searches.groupBy(*SEARCH_PARAMS).agg(pick)
            .select(F.col("_first.job_id").alias("job_id"), *SEARCH_PARAMS,
                    F.col("_first.interval").alias("interval")))


def listing_url(page: F.Column, host: str = LISTING_HOST) -> F.Column:
    """Result-page URL of a saved search; page 1 has no page parameter.

    Pairs with a null value are left out; values are inserted verbatim and
    ``version`` never reaches the URL.
    """
    pairs = []
    for name, value in LISTING_QUERY:
        if value.startswith("col:"):
            pairs.append(F.concat(F.lit(f"{name}="), F.col(value[4:]).cast("string")))
        else:
            pairs.append(F.lit(f"{name}={value}"))
    query = F.concat_ws("&", *pairs)
    base = F.concat(F.lit(f"{host}/lst/"), F.col("make"), F.lit("/"), F.col("model"),
                    F.lit("?"), query)
    return F.when(page <= 1, base).otherwise(
        F.concat(base, F.lit("&page="), page.cast("string"), F.lit(PAGINATION_SUFFIX)))


def plan_listing_pages(searches: DataFrame, pages: int = 3,
                       host: str = LISTING_HOST) -> DataFrame:
    """One row per saved search and page 1..pages: ``job_id, page, url``."""
    if pages < 1:
        return searches.select("job_id", F.lit(None).cast("int").alias("page"),
                               F.lit(None).cast("string").alias("url")).limit(0)
    planned = searches.withColumn("page", F.explode(F.sequence(F.lit(1), F.lit(pages))))
    return planned.select("job_id", F.col("page").cast("int"), listing_url(F.col("page"), host).alias("url"))


def latest_captures(pages: DataFrame) -> DataFrame:
    """Per URL, the capture with the latest ``fetched_at`` (ties to the larger
    ``page_id``) among those with a body. A URL fetched very often
    collapses in the partial aggregation."""
    order = F.struct("fetched_at", "page_id")
    return (pages.where(F.col("html").isNotNull())
            .groupBy("url").agg(F.max_by(F.struct("page_id", "fetched_at"), order).alias("_c"))
            .select("url", "_c.page_id", "_c.fetched_at"))


def replay_pages(planned: DataFrame, pages: DataFrame) -> DataFrame:
    """Planned URLs matched to captured pages by exact URL text."""
    return (planned.join(latest_captures(pages), "url", "left")
            .select("job_id", "page", "url", "page_id", "fetched_at"))
