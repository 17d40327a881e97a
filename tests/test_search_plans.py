"""Page plans of very long searches, and counts that no plan follows from. The responses are made up for the test."""

from adwright.operators import searches


def responses(spark, counts):
    body = '{"result": {"search_result": {"ids": [], "count": %s}}}'
    rows = [(i, 0, 200, f"https://h.example/?page=0&n={i}", body % count) for i, count in enumerate(counts)]
    return spark.createDataFrame(rows, "poll_id long, page int, http_status int, request_url string, body string")


def test_long_searches_are_planned_to_the_last_page(spark):
    counts = [0, 99, 100, 9_999_999, 10_000_000, 130_000_000]
    found = searches.plan_search_pages(responses(spark, counts))
    sizes = {r.poll_id: (r.n, r.low, r.high, r.pages) for r in found.groupBy("poll_id").agg(
        *(searches.F.expr(e) for e in ("count(*) n", "min(page) low", "max(page) high", "count(distinct page) pages"))).collect()}
    assert sizes == {i: (c // 100 + 1, 0, c // 100, c // 100 + 1) for i, c in enumerate(counts)}
    assert [r.page for r in found.where("poll_id = 4").limit(3).collect()] == [100_000, 99_999, 99_998]
    assert found.where("poll_id = 2").collect()[0].url == "https://h.example/?page=1&n=2"


def test_other_counts_are_reported(spark):
    counts = [5, -1, "2.5", "null", '"7"', 100 << 31, (100 << 31) - 1, 10 ** 30]
    found = searches.unplanned_searches(responses(spark, counts)).collect()
    assert {r.poll_id: r.problem for r in found} == {
        1: "count is negative", 2: "count is no integer", 3: "count is no integer", 4: "count is no integer",
        5: "more pages than can be numbered", 7: "count is no integer"}
