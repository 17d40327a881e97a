"""Physical plans: filters reach the Parquet scan, unread nested columns are
pruned, order-bounded reads are top-k, and filter paths run no Python."""

import pytest

from adwright.plans import archive

PYTHON_STEPS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.fixture(autouse=True)
def full_metadata(spark):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,pushed,kept,dropped", [
    (archive.count_job, ["EqualTo(stateData.stateId,10)", "LessThanOrEqual(USD,20000)"],
     ["stateData:struct<stateId:int>"], ["linkToView", "addDate", "regionNameEng"]),
    (archive.first_match_job, ["EqualTo(markNameEng,orvik)", "GreaterThanOrEqual(autoData.year,2015)"],
     ["autoData:struct<year:int>"], ["linkToView", "fuelNameEng"]),
    (archive.feed_filter_job, ["IsNull(markNameEng)"], ["autoData:struct<year:int,raceInt:int>"],
     ["linkToView", "stateData"]),
    (archive.equals_job, ["EqualTo(stateData.regionNameEng,Nadrichne )"],
     ["stateData:struct<regionNameEng:string>"], ["linkToView"]),
])
def test_pushdown_and_pruning(spark, sf001, job, pushed, kept, dropped):
    plan = executed(job(spark, sf001))
    pushed_line = next(line for line in plan.splitlines() if "PushedFilters" in line)
    schema = plan[plan.index("ReadSchema:"):].splitlines()[0]
    assert all(p in pushed_line or p in plan for p in pushed), pushed_line
    assert all(k in schema for k in kept), schema
    assert not any(d in schema for d in dropped), schema
    assert not any(step in plan for step in PYTHON_STEPS)


@pytest.mark.parametrize("job", [archive.first_match_job, archive.page_job])
def test_ordered_reads_are_top_k(spark, sf001, job):
    plan = executed(job(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "Sort [seq" not in plan.split("TakeOrderedAndProject")[1][:200]


def test_window_reads_only_the_tail(spark, sf001):
    plan = executed(archive.retain_latest_job(spark, sf001))
    assert "GreaterThanOrEqual(seq," in plan
