"""Archive jobs against their SQL statements, on the regular and odd tables."""

import pytest

from adwright.plans import archive
from tests.compare import duck_rows, first_difference, same_rows, spark_rows

CASES = [
    (archive.feed_filter_job, archive.FEED_FILTER_SQL),
    (archive.feed_rows_job, archive.FEED_ROWS_SQL),
    (archive.equals_job, archive.EQUALS_SQL),
    (archive.in_list_job, archive.IN_LIST_SQL),
    (archive.not_equal_job, archive.NOT_EQUAL_SQL),
    (archive.not_in_job, archive.NOT_IN_SQL),
    (archive.range_job, archive.RANGE_SQL),
    (archive.bounds_job, archive.BOUNDS_SQL),
    (archive.document_filter_job, archive.DOCUMENT_FILTER_SQL),
    (archive.select_by_form_job, archive.SELECT_BY_FORM_SQL),
    (archive.include_job, archive.INCLUDE_SQL),
    (archive.exclude_job, archive.EXCLUDE_SQL),
    (archive.count_job, archive.COUNT_SQL),
    (archive.first_match_job, archive.FIRST_MATCH_SQL),
    (archive.page_job, archive.PAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    base = f"{data_dir}/{folder}"
    got = spark_rows(job(spark, base))
    want = duck_rows(base, ["ad_documents"], sql)
    assert same_rows(got, want), first_difference(got, want)
