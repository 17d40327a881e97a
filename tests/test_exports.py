"""Exports read back equal to the scanned collection; copies are idempotent."""

import pytest

from adwright.plans import exports
from adwright.session import workspace
from adwright.sources.collection import export, scan_collection
from tests.compare import duck_rows, first_difference, same_rows, spark_rows

WHOLE = [exports.scan_job, exports.export_json_job, exports.export_csv_job,
         exports.export_parquet_job, exports.export_avro_job]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", WHOLE, ids=[j.__name__ for j in WHOLE])
def test_round_trip_equals_scan(spark, data_dir, folder, job):
    base = f"{data_dir}/{folder}"
    got = spark_rows(job(spark, base))
    want = duck_rows(base, ["ad_documents"], exports.SCAN_SQL)
    assert same_rows(got, want, json_columns=("ad_json",)), first_difference(got, want)


@pytest.mark.parametrize("job,sql", [
    (exports.export_filtered_job, exports.EXPORT_FILTERED_SQL),
    (exports.copy_selection_job, exports.COPY_SQL),
    (exports.copy_and_export_job, exports.COPY_SQL),
])
def test_selection_jobs(spark, sf001, job, sql):
    got = spark_rows(job(spark, sf001))
    want = duck_rows(sf001, ["ad_documents"], sql)
    assert same_rows(got, want), first_difference(got, want)


def test_export_refuses_existing_target(spark, sf001):
    df = scan_collection(spark, f"{sf001}/ad_documents.parquet").limit(5)
    target = workspace(spark, "taken")
    export(df, target, "json")
    with pytest.raises(Exception):
        export(df, target, "json")
    assert spark.read.json(target).count() == 5


def test_csv_keeps_empty_text_apart_from_null(spark):
    # Made-up rows: empty text, null, a comma, a quote, a line break and the null marker as text.
    rows = [("a", "", None), ("b", None, 'x,"y"\nz'), ("c", "Київ ", ""), ("d", "\\N", "\\\\N"), ("e", "\\", "\\\\\\"), ("\\N", "N", "a\\N")]
    df = spark.createDataFrame(rows, "_id string, p string, q string")
    target = workspace(spark, "csv-edge")
    export(df, target, "csv")
    from adwright.sources.collection import read_export
    back = sorted(tuple(r) for r in read_export(spark, target, "csv", df.schema).collect())
    assert back == sorted(rows)
