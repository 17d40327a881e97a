"""Collection scans, file exports and the working copy.

The export request names a collection, a filter document, a projection, a
target and a format. The selection is one lazy plan (scan, filter,
projection) that ends in a file write; the filter and the projection reach
the Parquet scan as pushed filters and a pruned read schema.

The working copy is an appendable Parquet table. Copying a selection skips
documents whose ``_id`` the copy already holds (a left-anti join on
``_id``), so re-running a copy adds nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from adwright.operators.filters import filter_document
from adwright.operators.projection import project
from adwright.session import path_exists, remove_own_path, workspace
from adwright.sources.collection import (export, read_export, scan_collection,
                                         scan_rows)
from adwright.sources.tables import table_path

ARCHIVE = "ad_documents"


@dataclass
class ExportRequest:
    """What to export: collection path, filter, projection, target, format."""
    collection: str
    target: str
    format: str = "json"
    filter: dict = field(default_factory=dict)
    projection: dict = field(default_factory=dict)
    collection_format: str = "parquet"


def selection(spark: SparkSession, request: ExportRequest) -> DataFrame:
    """The filtered, projected rows of a request's collection."""
    source = scan_collection(spark, request.collection, request.collection_format)
    return project(filter_document(source, request.filter), request.projection)


def run_export(spark: SparkSession, request: ExportRequest) -> str:
    """Export the request's selection; returns the full target location.

    Fails without writing when the target exists and raises on any write
    failure.
    """
    return export(selection(spark, request), request.target, request.format)


def copy_selection(spark: SparkSession, source: DataFrame, filter_doc: dict,
                   projection: dict, working_copy: str) -> int:
    """Append the selection to the working copy, skipping ``_id`` it holds.

    Returns the number of appended rows. The rows to append are decided
    against the copy as it was before the write and staged first, so the
    outcome of a run is fixed before anything is appended.
    """
    chosen = project(filter_document(source, filter_doc), projection)
    if path_exists(spark, working_copy):
        held = spark.read.parquet(working_copy).select("_id")
        chosen = chosen.join(held, "_id", "left_anti")
    staged = f"{working_copy}.staging-{uuid.uuid4().hex[:12]}"
    chosen.write.mode("errorifexists").parquet(staged)
    new_rows = spark.read.parquet(staged)
    new_rows.write.mode("append").parquet(working_copy)
    appended = spark.read.parquet(staged).count()
    remove_own_path(spark, staged)
    return appended


# ---------------------------------------------------------------- jobs

def scan_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole archive as ``_id, seq, ingested_at, ad_json``."""
    return scan_rows(scan_collection(spark, table_path(base, ARCHIVE)))


def _export_whole(spark: SparkSession, base: str, fmt: str) -> DataFrame:
    source = scan_collection(spark, table_path(base, ARCHIVE))
    target = workspace(spark, f"export-{fmt}")
    location = export(source, target, fmt)
    return scan_rows(read_export(spark, location, fmt, source.schema))


def export_json_job(spark: SparkSession, base: str) -> DataFrame:
    """Archive written as JSON lines, then read back."""
    return _export_whole(spark, base, "json")


def export_csv_job(spark: SparkSession, base: str) -> DataFrame:
    """Archive written as flattened CSV with a header, then read back."""
    return _export_whole(spark, base, "csv")


def export_parquet_job(spark: SparkSession, base: str) -> DataFrame:
    """Archive written as Parquet, nesting kept, then read back."""
    return _export_whole(spark, base, "parquet")


def export_avro_job(spark: SparkSession, base: str) -> DataFrame:
    """Archive written as Avro container files, then read back."""
    return _export_whole(spark, base, "avro")


FILTERED_EXPORT_FILTER = {"stateData.stateId": 10, "autoData.isSold": False}
FILTERED_EXPORT_PROJECTION = {"USD": 1, "markNameEng": 1, "modelNameEng": 1, "autoData.year": 1}


def export_filtered_job(spark: SparkSession, base: str) -> DataFrame:
    """Unsold ads of state 10, projected, exported as JSON lines, read back."""
    request = ExportRequest(collection=table_path(base, ARCHIVE),
                            target=workspace(spark, "export-filtered"), format="json",
                            filter=FILTERED_EXPORT_FILTER,
                            projection=FILTERED_EXPORT_PROJECTION)
    schema = selection(spark, request).schema
    location = run_export(spark, request)
    return (read_export(spark, location, request.format, schema)
            .select("_id", "USD", "markNameEng", "modelNameEng", "autoData"))


EXPORT_FILTERED_SQL = """
SELECT _id, USD, struct_pack(year := autoData.year) AS autoData, markNameEng, modelNameEng
FROM ad_documents
WHERE stateData.stateId = 10 AND autoData.isSold = false"""

COPY_FILTER = {"autoData.year": {"$gte": 2015}, "markNameEng": {"$ne": "orvik"}}
COPY_PROJECTION = {"USD": 1, "autoData.year": 1, "autoData.raceInt": 1,
                   "stateData.regionNameEng": 1}

COPY_SQL = """
SELECT _id, USD, struct_pack(year := autoData.year, raceInt := autoData.raceInt) AS autoData,
       struct_pack(regionNameEng := stateData.regionNameEng) AS stateData
FROM ad_documents
WHERE autoData.year >= 2015 AND (markNameEng IS NULL OR markNameEng <> 'orvik')"""


def copy_selection_job(spark: SparkSession, base: str) -> DataFrame:
    """Copy a selection into an empty working copy twice; the second run
    adds nothing. Returns the working copy."""
    source = scan_collection(spark, table_path(base, ARCHIVE))
    working_copy = workspace(spark, "working-copy")
    for _ in range(2):
        copy_selection(spark, source, COPY_FILTER, COPY_PROJECTION, working_copy)
    return spark.read.parquet(working_copy)


def copy_and_export_job(spark: SparkSession, base: str) -> DataFrame:
    """Copy a selection into the working copy, then export the working copy
    as JSON lines (the export form's default input). Returns the export."""
    source = scan_collection(spark, table_path(base, ARCHIVE))
    working_copy = workspace(spark, "working-copy")
    copy_selection(spark, source, COPY_FILTER, COPY_PROJECTION, working_copy)
    request = ExportRequest(collection=working_copy, target=workspace(spark, "export-copy"),
                            format="json")
    schema = selection(spark, request).schema
    location = run_export(spark, request)
    return read_export(spark, location, "json", schema)


SCAN_SQL = """
SELECT _id, seq, ingested_at,
       to_json(struct_pack(USD := USD, addDate := addDate, soldDate := soldDate,
                           autoData := autoData, markId := markId,
                           markNameEng := markNameEng, modelId := modelId,
                           modelNameEng := modelNameEng, linkToView := linkToView,
                           stateData := stateData)) AS ad_json
FROM ad_documents"""
