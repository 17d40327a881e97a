"""Counts, previews and export-size estimates over a filtered selection.

Each is a single pass with partial (map-side) aggregation, so one shuffle of
a few bytes per partition whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adwright.functions.json import compact_json
from adwright.operators.projection import projection_columns

NO_MATCH_SAMPLE = "No matching documents"


def count_matching(df: DataFrame, predicate: Column) -> DataFrame:
    """One row ``n``: exact number of matching rows (0 when none)."""
    return df.where(predicate).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def _projected_json(df: DataFrame, projection: dict | None) -> Column:
    cols = projection_columns(df.schema, projection)
    return compact_json(F.struct(*cols))


def preview_export(df: DataFrame, predicate: Column, projection: dict | None,
                   order: str = "seq") -> DataFrame:
    """Count, first sample, its size, and the estimated export size in MB.

    ``sample`` is the matching row with the smallest ``order`` value,
    projected and rendered as compact JSON; ``estimated_mb`` is
    ``floor(count * sample_bytes / 1024 / 1024)``. With no match the sample
    is the text ``No matching documents`` (21 bytes) and the count 0.
    """
    matching = df.where(predicate)
    sample = _projected_json(matching, projection)
    agg = matching.agg(F.count(F.lit(1)).cast("bigint").alias("count"),
                       F.min_by(sample, F.col(order)).alias("_sample"))
    sample_text = F.coalesce(F.col("_sample"), F.lit(NO_MATCH_SAMPLE))
    size = F.octet_length(sample_text).cast("bigint")
    return agg.select(
        F.col("count"),
        sample_text.alias("sample"),
        size.alias("sample_bytes"),
        F.floor(F.col("count") * size / 1024 / 1024).cast("bigint").alias("estimated_mb"),
    )


def estimate_export_size(df: DataFrame, predicate: Column,
                         projection: dict | None) -> DataFrame:
    """Bytes and MiB of a JSON-lines export of the projected selection.

    Computed exactly (not sampled): the sum of each row's compact JSON
    length plus one newline, in one column-pruned partial aggregate.
    """
    matching = df.where(predicate)
    line = F.octet_length(_projected_json(matching, projection)) + F.lit(1)
    total = F.coalesce(F.sum(line.cast("bigint")), F.lit(0)).cast("double")
    return matching.agg(total.alias("est_bytes")).select(
        "est_bytes", (F.col("est_bytes") / 1048576).alias("est_mb"))
