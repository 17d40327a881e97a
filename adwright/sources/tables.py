"""Reading the stored tables.

Every table is a Parquet dataset named ``<name>.parquet`` under a base
folder. Reading goes through ``spark.read`` so filters and column selections
of later steps are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))
