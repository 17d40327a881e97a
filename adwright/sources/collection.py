"""Stored ad collections: scanning and exporting.

A collection is a table of ad documents (``_id``, ``seq``, ``ingested_at``
and the 25-leaf ad). Exports write a selection as JSON lines, CSV (nested
fields flattened to dotted column names), Parquet or Avro under a target
that must not exist yet, and return the target. Spark's ``errorifexists``
mode checks the target before any file is written, so a taken target fails
the job without touching it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adwright.functions.json import ad_struct, full_json

FORMATS = ("json", "csv", "parquet", "avro")

# Avro is built into Spark's SQL module; the short name needs the separate
# package to be registered, the class name works either way.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Instants keep their microseconds and offset in text formats.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV marker for null; an empty quoted field stays empty text. Texts that start with a
# backslash get a second one, so none of them reads as the marker.
CSV_NULL = "\\N"


def scan_collection(spark: SparkSession, path: str, fmt: str = "parquet",
                    schema: T.StructType | None = None) -> DataFrame:
    """Read a whole collection with its stored schema and nesting."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "avro":
        return reader.format(AVRO_FORMAT).load(path)
    return reader.format(fmt).load(path)


def scan_rows(df: DataFrame) -> DataFrame:
    """Documents as ``_id, seq, ingested_at, ad_json`` with every leaf present."""
    return df.select("_id", "seq", "ingested_at",
                     full_json(ad_struct()).alias("ad_json"))


def flatten(df: DataFrame) -> DataFrame:
    """One column per leaf, named by its dotted path, in table order."""
    cols = []

    def walk(dtype: T.StructType, prefix: list[str]) -> None:
        for field in dtype.fields:
            path = prefix + [field.name]
            if isinstance(field.dataType, T.StructType):
                walk(field.dataType, path)
            else:
                cols.append(F.col(".".join(f"`{p}`" for p in path)).alias(".".join(path)))

    walk(df.schema, [])
    return df.select(*cols)


def flat_schema(schema: T.StructType) -> T.StructType:
    fields = []

    def walk(dtype: T.StructType, prefix: list[str]) -> None:
        for field in dtype.fields:
            path = prefix + [field.name]
            if isinstance(field.dataType, T.StructType):
                walk(field.dataType, path)
            else:
                fields.append(T.StructField(".".join(path), field.dataType, True))

    walk(schema, [])
    return T.StructType(fields)


def nest(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Inverse of ``flatten``: rebuild ``schema``'s nesting from dotted columns.

    A parent whose leaves are all null reads back as null, as a stored null
    parent would.
    """
    def build(dtype: T.StructType, prefix: list[str]):
        out = []
        for field in dtype.fields:
            path = prefix + [field.name]
            if isinstance(field.dataType, T.StructType):
                children = build(field.dataType, path)
                leaves = [F.col(f"`{'.'.join(p)}`") for p in _leaf_paths(field.dataType, path)]
                any_set = F.greatest(*[c.isNotNull() for c in leaves]) if len(leaves) > 1 \
                    else leaves[0].isNotNull()
                col = F.when(any_set, F.struct(*children))
                out.append(col.alias(field.name))
            else:
                out.append(F.col(f"`{'.'.join(path)}`").alias(field.name))
        return out

    return df.select(*build(schema, []))


def _leaf_paths(dtype: T.StructType, prefix: list[str]) -> list[list[str]]:
    out = []
    for field in dtype.fields:
        path = prefix + [field.name]
        if isinstance(field.dataType, T.StructType):
            out.extend(_leaf_paths(field.dataType, path))
        else:
            out.append(path)
    return out


def _change_texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if f.dataType == T.StringType() else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def mark_backslashes(flat: DataFrame) -> DataFrame:
    """Texts of a flat table as CSV holds them: a leading backslash doubled."""
    return _change_texts(flat, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))


def unmark_backslashes(flat: DataFrame) -> DataFrame:
    """Inverse of ``mark_backslashes``; other programs' texts with one leading backslash stay as they are."""
    return _change_texts(flat, lambda c: F.when(c.startswith("\\\\"), F.substring(c, 2, 1 << 30)).otherwise(c))


def export(df: DataFrame, target: str, fmt: str) -> str:
    """Write ``df`` under a new ``target`` in ``fmt`` and return the target.

    Fails, writing nothing, when the target exists; raises on any write
    failure instead of reporting success.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; use one of {FORMATS}")
    if fmt == "csv":
        writer = (mark_backslashes(flatten(df)).write.mode("errorifexists")
                  .option("header", True).option("nullValue", CSV_NULL)
                  .option("emptyValue", '""').option("quoteAll", False)
                  .option("escape", '"').option("timestampFormat", TIMESTAMP_FORMAT)
                  .option("encoding", "UTF-8")
                  .option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
        writer.csv(target)
    elif fmt == "json":
        (df.write.mode("errorifexists").option("timestampFormat", TIMESTAMP_FORMAT)
         .option("ignoreNullFields", True).json(target))
    elif fmt == "parquet":
        df.write.mode("errorifexists").parquet(target)
    else:
        df.write.mode("errorifexists").format(AVRO_FORMAT).save(target)
    return target


def read_export(spark: SparkSession, target: str, fmt: str,
                schema: T.StructType) -> DataFrame:
    """Read an export back with the schema it was written from."""
    if fmt == "csv":
        flat = (spark.read.schema(flat_schema(schema)).option("header", True)
                .option("nullValue", CSV_NULL).option("emptyValue", "")
                .option("escape", '"').option("multiLine", True)
                .option("timestampFormat", TIMESTAMP_FORMAT).option("mode", "FAILFAST")
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .csv(target))
        return nest(unmark_backslashes(flat), schema)
    if fmt == "json":
        return (spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT)
                .option("mode", "FAILFAST").json(target))
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(target)
    return spark.read.schema(schema).format(AVRO_FORMAT).load(target)
