"""Projections of nested ad documents.

A projection document maps dotted paths to 1 (include) or 0 (exclude).
Included nested paths stay inside their parents, children in the table's
field order; a null parent stays null instead of becoming a struct of nulls.
Excluding every child of a parent removes the parent. Everything compiles
to one ``select`` so Catalyst prunes unread nested columns from the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adwright.operators.filters import resolve_type

ID = "_id"


def _tree(paths: list[str]) -> dict:
    tree: dict = {}
    for path in paths:
        node = tree
        parts = path.split(".")
        for i, part in enumerate(parts):
            if i == len(parts) - 1:
                node[part] = True
            else:
                child = node.get(part)
                if child is True:
                    break
                node = node.setdefault(part, {})
    return tree


def _quoted(prefix: str, name: str) -> str:
    return f"{prefix}.`{name}`" if prefix else f"`{name}`"


def _include(schema: T.StructType, tree: dict, prefix: str) -> list[tuple[str, Column, T.DataType]]:
    out = []
    for field in schema.fields:
        if field.name not in tree:
            continue
        ref = _quoted(prefix, field.name)
        node = tree[field.name]
        if node is True:
            out.append((field.name, F.col(ref), field.dataType))
            continue
        children = _include(field.dataType, node, ref)
        child_type = T.StructType([T.StructField(n, t, True) for n, _, t in children])
        built = F.struct(*[c.alias(n) for n, c, _ in children])
        col = F.when(F.col(ref).isNull(), F.lit(None).cast(child_type)).otherwise(built)
        out.append((field.name, col, child_type))
    return out


def _exclude(schema: T.StructType, tree: dict, prefix: str) -> list[tuple[str, Column, T.DataType]]:
    out = []
    for field in schema.fields:
        ref = _quoted(prefix, field.name)
        node = tree.get(field.name)
        if node is None:
            out.append((field.name, F.col(ref), field.dataType))
        elif node is True:
            continue
        else:
            children = _exclude(field.dataType, node, ref)
            if not children:
                continue
            child_type = T.StructType([T.StructField(n, t, True) for n, _, t in children])
            built = F.struct(*[c.alias(n) for n, c, _ in children])
            col = F.when(F.col(ref).isNull(), F.lit(None).cast(child_type)).otherwise(built)
            out.append((field.name, col, child_type))
    return out


def projection_columns(schema: T.StructType, projection: dict | None) -> list[Column]:
    """Select list for a projection document.

    1 includes, 0 excludes, and an empty or missing projection keeps all
    columns. ``_id`` is kept unless ``_id: 0`` is given. Mixing 1 and 0
    (other than ``_id: 0``) raises, as does a path the schema lacks.
    """
    if not projection:
        return [F.col(f"`{c}`") for c in schema.fieldNames()]
    flags = {}
    for path, flag in projection.items():
        if flag not in (0, 1, True, False):
            raise ValueError(f"projection values must be 0 or 1, got {flag!r}")
        resolve_type(schema, path)
        flags[path] = bool(flag)
    drop_id = flags.get(ID) is False
    rest = {p: f for p, f in flags.items() if p != ID}
    if rest and len(set(rest.values())) > 1:
        raise ValueError("a projection cannot mix inclusion and exclusion")
    include = (not rest and flags.get(ID) is True) or (rest and next(iter(rest.values())))
    if include:
        paths = list(rest) + ([] if drop_id or ID not in schema.fieldNames() else [ID])
        cols = _include(schema, _tree(paths), "")
    else:
        paths = list(rest) + ([ID] if drop_id else [])
        cols = _exclude(schema, _tree(paths), "")
    return [c.alias(n) for n, c, _ in cols]


def project(df: DataFrame, projection: dict | None) -> DataFrame:
    """Apply a projection document to a frame (batch or streaming)."""
    return df.select(*projection_columns(df.schema, projection))


def project_include(df: DataFrame, paths: list[str]) -> DataFrame:
    """Keep the named paths, nested ones under their parents, plus ``_id``."""
    return project(df, {p: 1 for p in paths})


def project_exclude(df: DataFrame, paths: list[str]) -> DataFrame:
    """Drop the named paths; a parent with no children left goes too."""
    return project(df, {p: 0 for p in paths})


def project_feed(df: DataFrame) -> DataFrame:
    """Flat feed row: model, brand, year, mileage, price and publication date.

    Mileage stays in thousands of km as stored; nothing is trimmed or
    recased.
    """
    return df.select(
        F.col("seq"),
        F.col("modelNameEng").alias("model"),
        F.col("markNameEng").alias("brand"),
        F.col("autoData.year").alias("year"),
        F.col("autoData.raceInt").alias("mileage"),
        F.col("USD").alias("price"),
        F.col("addDate").alias("published"),
    )
