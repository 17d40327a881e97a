"""Exact top-k search by inner product over tiled matrix products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adwright.session import checkpoint_root, ship_package

TILE = 4096
QUERY_TILE = 512
TILES_PER_PART = 16
FAN_IN = 16
TILE_SCHEMA = "part int, size int, ids binary, components binary"


def _pack(rows_per_tile: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack rows into tiles: ids in ascending order and their integer components as one block."""
        tile = 0
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by("id")
            sizes = table["size"].to_numpy()
            for size in np.unique(sizes):
                same = table.filter(pa.array(sizes == size))
                for start in range(0, len(same), rows_per_tile):
                    rows = same.slice(start, rows_per_tile).combine_chunks()
                    ids = rows["id"].to_numpy().astype("<i8")
                    values = rows["components"].combine_chunks().flatten().to_numpy().astype("<i8")
                    part = int(ids[0] * 31 + tile) % parts
                    tile += 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part], pa.int32()), pa.array([size], pa.int32()),
                         pa.array([ids.tobytes()]), pa.array([values.tobytes()])],
                        names=["part", "size", "ids", "components"])
    return run


def scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products; beyond the range of a long they stop at its ends."""
    if not queries.shape[1]:
        return np.zeros((len(queries), len(candidates)), dtype=np.int64)
    reach = float(np.abs(queries.astype(float)).max()) * float(np.abs(candidates.astype(float)).max()) * queries.shape[1]
    if reach < 2.0 ** 53:
        return (queries.astype(np.float64) @ candidates.T.astype(np.float64)).astype(np.int64)
    if reach < 2.0 ** 62:
        return queries @ candidates.T
    ends = np.iinfo(np.int64)
    return np.clip(queries.astype(object) @ candidates.T.astype(object), ends.min, ends.max).astype(np.int64)


def best_of_tile(found: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest scores, ties to earlier columns."""
    if found.shape[1] > k:
        floor = -np.partition(-found, k - 1, axis=1)[:, k - 1]
        rows, columns = np.nonzero(found >= floor[:, None])
    else:
        rows, columns = (x.ravel() for x in np.indices(found.shape))
    order = np.lexsort((columns, -found[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[rank < k], columns[rank < k]


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q_rows, c_ids, c_rows, size, part in zip(
                    *(batch[c].to_pylist() for c in ("query_ids", "query_rows", "ids", "components", "size", "part"))):
                q_ids, c_ids = np.frombuffer(q_ids, "<i8"), np.frombuffer(c_ids, "<i8")
                q = np.frombuffer(q_rows, "<i8").reshape(len(q_ids), size)
                c = np.frombuffer(c_rows, "<i8").reshape(len(c_ids), size)
                found = scores(q, c)
                # One more than k, as the query's own row may be among them.
                rows, columns = best_of_tile(found, k + 1)
                other = q_ids[rows] != c_ids[columns]
                rows, columns = rows[other], columns[other]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids[rows]), pa.array(c_ids[columns]), pa.array(found[rows, columns]),
                     pa.array(np.full(len(rows), part, np.int32))],
                    names=["query_id", "vec_id", "score", "node"])
    return run


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best other rows of ``vectors(vec_id, embedding)``.

    Components become ``floor(scale * x)``; the score is the integer inner
    product, ties go to the smaller ``vec_id``. Rows without an id, and
    vectors that are null or hold null or non-finite components, take no part.
    Vectors of different lengths are not compared. A query with fewer than
    ``k`` others gets all of them, one without any gets no row. Ids are
    expected to be unique; rows with the query's own id are left out.

    Queries and candidates are packed into tiles; every query tile is sent once to each
    part of the candidates and meets all tiles there. Top lists are merged up a tree, ``FAN_IN`` at a time.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = (vectors.where(F.col("vec_id").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("id"), F.size("embedding").alias("size"),
                    whole.alias("components"), is_query.alias("asks")))
    parts = rows.count() // (TILE * TILES_PER_PART) + 1
    tiles = rows.drop("asks").mapInArrow(_pack(TILE, parts), TILE_SCHEMA)
    asked = (rows.where("asks").drop("asks").repartition(parts // 6 + 1, "id")
             .mapInArrow(_pack(QUERY_TILE, 1), TILE_SCHEMA)
             .select("size", F.col("ids").alias("query_ids"), F.col("components").alias("query_rows"),
                     F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")))
    best = (asked.join(tiles, ["part", "size"])
            .mapInArrow(_search(k), "query_id long, vec_id long, score long, node int"))
    while True:
        parts = -(-parts // FAN_IN)
        best = best.withColumn("node", F.pmod("node", F.lit(parts)))
        best = best.selectExpr(
            "query_id", "cast(row_number() over (partition by query_id, node order by score desc, vec_id) as int) rank",
            "vec_id", "score", "node").where(F.col("rank") <= k)
        if parts == 1:
            return best.drop("node")
