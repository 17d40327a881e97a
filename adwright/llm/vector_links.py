"""Near-duplicate vectors: spherical-cap filters find candidates, exact cosines decide.

Filter directions are products of two small codebooks: each half of a rotated
vector is compared with the unit vectors of one codebook, and a pair of code
words is a filter whose direction is their concatenation. Several such codes,
each with its own rotation, even out how many caps a vector lies in. A vector belongs to
every filter whose cap it lies in; those are listed from the two short score
lists without visiting the other filters. Vectors that are close share many
caps, unrelated ones almost none, so only vectors of one cap are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwright.llm.components import connected_components
from adwright.session import checkpoint_root, ship_package

CODES = 8
CODE_WORDS = 1024
CAPS_PER_CODE = 6
CHUNK = 4096
SLICE = 512
SMALL = 48
PAIRS = 1 << 15
BUCKET_ROWS = 16384


@lru_cache(maxsize=8)
def _code(dim: int) -> tuple[list[tuple[np.ndarray, np.ndarray, np.ndarray]], float]:
    """The product codes (rotation and two codebooks each) and the cap threshold for one vector length.

    The threshold is the score that an average direction exceeds for
    ``CAPS_PER_CODE`` filters of a code, measured on random directions.
    """
    rng = np.random.default_rng(dim)
    width = max(8, dim + dim % 2)
    codes = []
    for _ in range(CODES):
        rotation = np.linalg.qr(rng.standard_normal((width, width)))[0][:dim]
        books = rng.standard_normal((2, CODE_WORDS, width // 2))
        books /= np.linalg.norm(books, axis=2, keepdims=True)
        codes.append((rotation, books[0].T, books[1].T))
    probes = rng.standard_normal((64, width))
    probes /= np.linalg.norm(probes, axis=1, keepdims=True)
    left, right = probes[:, :width // 2] @ codes[0][1], probes[:, width // 2:] @ codes[0][2]
    scores = (left[:, :, None] + right[:, None, :]).ravel()
    kept = len(probes) * CAPS_PER_CODE
    return codes, float(np.partition(scores, -kept)[-kept])


def cap_filters(vectors: np.ndarray) -> list[np.ndarray]:
    """Sorted ids of all filters whose cap holds each unit vector (of each code at least the best one)."""
    codes, threshold = _code(vectors.shape[1])
    found: list[list[np.ndarray]] = [[] for _ in vectors]
    for number, (rotation, first, second) in enumerate(codes):
        turned = vectors @ rotation
        half = turned.shape[1] // 2
        left, right = turned[:, :half] @ first, turned[:, half:] @ second
        tops, sides = left.max(axis=1), right.max(axis=1)
        bounds = np.minimum(threshold, tops + sides)
        for a, b, top, side, bound, out in zip(left, right, tops, sides, bounds, found):
            rows, columns = np.flatnonzero(a + side >= bound), np.flatnonzero(b + top >= bound)
            i, j = np.nonzero(a[rows, None] + b[columns] >= bound)
            out.append((number * CODE_WORDS + rows[i]) * CODE_WORDS + columns[j])
    return [np.concatenate(out).astype(np.int32) for out in found]


def _unit_rows(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _list_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for size in np.unique(sizes):
            table = pa.Table.from_batches([batch]).filter(pa.array(sizes == size))
            for start in range(0, len(table), 1024):
                part = table.slice(start, 1024).combine_chunks()
                filters = cap_filters(_unit_rows(part["embedding"]))
                yield pa.RecordBatch.from_arrays(
                    [part["id"].combine_chunks(), pa.array(filters, type=pa.list_(pa.int32()))],
                    names=["id", "filters"])


def _local_roots(linked: np.ndarray) -> np.ndarray:
    """Position of the first member of each row's component in a link matrix."""
    roots = np.arange(len(linked))
    open_ = linked.any(axis=1)
    for i in np.flatnonzero(open_):
        if not open_[i]:
            continue
        front = np.array([i])
        while len(front):
            roots[front] = i
            open_[front] = False
            front = np.flatnonzero(linked[front].any(axis=0) & open_)
    return roots


def _compare_large(unit, copies, second, codes, cap, threshold):
    """Links inside one large cap as matrix products: rows linked, their counts and local roots."""
    linked = np.zeros((len(unit), len(unit)), dtype=bool)
    counts = np.zeros(len(unit), dtype=np.int64)
    owner = np.repeat(np.arange(len(unit)), [len(c) for c in codes])
    codes = np.concatenate(codes)
    kinds, column = np.unique(codes[codes < cap], return_inverse=True)
    member = np.zeros((len(unit), len(kinds)), dtype=np.float32)
    member[owner[codes < cap], column] = 1
    crossing = second.any() and not second.all()
    for low in range(0, len(unit), SLICE):
        close = unit[low:low + SLICE] @ unit.T >= threshold
        close[np.arange(len(close)), np.arange(len(close)) + low] = False
        if crossing:
            close &= second[low:low + SLICE, None] != second[None, :]
        linked[low:low + SLICE] = close
        if close.any():
            counts[low:low + SLICE] = (close & (member[low:low + SLICE] @ member.T == 0)) @ copies
    rows = np.flatnonzero(linked.any(axis=1))
    return rows, counts[rows], _local_roots(linked)[rows]


def _small_pairs(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs inside each small group, a limited number at a time."""
    for size in np.unique(sizes):
        i, j = np.triu_indices(size, 1)
        own = starts[sizes == size]
        step = max(1, PAIRS // len(i))
        for low in range(0, len(own), step):
            base = own[low:low + step, None]
            yield (base + i).ravel(), (base + j).ravel()


def _compare(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        """Links inside each cap of a bucket; a link counts at the first cap that both ends share."""
        table = table.sort_by([(k, "ascending") for k in ("label", "cap", "p", "q", "id")])
        ids, copies, caps = (table[k].to_numpy() for k in ("id", "copies", "cap"))
        second, unit = table["second"].to_numpy(), _unit_rows(table["embedding"])
        lists = table["filters"].combine_chunks()
        codes, bounds = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        keys = np.stack([table[k].to_numpy() for k in ("label", "cap", "p", "q")])
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        sizes = np.diff(np.append(starts, len(ids)))
        out = []
        small = (sizes > 1) & (sizes <= SMALL)
        held = np.repeat(np.arange(len(ids), dtype=np.int64), np.diff(bounds)) << 32 | codes
        held.sort()
        for a, b in _small_pairs(starts[small], sizes[small]):
            close = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
            a, b = a[close], b[close]
            lengths = bounds[a + 1] - bounds[a]
            pair = np.repeat(np.arange(len(a)), lengths)
            code = codes[np.arange(len(pair)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + bounds[a][pair]]
            pair, code = pair[code < caps[a][pair]], code[code < caps[a][pair]]
            sought = b[pair] << 32 | code
            again = held[np.minimum(np.searchsorted(held, sought), len(held) - 1)] == sought
            first = np.bincount(pair[again], minlength=len(a)) == 0
            a, b = a[first], b[first]
            out += [(ids[a], copies[b], ids[b]), (ids[b], copies[a], ids[b])]
        for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
            part = slice(start, start + size)
            own = [codes[bounds[r]:bounds[r + 1]] for r in range(start, start + size)]
            rows, counts, roots = _compare_large(unit[part], copies[part], second[part], own, caps[start], threshold)
            out.append((ids[part][rows], counts, ids[part][roots]))
        found = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("id", "links", "root"), found)))
    return run


def link_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding, label)``.

    Two vectors are linked when their labels are equal and their cosine in
    double precision is at least ``threshold``. Rows with a null label or a
    vector that is null, empty, zero, or holds null or non-finite components
    link with nothing and are their own component; vectors of different
    lengths are never linked. Rows are told apart by ``vec_id`` and should be
    unique in it; rows without one count as copies but keep a null component.
    Equal vectors are compared once. A cap with more than ``CHUNK`` vectors is
    compared in pairs of chunks, dealt over the tasks; small caps pass on their
    links, larger ones only counts and one link per vector.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", "label")
    groups = (rows.where(usable).groupBy("label", "embedding")
              .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
              .where("id is not null").checkpoint())
    listed = (groups.select("id", F.size("embedding").alias("size"), "embedding")
              .mapInArrow(_list_filters, "id long, filters array<int>").checkpoint())
    caps = (listed.join(groups.select("id", "label", F.size("embedding").alias("size")), "id")
            .select("id", "label", "size", F.explode("filters").alias("cap")))
    shared = (caps.groupBy("label", "size", "cap").agg(F.count("*").alias("n")).where("n > 1")
              .withColumn("chunks", F.ceil(F.col("n") / CHUNK).cast("int")))
    # A row of chunk c meets every chunk d once, in the task of the ordered pair (c, d).
    own = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    placed = (caps.join(shared, ["label", "size", "cap"]).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select("id", "label", "size", "cap", F.least("own", "other").alias("p"),
                      F.greatest("own", "other").alias("q"), (F.col("own") > F.col("other")).alias("second")))
    # Many caps share a task's call: caps are dealt over buckets of about BUCKET_ROWS rows.
    load = shared.agg(F.sum(F.col("n") * F.col("chunks"))).first()[0] or 0
    bucket = F.pmod(F.xxhash64("label", "cap", "p", "q"), F.lit(load // BUCKET_ROWS + 1))
    blocks = placed.join(listed, "id").join(groups.select("id", "embedding", "copies"), "id")
    found = (blocks.groupBy("size", bucket.alias("bucket"))
             .applyInArrow(_compare(threshold), "id long, links long, root long").checkpoint())
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    summary = (groups.join(links, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
               .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "id").alias("component")))
    return (rows.join(summary, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
