"""Near-duplicate documents by order MinHash and banded alignment.

A text is read as overlapping runs of five words (shingles), a repeated one
labelled with its occurrence. For each of several hash functions the sketch
takes the few smallest shingles and keeps them in text order, so texts share a
sketch value when they agree in both content and order. Texts that share a
value are candidates; an alignment of their shingles within a band decides.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwright.llm import words
from adwright.llm.components import connected_components
from adwright.session import checkpoint_root, ship_package

SHINGLE = 5
FUNCTIONS = 14
TAKEN = 3
PIVOTS = 3
CELLS = 1 << 20
COLUMNS = 4096
CHUNK = 1024
BUCKET_ROWS = 4096

_random = np.random.default_rng(7)
FACTORS = _random.integers(1, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MASKS = [int(m) for m in _random.integers(0, 1 << 62, PIVOTS)]


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Distinct values for the shingles of a text in order; a text of fewer words is one shingle."""
    if not len(hashes):
        return hashes
    width = min(SHINGLE, len(hashes))
    runs = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
    for i in range(width):
        runs = words.mix(runs + hashes[i:len(runs) + i])
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    fresh = np.append(True, ordered[1:] != ordered[:-1])
    if not fresh.all():
        heads = np.flatnonzero(fresh)
        occurrence = np.arange(len(runs)) - np.repeat(heads, np.diff(np.append(heads, len(runs))))
        runs[order] = words.mix(ordered + occurrence.astype(np.uint64) * np.uint64(words.BASE))
    return runs


def sketch(found: np.ndarray) -> np.ndarray:
    """One value per hash function: its ``TAKEN`` smallest shingles, in text order."""
    taken = min(TAKEN, len(found))
    places = []
    step = max(1, CELLS // len(found))
    for low in range(0, FUNCTIONS, step):
        ranked = found * FACTORS[low:low + step, None]
        ranked ^= ranked >> np.uint64(32)
        places.append(np.argpartition(ranked, taken - 1, axis=1)[:, :taken])
    chosen = found[np.sort(np.concatenate(places), axis=1)]
    value = np.zeros(FUNCTIONS, dtype=np.uint64)
    for i in range(taken):
        value = words.mix(value + chosen[:, i])
    return value


def alignment_similarity(left: np.ndarray, right: np.ndarray, threshold: float) -> float:
    """Aligned shingles over all shingles of two texts; 0 when below ``threshold`` for certain.

    The alignment is the longest chain of common shingles that keeps their
    order. A chain long enough for the threshold leaves so few shingles out
    that it cannot stray further from the diagonal than the band.
    """
    total = len(left) + len(right)
    needed = threshold * total / (1 + threshold)
    if min(len(left), len(right)) < needed - 1e-9:
        return 0.0
    _, a, b = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    near = np.abs(a - b) <= total - 2 * needed + 1e-9
    a, b = a[near], b[near]
    if len(a) < needed - 1e-9:
        return 0.0
    b = b[np.argsort(a)]
    chain = len(b)
    if (b[1:] < b[:-1]).any():
        ends: list[int] = []
        for place in b.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        chain = len(ends)
    return chain / (total - chain)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, word hashes and words per row, a bounded number of bytes at a time."""
    for batch in batches:
        data, offsets = words.text_buffer(batch["text"])
        for low, high in words.row_ranges(offsets):
            hashes, counts = words.words(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low],
                                         words.PUNCTUATION)
            yield batch["doc_id"].slice(low, high - low), hashes, np.append(0, np.cumsum(counts))


def _sketch_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, hashes, ends in _documents(batches):
        full = np.flatnonzero(np.diff(ends))
        values, keys = [], np.zeros((2, len(full)), dtype=np.uint64)
        for i, row in enumerate(full):
            own = hashes[ends[row]:ends[row + 1]]
            turn = np.arange(1, len(own) + 1, dtype=np.uint64) * np.uint64(words.BASE)
            keys[:, i] = words.mix(own + turn).sum(), words.mix(own ^ turn).sum()
            values.append(sketch(shingles(own)).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(full)), *(pa.array(k.view(np.int64)) for k in keys), pa.array(values, pa.list_(pa.int64()))],
            names=["doc_id", "key", "key2", "sketch"])


def _word_blobs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, hashes, ends in _documents(batches):
        short = (hashes >> np.uint64(32)).astype("<u4")
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([short[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
            names=["id", "words"])


def _verify(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, last, left = [], None, None
            for i, (a, x, y) in enumerate(zip(batch["a"].to_pylist(), batch["left"], batch["right"])):
                if a != last:
                    last, left = a, shingles(np.frombuffer(x.as_buffer(), "<u4").astype(np.uint64))
                right = shingles(np.frombuffer(y.as_buffer(), "<u4").astype(np.uint64))
                kept.append(alignment_similarity(left, right, threshold) >= threshold)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))
    return run


def _overlaps(texts: list[np.ndarray], left: np.ndarray) -> np.ndarray:
    """Number of common shingles of every ``left`` text with every text, as matrix products."""
    found = np.concatenate(texts)
    _, column, uses = np.unique(found, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[shared]
    column = (np.cumsum(uses > 1) - 1)[column[shared]]
    out = np.zeros((len(left), len(texts)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        held = np.zeros((len(texts), COLUMNS), dtype=np.float32)
        held[row[part], column[part] - low] = 1
        out += held[left] @ held.T
    return out


def _join_classes(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        """Links between different classes of each candidate group, no more than it takes to join them."""
        table = table.sort_by([(k, "ascending") for k in ("f", "value", "s", "t", "id")])
        keys = np.stack([table[k].to_numpy() for k in ("f", "value", "s", "t")])
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        ids, classes, stray = (table[k].to_numpy() for k in ("id", "class", "stray"))
        known: dict[int, np.ndarray] = {}
        for i, blob in zip(ids.tolist(), table["words"]):
            if i not in known:
                known[i] = shingles(np.frombuffer(blob.as_buffer(), "<u4").astype(np.uint64))
        above: dict[int, int] = {}

        def top(name: int) -> int:
            while name in above:
                name = above[name]
            return name

        out = []
        for low, high in zip(starts, np.append(starts[1:], len(ids))):
            own, first = np.unique(ids[low:high], return_index=True)
            own_class = classes[low:high][first]
            left = np.flatnonzero(np.isin(own, ids[low:high][stray[low:high]]))
            texts = [known[i] for i in own.tolist()]
            sizes = np.array([len(t) for t in texts])
            common = _overlaps(texts, left)
            close = common >= threshold * (sizes[left, None] + sizes - common) - 1e-3
            close &= own_class[left, None] != own_class
            for a, b in zip(*np.nonzero(close)):
                x, y = top(int(own_class[left[a]])), top(int(own_class[b]))
                if x != y and alignment_similarity(texts[left[a]], texts[b], threshold) >= threshold:
                    above[max(x, y)] = min(x, y)
                    out.append((own[left[a]], own[b]))
        links = np.array(out, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})
    return run


def group_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id, kept`` for every row of ``documents(doc_id, text)``.

    Two texts are near-duplicates when the shingles that align make up at least
    ``threshold`` of all their shingles. Words are split at ASCII white space
    and punctuation, and case is ignored. A class holds all documents reachable
    over such pairs; its id is its smallest ``doc_id``, and only that document
    is kept. Texts without a word are in a class of their own, and so are rows
    without an id (``class_id`` null, kept). Ids are integers and expected to be
    unique; rows that share one share its class.

    Equal texts are compared once. In each group of candidates every text is
    first aligned with a few pivots, which joins most of the group; then only
    classes that are still apart are compared, by counts of common shingles first,
    inside tasks that pass on one link for each two classes they join.
    """
    spark = documents.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    sketched = (rows.where("doc_id is not null and text is not null")
                .mapInArrow(_sketch_all, "doc_id long, key long, key2 long, sketch array<long>").checkpoint())
    groups = sketched.groupBy("key", "key2").agg(F.min("doc_id").alias("id")).checkpoint()
    values = (sketched.join(groups.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
              .select(F.col("doc_id").alias("id"), F.posexplode("sketch").alias("f", "value")))
    # The pivot of a group is the id with the smallest XOR with the function's mask.
    mask = F.element_at(F.array(*map(F.lit, MASKS)), F.col("f") % PIVOTS + 1)
    shared = (values.groupBy("f", "value").agg(F.count("*").alias("n"), F.min(F.col("id").bitwiseXOR(mask)).alias("x"))
              .where("n > 1").select("f", "value", F.col("x").bitwiseXOR(mask).alias("pivot")))
    members = values.join(shared, ["f", "value"]).checkpoint()
    involved = members.select("id").distinct()
    texts = (rows.join(involved.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")
             .mapInArrow(_word_blobs, "id long, words binary").dropDuplicates(["id"]).checkpoint())

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = texts.select(F.col("id").alias("a"), F.col("words").alias("left"))
        right = texts.select(F.col("id").alias("b"), F.col("words").alias("right"))
        return pairs.distinct().join(left, "a").join(right, "b").mapInArrow(_verify(threshold), "a long, b long")

    links = confirmed(members.where("id != pivot").select(
        F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))).checkpoint()
    known = connected_components(links)
    classed = (members.join(known.withColumnRenamed("node", "id"), "id", "left")
               .select("f", "value", "id", F.coalesce("component", "id").alias("class")))
    mixed = (classed.groupBy("f", "value").agg(F.min("class").alias("low"), F.max("class").alias("high"))
             .where("low != high").select("f", "value"))
    split = classed.join(mixed, ["f", "value"]).checkpoint()
    main = (split.groupBy("f", "value", "class").count().groupBy("f", "value")
            .agg(F.max(F.struct("count", "class"))["class"].alias("main")))
    # Texts outside a group's largest class meet all its texts, a chunk of each at a time.
    marked = split.join(main, ["f", "value"]).withColumn("stray", F.col("class") != F.col("main"))
    sizes = marked.groupBy("f", "value").agg(F.ceil(F.count_if("stray") / CHUNK).alias("lefts"),
                                             F.ceil(F.count("*") / CHUNK).alias("rights"))
    sized = marked.drop("main").join(sizes, ["f", "value"]).checkpoint()
    load = sized.agg(F.sum(F.col("lefts") + F.col("rights"))).first()[0] or 0
    place, zero = F.xxhash64("id"), F.lit(0).cast("long")
    lefts = sized.where("stray").select("f", "value", "id", "class", "stray", F.pmod(place, "lefts").alias("s"),
                                        F.explode(F.sequence(zero, F.col("rights") - 1)).alias("t"))
    rights = sized.select("f", "value", "id", "class", F.lit(False).alias("stray"),
                          F.explode(F.sequence(zero, F.col("lefts") - 1)).alias("s"),
                          F.pmod(place, "rights").alias("t"))
    bucket = F.pmod(F.xxhash64("f", "value", "s", "t"), F.lit(load // BUCKET_ROWS + 1))
    more = (lefts.union(rights).join(texts, "id").groupBy(bucket.alias("bucket"))
            .applyInArrow(_join_classes(threshold), "a long, b long"))
    classes = connected_components(links.union(more)).withColumnRenamed("node", "id")
    found = groups.join(classes, "id", "left").select("key", "key2", F.coalesce("component", "id").alias("class_id"))
    placed = sketched.select("doc_id", "key", "key2").join(found, ["key", "key2"]).select("doc_id", "class_id").distinct()
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id")).join(placed, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True))))
