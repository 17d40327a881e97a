"""Dropping lines that many documents share, by probing a sharded perfect-hash index.

Blocks of documents send the hashes of their distinct lines to the shards that
own them. A shard builds a minimal perfect hash over its distinct line hashes; the
hash gives every line a slot in two compact arrays, a fingerprint and a
saturating document count. The blocks' hashes then probe these arrays, and only
the hits, lines found in enough documents, travel back to the documents.
Line texts are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwright.llm.blocks import block_of, deal_into_blocks
from adwright.llm.words import mix
from adwright.session import ship_package

BLANKS = b" \t\n\v\f\r"
SHARD_CHARACTERS = 50_000_000
LEVEL_BITS = 2


def line_keys(text: str | None) -> tuple[list[bytes], list[int]]:
    """The lines of a text and the 64-bit hash of each one's key (0: the key is empty).

    A key is the line without blanks at its ends and with A-Z in lower case.
    """
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    keys = [line.strip(BLANKS).lower() for line in lines]
    return lines, [(xxhash.xxh3_64_intdigest(key) or 1) if key else 0 for key in keys]


class PerfectHash:
    """Minimal perfect hash over distinct 64-bit values, as a cascade of bit arrays.

    At each level every open value hashes to one bit; values alone on their bit
    are settled there, the others go on to the next level. A value's slot is
    the number of set bits before its own.
    """

    def __init__(self, values: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        open_, before = values, 0
        while len(open_):
            spots = self._spots(open_, len(self.levels), LEVEL_BITS * len(open_) + 1)
            taken = np.bincount(spots, minlength=LEVEL_BITS * len(open_) + 1)
            alone = taken == 1
            ranks = before + np.cumsum(alone, dtype=np.int64) - alone
            self.levels.append((alone, ranks.astype(np.int32)))
            before += int(alone.sum())
            open_ = open_[~alone[spots]]
        self.size = before

    @staticmethod
    def _spots(values: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(values + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def slots(self, values: np.ndarray) -> np.ndarray:
        """Slot of each value; a value outside the set gets any slot, or -1."""
        out = np.full(len(values), -1, dtype=np.int64)
        open_ = np.arange(len(values))
        for level, (alone, ranks) in enumerate(self.levels):
            spots = self._spots(values[open_], level, len(alone))
            out[open_[alone[spots]]] = ranks[spots[alone[spots]]]
            open_ = open_[~alone[spots]]
        return out


def _distinct_pairs(hashes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts pairs of line and group, and which of the sorted pairs differ from the one before."""
    order = np.lexsort((groups, hashes))
    hashes, groups = hashes[order], groups[order]
    return order, np.append(True, (hashes[1:] != hashes[:-1]) | (groups[1:] != groups[:-1]))[:len(order)]


def _deal_lines(block: int, shards: int, hashes: np.ndarray, found_in: np.ndarray) -> pa.Table:
    """One row per shard with its lines of a block, and what the block knows of each."""
    shard = (mix(hashes) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(shards + 1))
    full = np.flatnonzero(np.diff(edges))
    bounds = pa.array(np.append(edges[full], len(order)), pa.int32())
    return pa.table({"shard": full, "block": np.full(len(full), block),
                     "hashes": pa.ListArray.from_arrays(bounds, pa.array(hashes[order].view(np.int64))),
                     "found_in": pa.ListArray.from_arrays(bounds, pa.array(found_in[order].astype(np.int64)))})


def _send_lines(shards: int):
    def run(block: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        """Per shard, the distinct line hashes of a block and how many of its documents hold each."""
        found = [set(line_keys(text)[1]) - {0} for text in table["text"].to_pylist()]
        hashes, counts = np.unique(np.array([h for keys in found for h in keys], dtype=np.uint64), return_counts=True)
        return _deal_lines(block[0].as_py(), shards, hashes, counts)
    return run


def _send_grouped_lines(shards: int, min_documents: int):
    def run(block: tuple[pa.Scalar], table: pa.Table, groups: pa.Table) -> pa.Table:
        """Per shard, the line hashes of a block with the groups that hold each, no more than decide the matter."""
        known = dict(zip(groups["doc_id"].to_pylist(), groups["group_id"].to_pylist()))
        hashes, owners = [], []
        for i, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist()):
            keys = set(line_keys(text)[1]) - {0}
            group = known.get(i)
            if group is None:
                group = xxhash.xxh3_64_intdigest((text or "").encode("utf-8", "surrogatepass")) - (1 << 63)
            hashes.extend(keys)
            owners.extend([group] * len(keys))
        hashes, owners = np.array(hashes, dtype=np.uint64), np.array(owners, dtype=np.int64)
        order, fresh = _distinct_pairs(hashes, owners)
        hashes, owners = hashes[order[fresh]], owners[order[fresh]]
        # A line with enough groups in this block alone is shared, whatever other groups hold it.
        needed = np.arange(len(hashes)) - np.searchsorted(hashes, hashes) < min_documents
        return _deal_lines(block[0].as_py(), shards, hashes[needed], owners[needed])
    return run


def _probe(min_documents: int, grouped: bool):
    def run(table: pa.Table) -> pa.Table:
        """Index a shard's lines, then return to each block those of its lines that are shared."""
        lists = table["hashes"].combine_chunks()
        hashes = lists.flatten().to_numpy().view(np.uint64)
        counts = table["found_in"].combine_chunks().flatten().to_numpy()
        if grouped:
            order, fresh = _distinct_pairs(hashes, counts)
            counts = np.zeros(len(hashes), dtype=np.int64)
            counts[order] = fresh
        distinct = np.unique(hashes)
        index = PerfectHash(distinct)
        fingerprints = np.zeros(index.size, dtype=np.uint32)
        fingerprints[index.slots(distinct)] = distinct.astype(np.uint32)
        slots = index.slots(hashes)
        totals = np.bincount(slots, counts, minlength=index.size)
        counts = np.minimum(totals, min_documents).astype(np.min_scalar_type(min_documents))
        hit = (counts[slots] >= min_documents) & (fingerprints[slots] == hashes.astype(np.uint32))
        sizes = np.add.reduceat(hit, lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py(), dtype=np.int64)
        bounds = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        return pa.table({"block": table["block"], "shared": pa.ListArray.from_arrays(
            bounds, pa.array(hashes[hit].view(np.int64)))}).filter(pa.array(sizes > 0))
    return run


def drop_shared_lines(documents: DataFrame, min_documents: int = 10, spare_copies: bool = False,
                      groups: DataFrame | None = None) -> DataFrame:
    """``documents`` with ``text`` less the lines whose key occurs in at least ``min_documents`` documents.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; columns of these
    names are replaced. Empty keys are never dropped. Null and empty texts are
    one empty line and come out as empty texts; a text that loses all its lines
    becomes empty too, or stays whole with ``spare_copies``: such texts are
    mostly copies, of which a later step can keep one. Every row counts as a document, also where ``doc_id`` is
    null or repeated.

    With ``groups(doc_id, group_id)``, such as classes of near-duplicates, a line must
    occur in ``min_documents`` different groups instead, so that copies of one text do
    not make its lines shared. Documents without a group there form one with equal texts.
    """
    ship_package(documents.sparkSession)
    plain = documents.drop("n_lines", "n_dropped", "block")
    placed, characters = deal_into_blocks(plain)
    shards = characters // SHARD_CHARACTERS + 1
    sent_columns = "shard long, block long, hashes array<long>, found_in array<long>"
    if groups is None:
        sent = placed.groupBy("block").applyInArrow(_send_lines(shards), sent_columns)
    else:
        known = groups.where("doc_id is not null").select(
            F.col("doc_id").cast(documents.schema["doc_id"].dataType), F.col("group_id").cast("long")).distinct()
        sent = (placed.groupBy("block").cogroup(known.withColumn("block", block_of(characters)).groupBy("block"))
                .applyInArrow(_send_grouped_lines(shards, min_documents), sent_columns))
    replies = sent.groupBy("shard").applyInArrow(_probe(min_documents, groups is not None), "block long, shared array<long>")
    schema = plain.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema

    def rebuild(table: pa.Table, replies: pa.Table) -> pa.Table:
        shared = set(replies["shared"].combine_chunks().flatten().to_numpy().view(np.uint64).tolist())
        texts, before, gone = [], [], []
        for text in table["text"].to_pylist():
            lines, keys = line_keys(text)
            kept = [line for line, key in zip(lines, keys) if key not in shared]
            if spare_copies and not any(line.strip(BLANKS) for line in kept):
                kept = lines
            texts.append(b"\n".join(kept))
            before.append(len(lines))
            gone.append(len(lines) - len(kept))
        place = table.column_names.index("text")
        table = table.set_column(place, "text", pa.array(texts, pa.binary()).cast(table.schema.field(place).type))
        return table.drop_columns("block").append_column("n_lines", pa.array(before)).append_column("n_dropped", pa.array(gone))

    return placed.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(rebuild, schema)
