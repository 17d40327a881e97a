"""Packing tokenised documents into sequences of a fixed capacity with the least slack per sequence.

Which lengths share a sequence is decided from the histogram of lengths alone,
which has at most ``capacity`` entries however many documents there are. Each
piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adwright.llm import words
from adwright.session import ship_package, workspace

CAPACITY = 2048
SEPARATOR = 0
END_OF_TEXT = "<|endoftext|>"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANK_GROUPS = 64
PIECES_PER_GROUP = 20_000


@lru_cache(maxsize=1)
def load_tokenizer(ranks: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of base64 tokens and ranks; the id after them is the end-of-text token."""
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks), pat_str=SPLIT, mergeable_ranks=table,
                             special_tokens={END_OF_TEXT: len(table)})


@lru_cache(maxsize=1)
def load_slow_tokenizer(ranks: str) -> Tokenizer:
    """The same vocabulary from the ``.json`` file beside the rank file."""
    return Tokenizer.from_file(str(Path(ranks).with_suffix(".json")))


def encode(text: str, ranks: str) -> np.ndarray:
    """Token ids of a text. Where white space is too long for the fast encoder's pattern the slower one takes over."""
    try:
        return load_tokenizer(ranks).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(load_slow_tokenizer(ranks).encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def tokenize_documents(documents: DataFrame, ranks: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for every document, cut only where it exceeds ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit token ids. Every document ends
    with the separator id 0, so null and empty texts have length 1. Of a longer
    document all pieces are full but the first, which takes the remainder.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = words.text_buffer(batch["text"])
            for low, high in words.row_ranges(offsets, 1 << 21):
                rows, numbers, starts, lengths, pieces = [], [], [], [], []
                for row, text in enumerate(batch["text"].slice(low, high - low).to_pylist(), start=low):
                    ids = np.append(encode(text or "", ranks), SEPARATOR).astype("<u4")
                    edge = len(ids) % capacity or capacity
                    cuts = [0, *range(edge, len(ids) + 1, capacity)]
                    for number, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        rows.append(row)
                        numbers.append(number)
                        starts.append(a)
                        lengths.append(b - a)
                        pieces.append(ids[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows)), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(pieces, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def fullest_subset(counts: np.ndarray, room: int) -> dict[int, int]:
    """Lengths, with repeats as available in ``counts``, whose sum is the largest that fits ``room``.

    Bit ``s`` of the growing bit set says that sum ``s`` can be made.
    """
    sums, steps = 1, []
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        left, chunk = min(int(counts[length]), room // length), 1
        while left and not sums >> room & 1:
            take = min(chunk, left)
            steps.append((length, take, sums))
            sums |= (sums << length * take) & ((1 << room + 1) - 1)
            left, chunk = left - take, chunk * 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


@dataclass
class Plan:
    """Runs of equal sequences: for each length in order of rank, which sequences and offsets it fills."""

    keys: np.ndarray
    per_sequence: np.ndarray
    first_sequence: np.ndarray
    offsets: np.ndarray


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> Plan:
    """Fill sequence after sequence: the longest length left, and the fullest set beside it.

    A filling is repeated while its lengths last, so each one uses up a length
    and the plan stays short.
    """
    counts = counts.copy()
    used = np.zeros_like(counts)
    sequence, runs = 0, []
    while counts.any():
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        filling = fullest_subset(counts, capacity - longest)
        counts[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times = min(int(counts[length]) // n for length, n in filling.items())
        offset = 0
        for length, n in filling.items():
            runs.append((length << 40 | int(used[length]), n, sequence, offset))
            offset += length * n
            used[length] += n * times
            counts[length] -= n * times
        sequence += times
    return Plan(*np.array(sorted(runs), dtype=np.int64).reshape(-1, 4).T)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces(doc_id, piece, length, ...)`` with ``sequence_id`` and ``offset``, their place in a sequence.

    Sequences are filled from offset 0 without gaps. All columns are kept but
    earlier ones of these two names and of ``piece_row``. The pieces are staged under
    the session's checkpoint folder, so their tokenisation runs once. Places are worked
    out on ids and lengths alone and joined to the pieces at the end.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    staged = workspace(spark, "pieces")
    (pieces.drop("sequence_id", "offset").withColumn("piece_row", F.monotonically_increasing_id())
     .write.parquet(staged))
    pieces = spark.read.parquet(staged)
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    plan = spark.sparkContext.broadcast(plan_sequences(counts, capacity))
    # Ranks within a length are counted in groups, so no length is gathered in one task.
    groups = max(RANK_GROUPS, int(counts.max()) // PIECES_PER_GROUP)
    dealt = (pieces.select("piece_row", "doc_id", "piece", "length")
             .withColumn("rank_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))))
    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "rank_group").count()
              .select("length", "rank_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("rank_start")))
    inside = Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece", "piece_row")
    ranked = (dealt.join(starts, ["length", "rank_group"])
              .withColumn("rank", F.col("rank_start") + F.row_number().over(inside) - 1)
              .select("piece_row", "length", "rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch["length"].to_numpy()
            key = length << 40 | batch["rank"].to_numpy()
            run = np.searchsorted(plan.value.keys, key, side="right") - 1
            turn, slot = np.divmod(key - plan.value.keys[run], plan.value.per_sequence[run])
            yield pa.RecordBatch.from_arrays(
                [batch["piece_row"], pa.array(plan.value.first_sequence[run] + turn),
                 pa.array(plan.value.offsets[run] + slot * length)], names=["piece_row", "sequence_id", "offset"])

    placed = ranked.mapInArrow(place, "piece_row long, sequence_id long, offset long")
    return pieces.join(placed, "piece_row").drop("piece_row")
