"""Stretches of text that repeat the same words over and over, found on a grammar.

Re-Pair gives a new name to word pairs that occur often, then to pairs of names,
until none is left, so a stretch that repeats a thousand times becomes a few
names. A run either lies inside one name, or crosses the border between two
names that meet. Runs across the border inside a name are worked out once, on
one of its places in the text, and hold at all of them; the runs across the borders
that remain are worked out on the text. What one border cuts off is part of a
longer run at another border, which takes it in.

All texts of a batch are worked on together, as arrays: a name is a hash of the
two names it stands for, and all frequent pairs are renamed in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwright.llm.words import BASE, mix, row_ranges, text_buffer
from adwright.session import ship_package

# A run is at least this long and at least so many times its period.
LEAST_WORDS = 6
LEAST_REPEATS = 4
# Every pair in such a run occurs this often there, without overlap.
PAIR_USES = 3
BATCH_BYTES = 1 << 22

RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def _pairs(names: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash per neighbouring pair, whether both are of one segment, and whether the pair is frequent."""
    pair = mix(names[:-1] * np.uint64(BASE) + mix(names[1:] + np.uint64(1)))
    whole = segment[:-1] == segment[1:]
    places = np.flatnonzero(whole)
    _, which, uses = np.unique(pair[places], return_inverse=True, return_counts=True)
    often = np.zeros(len(pair), dtype=np.int64)
    often[places] = uses[which]
    return pair, whole, np.where(often >= PAIR_USES, often, 0)


def _stretches(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last + 1 of each run of true values."""
    edges = np.diff(np.concatenate([[0], marked.view(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def repair_borders(names: np.ndarray, segment: np.ndarray) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Rename frequent pairs until none is left.

    Returns where each name was given (start, border between its two parts, stop), the
    names themselves, and where the names that remain start.
    """
    start = np.arange(len(names))
    stop = start + 1
    given: list[tuple[np.ndarray, ...]] = []
    while len(names) > 1:
        pair, whole, uses = _pairs(names, segment)
        if not uses.any():
            break
        # Where pairs overlap the more frequent one is renamed, of equal pairs every other one.
        fresh = np.append(True, (pair[1:] != pair[:-1]) | ~whole[1:] | ~whole[:-1])
        first = np.maximum.accumulate(np.where(fresh, np.arange(len(pair)), 0))
        rank = np.where(uses > 0, uses, -1)
        beats = lambda other, key, own, mine: (own > other) | ((own == other) & (mine >= key))
        chosen = uses > 0
        chosen[1:] &= beats(rank[:-1], pair[:-1], rank[1:], pair[1:])
        chosen[:-1] &= beats(rank[1:], pair[1:], rank[:-1], pair[:-1])
        chosen &= (np.arange(len(pair)) - first) % 2 == 0
        at = np.flatnonzero(chosen)
        given.append((pair[at], start[at], start[at + 1], stop[at + 1]))
        names = names.copy()
        names[at], stop[at] = pair[at], stop[at + 1]
        left = np.ones(len(names), dtype=bool)
        left[at + 1] = False
        names, start, stop, segment = names[left], start[left], stop[left], segment[left]
    named, lo, border, hi = (np.concatenate(c) for c in zip(*given)) if given else (np.zeros(0, dtype=t) for t in (np.uint64, int, int, int))
    return (lo, border, hi), named, start


class Extensions:
    """How far two places of a sequence agree, from hashes of all blocks of 1, 2, 4, ... words."""

    def __init__(self, names: np.ndarray, longest: int):
        self.blocks, size = [names], 1
        while 2 * size <= longest:
            block = self.blocks[-1]
            self.blocks.append(mix(block[:-size] * np.uint64(BASE) + mix(block[size:] + np.uint64(size))))
            size *= 2

    def equal(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.blocks[level][a] == self.blocks[level][b]

    def forward(self, a: np.ndarray, b: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Words from ``a`` on that equal those from the later ``b`` on, before ``stop``."""
        done = np.zeros(len(a), dtype=np.int64)
        for level in range(len(self.blocks) - 1, -1, -1):
            fits = np.flatnonzero(b + done + (1 << level) <= stop)
            same = fits[self.equal(level, a[fits] + done[fits], b[fits] + done[fits])]
            done[same] += 1 << level
        return done

    def backward(self, a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Words before the earlier ``a`` that equal those before ``b``, from ``start`` on."""
        done = np.zeros(len(a), dtype=np.int64)
        for level in range(len(self.blocks) - 1, -1, -1):
            fits = np.flatnonzero(a - done - (1 << level) >= start)
            back = done[fits] + (1 << level)
            same = fits[self.equal(level, a[fits] - back, b[fits] - back)]
            done[same] += 1 << level
        return done


def runs_across(names: np.ndarray, lo: np.ndarray, border: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, Spans]:
    """All runs between ``lo`` and ``hi`` that cross ``border``, with the number of their border.

    One side of such a run holds its period twice. For periods from ``size`` to twice that, the
    block of ``size`` words beside the border occurs again one period away, which leaves few
    periods to try. Periods that a shorter one explains are skipped.
    """
    known = Extensions(names, int((hi - lo).max(initial=1)))
    found: list[tuple[np.ndarray, ...]] = []
    covered = [border.copy(), border.copy()]
    for level, block in enumerate(known.blocks):
        size = 1 << level
        alive = np.flatnonzero(hi - lo >= LEAST_REPEATS * size)
        if not len(alive):
            break
        order = np.argsort(block, kind="stable")
        key = block[order]
        for side in (0, 1):
            # The block that touches the border, and the places of its copies one period away.
            at = border[alive] if side else border[alive] - size
            inside = (at >= lo[alive]) & (at + size <= hi[alive])
            task, at = alive[inside], at[inside]
            reach = np.abs(covered[side][task] - border[task]) // 2 + 1
            near, far = np.maximum(size, reach), np.full(len(task), 2 * size - 1)
            room = (hi[task] - border[task] if side else border[task] - lo[task]) // 2
            far = np.minimum(far, room)
            low, high = (at + near, at + far) if side else (at - far, at - near)
            first = _search(key, order, block[at], low)
            last = np.maximum(_search(key, order, block[at], high + 1), first)
            last[near > far] = first[near > far]
            count = last - first
            if not count.any():
                continue
            owner = np.repeat(np.arange(len(task)), count)
            place = order[np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(owner))]
            period = np.abs(place - at[owner])
            task = task[owner]
            # The rest of the period must match as well.
            b = border[task]
            left = b if side else b - 2 * period
            square = known.equal(level, left + period - size, left + 2 * period - size) & known.equal(level, left, left + period)
            task, period, left = task[square], period[square], left[square]
            begin = left - known.backward(left, left + period, lo[task])
            end = left + period + known.forward(left, left + period, hi[task])
            if side:
                np.maximum.at(covered[1], task, end)
            else:
                np.minimum.at(covered[0], task, begin)
            good = (end - begin >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)) & (begin < border[task]) & (end > border[task])
            found.append((task[good], begin[good], end[good], period[good]))
    task, begin, end, period = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, dtype=int)] * 4
    return task, (begin, end, period)


def _search(key: np.ndarray, order: np.ndarray, wanted: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Where ``(wanted, place)`` would stand among the blocks sorted by hash and place."""
    low, high = np.searchsorted(key, wanted), np.searchsorted(key, wanted, side="right")
    while (low < high).any():
        middle = (low + high) // 2
        before = (low < high) & (order[np.minimum(middle, len(order) - 1)] < place)
        high = np.where((low < high) & ~before, middle, high)
        low = np.where(before, middle + 1, low)
    return low


def maximal(begin: np.ndarray, end: np.ndarray, period: np.ndarray) -> Spans:
    """The runs that no other one of the same period holds, in order of start."""
    order = np.lexsort((-end, begin, period))
    begin, end, period = begin[order], end[order], period[order]
    # Ends grow from one period to the next, so a running maximum stays within a period.
    shifted = end + period * (int(end.max(initial=0)) + 1)
    kept = np.append(True, shifted[1:] > np.maximum.accumulate(shifted)[:-1])[:len(end)]
    begin, end, period = begin[kept], end[kept], period[kept]
    order = np.lexsort((period, begin))
    return begin[order], end[order], period[order]


def find_runs(names: np.ndarray, row: np.ndarray) -> Spans:
    """``begin, end, period`` of all runs of a word sequence that holds several texts one after the other."""
    nothing = (np.zeros(0, dtype=np.int64),) * 3
    if len(names) < LEAST_WORDS:
        return nothing
    names = mix(names + row.astype(np.uint64) * np.uint64(BASE))
    _, _, uses = _pairs(names, row)
    first, last = _stretches(uses > 0)
    # Runs lie within stretches of frequent pairs; the rest of the text is left out from here on.
    long = last - first >= LEAST_WORDS - 1
    first, last = first[long], last[long] + 1
    sizes = last - first
    if not len(sizes):
        return nothing
    segment = np.repeat(np.arange(len(sizes)), sizes)
    edges = np.append(0, np.cumsum(sizes))
    position = np.arange(edges[-1]) - edges[segment] + first[segment]
    names = names[position]
    (lo, border, hi), named, start = repair_borders(names, segment)
    _, example, which = np.unique(named, return_index=True, return_inverse=True)
    own = segment[start[1:]] == segment[start[:-1]]
    open_ = start[1:][own]
    task, (begin, end, period) = runs_across(
        names, np.append(lo[example], edges[segment[open_]]), np.append(border[example], open_),
        np.append(hi[example], edges[segment[open_] + 1]))
    inner = task < len(example)
    # Runs inside a name hold wherever the name was given.
    by_name = np.argsort(which, kind="stable")
    heads = np.searchsorted(which[by_name], np.arange(len(example) + 1))
    uses_of = np.diff(heads)[task[inner]]
    each = np.repeat(np.arange(inner.sum()), uses_of)
    turn = np.arange(len(each)) - np.repeat(np.cumsum(uses_of) - uses_of, uses_of)
    place = lo[by_name[heads[task[inner]][each] + turn]] - lo[example[task[inner]]][each]
    begin = np.append(begin[inner][each] + place, begin[~inner])
    end = np.append(end[inner][each] + place, end[~inner])
    begin, end, period = maximal(begin, end, np.append(period[inner][each], period[~inner]))
    return position[begin], position[end - 1] + 1, period


def _word_hashes(texts: list[list[bytes]]) -> np.ndarray:
    return np.array([hash(word) for words in texts for word in words], dtype=np.int64).view(np.uint64)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with the ``runs`` of each text and its text with every run cut to one period.

    Words are parted by ASCII white space and compare exactly. A run is a stretch of at least
    six words and four times its smallest period that no neighbouring word extends. ``runs`` is an
    array of ``start, length, period`` in words, by start, then period. In ``text`` the kept words
    are joined by one space: those that no run holds after its first period. Null and empty texts
    have no runs and become empty. A column named ``runs`` is replaced, all others stay.
    """
    ship_package(documents.sparkSession)
    plain = documents.drop("runs")
    place = plain.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            _, offsets = text_buffer(whole["text"])
            for low, high in row_ranges(offsets, BATCH_BYTES):
                batch = whole.slice(low, high - low)
                texts = [(text or "").encode("utf-8", "surrogatepass").split() for text in batch["text"].to_pylist()]
                edges = np.append(0, np.cumsum([len(words) for words in texts]))
                row = np.repeat(np.arange(len(texts)), np.diff(edges))
                begin, end, period = find_runs(_word_hashes(texts), row)
                owner = row[begin] if len(begin) else begin
                gone = np.zeros(len(row) + 1, dtype=np.int64)
                np.add.at(gone, begin + period, 1)
                np.add.at(gone, end, -1)
                kept = np.cumsum(gone)[:-1] == 0
                for i in np.unique(owner).tolist():
                    texts[i] = [w for w, k in zip(texts[i], kept[edges[i]:edges[i + 1]].tolist()) if k]
                spans = pa.StructArray.from_arrays([pa.array(begin - edges[owner]), pa.array(end - begin), pa.array(period)],
                                                   fields=list(RUN_TYPE.value_type))
                bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                columns = list(batch.columns)
                columns[place] = pa.array([b" ".join(words) for words in texts], pa.binary()).cast(columns[place].type)
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(bounds), spans, type=RUN_TYPE)],
                                                 names=[*batch.schema.names, "runs"])

    runs = F.lit(None).cast("array<struct<start:long,length:long,period:long>>")
    return plain.mapInArrow(run, plain.withColumn("runs", runs).schema)
