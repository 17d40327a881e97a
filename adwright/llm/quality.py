"""Quality classification with a generalised additive model with pairwise interactions.

Every text becomes a few counts and shares. The model is a sum of lookup
tables: one per feature and one per chosen pair of features, learned by
boosting shallow trees on one table after the other, round by round. A score
is the sum of the cells that a text's feature bins select.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwright.llm import words
from adwright.session import ship_package

LABELLED_ROWS = 20_000
BINS = 32
ROUNDS = 300
PAIR_ROUNDS = 100
PAIRS = 8
RATE = 0.15
SHRINK = 5.0

FEATURES = ["log_bytes", "upper", "digits", "symbols", "markup", "punctuation", "blank", "other_scripts",
            "word_length", "short_words", "repeats", "distinct_words", "top_word", "line_length"]


def _classes() -> np.ndarray:
    kinds = np.zeros(256, dtype=np.uint8)
    for kind, members in enumerate([b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!#$%&*@^~+", b"|<>{}[]\\/=_`",
                                    b".,;:'\"?-()", b" \t\n\v\f\r", bytes(range(128, 256))], start=1):
        kinds[list(members)] = kind
    return kinds


CLASSES = _classes()


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text of a buffer; an empty text has only zeros."""
    sizes = np.diff(offsets)
    full = np.flatnonzero(sizes)
    out = np.zeros((len(sizes), len(FEATURES)))
    if not len(full):
        return out
    begins = offsets[:-1][full]
    kinds = CLASSES[data]
    length = sizes[full].astype(float)
    cells = np.zeros((len(full), len(FEATURES)))
    cells[:, 0] = np.log1p(length)
    for kind in range(1, 8):
        cells[:, kind] = np.add.reduceat(kinds == kind, begins, dtype=np.int64) / length
    lines = np.add.reduceat(data == 10, begins, dtype=np.int64) + 1
    cells[:, 13] = np.log1p(length / lines)
    out[full] = cells
    hashes, counts = words.words(data, offsets)
    if len(hashes):
        row = np.repeat(np.arange(len(sizes)), counts)
        worded = np.flatnonzero(counts)
        n = counts[worded].astype(float)
        first = (np.cumsum(counts) - counts)[worded]
        out[worded, 8] = (1 - out[worded, 6]) * sizes[worded] / n
        again = np.append(False, (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))
        out[worded, 10] = np.add.reduceat(again, first, dtype=np.int64) / n
        keys = np.sort(row.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        runs = np.diff(np.append(heads, len(keys)))
        owner = (keys[heads] >> np.uint64(40)).astype(np.int64)
        edge = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        out[worded, 11] = np.diff(np.append(edge, len(owner))) / n
        out[worded, 12] = np.maximum.reduceat(runs, edge) / n
        out[worded, 9] = np.add.reduceat((runs > 1) * runs, edge) / n
    return out


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        data, offsets = words.text_buffer(batch["text"])
        parts = [text_features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                 for a, b in words.row_ranges(offsets)]
        yield batch, np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))


@dataclass
class AdditiveModel:
    """Bin edges per feature and the lookup tables of features and pairs, in log-odds."""

    edges: list[np.ndarray]
    base: float = 0.0
    single: np.ndarray = field(default_factory=lambda: np.zeros((len(FEATURES), BINS)))
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, side="right") for e, c in zip(self.edges, features.T)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        cells = self.bins(features)
        total = np.full(len(cells), self.base)
        for i, lookup in enumerate(self.single):
            total += lookup[cells[:, i]]
        for (i, j), lookup in self.pairs.items():
            total += lookup[cells[:, i], cells[:, j]]
        return 1 / (1 + np.exp(-total))


def _stump_pair(grad: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf values per bin of a tree with up to three leaves, grown greedily."""
    leaves = [(0, len(grad))]
    for _ in range(2):
        best = (1e-9, None, None)
        for low, high in leaves:
            g, h = np.cumsum(grad[low:high]), np.cumsum(weight[low:high])
            gain = g ** 2 / (h + SHRINK) + (g[-1] - g) ** 2 / (h[-1] - h + SHRINK) - g[-1] ** 2 / (h[-1] + SHRINK)
            cut = int(np.argmax(gain[:-1])) if high - low > 1 else 0
            if high - low > 1 and gain[cut] > best[0]:
                best = (gain[cut], (low, high), low + cut + 1)
        if best[1] is None:
            break
        leaves.remove(best[1])
        leaves += [(best[1][0], best[2]), (best[2], best[1][1])]
    out = np.zeros(len(grad))
    for low, high in leaves:
        out[low:high] = grad[low:high].sum() / (weight[low:high].sum() + SHRINK)
    return out


def _quadrants(grad: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and cell values of the best tree that cuts each of two features once."""
    def sums(x):
        c = x.cumsum(0).cumsum(1)
        a, b, total = c[:, -1:], c[-1:, :], c[-1, -1]
        return np.stack([c, a - c, b - c, total - a - b + c])
    g, h = sums(grad), sums(weight)
    gain = (g ** 2 / (h + SHRINK)).sum(axis=0)
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    value = g[:, i, j] / (h[:, i, j] + SHRINK)
    out = np.empty_like(grad)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = value
    return float(gain[i, j]), out


def fit_additive_model(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the lookup tables; without rows every score is one half."""
    if not len(labels):
        return AdditiveModel([np.zeros(0)] * len(FEATURES))
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(c, cuts)) for c in features.T])
    share = (labels.sum() + 1) / (len(labels) + 2)
    model.base = float(np.log(share / (1 - share)))
    cells = model.bins(features)
    total = np.full(len(labels), model.base)

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i in range(len(FEATURES)):
            grad, weight = slopes()
            step = RATE * _stump_pair(np.bincount(cells[:, i], grad, BINS), np.bincount(cells[:, i], weight, BINS))
            model.single[i] += step
            total += step[cells[:, i]]
    joint = {(i, j): cells[:, i] * BINS + cells[:, j] for i in range(len(FEATURES)) for j in range(i)}

    def tree(pair):
        grad, weight = slopes()
        return _quadrants(*(np.bincount(joint[pair], x, BINS * BINS).reshape(BINS, BINS) for x in (grad, weight)))

    for pair in sorted(joint, key=lambda p: -tree(p)[0])[:PAIRS]:
        model.pairs[pair] = np.zeros((BINS, BINS))
    for _ in range(PAIR_ROUNDS):
        for pair, lookup in model.pairs.items():
            step = RATE * tree(pair)[1]
            lookup += step
            total += step.ravel()[joint[pair]]
    return model


def train_quality_model(labelled: DataFrame, max_rows: int = LABELLED_ROWS) -> AdditiveModel:
    """Fit the model on ``labelled(text, quality)``; rows without a label are ignored.

    About ``max_rows`` different texts at most, chosen by their hash, are turned into
    features on the executors and fitted on the driver. Copies of a text with the same
    label count once, so a much-copied text cannot exceed the bound.
    """
    ship_package(labelled.sparkSession)
    known = labelled.select("text", F.col("quality").cast("double").alias("quality")).where("quality is not null")
    share = min(1.0, max_rows / max(1, known.count()))

    def run(batches):
        for batch, features in _feature_batches(batches):
            yield pa.RecordBatch.from_arrays([pa.array(list(features), pa.list_(pa.float64())), batch["quality"]],
                                             names=["features", "quality"])

    rows = (known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
            .mapInArrow(run, "features array<double>, quality double").toArrow())
    features = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit_additive_model(features, rows["quality"].to_numpy())


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher: better) and ``predicted`` (1 from one half on).

    Null texts count as empty and are scored too. Columns of these names are replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    plain = documents.drop("score", "predicted")

    def run(batches):
        for batch, features in _feature_batches(batches):
            score = shared.value.score(features)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             names=[*batch.schema.names, "score", "predicted"])

    return plain.mapInArrow(run, plain.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema)
