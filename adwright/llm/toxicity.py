"""Toxicity by comparing two Kneser-Ney models, one of toxic and one of ordinary texts.

Both models give every word a probability: its discounted count among the
texts of the class, plus a share of the discounted mass that follows a backoff
distribution. That distribution rests on how many different words an
expression follows in either class, so the models share it, and a rare
expression counts for neither. A text's evidence is the difference of its two
log-likelihoods over its number of words.

A word is judged as a whole if it tells the classes apart by more than chance,
otherwise by its beginning, which covers forms of it that no labelled text
holds. Expressions that tell nothing have the same probability in both models
and are left out of the table that the executors get.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adwright.llm import words
from adwright.session import ship_package

LABELLED_TEXTS = 20_000
BEGINNING_BYTES = 5
DISCOUNT = 0.75
# An expression tells the classes apart if its split between them lies this many standard
# deviations from the classes' sizes, and it follows this many different words at least.
DEVIATIONS = 6.0
CONTEXTS = 4
THRESHOLD = 0.3
WHOLE, BEGINNING = 0, 1


def expressions(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of their beginnings, and how many words each row has."""
    starts, ends = words.word_spans(data, offsets, words.PUNCTUATION)
    packed = np.zeros(len(starts), dtype=np.uint64)
    for i in range(BEGINNING_BYTES):
        at = starts + i
        byte = words.LOWER[data[np.minimum(at, len(data) - 1)]].astype(np.uint64)
        packed = (packed << np.uint64(8)) + np.where(at < ends, byte, np.uint64(0))
    return (words.hash_spans(data, starts, ends), words.mix(packed + np.uint64(1)),
            np.diff(np.searchsorted(starts, offsets)))


def _count_expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per expression, how many texts of each class hold it, and a bit for each group of words before it."""
    for batch in batches:
        data, offsets = words.text_buffer(batch["text"])
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for low, high in words.row_ranges(offsets):
            whole, beginning, counts = expressions(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
            row = np.repeat(np.arange(low, high), counts)
            before = np.append(np.uint64(0), whole[:-1])[:len(whole)]
            before[np.append(True, row[1:] != row[:-1])[:len(row)]] = 0
            bits = np.uint64(1) << (before & np.uint64(63))
            for kind, keys in ((WHOLE, whole), (BEGINNING, beginning)):
                order = np.lexsort((row, keys))
                key, owner = keys[order], row[order]
                fresh = np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))[:len(key)]
                heads = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
                if not len(heads):
                    continue
                marked = toxic[owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(heads), kind, dtype=np.int32)), pa.array(key[heads].view(np.int64)),
                     pa.array(np.add.reduceat(fresh & marked, heads, dtype=np.int64)),
                     pa.array(np.add.reduceat(fresh & ~marked, heads, dtype=np.int64)),
                     pa.array(np.bitwise_or.reduceat(bits[order], heads).view(np.int64))],
                    names=["kind", "key", "toxic", "ordinary", "before"])


@dataclass
class ToxicityModel:
    """Evidence per telling expression, sorted by key, and the logistic curve from evidence to score."""

    keys: dict[int, np.ndarray]
    evidence: dict[int, np.ndarray]
    slope: float = 0.0
    base: float = 0.0

    def _look_up(self, kind: int, keys: np.ndarray) -> np.ndarray:
        known = self.keys[kind]
        at = np.searchsorted(known, keys)
        found = np.append(known, np.uint64(0))[at] == keys
        return np.where(found & (at < len(known)), np.append(self.evidence[kind], 0.0)[at], np.nan)

    def compare(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log-likelihood as toxic less that as ordinary, a word, for each text; 0 for a text without words."""
        whole, beginning, counts = expressions(data, offsets)
        found = self._look_up(WHOLE, whole)
        open_ = np.isnan(found)
        found[open_] = np.nan_to_num(self._look_up(BEGINNING, beginning[open_]))
        sums = np.append(0.0, np.cumsum(found))
        ends = np.append(0, np.cumsum(counts))
        return (sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(counts, 1)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.base + self.slope * evidence, -500, 500)))


def _evidence(counted: DataFrame) -> DataFrame:
    """``kind, key, evidence`` of the expressions that tell the classes apart."""
    contexts = F.bit_count("before")
    totals = counted.groupBy("kind").agg(
        F.sum("toxic").alias("all_toxic"), F.sum("ordinary").alias("all_ordinary"), F.sum(contexts).alias("contexts"),
        F.count_if(F.col("toxic") > 0).alias("kinds_toxic"), F.count_if(F.col("ordinary") > 0).alias("kinds_ordinary"))

    def probability(name: str) -> Column:
        shared = DISCOUNT * F.col(f"kinds_{name}") * contexts / F.col("contexts")
        return (F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) + shared) / F.col(f"all_{name}")

    share = F.col("all_toxic") / (F.col("all_toxic") + F.col("all_ordinary"))
    expected = (F.col("toxic") + F.col("ordinary")) * share
    chance = F.sqrt(expected * (1 - share) + 0.25)
    telling = (contexts >= CONTEXTS) & (F.abs(F.col("toxic") - expected) > DEVIATIONS * chance)
    return (counted.join(F.broadcast(totals), "kind").where("all_toxic > 0 and all_ordinary > 0").where(telling)
            .select("kind", "key", F.ln(probability("toxic") / probability("ordinary")).alias("evidence")))


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and base of the logistic curve through the labels, with a mild pull of the slope to 0."""
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    weights = np.array([0.0, np.log(share / (1 - share))])
    scale = float(np.sqrt(np.mean(evidence ** 2))) if len(evidence) else 0.0
    if not scale:
        return 0.0, float(weights[1])
    columns = np.stack([evidence / scale, np.ones(len(evidence))], axis=1)
    pull = np.array([0.1, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(columns @ weights, -30, 30)))
        curve = (columns * (p * (1 - p))[:, None]).T @ columns + np.diag(pull)
        step = np.linalg.solve(curve, columns.T @ (toxic - p) - pull * weights)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] / scale), float(weights[1])


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        data, offsets = words.text_buffer(batch["text"])
        for low, high in words.row_ranges(offsets):
            yield batch.slice(low, high - low), data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]


def train_toxicity_model(labelled: DataFrame, max_texts: int = LABELLED_TEXTS) -> ToxicityModel:
    """Fit the models on ``labelled(text, toxic)``; rows without a label are ignored.

    About ``max_texts`` different texts at most are used, chosen by their hash; copies
    count once. Counts are made and compared on the executors. The driver gets the
    telling expressions, and each used text's evidence to fit the curve by. With one
    class only, or without rows, every score is the smoothed share of toxic texts.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    known = labelled.select("text", (F.col("toxic") > 0).alias("toxic")).where("toxic is not null")
    share = min(1.0, max_texts / max(1, known.count()))
    used = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    counted = (used.mapInArrow(_count_expressions, "kind int, key long, toxic long, ordinary long, before long")
               .groupBy("kind", "key").agg(*(F.sum(c).alias(c) for c in ("toxic", "ordinary")),
                                           F.bit_or("before").alias("before")).checkpoint())
    found = _evidence(counted).toArrow()
    kinds, keys = found["kind"].to_numpy(), found["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    model = ToxicityModel(*({kind: values[order][kinds[order] == kind] for kind in (WHOLE, BEGINNING)}
                            for values in (keys, found["evidence"].to_numpy())))
    shared = spark.sparkContext.broadcast(model)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in _text_batches(batches):
            yield pa.RecordBatch.from_arrays([pa.array(shared.value.compare(data, offsets)), batch["toxic"]],
                                             names=["evidence", "toxic"])

    fitted = used.mapInArrow(compare, "evidence double, toxic boolean").toArrow()
    model.slope, model.base = fit_curve(fitted["evidence"].to_numpy(), fitted["toxic"].to_numpy().astype(float))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are scored. Null texts count as empty, and texts without a word get
    the score of no evidence. Columns of these names are replaced; others stay.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    plain = documents.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in _text_batches(batches):
            score = shared.value.score(shared.value.compare(data, offsets))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                names=[*batch.schema.names, "score", "predicted"])

    return plain.mapInArrow(run, plain.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema)
