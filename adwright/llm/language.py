"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwright.session import ship_package

ORDERS = (1, 2, 3)
SLOTS = 1 << 16
MAX_CELLS = 1 << 24
DOCUMENTS_PER_LANGUAGE = 5000
CHARACTERS = 1 << 19
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of every n-gram slot (rows) in every language (columns), and of the languages."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


def _gram_slots(texts: list[str], slots: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row number and slot of every n-gram, a bounded number of characters at a time.

    Texts are lower-cased; n-grams never cross texts, and long texts are read
    in windows that overlap by an n-gram less one character.
    """
    pending: list[tuple[int, str]] = []
    size = 0

    def drain():
        codes = np.frombuffer("\0".join(t for _, t in pending).encode("utf-32-le", "surrogatepass"), np.uint32)
        row = np.repeat([r for r, _ in pending], [len(t) + 1 for _, t in pending])[:len(codes)]
        value, open_ = np.zeros(len(codes), np.uint32), codes != 0
        for order in range(1, max(ORDERS) + 1):
            count = len(codes) - order + 1
            if count <= 0:
                break
            value = value[:count] * np.uint32(0x01000193) + codes[order - 1:] * np.uint32(0x9E3779B1) + np.uint32(order)
            open_ = open_[:count] & (codes[order - 1:] != 0)
            if order in ORDERS:
                mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
                yield row[:count][open_], (mixed >> np.uint32(8))[open_] % np.uint32(slots)

    for number, text in enumerate(texts):
        text = (text or "").lower().replace("\0", " ")
        for start in range(0, len(text), CHARACTERS):
            # The overlap counts its shorter n-grams twice, at most two characters in half a million.
            piece = text[start:start + CHARACTERS + max(ORDERS) - 1]
            pending.append((number, piece))
            size += len(piece)
            if size >= CHARACTERS:
                yield from drain()
                pending, size = [], 0
    if pending:
        yield from drain()


def _count_grams(languages: list[str], slots: int):
    index = {name: i for i, name in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * slots, dtype=np.int64)
        for batch in batches:
            lang = np.array([index[x] for x in batch["lang"].to_pylist()], dtype=np.int64)
            for rows, grams in _gram_slots(batch["text"].to_pylist(), slots):
                counts += np.bincount(lang[rows] * slots + grams, minlength=len(counts))
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], names=["cell", "n"])
    return run


def train_language_model(labelled: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Fit the model on ``labelled(text, lang)``; rows without a language are ignored.

    About ``documents_per_language`` documents of each language are used, chosen
    by a hash of their text, so the model and the work to fit it stay bounded.
    The number of slots is halved while languages x slots exceeds 16 million.
    """
    ship_package(labelled.sparkSession)
    known = labelled.select("text", "lang").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    slots = SLOTS
    while len(languages) * slots > MAX_CELLS:
        slots //= 2
    counts = np.ones((max(len(languages), 1), slots))
    if languages:
        shares = F.create_map(*[F.lit(x) for name in languages
                                for x in (name, min(1.0, documents_per_language / sizes[name]))])
        drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20)
        cells = (known.where(drawn).mapInArrow(_count_grams(languages, slots), "cell long, n long")
                 .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
        counts.ravel()[cells["cell"].to_numpy()] += cells["n"].to_numpy()
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)
    total = sum(sizes.values())
    return LanguageModel(languages, np.ascontiguousarray(weights),
                         np.log([sizes[name] / total for name in languages]))


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score``, the posterior probability of that language, and ``fit``.

    ``fit`` is how many bits a n-gram the language explains the text better than n-grams
    drawn evenly at random. Below 0 the text is in none of the learned languages.

    Texts that are null or hold no letter get ``und``, score 0 and fit 0, as does
    every text when the model knows no language. Ties go to the language that
    comes first in alphabetical order. Columns of these names are replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    plain = documents.drop("lang_pred", "score", "fit")
    names = plain.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            sums, grams_of = np.tile(fitted.priors, (batch.num_rows, 1)), np.zeros(batch.num_rows)
            for rows, grams in _gram_slots(batch["text"].to_pylist(), len(fitted.weights)):
                if len(rows):
                    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
                    for column in range(sums.shape[1]):
                        sums[rows[first], column] += np.add.reduceat(
                            fitted.weights[grams, column], first, dtype=np.float64)
                    grams_of[rows[first]] += np.diff(np.append(first, len(rows)))
            best = sums.argmax(axis=1)
            odds = np.exp(sums - sums.max(axis=1, keepdims=True))
            fit = (sums.max(axis=1) / np.maximum(grams_of, 1) + np.log(len(fitted.weights))) / np.log(2)
            lang = pa.array([fitted.languages[i] for i in best], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, lang, pa.array(1 / odds.sum(axis=1)), pa.array(fit)],
                names=[*batch.schema.names, "lang_pred", "score", "fit"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return plain.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "fit": F.lit(0.0)})
    schema = plain.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "fit": F.lit(0.0)}).schema
    scored = plain.mapInArrow(run, schema)
    return scored.select(*names, F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                         *(F.when(lettered, F.col(c)).otherwise(0.0).alias(c) for c in ("score", "fit")))
