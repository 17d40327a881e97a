"""Filter audit, periodic runs and toxicity against brute force and held-out texts. All texts are made up for the tests."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from adwright.llm import filter_audit, periodic_runs, toxicity


def runs_of(words):
    """All runs by trying every period at every place."""
    found, taken = [], set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(6, 4 * period) and (start, stop) not in taken:
                taken.add((start, stop))
                found.append((start, stop - start, period))
            start = max(start + 1, stop - period + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def without_runs(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def looping_texts():
    rng = np.random.default_rng(5)
    texts = ["", None, "one", "a a a a a", "a a a a a a", "a b " * 4, "a\tb\nA b a  b", "\x85   " * 9, "tag " * 5000]
    for _ in range(150):
        parts = []
        for _ in range(rng.integers(1, 5)):
            base = np.tile(rng.integers(0, rng.integers(1, 4), rng.integers(1, 8)), rng.integers(1, 8))
            parts.extend(np.tile(np.append(base, 3), rng.integers(1, 6)) if rng.random() < 0.3 else base)
        texts.append(" ".join(f"w{x}" for x in parts))
    return texts


def test_runs_match_brute_force(spark, looping_texts):
    rows = [(i if i % 7 else None, text, "kept", "old") for i, text in enumerate(looping_texts)]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows * 2, "doc_id int, text string, start string, runs string"))
    assert found.columns == ["doc_id", "text", "start", "runs"]
    want = Counter()
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words)
        want[doc_id, without_runs(words, runs), "kept", tuple(runs)] += 2
    assert Counter((r.doc_id, r.text, r.start, tuple(map(tuple, r.runs))) for r in found.collect()) == want


def test_runs_of_no_documents(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def failures(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {letter for letter, fails in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text), "E": copy}.items() if fails}


def test_audit_matches_applying_the_filters(spark):
    long = " ".join(f"w{i}" for i in range(200))
    texts = [long, long, long.upper(), "w " * 300, "", None, "a # b", long + " $", "W " * 300, "short", "short", long]
    docs = [(i % 11, ("web", "book", None)[i % 3], text) for i, text in enumerate(texts)] + [(None, "web", long), (None, "web", long)]
    labels = [(i, i % 2, i % 3 and 1) for i in range(0, 11, 2)] + [(2, None, 1), (4, 1, None), (99, 1, 1)]
    marked = {kind: {row[0] for row in labels if row[kind]} for kind in (1, 2)}
    smallest = {}
    for doc_id, _, text in docs:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    judged = [(source or "", failures(text or "", doc_id is not None and doc_id > smallest[text or ""]), doc_id)
              for doc_id, source, text in docs]
    want, shapley = {}, Counter()
    for part in {source for source, *_ in judged}:
        everything = [(fails, doc_id) for source, fails, doc_id in judged if source == part]
        for order in map("".join, permutations("ABCDE")):
            left = everything
            for step, letter in enumerate(order, start=1):
                removed = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                failing = sum(letter in fails for fails, _ in everything)
                shapley[part, letter] += len(removed)
                want[part, order, step] = (
                    len(left), len(removed), failing - len(removed), sum(fails == {letter} for fails, _ in everything),
                    *(sum(doc_id in marked[kind] for _, doc_id in removed) for kind in (1, 2)))
    found = filter_audit.audit_filters(filter_audit.count_masks(
        spark.createDataFrame(docs, "doc_id int, source string, text string"),
        spark.createDataFrame(labels, "doc_id int, quality int, toxic int"))).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in found} == {
        (part, order, step): (*counts, shapley[part, order[step - 1]]) for (part, order, step), counts in want.items()}
    assert len(found) == len(want)


def test_audit_of_no_documents(spark):
    counts = filter_audit.count_masks(spark.createDataFrame([], "doc_id int, source string, text string"),
                                      spark.createDataFrame([], "doc_id int, quality int, toxic int"))
    assert filter_audit.audit_filters(counts).count() == 0


ORDINARY = "road hill river cloud stone tree house light bird song night winter morning field".split()
INSULTS = "blarg snotface grumbo zwack".split()


def rude_texts(seed, n):
    rng = np.random.default_rng(seed)
    for i in range(n):
        words = rng.choice(ORDINARY, 60).tolist()
        if i % 5 == 0:
            for place in rng.integers(0, 60, 4):
                words[place] = str(rng.choice(INSULTS))
        yield " ".join(words), int(i % 5 == 0)


def test_toxicity_is_told_on_unseen_texts(spark):
    labelled = [*rude_texts(1, 600), ("road", None), (None, 0), ("", 0)]
    model = toxicity.train_toxicity_model(spark.createDataFrame(labelled, "text string, toxic int"))
    unseen = [(i, text, mark, "old") for i, (text, mark) in enumerate(rude_texts(2, 300))]
    found = toxicity.score_toxicity(spark.createDataFrame(unseen, "doc_id int, text string, mark int, score string"), model)
    assert found.columns == ["doc_id", "text", "mark", "score", "predicted"]
    assert all(r.predicted == r.mark == (r.score >= 0.3) and 0 <= r.score <= 1 for r in found.collect())
    odd = [(None,), ("",), ("?!",), ("snotface " * 200_000,), ("SNOTFACE!",)]
    assert [r.predicted for r in toxicity.score_toxicity(spark.createDataFrame(odd, "text string").coalesce(1), model).collect()] == [0, 0, 0, 1, 1]


@pytest.mark.parametrize("labelled", [[], [("road", 0)], [("road", 1), ("hill", 1)], [("road", None)]])
def test_toxicity_without_both_classes_is_one_score(spark, labelled):
    model = toxicity.train_toxicity_model(spark.createDataFrame(labelled, "text string, toxic int"))
    share = (sum(bool(t) for _, t in labelled) + 1) / (sum(t is not None for _, t in labelled) + 2)
    texts = spark.createDataFrame([("road",), (None,)], "text string")
    assert np.allclose([r.score for r in toxicity.score_toxicity(texts, model).collect()], share)


def test_copies_of_a_labelled_text_count_once(spark):
    texts = [*rude_texts(3, 300)]
    copied = spark.createDataFrame(texts + texts[:1] * 5000, "text string, toxic int")
    once = spark.createDataFrame(texts, "text string, toxic int")
    few, many = (toxicity.train_toxicity_model(d, max_texts=10_000) for d in (once, copied))
    assert np.isclose(few.slope, many.slope) and np.isclose(few.base, many.base)
