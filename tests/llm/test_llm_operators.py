"""Training-data operators against brute force, round trips and odd rows. All texts are made up for the tests."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from adwright.llm import (blocks, language, lines, mixing, near_duplicates, ngram_model, packing, quality, vector_links,
                          vector_search, web_archive)
from adwright.session import workspace

WORDS = "red blue green stone river cloud tree house light road hill bird song night morning winter".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + f" end{seed}."


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(1, prose(1, 80), "en"), (2, prose(1, 80), "en"), (3, prose(1, 80) + " more", None), (4, prose(4, 60), "en"),
            (5, "", "en"), (6, None, None), (None, "no id here", "en"), (7, prose(7, 30_000), "en"), (8, "?!", None),
            (9, "Same Line\nown nine", "en"), (10, " same line\t\n\nown ten", "en"), (11, "SAME LINE", "en"),
            (12, "word word word word word word word word", "en"), (12, "repeated id", "en")]
    return spark.createDataFrame([(*r, "made up", 0.5) for r in rows],
                                 "doc_id long, text string, lang string, source string, score double")


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + ["\0"]


def test_lines_match_brute_force(spark, odd_documents):
    got = Counter((r.doc_id, r.text, r.n_lines, r.n_dropped)
                  for r in lines.drop_shared_lines(odd_documents, min_documents=3).collect())
    want = Counter()
    for row in odd_documents.collect():
        split = (row.text or "").split("\n")
        kept = [x for x in split if x.strip(" \t\n\v\f\r").lower() != "same line"]
        # Documents 1 and 2 are equal, which is one short of the limit.
        want[row.doc_id, "\n".join(kept), len(split), len(split) - len(kept)] += 1
    assert got == want


def test_texts_of_shared_lines_only_can_be_spared(spark):
    rows = [(i, "shared\nlines") for i in range(3)] + [(3, "shared\nown")]
    found = lines.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), 2, spare_copies=True)
    assert sorted((r.doc_id, r.text, r.n_dropped) for r in found.collect()) == [
        (0, "shared\nlines", 0), (1, "shared\nlines", 0), (2, "shared\nlines", 0), (3, "own", 1)]


def test_lines_of_copies_are_not_shared(spark):
    """The pipeline keeps one whole text of many near-copies, and drops a line that different texts share."""
    body = [prose(i, 12) for i in range(30)]
    texts = ["\n".join([*body[:i], body[i] + f" edit{i}", *body[i + 1:], "Read more"]) for i in range(15)]
    texts += ["\n".join([prose(100 + i, 60), "Read more"]) for i in range(12)]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    cleaned = corpus_pipeline.drop_shared_lines(spark, docs, "").checkpoint()
    assert {r.doc_id: r.text for r in cleaned.collect()} == {i: t.removesuffix("\nRead more") for i, t in enumerate(texts)}
    kept = corpus_pipeline.keep_one_of_each(spark, cleaned, "")
    assert {r.doc_id for r in kept.collect()} == {0, *range(15, 27)}


def test_lines_count_groups_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_CHARACTERS", 20)
    docs = spark.createDataFrame([(i, f"in all\nin group {i % 4}\nown {i}") for i in range(40)], "doc_id int, text string")
    groups = docs.selectExpr("doc_id", "doc_id % 4 as group_id")
    for least, dropped in ((4, 1), (5, 0)):
        found = lines.drop_shared_lines(docs, least, groups=groups).collect()
        assert [r.n_dropped for r in found] == [dropped] * 40


def test_perfect_hash_gives_every_value_its_own_slot():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 50_000).astype(np.uint64))
    index = lines.PerfectHash(values)
    assert sorted(index.slots(values)) == list(range(len(values)))


def test_ngram_scores_match_brute_force(odd_documents):
    rows = odd_documents.collect()
    learned = [tokens(r.text) for r in rows if r.doc_id and r.doc_id % 2]
    count, pairs, following = Counter(), Counter(), defaultdict(set)
    for text in learned:
        count.update(text)
        for a, b in zip(["\0", *text], text):
            pairs[a, b] += 1
            following[a].add(b)
    total = sum(count.values())
    root = {w: (count[w] + 1) / (total + len(count) + 1) for r in rows for w in tokens(r.text)}
    want = []
    for r in rows:
        text, score = tokens(r.text), 0.0
        for a, b in zip(["\0", *text], text):
            share = ngram_model.DISCOUNT * len(following[a]) / count[a] if count[a] else 1.0
            score += math.log10((max(pairs[a, b] - ngram_model.DISCOUNT, 0) / count[a] if count[a] else 0) + share * root[b])
        want.append((r.doc_id or 0, len(text), sum(count[w] > 0 for w in text), total,
                     sum(math.log10(root[w]) for w in text), score))
    found = ngram_model.score_texts(odd_documents, F.col("doc_id") % 2 == 1).collect()
    got = [(r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found]
    assert np.allclose(sorted(got), sorted(want))


def test_arcs_of_a_frequent_word_spread_over_shards(spark, monkeypatch):
    texts = [" ".join(f"the w{i * 37 % 1000 + j}" for j in range(100)) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learns = F.col("doc_id") % 3 > 0
    want = sorted(map(tuple, ngram_model.score_texts(docs, learns).collect()))
    asked, ask = [], ngram_model._ask
    monkeypatch.setattr(ngram_model, "_ask", lambda *a: asked.append(a) or ask(*a))
    monkeypatch.setattr(ngram_model, "SHARD_CHARACTERS", 4000)
    assert np.allclose(sorted(map(tuple, ngram_model.score_texts(docs, learns).collect())), want)
    sent = ask(*asked[0])(pa.table({"block": [0] * 40, "text": texts, "learns": [True] * 40}))
    arcs = [len(x) for x in sent["followers"].to_pylist()]
    assert len(arcs) > 5 and max(arcs) < sum(arcs) / 3


def test_near_duplicates(odd_documents):
    found = {(r.doc_id, r.class_id, r.kept) for r in near_duplicates.group_near_duplicates(odd_documents).collect()}
    classes = {1: 1, 2: 1, 3: 1}
    assert found == {(i, classes.get(i, i), i is None or i not in (2, 3))
                     for i in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, None)}


def test_alignment_needs_the_same_order():
    text = np.arange(100, dtype=np.uint64)
    assert near_duplicates.alignment_similarity(text, text, 0.8) == 1
    assert near_duplicates.alignment_similarity(text, np.roll(text, 50), 0.8) == 0
    edited = np.delete(text, slice(10, 15))
    assert near_duplicates.alignment_similarity(text, edited, 0.8) == 0.95


def test_near_copies_of_one_text_form_one_class(spark):
    """A chain of edits joins texts whose ends are not similar, also where pivots miss them."""
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base[:200 - 9 * i] + [f"n{j}" for j in range(9 * i)]) for i in range(8)]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.class_id for r in found.collect()} == {0}


def test_packing_round_trip(odd_documents):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.tokenize_documents(odd_documents, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    rows = packing.pack_pieces(pieces).collect()
    reader = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = {r.doc_id: b"" for r in rows}
    for r in sorted(rows, key=lambda r: (r.doc_id or 0, r.piece)):
        ids[r.doc_id] += r.ids
    for row in odd_documents.where("doc_id is null or doc_id != 12").collect():
        want = reader.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(ids[row.doc_id], "<u4").tolist() == want
    filled = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= packing.CAPACITY
    assert len(filled) == -(-sum(filled.values()) // packing.CAPACITY)


@pytest.mark.parametrize("filler", [" ", "\n", " \n"])
def test_very_long_white_space_is_packed_whole(spark, filler):
    folder = os.environ["TOKENIZER_DIR"]
    text = "a" + filler * (3_000_000 // len(filler)) + "b"
    pieces = packing.tokenize_documents(spark.createDataFrame([(1, text)], "doc_id int, text string"),
                                        os.path.join(folder, "byte_bpe_50k.tiktoken")).orderBy("piece").collect()
    ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4")
    reader = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert reader.decode(ids[:-1].tolist()) == text and ids[-1] == 0


def test_fullest_subset_matches_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(50):
        counts = np.bincount(rng.integers(1, 20, 6), minlength=31)
        items = np.repeat(np.arange(31), counts)
        sums = {sum(x for i, x in enumerate(items) if mask >> i & 1) for mask in range(64)}
        chosen = packing.fullest_subset(counts, 30)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= 30)
        assert all(counts[k] >= n for k, n in chosen.items())


def test_mixing_keeps_every_document_and_the_limit(spark):
    rows = [(i, "big" if i < 900 else None if i < 920 else "small", "a b c") for i in range(1000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), max_repeats=2.0)
    uses = Counter(r.doc_id for r in mixed.collect())
    assert len(uses) == 1000 and max(uses.values()) == 2
    assert all(uses[i] == 1 for i in range(900)) and all(uses[i] == 2 for i in range(900, 920))
    half = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), budget=1500)
    spent = Counter(r.source for r in half.collect())
    assert all(abs(3 * n - 500) < 4 for n in spent.values())


def test_mixing_keeps_columns_named_like_its_own_steps(spark):
    rows = [(i, "a" if i % 3 else "b", "text", i, -i, "kept") for i in range(30)]
    mixed = mixing.mix_sources(spark.createDataFrame(
        rows, "doc_id long, source string, text string, total long, blocks long, source_budget string"), max_repeats=2.0)
    assert {tuple(r)[:6] for r in mixed.collect()} == set(rows)


def test_pipeline_stages_keep_columns_named_like_their_own(spark, odd_documents):
    clashing = odd_documents.where("doc_id is not null").withColumns({
        c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in ("score", "block", "lang_pred", "total", "epoch", "n_lines")})
    clashing = clashing.withColumn("n_chars", F.length("text"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, clashing, "")
        assert found.columns == clashing.columns
        rows = found.collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in ("score", "block", "lang_pred", "total", "epoch", "n_lines"))


def test_pipeline_rejects_texts_in_no_known_language(spark, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    foreign = spark.createDataFrame([(-1, "北京是中华人民共和国的首都", None, "made up", 13), (-2, "?!", None, "made up", 2)], documents.schema)
    kept = corpus_pipeline.keep_known_languages(spark, documents.union(foreign), "")
    assert kept.where("doc_id < 0").count() == 0 and kept.count() == documents.count()


def components(links):
    """Smallest member of every vertex's component, by walking its links."""
    found = {}
    for start in sorted(links):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting.extend(links[node])
    return found


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    near = rng.standard_normal(16)
    vectors = [(near + rng.standard_normal(16) * 0.12).tolist() for _ in range(90)] + rng.standard_normal((60, 16)).tolist()
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    rows += [(200, vectors[0], 0), (201, vectors[0], None), (202, [0.0] * 16, 0), (203, None, 0), (204, [float("nan")] * 16, 0),
             (205, [None] + [1.0] * 15, 0), (206, [], 1), (207, [1.0, 2.0], 1), (208, [2.0, 4.0], 1)]
    found = {r.vec_id: r for r in vector_links.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = [(i, np.array(v), k) for i, v, k in rows if i < 201 or i > 206]
    links = {}
    for i, v, k in usable:
        links[i] = [j for j, w, m in usable if j != i and m == k and len(w) == len(v)
                 and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93]
    for i, smallest in components(links).items():
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (len(links[i]), smallest, i == smallest)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(201, 207))


def test_top_matches_with_ties_and_odd_vectors(spark):
    rows = [(i, [float(i % 3), 1.0]) for i in range(40)] + [(50, None), (51, [None, 1.0]), (52, [float("inf"), 1.0]), (53, [1.0])]
    found = vector_search.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                      F.col("vec_id").isin(0, 2, 50, 53), k=4)
    got = {q: [(r.vec_id, r.score) for r in sorted(found.collect(), key=lambda r: r["rank"]) if r.query_id == q] for q in (0, 2)}
    assert got == {0: [(i, 1 << 20) for i in (1, 2, 3, 4)], 2: [(i, 5 << 20) for i in (5, 8, 11, 14)]}
    assert found.where("query_id in (50, 53)").count() == 0


def test_top_matches_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TILE", 32)
    monkeypatch.setattr(vector_search, "TILES_PER_PART", 2)
    vectors = np.random.default_rng(4).standard_normal((700, 12)).astype(np.float32)
    whole = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    found = defaultdict(list)
    for r in vector_search.top_matches(spark.createDataFrame(
            [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id int, embedding array<float>"), F.col("vec_id") % 50 == 0).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert len(found) == 14
    for query, rows in found.items():
        best = sorted((-int(whole[query] @ whole[i]), i) for i in range(700) if i != query)[:10]
        assert sorted(rows) == [(rank, i, -score) for rank, (score, i) in enumerate(best, start=1)]


def test_language_of_held_out_texts(spark, odd_documents, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    model = language.train_language_model(documents.where("doc_id % 4 != 0"))
    held = language.predict_languages(documents.where("doc_id % 4 = 0"), model)
    assert held.where("lang = lang_pred").count() > 0.97 * held.count()
    found = {r.doc_id: r for r in language.predict_languages(odd_documents, model).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (5, 6, 8))
    nothing = language.train_language_model(odd_documents.where("false"))
    assert {r.lang_pred for r in language.predict_languages(odd_documents, nothing).collect()} == {"und"}


def test_quality_of_held_out_texts(spark, odd_documents, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    labelled = spark.read.parquet(f"{base}/documents.parquet").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    model = quality.train_quality_model(labelled.where("doc_id % 3 != 0"))
    held = quality.score_quality(labelled.where("doc_id % 3 = 0"), model)
    assert held.where("quality = predicted").count() > 0.95 * held.count()
    scores = [r.score for r in quality.score_quality(odd_documents, model).collect()]
    assert len(scores) == 14 and all(0 <= s <= 1 for s in scores)
    assert quality.score_quality(odd_documents, quality.train_quality_model(labelled.where("false"))).first().score == 0.5


def test_copies_of_a_labelled_text_stay_within_the_bound(spark, monkeypatch):
    texts = [(prose(i, 50), i % 2) for i in range(200)]
    fitted, fit = [], quality.fit_additive_model
    monkeypatch.setattr(quality, "fit_additive_model", lambda features, marks: fitted.append(len(marks)) or fit(features, marks))
    quality.train_quality_model(spark.createDataFrame(texts + texts[:1] * 3000, "text string, quality int"), max_rows=3200)
    assert fitted == [200]


def test_archives_round_trip(spark):
    page = "<p>päge</p>" * 200
    rows = [(1, "http://a/ b", page), (2, None, page), (-3, "http://c", "short"), (4, "http://d", "short"), (5, "u", None),
            (None, "http://e", page), (6, "http://f", "")]
    archives = web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"),
                                          workspace(spark, "warc-test"))
    found = {r.page_id: r for r in web_archive.read_archives(archives).collect()}
    assert all(r.problem is None for r in found.values()) and len(found) == len(rows)
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if page_id == 1 else ("response", None))
        assert r.payload is None if page_id == 1 else bytes(r.payload) == payload


def test_damaged_records_are_named():
    record = web_archive.format_record(1, "u", b"abc", 3, hashlib.sha1(b"abc").hexdigest(), None, "2026-01-01T00:00:00Z")
    assert web_archive.parse_record(record)["problem"] is None
    assert web_archive.parse_record(record[:-1])["problem"] == "wrong record length"
    assert web_archive.parse_record(record.replace(b"abc", b"abd"))["problem"] == "wrong payload digest"


def test_empty_tables(spark, odd_documents):
    none = odd_documents.where("false")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (lines.drop_shared_lines(none), ngram_model.score_texts(none, F.lit(True)), mixing.mix_sources(none),
                   near_duplicates.group_near_duplicates(none), packing.pack_pieces(packing.tokenize_documents(none, ranks)),
                   vector_links.link_vectors(vectors), vector_search.top_matches(vectors, F.lit(True)),
                   web_archive.read_archives(web_archive.write_archives(pages, workspace(spark, "warc-empty")))):
        assert result.count() == 0
