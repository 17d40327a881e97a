"""Language-model scores from a weighted backoff automaton over all words of a corpus.

Every word seen in training is a state; its arcs are the words that followed
it, weighted with discounted probabilities, and its failure arc leads to the
root, which knows every word's overall frequency and keeps a share for unknown
ones. A text is scored in one pass from left to right: the state is the last
word read, and each word adds the weight of its arc, or of the failure arc and
the root's arc where no such arc exists.

The automaton grows with the corpus, so no task holds all of it. It is sharded
by state; each block of documents asks the shards for the states and arcs that
its texts can reach, and gets their counts back in the order asked. A frequent
word has more arcs than a shard should hold, so it is split by follower into
several states; the first one holds its count, and each its share of the arcs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adwright.llm import words
from adwright.llm.blocks import BLOCK_CHARACTERS, deal_into_blocks
from adwright.session import ship_package, workspace

DISCOUNT = 0.75
SHARD_CHARACTERS = 20_000_000
SAMPLED_BLOCKS = 16
PARTS_PER_SHARD = 2
END = np.uint64(0)
FOLLOWER_BYTES = 5
FOLLOWER_BITS = np.int64(8 * FOLLOWER_BYTES)


def _pack(values: np.ndarray) -> bytes:
    """The bytes of an array, all first bytes first, which compresses well for small or sorted numbers."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack(blobs: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of all packed arrays joined, and where each array begins."""
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(b.as_buffer(), np.uint8).reshape(width, -1).T for b in blobs]
    values = np.concatenate(parts) if parts else np.zeros((0, width), np.uint8)
    return np.ascontiguousarray(values).view(kind).ravel(), np.cumsum([0] + [len(p) for p in parts])


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of every text, each text closed by ``END``, and the tokens per text."""
    data, offsets = words.text_buffer(table["text"])
    hashes, counts = words.words(data, offsets)
    return np.insert(hashes, np.cumsum(counts), END), counts + 1


class _Reach:
    """The states and arcs that a block's texts can reach, in the order in which shards are asked.

    ``split`` holds the frequent words in order, and into how many states each is split.
    """

    def __init__(self, table: pa.Table, split: tuple[np.ndarray, np.ndarray]):
        tokens, self.sizes = _tokens(table)
        self.words, self.read = np.unique(tokens, return_inverse=True)
        parts = np.ones(len(self.words), dtype=np.int64)
        frequent = np.isin(self.words, split[0])
        parts[frequent] = split[1][np.searchsorted(split[0], self.words[frequent])]
        first = np.cumsum(parts) - parts
        word = np.repeat(np.arange(len(parts)), parts)
        part = np.arange(len(word)) - first[word]
        states = self.words[word]
        states[part > 0] = words.mix(states[part > 0] + part[part > 0].astype(np.uint64) * np.uint64(words.BASE))
        order = np.argsort(states, kind="stable")
        self.states, self.word, self.leads = states[order], word[order], part[order] == 0
        # A text starts in the state that the end of another text leaves behind.
        self.state = np.roll(self.read, 1)
        followers = (tokens >> np.uint64(64 - FOLLOWER_BITS)).astype(np.int64)
        owner = np.argsort(order)[first[self.state] + followers % parts[self.state]]
        self.arcs, self.arc = np.unique(owner << FOLLOWER_BITS | followers, return_inverse=True)

    def cuts(self, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each shard's states and arcs begin."""
        shard = ((self.states >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
        states = np.searchsorted(shard, np.arange(shards + 1).astype(np.uint64))
        return states, np.searchsorted(self.arcs >> FOLLOWER_BITS, states)


WHOLE = np.zeros(0, np.uint64), np.zeros(0, np.int64)


def _most_arcs(shards: int):
    def run(table: pa.Table) -> pa.Table:
        """The words of a block with too many arcs for one state, and the number of all arcs under null."""
        reach = _Reach(table, WHOLE)
        arcs = np.bincount(reach.arcs >> FOLLOWER_BITS, minlength=len(reach.states))
        many = np.flatnonzero(arcs * shards * PARTS_PER_SHARD > len(reach.arcs))
        return pa.table({"word": pa.array([None, *reach.states[many].view(np.int64).tolist()], pa.int64()),
                         "arcs": np.append(len(reach.arcs), arcs[many])})
    return run


def _split_words(placed: DataFrame, characters: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequent words and their number of states, by the arcs in some blocks; scores do not depend on it."""
    if shards == 1:
        return WHOLE
    step = characters // BLOCK_CHARACTERS // SAMPLED_BLOCKS + 1
    found = (placed.where(F.col("block") % step == 0).select("block", "text").groupBy("block")
             .applyInArrow(_most_arcs(shards), "word long, arcs long").groupBy("word").agg(F.sum("arcs")).collect())
    arcs = dict(map(tuple, found))
    total = arcs.pop(None, 0)
    parts = {word: -(-n * shards * PARTS_PER_SHARD // total) for word, n in arcs.items()}
    frequent = np.array([word for word, n in parts.items() if n > 1], np.int64).view(np.uint64)
    frequent.sort()
    return frequent, np.array([parts[word] for word in frequent.view(np.int64).tolist()], np.int64)


def _ask(shards: int, split: tuple[np.ndarray, np.ndarray]):
    def run(table: pa.Table) -> pa.Table:
        reach = _Reach(table, split)
        learns = np.repeat(table["learns"].to_numpy(), reach.sizes)
        counts = np.where(reach.leads, np.bincount(reach.read, learns)[reach.word], 0).astype("<u4")
        arc_counts = np.bincount(reach.arc, learns, len(reach.arcs)).astype("<u4")
        degrees = np.bincount(reach.arcs >> FOLLOWER_BITS, minlength=len(reach.states)).astype("<u4")
        followers = reach.arcs.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :FOLLOWER_BYTES].copy()
        states, arcs = reach.cuts(shards)
        full = np.flatnonzero(np.diff(states))
        pieces = [(reach.states.astype("<u8"), states), (counts, states), (degrees, states),
                  (followers, arcs), (arc_counts, arcs)]
        return pa.table({"shard": full, "block": np.full(len(full), table["block"][0].as_py())} | {
            name: pa.array([_pack(values[cut[s]:cut[s + 1]]) for s in full], pa.binary())
            for name, (values, cut) in zip(("states", "counts", "degrees", "followers", "arc_counts"), pieces)})
    return run


def _answer(table: pa.Table) -> pa.Table:
    """Corpus-wide counts for every state and arc that the blocks ask of one shard."""
    asked, state_cuts = _unpack(table["states"], "<u8")
    states, own = np.unique(asked, return_inverse=True)
    totals = np.bincount(own, _unpack(table["counts"], "<u4")[0], len(states)).astype("<u4")
    degrees = _unpack(table["degrees"], "<u4")[0]
    followers, arc_cuts = _unpack(table["followers"], f"V{FOLLOWER_BYTES}")
    keys = np.zeros((len(followers), 8), np.uint8)
    keys[:, :FOLLOWER_BYTES] = followers.view(np.uint8).reshape(-1, FOLLOWER_BYTES)
    arcs, arc = np.unique(np.repeat(own, degrees) << FOLLOWER_BITS | keys.view("<i8").ravel(), return_inverse=True)
    arc_totals = np.bincount(arc, _unpack(table["arc_counts"], "<u4")[0], len(arcs)).astype("<u4")
    kinds = np.bincount(arcs[arc_totals > 0] >> FOLLOWER_BITS, minlength=len(states)).astype("<u4")

    def split(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
        return pa.array([_pack(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())

    first = np.arange(len(table)) == 0
    return pa.table({"block": table["block"], "shard": table["shard"], "totals": split(totals[own], state_cuts),
                     "kinds": split(kinds[own], state_cuts), "arc_totals": split(arc_totals[arc], arc_cuts),
                     "train_tokens": first * int(totals.sum(dtype=np.int64)), "vocabulary": first * int((totals > 0).sum())})


def _traverse(train_tokens: int, vocabulary: int, split: tuple[np.ndarray, np.ndarray]):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        reach = _Reach(table, split)
        answers = answers.sort_by("shard")
        totals, kinds, arc_totals = (_unpack(answers[c], "<u4")[0].astype(float)
                                     for c in ("totals", "kinds", "arc_totals"))
        totals, kinds = np.bincount(reach.word, totals), np.bincount(reach.word, kinds)
        root = (totals + 1) / (train_tokens + vocabulary + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            share = np.where(totals > 0, DISCOUNT * kinds / totals, 1.0)
        failure = np.log10(share)
        seen = arc_totals > 0
        known = arc_totals[reach.arc] - DISCOUNT
        state, read = reach.state, reach.read
        weights = failure[state] + np.log10(root[read])
        at = np.flatnonzero(seen[reach.arc])
        weights[at] = np.log10(known[at] / totals[state[at]] + share[state[at]] * root[read[at]])
        begins = np.cumsum(reach.sizes) - reach.sizes
        found = {"n_tokens": reach.sizes.astype(np.int64),
                 "n_known": np.add.reduceat(totals[read] > 0, begins, dtype=np.int64),
                 "train_tokens": np.full(len(table), train_tokens),
                 "base_score": np.add.reduceat(np.log10(root[read]), begins),
                 "score": np.add.reduceat(weights, begins)}
        out = table.drop_columns(["block", "learns", "text"])
        for name, values in found.items():
            out = out.append_column(name, pa.array(values))
        return out
    return run


def score_texts(documents: DataFrame, learns: Column) -> DataFrame:
    """Log10 probability of every text, under counts of the rows where ``learns`` holds.

    Returns the columns of ``documents`` but ``text``, with ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (word frequencies alone, one added to each count and one unknown word) and
    ``score`` (the automaton). Tokens are words split at ASCII white space, A-Z
    in lower case, and one end per text; null texts are empty. Columns of these
    names are replaced; a null in ``learns`` counts as false. The counts that
    shards return are staged under the session's checkpoint folder.
    """
    spark = documents.sparkSession
    ship_package(spark)
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    marked = documents.withColumn("learns", F.coalesce(learns, F.lit(False))).drop(*added, "block")
    placed, characters = deal_into_blocks(marked)
    shards = characters // SHARD_CHARACTERS + 1
    split = _split_words(placed, characters, shards)
    staged = workspace(spark, "ngram-counts")
    (placed.groupBy("block")
     .applyInArrow(_ask(shards, split),
                   "shard long, block long, states binary, counts binary, degrees binary, followers binary, arc_counts binary")
     .groupBy("shard")
     .applyInArrow(_answer, "block long, shard long, totals binary, kinds binary, arc_totals binary, "
                            "train_tokens long, vocabulary long")
     .write.parquet(staged))
    answers = spark.read.parquet(staged)
    sizes = answers.agg(F.sum("train_tokens"), F.sum("vocabulary")).first()
    kept = marked.drop("learns", "text")
    schema = kept.withColumns({c: F.lit(0).cast("long" if i < 3 else "double") for i, c in enumerate(added)}).schema
    return (placed.groupBy("block")
            .cogroup(answers.drop("train_tokens", "vocabulary").groupBy("block"))
            .applyInArrow(_traverse(sizes[0] or 0, sizes[1] or 0, split), schema))
