"""Scores texts with a hashed maximum-entropy language model.

Words are the leaves of a tree of classes: the first class follows from a word's
ending, the further ones from its hash, so that unseen words have classes too.  At
each node a softmax over ``WIDTH`` branches starts from how often each branch was
taken and is moved by hashed features: the word before, the word before that, and
both together.  The word then follows from its class by how often it was seen, so
no list of all words is needed.

Spark first counts words and word pairs.  The tree has about as many classes as the
square root of the distinct words, and the weight rows grow with the distinct pairs.
Then the documents are learned from in rounds: every shard takes its own gradient
steps, Spark averages the weights by how often each feature was met, and the next
round goes on from there.  Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.llm.text import id_remainder, use_text_batches, utf8
from txnscope.session import checkpoint_root

HELD_OUT_DIVISOR, HELD_OUT_REMAINDER = 7, 2
WIDTH, WIDTH_BITS = 16, 4  # branches of a node; the first one of the root is the end of a text
KINDS = 3  # of features
ROUNDS = 2
STEP_TOKENS = 4096
FIRST_STEP_TOKENS = 128  # steps grow with what a shard has seen, so that small shards learn too
RATE = 0.4
BLOCK_ROWS = 1024
# Weight rows per square root of the distinct word pairs.  The most rows make 128 MB, sent to every worker.
ROWS_PER_ROOT = 32
LEAST_ROWS, MOST_ROWS = 4096, 1 << 22
# Pairs are counted by those whose hash is divisible by this.
PAIR_SAMPLE = 256
# What a shard reports is as long as the model, so shards have some text to learn from.
SHARD_TOKENS = 4_000_000
# Counts of at most this many of the most frequent words go to every worker; the
# other words are looked up by a join.
MOST_FREQUENT_WORDS = 500_000
MOST_WORD_BYTES = 100_000_000  # of the words that a worker has numbered
WORD_BYTES = 150  # what numbering takes beside the word itself


def _mixed(numbers: np.ndarray) -> np.ndarray:
    return (numbers ^ numbers >> 29) * 0x1E3779B97F4A7C15 >> 20


class Words(dict):
    """Numbers words as it meets them; number 0 is the end of a text."""

    def __init__(self):
        super().__init__()
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.bytes = 0
        self.new: list[bytes] = []
        self.hashes = np.zeros(1, np.int64)
        self.endings = np.zeros(1, np.int64)

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        number = self[word] = len(self) + 1
        return number

    def read(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, each ended by 0, and where each text begins."""
        from xxhash import xxh64_intdigest

        numbers, starts = [], [0]
        for text in texts:
            words = text.lower().split()
            numbers.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
            numbers.append(np.zeros(1, np.int64))
            starts.append(starts[-1] + len(words) + 1)
        if self.new:
            hashes = np.array([xxh64_intdigest(word) for word in self.new], np.uint64).view(np.int64)
            endings = np.array([int.from_bytes(word.rstrip(b".,;:!?")[-3:]) for word in self.new], np.int64)
            self.hashes = np.concatenate([self.hashes, hashes])
            self.endings = np.concatenate([self.endings, 1 + (endings * 2654435761 >> 12) % (WIDTH - 1)])
            self.bytes += sum(map(len, self.new)) + WORD_BYTES * len(self.new)
            self.new = []
        return np.concatenate(numbers), np.array(starts[:-1])

    def contexts(self, numbers: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hashes of what stands before each token, one column per kind of feature."""
        hashes = self.hashes[numbers]
        before = np.concatenate([[0], hashes[:-1]])
        before[starts] = 0
        skip = np.concatenate([[0], before[:-1]])
        skip[starts] = 0
        return np.column_stack([before, skip ^ 0x5851F42D4C957F2D, before * 31 + _mixed(skip)])


class Tree(NamedTuple):
    """Classes of words, and how likely each branch is where nothing is known of the context.

    Nodes are numbered level by level.  ``branches`` has the logarithm of each
    branch's share; ``leaf_sizes`` counts per class its tokens, its distinct words and one
    for all unseen words.
    """

    levels: int
    branches: np.ndarray
    leaf_sizes: np.ndarray

    @classmethod
    def grown(cls, levels: int, leaf_sizes: np.ndarray) -> Tree:
        sizes, branches = leaf_sizes.astype(float), []
        for _ in range(levels):
            sizes = sizes.reshape(-1, WIDTH)
            branches.insert(0, sizes / np.maximum(sizes.sum(1, keepdims=True), 1))
            sizes = sizes.sum(1)
        return cls(levels, np.log(np.maximum(np.concatenate(branches), 1e-30)).astype(np.float32), leaf_sizes)

    def leaves(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        low = WIDTH_BITS * (self.levels - 1)
        return endings << low | hashes & (1 << low) - 1

    def steps(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nodes on the way to each leaf and the branch taken there, one column per level."""
        depths = WIDTH_BITS * np.arange(self.levels, 0, -1)
        first = (WIDTH ** np.arange(self.levels) - 1) // (WIDTH - 1)
        return (leaves[:, None] >> depths) + first, leaves[:, None] >> depths - WIDTH_BITS & WIDTH - 1


def leaf_column(levels: int) -> Column:
    """The class of a counted word, as ``Tree.leaves`` gives it."""
    low = WIDTH_BITS * (levels - 1)
    return F.shiftleft(F.col("ending").cast("long"), low).bitwiseOR(F.col("word").bitwiseAND(F.lit((1 << low) - 1)))


def feature_rows(contexts: np.ndarray, nodes: np.ndarray, n_rows: int) -> np.ndarray:
    """The weight rows for each step of each token: one line per step, one column per kind."""
    return (_mixed(contexts[:, None, :] + nodes[:, :, None] * 0x2545F4914F6CDD1D) % n_rows).reshape(-1, KINDS)


def branch_chances(weights: np.ndarray, branches: np.ndarray, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Probability of every branch at each node, given the features."""
    chances = np.take(branches, nodes, 0)
    for kind in range(KINDS):
        chances += np.take(weights, rows[:, kind], 0)
    chances -= chances.max(1, keepdims=True)
    np.exp(chances, out=chances)
    chances /= chances @ np.ones((WIDTH, 1), np.float32)
    return chances


def leaf_log_chances(weights: np.ndarray, tree: Tree, contexts: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Base-10 logarithm of the probability of each token's class in its context."""
    logs = []
    for at in range(0, len(leaves), STEP_TOKENS):
        nodes, taken = tree.steps(leaves[at:at + STEP_TOKENS])
        rows = feature_rows(contexts[at:at + STEP_TOKENS], nodes, len(weights))
        chances = branch_chances(weights, tree.branches, rows, nodes.ravel())[np.arange(taken.size), taken.ravel()]
        logs.append(np.log10(np.maximum(chances, np.finfo(np.float32).tiny).astype(float)).reshape(taken.shape).sum(1))
    return np.concatenate(logs)


class ShardLearner:
    """Gradient steps over one shard, with a rate per feature that falls as it is met."""

    def __init__(self, tree: Tree, weights: np.ndarray):
        self.tree = tree
        self.weights = weights.astype(np.float32)
        self.slopes = np.ones(len(weights), np.float32)
        self.met = np.zeros(len(weights), np.float32)
        self.tokens = 0

    def learn(self, contexts: np.ndarray, leaves: np.ndarray) -> None:
        at = 0
        while at < len(leaves):
            size = min(STEP_TOKENS, max(FIRST_STEP_TOKENS, self.tokens // 16))
            self._step(contexts[at:at + size], leaves[at:at + size])
            at += size
            self.tokens += size

    def _step(self, contexts: np.ndarray, leaves: np.ndarray) -> None:
        nodes, taken = self.tree.steps(leaves)
        rows = feature_rows(contexts, nodes, len(self.weights))
        errors = branch_chances(self.weights, self.tree.branches, rows, nodes.ravel())
        errors[np.arange(len(rows)), taken.ravel()] -= 1
        rows = rows.ravel()
        order = np.argsort(rows)
        rows = rows[order]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        found, times = rows[first], np.diff(first, append=len(rows))
        slopes = np.take(errors, order[first] // KINDS, 0)
        again = times > 1  # most rows are met once, and only the others need adding up
        if again.any():
            parts = np.take(errors, order[np.repeat(again, times)] // KINDS, 0)
            slopes[again] = np.add.reduceat(parts, np.cumsum(times[again]) - times[again])
        self.met[found] += times
        sums = self.slopes[found] + np.einsum("ij,ij->i", slopes, slopes)
        self.slopes[found] = sums
        slopes *= (RATE / np.sqrt(sums))[:, None]
        self.weights[found] = np.take(self.weights, found, 0) - slopes


PAIR = -1  # stands for the ending in rows that are sampled pairs
COUNTED = "word long, ending int, count long"


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each word occurs in a shard, and a sample of its word pairs."""
    words, counts = Words(), np.zeros(0, np.int64)

    def counted() -> pd.DataFrame:
        seen = np.flatnonzero(counts)
        return pd.DataFrame({"word": words.hashes[seen], "ending": words.endings[seen], "count": counts[seen]})

    for batch in batches:
        if words.bytes > MOST_WORD_BYTES:
            yield counted()
            words.forget()
            counts = np.zeros(0, np.int64)
        numbers, starts = words.read(batch["text"])
        more = np.bincount(numbers, minlength=len(words) + 1)
        more[:len(counts)] += counts
        counts = more
        pairs = _mixed(words.contexts(numbers, starts)[:, 2])
        yield pd.DataFrame({"word": np.unique(pairs[pairs % PAIR_SAMPLE == 0]), "ending": PAIR, "count": 1})
    yield counted()


LEARNED = "block int, shard int, met binary, weights binary"


def _average(blocks: pd.DataFrame) -> pd.DataFrame:
    """One block of weights from several shards', each row weighted by how often it was met."""
    met = total = 0
    for seen, weights in zip(blocks["met"], blocks["weights"]):
        seen = np.frombuffer(seen, np.float32)
        met = met + seen
        total = total + seen[:, None] * np.frombuffer(weights, np.float16).reshape(-1, WIDTH).astype(np.float32)
    mean = total / np.maximum(met, 1)[:, None]
    first = blocks.iloc[0]
    return pd.DataFrame([{"block": first["block"], "shard": first["shard"], "met": met.tobytes(),
                          "weights": mean.astype(np.float16).tobytes()}])


def learn_round(docs: DataFrame, tree: Tree, weights: np.ndarray) -> np.ndarray:
    """The weights after all shards of ``docs`` have learned from their texts, starting from ``weights``."""
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        words, learner = Words(), ShardLearner(tree, weights)
        for batch in batches:
            if words.bytes > MOST_WORD_BYTES:
                words.forget()
            numbers, starts = words.read(batch["text"])
            learner.learn(words.contexts(numbers, starts), tree.leaves(words.hashes, words.endings)[numbers])
        shard = TaskContext.get().partitionId()
        for at in range(0, len(weights), BLOCK_ROWS):
            met = learner.met[at:at + BLOCK_ROWS]
            if met.any():
                yield pd.DataFrame([{"block": at // BLOCK_ROWS, "shard": shard, "met": met.tobytes(),
                                     "weights": learner.weights[at:at + BLOCK_ROWS].astype(np.float16).tobytes()}])

    blocks = docs.select(utf8("text").alias("text")).mapInPandas(learn, LEARNED).withColumn("shard", F.col("shard") % 64)
    blocks = blocks.groupBy("block", "shard").applyInPandas(_average, LEARNED).groupBy("block").applyInPandas(_average, LEARNED)
    learned = weights.copy()
    for row in blocks.collect():
        rows = row.block * BLOCK_ROWS + np.flatnonzero(np.frombuffer(row.met, np.float32))
        learned[rows] = np.frombuffer(row.weights, np.float16).reshape(-1, WIDTH)[rows - row.block * BLOCK_ROWS]
    return learned


class LanguageModel(NamedTuple):
    weights: np.ndarray
    tree: Tree
    end_count: int
    tokens: int
    distinct: int
    counts: DataFrame  # word, count


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learns from all texts of ``docs``; a null text counts as empty."""
    spark = docs.sparkSession
    use_text_batches(spark)
    checkpoint_root(spark)
    counted = docs.select(utf8("text").alias("text")).mapInPandas(_count, COUNTED)
    counts = counted.groupBy("word", "ending").agg(F.sum("count").alias("count")).checkpoint()
    is_pair = F.col("ending") == PAIR
    sizes = counts.agg(*[F.coalesce(F.sum(F.when(which, value)), F.lit(0)).alias(name) for name, which, value in (
        ("pairs", is_pair, F.lit(1)), ("distinct", ~is_pair, F.lit(1)), ("tokens", ~is_pair, F.col("count")),
        ("ends", F.col("ending") == 0, F.col("count")))]).first()
    counts = counts.where(~is_pair)

    levels = max(1, int(math.log(max(sizes.distinct, 1), WIDTH) / 2))
    leaf_sizes = np.ones(WIDTH**levels)
    for row in counts.groupBy(leaf_column(levels).alias("leaf")).agg(F.sum(F.col("count") + 1).alias("size")).collect():
        leaf_sizes[row.leaf] += row["size"]
    leaf_sizes[1:WIDTH ** (levels - 1)] = 0  # no word has the ending of the end itself
    tree = Tree.grown(levels, leaf_sizes)

    n_rows = int(min(MOST_ROWS, max(LEAST_ROWS, ROWS_PER_ROOT * math.sqrt(sizes.pairs * PAIR_SAMPLE))))
    weights = np.zeros((n_rows, WIDTH), np.float16)
    shards = max(spark.sparkContext.defaultParallelism, math.ceil(sizes.tokens / ROUNDS / SHARD_TOKENS))
    for number in range(ROUNDS):
        part = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(ROUNDS)) == number)
        weights = learn_round(part.coalesce(shards), tree, weights)
    return LanguageModel(weights, tree, sizes.ends, sizes.tokens, sizes.distinct,
                         counts.where("ending > 0").select("word", "count"))


def frequent_words(counts: DataFrame, most: int = MOST_FREQUENT_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, sorted, and counts of the words above the lowest power of two that leaves at most ``most``."""
    power = F.floor(F.log2("count")).cast("int")
    least, kept = 63, 0
    for row in sorted(counts.groupBy(power.alias("power")).count().collect(), reverse=True):
        kept += row["count"]
        if kept > most:
            break
        least = row.power
    table = counts.where(power >= least).toPandas().sort_values("word")
    return table["word"].to_numpy(np.int64), table["count"].to_numpy(np.int64)


SCORED = "n_tokens long, n_known long, seen double, score double, rare array<long>"


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score), one row per row of ``docs``.

    ``score`` is the base-10 logarithm of the model's probability of the text and
    its end; ``base_score`` that of single words by their smoothed counts.  Null
    and empty texts are an end alone.
    """
    use_text_batches(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    frequent, counts = frequent_words(model.counts)
    tree, half_weights = model.tree, model.weights

    @F.pandas_udf(SCORED)
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, weights = Words(), half_weights.astype(np.float32)
        logs = np.log10(counts + 1.0)
        class_sizes = np.log10(np.maximum(tree.leaf_sizes, 1))
        class_sizes[0] = 0
        for texts in batches:
            if words.bytes > MOST_WORD_BYTES:
                words.forget()
            numbers, starts = words.read(texts)
            at = np.minimum(np.searchsorted(frequent, words.hashes), max(len(frequent) - 1, 0))
            known = frequent[at] == words.hashes if len(frequent) else np.zeros(len(words.hashes), bool)
            known[0] = False
            seen = np.where(known, logs[at] if len(frequent) else 0.0, 0.0)
            leaves = tree.leaves(words.hashes, words.endings)[numbers]
            chances = leaf_log_chances(weights, tree, words.contexts(numbers, starts), leaves)
            rare = np.flatnonzero(~known[numbers] & (numbers > 0))
            parts = np.split(words.hashes[numbers[rare]], np.searchsorted(rare, starts[1:]))
            yield pd.DataFrame({
                "n_tokens": np.diff(starts, append=len(numbers)), "n_known": np.add.reduceat(known[numbers].astype(np.int64), starts),
                "seen": np.add.reduceat(seen[numbers], starts),
                "score": np.add.reduceat(chances - class_sizes[leaves], starts), "rare": parts})

    rows = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), scored(utf8("text")).alias("s"))
            .select("doc_id", "row", "s.*").checkpoint())
    rare = (rows.select("row", F.explode("rare").alias("word")).join(model.counts, "word").groupBy("row")
            .agg(F.sum(F.log10(F.col("count") + 1)).alias("rare_seen"), F.count("*").alias("rare_known")))
    seen = F.col("seen") + F.coalesce("rare_seen", F.lit(0.0))
    all_words = float(np.log10(model.tokens + model.distinct + 1))
    return rows.join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + (1 if model.end_count else 0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (seen + float(np.log10(model.end_count + 1)) - F.col("n_tokens") * all_words).alias("base_score"),
        (seen + F.col("score")).alias("score"))


def score_with_held_out(docs: DataFrame) -> DataFrame:
    """Scores all documents with a model that a seventh of them is kept from, marked ``held_out``."""
    held_out = F.coalesce(id_remainder("doc_id", HELD_OUT_DIVISOR) == HELD_OUT_REMAINDER, F.lit(False))
    scored = score_texts(docs, train_language_model(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
