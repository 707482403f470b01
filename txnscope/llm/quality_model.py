"""Rates document quality with attention over a document's passages.

A document is a bag of passages, and a label says only what the whole is worth.
Each passage is encoded from the make-up of its characters.  Gated attention
learns from the document labels which passages decide, and the score is read from
the attention-weighted mean of the encoded passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.llm.text import id_remainder, use_text_batches, utf8

PASSAGE_BYTES = 400
HELD_OUT_DIVISOR = 5
LEAST_GOOD_SCORE = 0.3
# The model is fitted on at most this many labelled documents, those whose ids
# have the least hashes; more do not change a model of this size.
MOST_TRAINING_DOCUMENTS = 6000
# For the fit, a longer document is represented by this many of its passages, evenly spread.
MOST_TRAINING_PASSAGES = 64
# The score of every document where there are no labels to learn from.
SCORE_WITHOUT_LABELS = 0.5
ENCODED, ATTENTION = 16, 8
STEPS, BATCH_DOCUMENTS, RATE = 1500, 64, 0.01

# Kinds of bytes whose shares describe a passage: lower case, upper case, digits,
# blanks, line ends, sentence marks, other marks one by one, start and rest of
# longer characters.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:'\"-()?",
         b"!", b"#", b"$", b"%&*", b"|", b"<>[]{}=\\/_~^`+@", bytes(range(0xC0, 0x100)), bytes(range(0x80, 0xC0))]
KIND_OF = np.full(256, len(KINDS), np.int64)
for _number, _bytes in enumerate(KINDS):
    KIND_OF[list(_bytes)] = _number
TRIGRAM_BINS = 256
FEATURES = len(KINDS) + 4


def passage_features(text: bytes) -> np.ndarray:
    """A row per passage of ``PASSAGE_BYTES``: shares of the byte kinds, how much its
    letter trigrams repeat, and its length.  An empty text is one empty passage."""
    data = np.frombuffer(text, np.uint8)
    passages = -(-len(data) // PASSAGE_BYTES) or 1
    at = np.arange(len(data)) // PASSAGE_BYTES
    width = len(KINDS) + 1
    kinds = np.bincount(at * width + KIND_OF[data], minlength=passages * width).reshape(passages, width)
    size = np.maximum(kinds.sum(1, keepdims=True), 1)
    wide = data.astype(np.int64)
    trigrams = (wide[:-2] * 31 + wide[1:-1] * 17 + wide[2:] * 7) * 2654435761 >> 16 & TRIGRAM_BINS - 1
    bins = np.bincount(at[2:] * TRIGRAM_BINS + trigrams, minlength=passages * TRIGRAM_BINS).reshape(passages, -1) / size
    repeats = np.sqrt((bins**2).sum(1))
    return np.column_stack([kinds / size, repeats, bins.max(1), size[:, 0] / PASSAGE_BYTES]).astype(np.float32)


class Weights(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    encode: np.ndarray
    encode_bias: np.ndarray
    attend: np.ndarray
    gate: np.ndarray
    weigh: np.ndarray
    rate: np.ndarray
    rate_bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: Weights, passages: np.ndarray, starts: np.ndarray) -> tuple:
    """Scores of documents whose passages begin at ``starts``, with the steps on the way."""
    x = (passages - w.mean) / w.spread
    encoded = np.maximum(x @ w.encode + w.encode_bias, 0)
    attend, gate = np.tanh(encoded @ w.attend), _sigmoid(encoded @ w.gate)
    logits = attend * gate @ w.weigh
    of = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(passages)))
    attention = np.exp(logits - np.maximum.reduceat(logits, starts)[of])
    attention /= np.add.reduceat(attention, starts)[of]
    document = np.add.reduceat(attention[:, None] * encoded, starts)
    return _sigmoid(document @ w.rate + w.rate_bias), x, encoded, attend, gate, of, attention, document


def _gradients(w: Weights, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss by the learned weights, in their order."""
    score, x, encoded, attend, gate, of, attention, document = _forward(w, passages, starts)
    d_rate = (score - labels) / len(labels)
    d_document = d_rate[:, None] * w.rate
    d_attention = (d_document[of] * encoded).sum(1)
    d_logits = attention * (d_attention - np.add.reduceat(attention * d_attention, starts)[of])
    d_attend = d_logits[:, None] * w.weigh * gate * (1 - attend**2)
    d_gate = d_logits[:, None] * w.weigh * attend * gate * (1 - gate)
    d_encoded = attention[:, None] * d_document[of] + d_attend @ w.attend.T + d_gate @ w.gate.T
    d_encoded *= encoded > 0
    return [x.T @ d_encoded, d_encoded.sum(0), encoded.T @ d_attend, encoded.T @ d_gate,
            (attend * gate).T @ d_logits, document.T @ d_rate, d_rate.sum(keepdims=True)]


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> Weights:
    """Fits the weights by Adam on small batches of documents."""
    random, every = np.random.default_rng(seed), np.concatenate(bags)

    def normal(*shape: int) -> np.ndarray:
        return random.normal(0, shape[0] ** -0.5, shape)

    w = Weights(every.mean(0), every.std(0) + 1e-3, normal(FEATURES, ENCODED), np.zeros(ENCODED),
                normal(ENCODED, ATTENTION), normal(ENCODED, ATTENTION), normal(ATTENTION), normal(ENCODED), np.zeros(1))
    first, second = ([np.zeros_like(v) for v in w[2:]] for _ in range(2))
    for step in range(1, STEPS + 1):
        chosen = random.integers(0, len(bags), BATCH_DOCUMENTS)
        part = [bags[i] for i in chosen]
        starts = np.cumsum([0, *map(len, part[:-1])])
        for i, (value, slope) in enumerate(zip(w[2:], _gradients(w, np.concatenate(part), starts, labels[chosen]))):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            value -= RATE * (1 - step / (STEPS + 1)) * (first[i] / (1 - 0.9**step)) / (
                np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return w


def _spread(passages: np.ndarray) -> np.ndarray:
    count = min(len(passages), MOST_TRAINING_PASSAGES)
    return passages[np.arange(count) * len(passages) // count]


def train_quality_model(docs: DataFrame, labels: DataFrame) -> Weights | None:
    """Learns from labelled documents outside the held-out fold; None if there are none.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with nulls are left out.
    """
    use_text_batches(docs.sparkSession)
    fold = id_remainder("doc_id", HELD_OUT_DIVISOR)
    chosen = (labels.where(fold.isNotNull() & (fold != 0) & F.col("quality").isin(0, 1))
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(MOST_TRAINING_DOCUMENTS))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([_spread(passage_features(text)).tobytes() for text in texts])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", features(utf8("text")).alias("features")).orderBy("doc_id", "quality", "features").collect())
    if not rows:
        return None
    bags = [np.frombuffer(row.features, np.float32).reshape(-1, FEATURES) for row in rows]
    return fit(bags, np.array([row.quality for row in rows], float))


def quality_score(text: Column | str, weights: Weights | None) -> Column:
    """Probability from 0 to 1 that a text is good; a null text counts as empty."""
    if weights is None:
        return F.lit(SCORE_WITHOUT_LABELS)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = []
            for text in texts:
                found.append(float(_forward(weights, passage_features(text), np.zeros(1, int))[0][0]))
            yield pd.Series(found, dtype=float)

    return scores(utf8(text))


def rate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted), one row per row of ``docs``.

    Scores depend on the text alone.  ``held_out`` marks documents whose labels
    the model never sees; a null id is not held out.  Without labels every score is
    ``SCORE_WITHOUT_LABELS``.
    """
    weights = train_quality_model(docs, labels)
    held_out = F.coalesce(id_remainder("doc_id", HELD_OUT_DIVISOR) == 0, F.lit(False))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score("text", weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= LEAST_GOOD_SCORE).cast("int")))
