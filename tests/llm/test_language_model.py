import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from txnscope.llm import language_model
from txnscope.llm.language_model import (
    WIDTH,
    ShardLearner,
    Tree,
    Words,
    leaf_log_chances,
    score_texts,
    score_with_held_out,
    train_language_model,
)


def test_scores(make_docs, prose, monkeypatch):
    """Base scores equal a plain count; the model beats them on texts it has not seen."""
    monkeypatch.setattr(language_model.frequent_words, "__defaults__", (20,))
    # Made-up text in which every second word follows from the one before.
    texts = {i: " ".join(f"{w} and" if len(w) > 3 else f"{w} or" for w in prose(i, 250).split()) for i in range(120)} | {900: "", 901: None, 902: "Unseen!"}
    rows = score_with_held_out(make_docs(texts.items())).collect()
    held_out = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    words = {i: [*(text or "").lower().split(), None] for i, text in texts.items()}
    counts = Counter(word for i in texts if i not in held_out for word in words[i])
    total = sum(counts.values())
    assert len(rows) == len(texts) and {r.doc_id for r in rows if r.held_out} == held_out
    for r in rows:
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[r.doc_id]), sum(w in counts for w in words[r.doc_id]), total)
        assert r.base_score == pytest.approx(base)
    unseen = [r for r in rows if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_class_probabilities_sum_to_one():
    sizes = np.arange(1.0, WIDTH**3 + 1)
    sizes[1:WIDTH**2] = 0
    tree = Tree.grown(3, sizes)
    words = Words()
    numbers, starts = words.read(pd.Series([b"one two three two one two", b"", b"two three"]))
    contexts, leaves = words.contexts(numbers, starts), tree.leaves(words.hashes, words.endings)[numbers]
    learner = ShardLearner(tree, np.zeros((5000, WIDTH), np.float16))
    before = leaf_log_chances(learner.weights, tree, contexts, leaves)
    assert before == pytest.approx(np.log10(sizes[leaves] / sizes.sum()), abs=1e-4)
    for _ in range(20):
        learner.learn(contexts, leaves)
    assert leaf_log_chances(learner.weights, tree, contexts, leaves).sum() > before.sum() + 5
    every = np.arange(WIDTH**3)
    for context in contexts[:4]:
        chances = 10 ** leaf_log_chances(learner.weights, tree, np.tile(context, (len(every), 1)), every)
        assert chances.sum() == pytest.approx(1, abs=1e-4)


def test_more_text_gives_a_larger_and_better_model(make_docs, prose):
    # Made-up text in which a word often says which one comes next.
    vocabulary = sorted(set(prose(0, 4000).split()))[:300]

    def text(seed, words=300):
        rng = np.random.default_rng(seed)
        at, said = 0, []
        for _ in range(words):
            at = (7 * at + 1) % 300 if rng.random() < 0.7 else int(rng.integers(300))
            said.append(vocabulary[at])
        return " ".join(said)

    unseen = make_docs([(i, text(10_000 + i)) for i in range(10)])
    gains, models = [], []
    for documents in (20, 600):
        models.append(train_language_model(make_docs([(i, text(i)) for i in range(documents)])))
        rows = score_texts(unseen, models[-1]).collect()
        gains.append(sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows))
    assert gains[1] > gains[0] + 0.05 and len(models[1].weights) > len(models[0].weights)


def test_empty_and_odd_tables(make_docs):
    assert score_with_held_out(make_docs([])).count() == 0
    rows = score_with_held_out(make_docs([(None, None), (None, None), (1, ""), (1, "a")])).collect()
    assert len(rows) == 4 and all(math.isfinite(r.score) for r in rows)
