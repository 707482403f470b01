import os
import random

import pytest

from txnscope.llm.jobs import tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, kept int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs, with two extra columns whose names operators use inside."""

    def make(rows):
        return spark.createDataFrame(
            [(i, text, "en", None, None if text is None else len(text), "extra", 5) for i, text in rows], DOCS)

    return make


@pytest.fixture(scope="session")
def prose():
    """A function from a seed and a number of words to made-up prose."""
    syllables = "an the re on in er ti st ou ha ed le mo ka su".split()

    def write(seed, words):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))

    return write


@pytest.fixture(scope="session")
def piece_model():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="session")
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
