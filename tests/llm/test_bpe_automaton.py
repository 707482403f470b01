import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from txnscope.llm.bpe_automaton import START, compile_merges, decoded_text, token_ids


def merged(word, merges):
    """Brute force: the earliest merge that applies, everywhere from the left, until none does."""
    tokens = list(word)
    for left, right in merges:
        at = 0
        while at + 1 < len(tokens):
            if tokens[at] == left and tokens[at + 1] == right:
                tokens[at:at + 2] = [left + right]
            at += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_accepts_only_what_merging_leaves(seed):
    rng = random.Random(seed)
    tokens, merges = ["a", "b", "c"], []
    for _ in range(12):
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {token: i for i, token in enumerate(tokens)}
    automaton = compile_merges(vocabulary, merges, "</w>")

    def accepted(word, state=START):
        if not word:
            return [[]]
        return [[token, *rest] for token, i in vocabulary.items()
                if word.startswith(token) and automaton.allowed[state][automaton.column[i] >> 3] >> (automaton.column[i] & 7) & 1
                for rest in accepted(word[len(token):], automaton.target[i])]

    for _ in range(60):
        word = "".join(rng.choices("abc", k=rng.randint(1, 9)))
        assert accepted(word) == [merged(word, merges)]


def test_ids_and_text_are_those_of_the_tokenizer(spark, make_docs, prose, word_tokenizer):
    rng = random.Random(3)
    texts = [prose(1, 3000), "It's Élan—naïve, İΣ ΟΔΟΣ! <|endoftext|>x y z é 1234 don't!!", "", None, " \n ",
             "\x1c a\x85b 漢字 ß", "x" * 5000, "lol😂😂 " * 50, *("".join(rng.choices("aeioéß😀'.<|>1 ", k=80)) for _ in range(200))]
    encoded = make_docs(enumerate(texts)).select("doc_id", token_ids(spark, "text", word_tokenizer).alias("ids"))
    rows = encoded.select("*", decoded_text(spark, "ids", word_tokenizer).alias("decoded")).collect()
    tokenizer = Tokenizer.from_file(word_tokenizer)
    assert len(rows) == len(texts)
    for row in rows:
        expected = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.decoded == tokenizer.decode(expected, skip_special_tokens=False)
    assert encoded.where("false").count() == 0


def test_unknown_and_null_ids_have_no_text(spark, word_tokenizer):
    ids = np.array([10**6, 320], "<u4").tobytes()
    rows = spark.createDataFrame([(bytearray(ids),), (None,)], "ids binary")
    known = Tokenizer.from_file(word_tokenizer).id_to_token(320)
    assert [r[0] for r in rows.select(decoded_text(spark, "ids", word_tokenizer)).collect()] == [known, ""]
