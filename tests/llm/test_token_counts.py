import functools
import random

import sentencepiece

from txnscope.llm import token_counts
from txnscope.llm.token_counts import SPACE, TokenTransducer, count_tokens

PARTS = [*"aeinrst .,\n\t▁éß字😀</>0\u3000\x00\r", "<s>", "</s>", "<unk>", "<0x41>", "    ", "the", "ing", "\u0301"]


def made_up_texts(count):
    rng = random.Random(2)
    return ["".join(rng.choices(PARTS, k=rng.randrange(1, 40))) for _ in range(count)]


def test_counts_equal_the_library(piece_model):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    transducer = TokenTransducer(piece_model)
    rng = random.Random(4)
    for text in made_up_texts(3000):
        marked = SPACE + text.replace(" ", SPACE)
        cuts = sorted(rng.randrange(len(marked) + 1) for _ in range(4))
        maps = [transducer.state_map(marked[a:b]) for a, b in zip([0, *cuts], [*cuts, len(marked)])]
        left = functools.reduce(transducer.compose, maps)
        right = functools.reduce(lambda later, earlier: transducer.compose(earlier, later), reversed(maps))
        assert transducer.finish(left) == transducer.finish(right) == len(library.encode(text))


def test_whole_texts_in_spark(make_docs, piece_model, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 7)
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    texts = [*made_up_texts(200), None, "", "word " * 5000, "x" * 3000]
    rows = {r.doc_id: r for r in count_tokens(make_docs(enumerate(texts)), piece_model).collect()}
    for i, text in enumerate(texts):
        expected = len(library.encode(text or ""))
        assert (rows[i].n_tokens, rows[i].n_bytes, rows[i].over_limit) == (expected, len((text or "").encode()), expected > 4096)
    assert count_tokens(make_docs([(None, "a"), (None, "a")]), piece_model).count() == 2


def test_tables_stay_small(piece_model, monkeypatch):
    """Counts stay right while compiled states and known words are dropped again and again."""
    monkeypatch.setattr(TokenTransducer, "MOST_STATES", 20)
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    transducer = TokenTransducer(piece_model)
    transducer.words.most_bytes = transducer.parts.most_bytes = 2000
    for text in [*made_up_texts(500), "stein" * 400]:
        chunks = [(SPACE + text.replace(" ", SPACE))[i:i + 9] for i in range(0, len(text) + 1, 9)]
        assert transducer.finish(transducer.scan(list(map(transducer.state_map, chunks)))) == len(library.encode(text))
        assert len(transducer.rows) <= 22 and transducer.words.bytes <= 2000
