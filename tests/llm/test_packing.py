import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from txnscope.llm.packing import packing_plan, place_pieces, token_pieces


def test_pieces_hold_the_tokenizer_ids(make_docs, prose, word_tokenizer):
    texts = [prose(1, 3000), "It's Élan—naïve, İΣ ΟΔΟΣ! <|endoftext|>x\u00a0y\u2003z e\u0301 1234 don't!!", "", None, "\x1c a\x85b 漢字 ß"]
    rows = token_pieces(make_docs(enumerate(texts)), word_tokenizer, sequence_tokens=100).orderBy("doc_id", "piece").collect()
    ids = defaultdict(list)
    for row in rows:
        part = np.frombuffer(row.ids, "<u4")
        assert row.start == len(ids[row.doc_id]) == 100 * row.piece and row.length == len(part) <= 100
        ids[row.doc_id] += part.tolist()
    encode = Tokenizer.from_file(word_tokenizer).encode
    assert dict(ids) == {i: [*encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


@pytest.mark.parametrize("seed", range(30))
def test_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    counts = Counter(rng.choices(range(1, rng.choice([21, 101])), k=rng.randint(0, 300)))
    plan = packing_plan(dict(counts), 100)
    placed = Counter()
    for pattern, times in plan:
        assert times > 0 and sum(length * fit for length, fit in pattern) <= 100
        for length, fit in pattern:
            placed[length] += fit * times
    assert placed == counts
    total = sum(n * c for n, c in counts.items())
    assert -(-total // 100) <= sum(times for _, times in plan) <= max(1.25 * total / 100 + 1, sum(c for n, c in counts.items() if n > 50) + 1)


def test_sequences_have_no_gaps(spark):
    rng = random.Random(5)
    rows = [(i // 2, rng.randint(0, 3), rng.choice([100, 60, 40, *range(1, 101)])) for i in range(2000)] + [(None, 0, 7)] * 3
    pieces = spark.createDataFrame(rows, "doc_id long, start long, length long")
    placed = place_pieces(pieces, 100).collect()
    assert Counter((r.doc_id, r.start, r.length) for r in placed) == Counter(rows)
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100
    assert place_pieces(pieces.where("false"), 100).count() == 0
