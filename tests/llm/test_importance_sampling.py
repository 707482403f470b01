import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from txnscope.llm.importance_sampling import cutoff, resample


def resampled(docs, target, percent, least_words, buckets, longest):
    """Brute force over lists of (id, text) and texts."""
    def buckets_of(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    corpus = Counter(b for _, text in docs for b in buckets_of(text)[1])
    wanted = Counter(b for text in target for b in buckets_of(text)[1])
    S, T = corpus.total(), wanted.total()
    rows, eligible = [], []
    for i, text in docs:
        n_words, found = buckets_of(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (S + buckets) / ((corpus[b] + 1) * (T + buckets)))) for b in found)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(found), weight, score, None])
        if n_words >= least_words:
            eligible.append(rows[-1])
    eligible.sort(key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(eligible[:percent * len(eligible) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("percent, buckets, longest", [(10, 10_000, 1), (35, 50, 2), (100, 50, 3), (0, 50, 1)])
def test_draws_what_sorting_all_would(make_docs, prose, percent, buckets, longest):
    texts = [prose(seed % 150, seed % 60) for seed in range(300)]
    docs = [*enumerate(texts), (7, texts[7]), (7, texts[7]), (299, texts[299]), (None, prose(1, 40)), (400, None), (401, ""),
            (402, "Éa-b_C d 漢字, x1\x85y" * 9), (403, "long " * 30_000)]
    target = [prose(seed, 50) for seed in range(20)] + [None, ""]
    found = resample(make_docs(docs).repartition(7), make_docs(enumerate(target)), percent=percent, least_words=5,
                     buckets=buckets, longest=longest)
    assert sorted(map(tuple, found.collect()), key=str) == resampled(docs, target, percent, 5, buckets, longest)


def test_empty_tables(make_docs, prose):
    docs = make_docs([(i, prose(i, 30)) for i in range(20)])
    assert resample(docs.where("false"), docs).count() == 0
    drawn = resample(docs, docs.where("false")).where("rank is not null").collect()
    assert [row["rank"] for row in drawn] == [1, 2]


@pytest.mark.parametrize("seed", range(4))
def test_cutoff_is_the_key_at_its_place(spark, seed):
    rng = random.Random(seed)
    keys = [(rng.randint(-5, 5) if seed % 2 else rng.randint(-10**9, 10**9), rng.randint(0, 40)) for _ in range(500)]
    rows = spark.createDataFrame(keys, "score long, id long").repartitionByRange(5, F.col("score")).checkpoint()
    ordered = sorted(keys, key=lambda key: (-key[0], key[1]))
    for place in (1, 2, 77, 250, 499, 500):
        assert cutoff(rows, place) == ordered[place - 1]
    assert cutoff(rows, 501) is None and cutoff(rows, 0) is None
