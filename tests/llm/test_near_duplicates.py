import random

import numpy as np

from txnscope.llm.components import connected_components
from txnscope.llm.near_duplicates import (
    fingerprint_links,
    keep_one_of_each_group,
    links_within,
    near_duplicate_groups,
    simhash,
)


def bits_apart(a, b):
    return ((a ^ b) & (1 << 64) - 1).bit_count()


def flipped(value, bits):
    """The signed number whose 64 bits differ from the value's in ``bits``."""
    value = (value ^ bits) & (1 << 64) - 1
    return value - (value >> 63 << 64)


def groups(values, linked):
    """Smallest member of each value's group, by plain search."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_links_connect_all_fingerprints_within_two_bits(spark):
    rng = random.Random(3)
    values = {-1, 0}
    for _ in range(12):
        value = rng.getrandbits(64) - (1 << 63)
        for _ in range(8):
            values.add(value)
            value = flipped(value, 1 << rng.randrange(64) if rng.random() < 0.7 else 7 << rng.randrange(62))
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "f long"))
    assert all(bits_apart(a, b) <= 2 for a, b in links.collect())
    found = dict(map(tuple, connected_components(links).collect()))
    expected = groups(sorted(values), lambda a, b: bits_apart(a, b) <= 2)
    assert {v: found.get(v, v) for v in values} == expected


def test_the_highest_bit_counts_like_any_other():
    for value in (5, -5):
        near, far = flipped(value, 1 << 63 | 1), flipped(value, 0xFFFF << 48)
        assert links_within(np.array([value, near]), 2) == [(value, near)]
        assert links_within(np.array([value, far]), 2) == []


def test_a_long_path_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (None, 3)], "a long, b long")
    assert set(connected_components(edges).collect()) == {(i, 0) for i in range(61)}


def test_groups_and_what_stays(make_docs, prose):
    rows = [(5, prose(1, 80)), (3, prose(1, 80).upper()), (9, prose(2, 80)), (None, ""), (7, None), (9, prose(2, 80)), (None, prose(4, 30))]
    docs = make_docs(rows)
    found = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()), key=str)
    assert found == sorted([(None, 7), (None, None), (3, 3), (5, 3), (7, 7), (9, 9), (9, 9)], key=str)
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "7", "9", "None"]
    assert near_duplicate_groups(docs.where("false")).count() == keep_one_of_each_group(docs.where("false")).count() == 0


def test_fingerprint_of_short_texts():
    assert simhash(b"") == simhash(b" \n") == 0
    assert simhash(b"One two") == simhash(b"one\ttwo") != 0
