from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from strata.llm import near_dedup
from strata.llm.components import connected_components
from strata.llm.near_dedup import Sampler, ShingleWeights, common_shingles, near_duplicates, shingles
from tests.llm.documents import frame, odd_rows, prose


def _edited(text, edits, seed):
    words, draw = text.split(), random.Random(seed)
    for at in draw.sample(range(len(words)), edits):
        words[at] = f"edit{seed}"
    return " ".join(words)


def test_shingles_are_those_of_a_plain_split():
    texts = [t or "" for _, t, _ in odd_rows()] + ["A b c D e f", " a  B\tc d\ne f "]
    seen = {}
    for text, found in zip(texts, shingles(pd.Series(texts)), strict=True):
        words = text.lower().encode().split()
        plain = [tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))]
        assert len(plain) == len(found)
        for key, value in zip(plain, found.tolist()):
            assert seen.setdefault(key, value) == value
    assert len(set(seen.values())) == len(seen)


def test_signatures_agree_as_often_as_texts_are_similar():
    draw = np.random.default_rng(5)
    shared, own = draw.integers(0, 2**64, 300, np.uint64), draw.integers(0, 2**64, (2, 60), np.uint64)
    weights, sampler = ShingleWeights(np.sort(shared[:50]), np.full(50, 0.5)), Sampler(3_000)
    a, b = (np.concatenate([shared, shared[:90], x]) for x in own)
    agree = (sampler.signature(*weights.bag(a)) == sampler.signature(*weights.bag(b))).mean()
    assert abs(agree - weights.similarity(a, b)) < 0.04


@pytest.mark.parametrize("group", [1_000, 3])
def test_classes_of_copies_and_near_copies(spark, monkeypatch, group):
    monkeypatch.setattr(near_dedup, "_GROUP", group)  # bands dealt into parts
    rows, expected = [], defaultdict(set)
    for group in range(12):
        text = prose(group, 150)
        for copy in range(1 + group * 2):
            rows.append((len(rows), _edited(text, 2, len(rows)) if copy % 3 else text.upper(), None))
            expected[group].add(len(rows) - 1)
    rows += [(i + 1_000, t, s) for i, t, s in odd_rows() if i is not None and i < 30]
    rows += [(2_000, None, None), (2_001, "", None), (None, "no id", None), (None, "no id", None)]
    got = near_duplicates(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    found = defaultdict(set)
    for r in got:
        found[r["class_id"]].add(r["id"])
        assert r["kept"] == (r["id"] == r["class_id"]) or r["id"] is None
    for members in expected.values():
        assert found[min(members)] == members
    assert found[2_000] == {2_000} and found[2_001] == {2_001}
    assert sorted(r["kept"] for r in got if r["id"] is None) == [False, True]
    assert near_duplicates(frame(spark, [])).count() == 0


def test_pairs_around_a_passage_that_hundreds_of_texts_share(spark):
    passage, texts = prose(1, 170), []
    for pair in range(350):
        own = prose(1_000 + pair, 34)
        texts += [f"{passage} {own}", f"{passage} {_edited(own, 3, pair)}"]
    words = [t.split() for t in texts]
    bags = [set(zip(*(w[i:] for i in range(5)))) for w in words]
    similar = {(i, j) for j, b in enumerate(bags) for i, a in enumerate(bags[:j]) if len(a & b) >= 0.8 * len(a | b)}
    assert similar == {(i, i + 1) for i in range(0, 700, 2)}
    # With these the passage isn't common to most documents.
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(i, prose(i, 40), None) for i in range(10_000, 11_500)]
    got = {r["id"]: r["class_id"] for r in near_duplicates(frame(spark, rows)).collect()}
    assert {(c, i) for i, c in got.items() if c != i} == similar


def test_shingles_weigh_by_how_many_independent_texts_hold_them(spark):
    notice = prose(1, 12)
    rows = [(i, f"{prose(i + 10, 80)} {notice}" if i < 60 else prose(i + 10, 80), None) for i in range(600)]
    copied = prose(5_000, 200)
    rows += [(i, _edited(copied, 1, i), None) for i in range(1_000, 1_200)]
    weights = common_shingles(frame(spark, rows).coalesce(1))
    of_notice, of_copies, others = (weights.bag(run)[1] for run in shingles(pd.Series([notice, copied, prose(20_000, 80)])))
    assert (others == weights.rare).all() and (of_copies > 0.9 * weights.rare).all()
    assert (of_notice < 0.7 * weights.rare).all()


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 3), (5, 6), (7, 7), (6, 5)] + [(100 + i, 101 + i) for i in range(40)] + [(500, 501 + i) for i in range(200)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 9: 1, 5: 5, 6: 5} | {100 + i: 100 for i in range(41)} | {500 + i: 500 for i in range(201)}
