from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np

from strata.llm.packing import best_boundaries, pack
from tests.llm.documents import frame, odd_rows


def test_boundaries_have_the_least_padding():
    draw = np.random.default_rng(1)
    for n, buckets in ((1, 3), (6, 1), (8, 3), (9, 4)):
        lengths, counts = np.sort(draw.choice(100, n, False)), draw.integers(1, 50, n)

        def padded(bounds):
            return sum(c * min(b for b in bounds if b >= x) for x, c in zip(lengths, counts))

        best = min(padded([*inner, lengths[-1]]) for k in range(min(buckets, n)) for inner in combinations(lengths[:-1], k))
        found = best_boundaries(lengths, counts, buckets)
        assert len(found) <= buckets and padded(found) == best


def test_batches_hold_the_budget_and_all_text(spark):
    rows = odd_rows()
    got = pack(frame(spark, rows), carry=("doc_id", "kept"), buckets=4, budget=300).collect()
    batches, texts = defaultdict(list), defaultdict(list)
    for r in got:
        assert r["n_tokens"] <= r["padded_to"] <= 300
        batches[r["bucket"], r["slice"], r["batch"]].append(r)
        texts[r["doc_id"]].append(r)
    for members in batches.values():
        assert sum(r["padded_to"] for r in members) <= 300
    ids = [i for i, _, _ in rows]
    for i, text, _ in rows:
        if ids.count(i) == 1:
            pieces = sorted(texts[i], key=lambda r: r["piece"])
            assert "".join(r["text"] or "" for r in pieces) == (text or "")
            assert [r["start"] for r in pieces] == [300 * n for n in range(len(pieces))]


def test_empty_table(spark):
    assert pack(frame(spark, [])).count() == 0
