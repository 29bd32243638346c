from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np

from strata.llm.exact_dedup import deduplicate, perfect_hash
from tests.llm.documents import frame, odd_rows


def test_matches_plain_grouping(spark):
    rows = odd_rows() + [(500, "A  line that\tvery many documents share. and another one of that kind ", None)]
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).digest()].append(i)
    got = deduplicate(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    found = defaultdict(list)
    for r in got:
        found[bytes(r["digest"])].append(r)
    assert found.keys() == groups.keys()
    for digest, members in found.items():
        ids = groups[digest]
        first = min((i for i in ids if i is not None), default=None)
        assert {(r["keep_id"], r["group_size"]) for r in members} == {(first, len(ids))}
        assert [r["id"] for r in members if r["kept"]] == [first]


def test_empty_table_and_missing_ids(spark):
    assert deduplicate(frame(spark, [])).count() == 0
    got = deduplicate(frame(spark, [(None, "x", None), (None, "x ", None), (None, "x", None)])).collect()
    assert sorted((r["keep_id"], r["group_size"], r["kept"]) for r in got) == [(None, 1, True), (None, 2, False), (None, 2, True)]


def test_hash_is_perfect_and_minimal():
    for n in (1, 2, 5, 1_000, 3_000):
        keys = np.random.default_rng(n).integers(0, 2**64, (n, 4), np.uint64)
        assert sorted(perfect_hash(keys)[1]) == list(range(n))
