from __future__ import annotations

from collections import defaultdict

import pytest

from strata.llm.mixing import mix_sources

SCHEMA = "doc_id long, source string, size long, x string"


def _targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    targets, left, open_ = {}, share * sum(sizes.values()), set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return targets | {s: level * weight[s] for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


def test_words_of_each_source_meet_its_target(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", 1 + i * 7919 % 400, "x") for i in range(4_000)]
    rows += [(-i, None, 50, None) for i in range(1, 60)] + [(9_000, "é", None, None), (9_001, "hot", 0, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(df, "doc_id", "source", "size").collect()
    assert len(got) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    source = {i: s for i, s, _, _ in rows}
    for r in got:
        s = source[r["id"]]
        sizes[s] += r["size"]
        taken[s] += r["size"] * r["copies"]
        targets[s] = r["target"]
        assert 0 <= r["copies"] <= 2
    expected = _targets(sizes)
    for s in sizes:
        assert targets[s] == pytest.approx(expected[s])
        assert abs(taken[s] - targets[s]) <= 401, s
    again = mix_sources(df.repartition(5), "doc_id", "source", "size").collect()
    assert {tuple(r) for r in got} == {tuple(r) for r in again}


@pytest.mark.parametrize("rows", [[], [(1, "a", 0, None)], [(1, None, 7, None)], [(1, "a", 5, None)] * 4 + [(None, "a", 5, None)] * 3])
def test_odd_tables(spark, rows):
    assert mix_sources(spark.createDataFrame(rows, SCHEMA), "doc_id", "source", "size").count() == len(rows)
