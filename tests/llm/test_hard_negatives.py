from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from strata.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, row string, anchor double"


def expected(rows: list[tuple], low: int = 80, high: int = 100) -> list[tuple]:
    """All scores of all anchors, compared one by one."""
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], y) for i, v, y in rows
              if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, (anchor, va, ya) in enumerate(usable):
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, y) for b, (i, v, y) in enumerate(usable) if b != a)
        for ps, positive, _ in [s for s in scored if s[2] == ya][:5]:
            fits = [s for s in scored if s[2] != ya and low * -ps <= 100 * -s[0] <= high * -ps][:5]
            out += [(anchor, positive, k, i, -ps, -s) for k, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def clustered(n: int, width: int = 6) -> list[tuple]:
    """Made-up vectors around a few centres, with copies and odd rows."""
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = [(i, [x + draw.gauss(0, 0.2) for x in draw.choice(centres)], draw.randrange(4)) for i in range(n)]
    rows += [(n + i, rows[7][1], i % 3) for i in range(60)]  # one vector many times
    rows += [(n + 100, None, 1), (n + 101, [0.1, None, 0.2], 1), (n + 102, [float("nan")] * width, 1),
             (n + 103, [float("inf")] * width, 1), (n + 104, rows[3][1], None), (None, rows[3][1], 2),
             (n + 110, [], 1), (n + 120, rows[0][1][:3], 2), (n + 130, [0.0] * width, 0), (n + 131, [-x for x in rows[0][1]], 3)]
    return rows


def found(spark, rows: list[tuple], **options) -> list[tuple]:
    df = spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA)
    return sorted(map(tuple, hn.hard_negatives(df, F.col("vec_id") % 10 == 0, **options).collect()))


def test_negatives_match_all_scores(spark, monkeypatch):
    monkeypatch.setattr(hn, "_TREE", 60)
    monkeypatch.setattr(hn, "_ANCHORS", 15)
    rows = clustered(300)
    assert found(spark, rows) == expected(rows)
    assert found(spark, rows, low=50, high=97) == expected(rows, 50, 97)


def test_rows_that_share_an_id(spark):
    rows = [(10, [1.0, 0.0], 1), (10, [1.0, 0.0], 1), (1, [0.95, 0.0], 2), (1, [0.95, 0.0], 2), (2, [0.5, 0.0], 2)]
    assert found(spark, rows) == expected(rows)


def test_radii_cover_and_descents_skip():
    draw = np.random.default_rng(2)
    centres = draw.normal(0, 300, (8, 12))
    vectors = np.floor(centres[draw.integers(0, 8, 800)] + draw.normal(0, 10, (800, 12)))
    tree = hn.build_cover_tree(vectors)
    squares = (vectors**2).sum(axis=1)
    raised = np.column_stack([vectors, np.sqrt(squares.max() - squares)])

    def below(node):
        held = {int(tree.centres[node])}
        return held.union(*(below(i) for i in range(tree.first[node], tree.last[node])))

    for node in range(len(tree.centres)):
        away = np.linalg.norm(raised[list(below(node))] - raised[tree.centres[node]], axis=1)
        assert away.max() <= tree.radii[node] + 0.5
    assert below(0) == set(range(800))
    places, everything = np.arange(800), np.ones(800, bool)
    descent = hn.Descent(tree, vectors[0], places, places, everything)
    best = hn.Found(-np.inf, np.inf, 5, [])
    descent.search(best)
    scores = vectors @ vectors[0]
    assert [row for _, _, row in best.best] == list(np.lexsort((places, -scores))[:5])
    assert sum(len(scores) for scores, *_ in descent.opened.values()) < 400


def test_empty_table(spark):
    assert found(spark, []) == []
