from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm.sharding import Splitter, _splitters_below, histogram_sort

SCHEMA = "hash long, id long, size long, shard string"


def _shards(spark, rows, shards, **options):
    out = histogram_sort(spark.createDataFrame(rows, SCHEMA), ["hash", "id"], "size", shards, **options).collect()
    assert len(out) == len(rows)
    found = defaultdict(list)
    for r in sorted(out, key=lambda r: (r["shard"], r["slot"])):
        found[r["shard"]].append(r)
    for rows_ in found.values():
        assert [r["slot"] for r in rows_] == list(range(len(rows_)))
    return found


def test_shards_are_sorted_ranges_of_equal_bytes(spark):
    # A third of the rows share one hash, as equal texts do.
    rows = [(hash((i, "x")) if i % 3 else 77, i, 1 + i * 7919 % 100, "old") for i in range(6_000)]
    found = _shards(spark, rows, 7)
    sizes = [sum(r["size"] for r in found[s]) for s in range(7)]
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 7 + 200
    keys = [(r["hash"], r["id"]) for s in range(7) for r in found[s]]
    assert keys == sorted(keys)


def test_a_boundary_that_tolerance_allows_does_not_split_a_group(spark):
    rows = [(group * 2**52, i, 10, None) for group in range(-40, 40) for i in range(5)]
    for s, members in _shards(spark, rows, 4, tolerance=0.2).items():
        assert len(members) % 5 == 0, s


@pytest.mark.parametrize("rows", [[], [(None, None, 5, None)], [(1, 1, 3, None)] * 9, [(2**63 - 1, -2**63, 1, None), (-2**63, 0, 1, None)]])
def test_empty_tables_missing_and_repeated_keys(spark, rows):
    _shards(spark, rows, 3)


def test_ranges_are_found_block_by_block(spark):
    rows = spark.range(-3, 40).select(F.col("id").alias("a"), (F.col("id") % 3).alias("b"))
    for count in (1, 2, 3, 7, 9, 11):
        splitters = [Splitter((3 * i, 1), 0) for i in range(count)]
        found = rows.select("a", "b", _splitters_below(splitters, F.struct("a", "b"))).collect()
        assert all(n == sum(s.key < (a, b) for s in splitters) for a, b, n in found)
