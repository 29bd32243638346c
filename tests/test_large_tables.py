"""Joins with a frequent key, and versions that are removed in time."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from strata.operators import lookup
from strata.sources import schemas
from strata.sources.versions import TableVersions
from strata.sources.warehouse import Warehouse


def test_a_key_frequent_in_a_large_lookup_side_is_split(spark, monkeypatch):
    monkeypatch.setattr(lookup, "KEY_ROWS", 100)
    left = spark.range(300).select(F.when(F.col("id") % 10 == 0, None).otherwise(F.col("id") % 40).alias("k"), F.col("id").alias("v"))
    right = spark.range(6_000).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 30).alias("k"), F.col("id").alias("w"))
    expected = left.join(right, "k", "left").select("k", "v", "w")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = lookup.left_lookup(left, right, F.col("k"), "k", limit_bytes=0)
        assert joined.columns == ["k", "v", "w"]
        assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
        rows = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
        assert len(rows) == 8 and rows[-1] < 4 * rows[4]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_old_versions_go_unless_pinned_or_read(spark):
    versions = TableVersions(Warehouse.create(spark, "test_versions"), "silver", schemas.ERP_LOC_A101)
    days = [dt.date(2025, 1, d) for d in (1, 2, 3, 4)]
    for day in days:
        versions.publish(day, spark.createDataFrame([(f"CS{day.day}", "DE")], "cid string, cntry string"))
    where = {v: e["location"] for v, e in versions._entries().items()}
    versions.pin(days[0])
    with versions.reading(days[1]) as rows:
        assert versions.remove_old(dt.date(2026, 1, 1), 30) == [days[2]]
        assert rows.first()["cid"] == "CS2"
    assert versions.remove_old(dt.date(2026, 1, 1), 30) == [days[1]]
    assert versions.remove_old(dt.date(2026, 1, 1), 30) == []
    assert versions.versions() == [days[0], days[3]]
    assert [os.path.exists(where[d].removeprefix("file:")) for d in days] == [True, False, False, True]
    assert [versions.read(d).first()["cid"] for d in (days[0], days[3])] == ["CS1", "CS4"]
