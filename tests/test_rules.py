"""Cleansing rules and operators on small hand-made rows, including the
awkward cases: padding, letter case, NULLs, impossible dates, ties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key, superseded_rows
from strata.operators.incremental import (
    AmbiguousSourceKey,
    high_water_mark,
    merge_upsert,
    replay_in_order,
    rows_after_mark,
    upsert_actions,
)
from strata.operators.keys import full_order, with_surrogate_key
from strata.plans import silver
from strata.sources import schemas

AS_OF = dt.datetime(2025, 1, 1)


def _customers(spark, rows):
    return spark.createDataFrame(rows, schemas.CRM_CUST_INFO.struct)


def test_silver_customers_keeps_newest_and_labels(spark):
    d = dt.date
    bronze = _customers(spark, [
        (1, "CU001", " Ann ", "Old", "S", None, d(2024, 1, 1)),
        (1, "CU001", " Ann ", "Lee ", " m ", "f", d(2024, 3, 1)),
        (2, "CU002", "Bo", "Kim", "s", None, d(2024, 2, 1)),
        (2, "CU002", "Bo", "Undated", "M", "F", None),
        (3, "CU003", "Cy", "Roe", "X", "Male", None),
        (None, "CU900", None, None, None, None, d(2024, 1, 5)),
        (None, "CU901", None, None, None, None, d(2024, 1, 6)),
    ])
    got = {r.cst_id: r for r in silver.silver_customers(bronze, AS_OF).collect()}
    assert (got[1].cst_firstname, got[1].cst_lastname) == ("Ann", "Lee")
    assert (got[1].cst_marital_status, got[1].cst_gndr) == ("Married", "Female")
    assert (got[2].cst_lastname, got[2].cst_marital_status, got[2].cst_gndr) == ("Kim", "Single", "N/A")
    assert (got[3].cst_marital_status, got[3].cst_gndr) == ("N/A", "N/A")
    assert got[None].cst_key == "CU901"
    assert got[1].dwh_create_date == AS_OF


def test_tabs_are_not_trimmed(spark):
    bronze = _customers(spark, [(1, "K", "\tAnn ", "Lee", "S", "F", dt.date(2020, 1, 1))])
    assert silver.silver_customers(bronze, AS_OF).first().cst_firstname == "\tAnn"


def test_silver_sales_dates_and_repairs(spark):
    rows = [
        ("SO1", "P-1", 1, 20240101, 20240105, 20240110, 20, 2, 10),
        ("SO2", "P-1", 2, 0, 20240105, 20240110, None, 2, 10),
        ("SO3", "P-2", 2, 12345, 20240105, 0, 25, 2, None),
        ("SO5", "P-3", 1, 20240101, 20240105, 20240110, 50, 2, 0),
        ("SO6", "P-9", 1, 20240101, 20240105, 20240110, 30, 0, None),
        ("SO8", "p-1 ", 1, 20230230, 20240105, 20240110, 99, 3, 10),
        ("SO9", "P-1", 1, -1234567, None, 20240110, -7, 2, -3),
    ]
    bronze = spark.createDataFrame(rows, schemas.CRM_SALES_DETAILS.struct)
    got = {r.sls_ord_num: r for r in silver.silver_sales(bronze, AS_OF).collect()}
    assert got["SO1"].sls_order_dt == dt.date(2024, 1, 1)
    assert (got["SO2"].sls_order_dt, got["SO2"].sls_sales) == (None, 20)
    assert (got["SO3"].sls_order_dt, got["SO3"].sls_due_dt, got["SO3"].sls_price) == (None, None, 12)
    assert (got["SO5"].sls_sales, got["SO5"].sls_price) == (0, 25)
    assert (got["SO6"].sls_sales, got["SO6"].sls_price) == (30, None)
    assert (got["SO8"].sls_order_dt, got["SO8"].sls_sales) == (None, 30)
    # negative price: sales repaired from |price|; price from sales / qty, truncated toward zero
    assert (got["SO9"].sls_order_dt, got["SO9"].sls_sales, got["SO9"].sls_price) == (None, 6, -3)


def test_silver_products_versions(spark):
    ts = dt.datetime
    rows = [
        (10, "AA-BB-P-1", "Frame", None, "m ", ts(2019, 1, 1), ts(2018, 1, 1)),
        (11, "aa-bb-p-1 ", "Frame", 12, "R", ts(2020, 3, 1, 10), None),
        (20, "CC-DD-P-2", " Bell", -5, "S", ts(2019, 6, 1), ts(2019, 12, 31)),
        (30, "AA-BB-P-3", "Rack", 7, "T", ts(2021, 1, 1), None),
        (31, "AA-BB-P-3", "Rack", 8, None, ts(2021, 1, 1), None),
        (40, "X", "Short", 1, "Z", None, None),
    ]
    bronze = spark.createDataFrame(rows, schemas.CRM_PRD_INFO.struct)
    got = {r.prd_id: r for r in silver.silver_products(bronze, AS_OF).collect()}
    assert (got[10].cat_id, got[10].prd_key, got[10].prd_cost, got[10].prd_line) == ("AA_BB", "P-1", 0, "MOUNTAIN")
    assert got[10].prd_end_dt == dt.date(2020, 2, 29)  # folded key joins the lower-case version
    assert got[11].prd_end_dt is None
    assert got[20].prd_end_dt is None
    assert got[30].prd_end_dt == dt.date(2020, 12, 31) and got[31].prd_end_dt is None
    assert (got[40].prd_key, got[40].prd_line) == ("", "N/A")


def test_demographics_and_locations(spark):
    demo = spark.createDataFrame([("NASCU001", dt.date(1980, 5, 1), "M"), ("nasCU002", dt.date(2999, 1, 1), " male "),
                                  ("CU004", dt.date(1910, 1, 1), ""), ("NAS", None, None)],
                                 schemas.ERP_CUST_AZ12.struct)
    got = [tuple(r)[:3] for r in silver.silver_demographics(demo, AS_OF).collect()]
    assert got == [("CU001", dt.date(1980, 5, 1), "Male"), ("CU002", None, "Male"),
                   ("CU004", dt.date(1910, 1, 1), "N/A"), ("", None, "N/A")]
    loc = spark.createDataFrame([("CU-001", " de "), ("cu-002", "USA"), ("CU-004", " "), ("CU-005", None),
                                 ("CU-0-06", " France")], schemas.ERP_LOC_A101.struct)
    got = [tuple(r)[:2] for r in silver.silver_locations(loc, AS_OF).collect()]
    assert got == [("CU001", "Germany"), ("cu002", "United States"), ("CU004", "N/A"),
                   ("CU005", "N/A"), ("CU006", "France")]


def test_surrogate_keys_are_gap_free_under_any_partitioning(spark):
    # a third of the rows share one leading value
    rows = [(i % 3 == 0 and 7 or i, f"n{i % 11}") for i in range(3000)]
    df = spark.createDataFrame(rows, "lead long, name string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for parts in (1, 5, 17):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        keyed = with_surrogate_key(df.repartition(parts), full_order(df, [F.col("lead")]), "k")
        got = keyed.orderBy("k").collect()
        assert [r.k for r in got] == list(range(1, 3001))
        assert [(r.lead, r.name) for r in got] == sorted(rows)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_latest_per_key_and_superseded(spark):
    rows = [(1, "a", dt.date(2020, 1, 1)), (1, "b", dt.date(2021, 1, 1)), (1, "b", dt.date(2021, 1, 1)),
            (None, "x", None), (None, "y", dt.date(2019, 1, 1)), (2, "c", None)]
    df = spark.createDataFrame(rows, "id long, v string, d date")
    kept = sorted((tuple(r) for r in latest_per_key(df, ["id"], "d").collect()), key=str)
    assert kept == sorted([(1, "b", dt.date(2021, 1, 1)), (None, "y", dt.date(2019, 1, 1)), (2, "c", None)],
                          key=str)
    dropped = sorted((tuple(r) for r in superseded_rows(df, ["id"], "d").collect()),
                     key=lambda r: str(r))
    assert len(dropped) == 3 and (1, "b", dt.date(2021, 1, 1)) in dropped


def test_high_water_mark_append(spark):
    d = dt.date
    target = _customers(spark, [(1, "A", None, None, None, None, d(2024, 3, 1))])
    batch = _customers(spark, [(4, "B", None, None, None, None, d(2024, 3, 2)),
                               (1, "A", None, None, None, None, d(2024, 4, 1)),
                               (5, "C", None, None, None, None, d(2024, 3, 1)),
                               (6, "D", None, None, None, None, d(2024, 2, 1)),
                               (7, "E", None, None, None, None, None)])
    mark = high_water_mark(target, "cst_create_date")
    assert mark == d(2024, 3, 1)
    assert sorted(r.cst_id for r in rows_after_mark(batch, "cst_create_date", mark).collect()) == [1, 4]
    empty = target.limit(0)
    assert high_water_mark(empty, "cst_create_date") == d(1900, 1, 1)


def test_replay_equals_sequential_application(spark):
    d = dt.date
    rows = [("f1", d(2020, 1, 5)), ("f1", d(2020, 1, 1)), ("f2", d(2020, 1, 3)), ("f2", d(2020, 1, 9)),
            ("f3", d(2020, 1, 8)), ("f3", None), ("f4", d(2020, 1, 10))]
    df = spark.createDataFrame(rows, "f string, d date")
    got = sorted((r.f, r.d) for r in replay_in_order(d(2020, 1, 2), df, "f", "d").collect())
    mark, expected = d(2020, 1, 2), []
    for f in ("f1", "f2", "f3", "f4"):
        new = [(ff, dd) for ff, dd in rows if ff == f and dd is not None and dd > mark]
        expected += new
        mark = max([mark] + [dd for _, dd in new])
    assert got == sorted(expected)


def _contacts(spark, rows):
    return spark.createDataFrame(rows, schemas.CUST_CONTACTS.struct)


def test_merge_upsert(spark):
    # made-up contact rows for the test
    target = _contacts(spark, [("A", "Ann", "a@example.com", None), ("B", "Bo", "b@example.com", None),
                               (None, "X", None, None), ("A", "Ann2", "a2@example.com", None)])
    source = _contacts(spark, [("A", "Anne", None, None), ("C", "Cy", "c@example.com", None),
                               ("C", "Cy", "c@example.com", None), (None, "Y", None, None)])
    got = sorted((tuple(r) for r in merge_upsert(target, source, "customerid").collect()), key=str)
    assert got == sorted([("A", "Anne", None, None), ("A", "Anne", None, None), ("B", "Bo", "b@example.com", None),
                          (None, "X", None, None), ("C", "Cy", "c@example.com", None),
                          ("C", "Cy", "c@example.com", None), (None, "Y", None, None)], key=str)
    actions = {r.action: r.rows for r in upsert_actions(target, source, "customerid").collect()}
    assert actions == {"updated": 2, "inserted": 3, "unchanged": 2}


def test_merge_upsert_refuses_ambiguous_source(spark):
    target = _contacts(spark, [("D", "Di", None, None)])
    source = _contacts(spark, [("D", "Dee", None, None), ("D", "Dia", None, None)])
    with pytest.raises(AmbiguousSourceKey):
        merge_upsert(target, source, "customerid")


def test_lookup_without_broadcast_gives_the_same_rows(spark):
    from strata.operators.lookup import left_lookup

    # a third of the rows share one key; some keys are NULL or unknown; one key is frequent on the right
    facts = spark.createDataFrame([(i, "HOT" if i % 3 == 0 else (None if i % 7 == 0 else f"k{i % 50}"))
                                   for i in range(3000)], "id long, k string")
    dim = spark.createDataFrame([("HOT", 1), (None, 2), *[(f"k{i}", i) for i in range(40)], *[("k1", i) for i in range(99)]],
                                "dk string, v int")
    got = left_lookup(facts, dim, F.col("k"), "dk", limit_bytes=0)
    expected = left_lookup(facts, dim, F.col("k"), "dk")  # broadcast path
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert got.filter("k = 'HOT'").count() == 1000
    assert got.filter("k IS NULL AND v IS NULL").count() == facts.filter("k IS NULL").count()
    assert got.filter("k = 'k1'").count() == 100 * facts.filter("k = 'k1'").count()


def test_next_in_order_matches_lead_when_one_entity_is_huge(spark):
    from pyspark.sql import Window

    from strata.operators.history import next_in_order

    # entity "A" owns a third of the rows; repeated and NULL values included
    rows = [("A" if i % 3 == 0 else (None if i % 11 == 0 else f"e{i % 17}"), i % 250, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "e string, s int, id long")
    order = [F.col("s").asc_nulls_first(), F.col("id").asc_nulls_first()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for parts in (3, 16, 40):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        got = next_in_order(df, F.col("e"), order, F.col("s"), "nxt")
        w = Window.partitionBy("e").orderBy(*order)
        expected = df.withColumn("nxt", F.lead("s").over(w))
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
