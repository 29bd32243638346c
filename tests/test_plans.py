"""Physical plans: no Python evaluation, no shuffle where a rule is
row-level, filters and column pruning reach the scans."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.operators.incremental import rows_after_mark
from strata.plans import analysis, gold, silver
from strata.runs import checks, layers
from strata.runs.layers import silver_frames
from strata.sources.tables import read_source


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def frames(spark, small_dir):
    return silver_frames(spark, small_dir)


def test_silver_sales_has_no_shuffle(frames):
    plan = _plan(frames["silver_sales"])
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_customer_dedup_limits_rows_before_the_shuffle(frames):
    plan = _plan(frames["silver_customers"])
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_python_in_gold(frames):
    dim = gold.dim_product(frames["silver_products"], frames["silver_categories"])
    plan = _plan(dim)
    assert "Python" not in plan and "ArrowEval" not in plan
    # The only single-partition step numbers the per-partition row counts.
    lines = [ln.strip(" +-:") for ln in plan.splitlines()]
    for i, line in enumerate(lines):
        if line.startswith("Exchange SinglePartition"):
            assert lines[i + 1].startswith("HashAggregate(keys=[_part")


def test_high_water_mark_filter_reaches_the_scan(spark, small_dir):
    import datetime as dt
    batch = read_source(spark, small_dir, "crm_cust_batch")
    plan = _plan(rows_after_mark(batch, "cst_create_date", dt.date(2020, 1, 1)))
    assert "PushedFilters: [IsNotNull(cst_create_date), GreaterThan(cst_create_date" in plan


def test_projection_prunes_columns(spark, small_dir):
    sales = read_source(spark, small_dir, "crm_sales_details").select("sls_due_dt")
    assert "ReadSchema: struct<sls_due_dt:int>" in _plan(sales)
    assert silver.DEFAULT_AS_OF.year == 2026


def test_large_lookups_read_the_sales_once(spark, frames):
    products = spark.createDataFrame([("P-1", 1)], "product_number string, product_key long")
    customers = spark.createDataFrame([(1, 1)], "customer_id long, customer_key long")
    facts = gold.fact_sales(frames["silver_sales"], products, customers, broadcast_bytes=0)
    assert _plan(facts).count("FileScan") == 1


@pytest.mark.parametrize("check, expected", [
    (checks.dq_country_domain, {"erp_loc_a101"}),
    (checks.dq_product_key_unique, {"crm_prd_info", "erp_px_cat_g1v2"}),
])
def test_checks_read_only_their_tables(spark, small_dir, monkeypatch, check, expected):
    seen = set()

    def read(session, source_dir, name):
        seen.add(name)
        return read_source(session, source_dir, name)

    monkeypatch.setattr(layers, "read_source", read)
    monkeypatch.setattr(checks, "read_source", read)
    check(spark, small_dir).collect()
    assert seen == expected


@pytest.mark.parametrize("report", ["customer_retention", "customer_rfm"])
def test_tasks_of_customer_reports_grow_with_the_lines(spark, monkeypatch, report):
    # made-up sales: ten customers order once a month for ten months
    monkeypatch.setattr(analysis, "TASK_ROWS", 10)
    sales = spark.range(100).selectExpr(
        "id % 10 sls_cust_id", "concat('SO', id) sls_ord_num", "add_months(date '2025-01-15', int(id div 10)) sls_order_dt",
        "int(id % 10) sls_sales")
    customers = spark.range(9).selectExpr("id cst_id")
    dealt = []
    known = analysis.known_buyers
    monkeypatch.setattr(analysis, "known_buyers", lambda rows, *rest: dealt.append(rows) or known(rows, *rest))
    if report == "customer_retention":
        got = {tuple(r)[1:] for r in analysis.customer_retention(sales, customers).collect()}
        assert got == {(later, 9, 9, 36) for later in range(10)}
    else:
        got = {tuple(r)[:4] for r in analysis.customer_rfm(sales, customers, dt.date(2025, 10, 16)).collect()}
        assert got == {(c, 1, 10, 10 * c) for c in range(9)}
    assert dealt[0].rdd.getNumPartitions() == 10
