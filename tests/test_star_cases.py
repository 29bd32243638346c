"""The star schema and all nineteen checks on small hand-made tables.

All rows are made up for the tests; the expected ones are worked out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest

from strata.operators.quality import summarize
from strata.plans import checks
from strata.runs import layers
from strata.runs.checks import load_and_publish
from strata.sources import schemas
from strata.sources.tables import table_path
from strata.sources.warehouse import Warehouse

AS_OF = dt.datetime(2025, 1, 1)


def _day(text):
    return dt.date.fromisoformat(text) if text else None


def _time(text):
    return dt.datetime.fromisoformat(text) if text else None


BRONZE = {
    "crm_cust_info": [(*row, _day(day)) for *row, day in [
        (1, "CU001", " Ann ", "Old", "S", None, "2024-01-01"),
        (1, "CU001", " Ann ", "Lee ", " m ", "f", "2024-03-01"),
        (2, "CU002", "Bo", "Kim", "s", None, "2024-02-01"),
        (2, "CU002", "Bo", "Undated", "M", "F", None),
        (3, "CU003", "Cy", "Roe", "X", "Male", None),
        (None, "CU900", None, None, None, None, "2024-01-05"),
        (None, "CU901", None, None, None, None, "2024-01-06")]],
    "crm_prd_info": [(*row, _time(start), _time(end)) for *row, start, end in [
        (10, "AA-BB-P-1", "Frame", None, "m ", "2019-01-01", "2018-01-01"),
        (11, "AA-BB-P-1", "Frame", 12, "R", "2020-03-01 10:00:00", None),
        (20, "CC-DD-P-2", " Bell", -5, "S", "2019-06-01", "2019-12-31"),
        (30, "AA-BB-P-3", "Rack", 7, "T", "2021-01-01", None),
        (31, "AA-BB-P-3", "Rack", 8, None, "2021-01-01", None)]],
    "crm_sales_details": [
        ("SO1", "P-1", 1, 20240101, 20240105, 20240110, 20, 2, 10),
        ("SO2", "P-1", 2, 0, 20240105, 20240110, None, 2, 10),
        ("SO3", "P-2", 2, 12345, 20240105, 0, 25, 2, None),
        ("SO4", "P-2", 3, 20240110, 20240105, 20991231, 20, 2, -10),
        ("SO5", "P-3", 1, 20240101, 20240105, 20240110, 50, 2, 0),
        ("SO6", "P-9", 1, 20240101, 20240105, 20240110, 30, 0, None),
        ("SO7", "P-3", 99, 20240101, 20240105, 20240110, None, 2, -10),
        ("SO8", "p-1 ", 1, 20230230, 20240105, 20240110, 99, 3, 10)],
    "erp_cust_az12": [
        ("NASCU001", _day("1980-05-01"), "M"),
        ("nasCU002", _day("2999-01-01"), " male "),
        ("CU004", _day("1910-01-01"), "")],
    "erp_loc_a101": [("CU-001", " de "), ("cu-002", "USA"), ("CU-004", " "), ("CU-005", None), ("CU-0-06", " France")],
    "erp_px_cat_g1v2": [("AA_BB", "Parts", "Frames", "Yes"), ("EE_FF", "Gear", "Bags ", "No")],
}

GOLD = {
    "dim_customers": [
        (1, None, "CU901", None, None, None, "N/A", None, _day("2024-01-06")),
        (2, 1, "CU001", "Ann", "Lee", "Germany", "Female", _day("1980-05-01"), _day("2024-03-01")),
        (3, 2, "CU002", "Bo", "Kim", "United States", "Male", None, _day("2024-02-01")),
        (4, 3, "CU003", "Cy", "Roe", None, "N/A", None, None)],
    "dim_product": [
        (1, 20, "P-2", " Bell", "CC_DD", None, None, None, -5, "Other Sales", _day("2019-06-01")),
        (2, 11, "P-1", "Frame", "AA_BB", "Parts", "Frames", "Yes", 12, "Road", _day("2020-03-01")),
        (3, 31, "P-3", "Rack", "AA_BB", "Parts", "Frames", "Yes", 8, "N/A", _day("2021-01-01"))],
    "fact_sales": [(*keys, _day(order), _day("2024-01-05"), _day(due), *measures) for *keys, order, due, measures in [
        ("SO1", 2, 2, "2024-01-01", "2024-01-10", (20, 2, 10)),
        ("SO2", 2, 3, None, "2024-01-10", (20, 2, 10)),
        ("SO3", 1, 3, None, None, (25, 2, 12)),
        ("SO4", 1, 4, "2024-01-10", "2099-12-31", (20, 2, 10)),
        ("SO5", 3, 2, "2024-01-01", "2024-01-10", (0, 2, 25)),
        ("SO6", None, 2, "2024-01-01", "2024-01-10", (30, 0, None)),
        ("SO7", 3, None, "2024-01-01", "2024-01-10", (20, 2, None)),
        ("SO8", 2, 2, None, "2024-01-10", (30, 3, 10))]],
}

# The first column of each check's rows.
FOUND = {
    "dq_customer_pk": [None],
    "dq_customer_key_spaces": [],
    "dq_marital_domain": ["Married", "N/A", "Single"],
    "dq_product_pk": [],
    "dq_product_name_spaces": [" Bell"],
    "dq_product_cost": [-5],
    "dq_product_line_domain": ["MOUNTAIN", "N/A", "Other Sales", "Road", "Touring"],
    "dq_product_date_order": [30],
    "dq_raw_due_date": [20991231, None],
    "dq_sales_date_order": ["SO4"],
    "dq_sales_identity": [0, 20, 25, 30],
    "dq_birthdate_range": [_day("1910-01-01")],
    "dq_gender_domain": ["Male", "N/A"],
    "dq_country_domain": ["France", "Germany", "N/A", "United States"],
    "dq_category_spaces": ["EE_FF"],
    "dq_maintenance_domain": ["No", "Yes"],
    "dq_customer_key_unique": [],
    "dq_product_key_unique": [],
    "dq_fact_orphans": ["SO6", "SO7"],
}


def _first_values(df):
    return sorted((row[0] for row in df.collect()), key=lambda v: (v is None, v))


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("bronze"))
    for name, rows in BRONZE.items():
        spark.createDataFrame(rows, schemas.BRONZE[name].struct).write.parquet(table_path(folder, name))
    return folder


@pytest.fixture(scope="module")
def tables(spark, source_dir):
    return load_and_publish(spark, source_dir, AS_OF, Warehouse.create(spark, "star-cases"))


@pytest.mark.parametrize("name", GOLD)
def test_star(tables, name):
    assert sorted(map(tuple, tables[name].collect()), key=lambda r: r[0]) == GOLD[name]


def test_checks_find_the_expected_rows(tables):
    found = {check.name: _first_values(check(tables)) for check in checks.standard_checks(AS_OF)}
    assert found == FOUND


def test_summary_counts_the_rows_of_every_check(tables):
    got = {r["check_name"]: (r["result_rows"], r["passed"]) for r in summarize(checks.standard_checks(AS_OF), tables).collect()}
    assert got == {name: (len(rows), None if name.endswith("_domain") else not rows) for name, rows in FOUND.items()}


def test_summary_reads_a_table_once_for_all_its_row_checks(tables):
    of_products = [c for c in checks.standard_checks(AS_OF) if getattr(c, "table", None) == "silver_products"]
    plan = summarize(of_products, tables)._jdf.queryExecution().executedPlan().toString()
    assert len(of_products) == 4 and plan.count("FileScan") == 1


@pytest.mark.parametrize("check, table, change", [
    ("dq_customer_key_spaces", "silver_customers", {"cst_key": "concat(' ', cst_key)"}),
    ("dq_product_pk", "silver_products", {}),
    ("dq_customer_key_unique", "dim_customers", {}),
    ("dq_product_key_unique", "dim_product", {}),
])
def test_faults_are_found(tables, check, table, change):
    """Each table gets its rows a second time, changed or not."""
    again = tables[table].selectExpr(*[f"{change.get(c, c)} AS {c}" for c in tables[table].columns])
    faulty = tables | {table: tables[table].union(again)}
    run = next(c for c in checks.standard_checks(AS_OF) if c.name == check)
    assert run(faulty).count() == tables[table].count()


def test_a_second_location_doubles_a_customer_but_not_the_key(spark, source_dir, tables):
    doubled = dict(tables)
    extra = tables["silver_locations"].filter("cid = 'CU001'")
    doubled["silver_locations"] = tables["silver_locations"].union(extra)
    wh = Warehouse.create(spark, "second-location")
    layers.publish_star(wh, doubled)
    customers = wh.read("gold", "dim_customers")
    assert customers.filter("customer_id = 1").count() == 2
    assert customers.select("customer_key").distinct().count() == customers.count() == 5
    assert wh.read("gold", "fact_sales").filter("order_number = 'SO1'").count() == 2
