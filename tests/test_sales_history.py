"""Sales lines with their customer as of the order date, and reports over repeated loads."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import analysis
from strata.runs.sales_history import SalesHistory
from strata.sources.warehouse import Warehouse

D = dt.date
FIRST, SECOND, THIRD = D(2025, 1, 1), D(2025, 2, 1), D(2025, 3, 1)


def customer_load(spark, date, *records):
    return spark.createDataFrame(
        [(date, i, f"CS{i}", None, None, status, "F", date) for i, status in records],
        "load_date date, cst_id long, cst_key string, cst_firstname string, cst_lastname string,"
        "cst_marital_status string, cst_gndr string, cst_create_date date")


def sales_load(spark, date, *lines):
    return spark.createDataFrame(
        [(date, order, 1, "P", customer, day, day, day, 10, 1, 10) for order, customer, day in lines],
        "load_date date, sls_ord_num string, sls_line_num long, sls_prd_key string, sls_cust_id long, sls_order_dt int,"
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")


def shown(kept):
    return {r["order_number"]: (r["customer_id"], r["version_start"], r["marital_status"])
            for r in kept.lines.read().collect()}


def test_lines_follow_their_customers_history(spark, monkeypatch):
    kept = SalesHistory(Warehouse.create(spark, "test_sales_history"))
    second = {"customers": customer_load(spark, SECOND, (1, "M"), (2, "M")),
              "sales": sales_load(spark, SECOND, ("a", 2, 20250110), ("d", None, 20250110), ("e", 9, 20250110))}
    kept.apply(**second)
    before = shown(kept)
    assert before == {"a": (2, SECOND, "Married"), "d": (None, None, None), "e": (9, None, None)}

    # An earlier load arrives late: it must not take line "a" back to customer 1, but it dates customer 1 earlier.
    first = {"customers": customer_load(spark, FIRST, (1, "S")),
             "sales": sales_load(spark, FIRST, ("a", 1, 20250110), ("b", 1, 20250110), ("c", 1, 20250210), ("f", 1, 0))}

    def fail(*_):
        raise RuntimeError("catalog lost")

    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "commit_together", fail)
        with pytest.raises(RuntimeError):
            kept.apply(**first)
    assert shown(kept) == before

    expected = before | {"b": (1, FIRST, "Single"), "c": (1, SECOND, "Married"), "f": (1, None, None)}
    for load in (first, second):  # the second one for the second time
        kept.apply(**load)
        assert shown(kept) == expected
    assert kept.lines.read().count() == len(expected)

    # A line moves to another customer, and to the other customer's part.
    kept.apply(sales=sales_load(spark, THIRD, ("b", 2, 20250210)))
    assert shown(kept) == expected | {"b": (2, SECOND, "Married")}
    assert kept.lines.read().count() == len(expected)


def test_products_of_large_orders_are_paired_in_blocks(spark, monkeypatch):
    orders = {"A": range(23), "B": [3, 4, 5], "C": [3, 4], "D": [7], None: [1, 2]}
    lines = spark.createDataFrame([(order, f"p{i:02} ") for order, products in orders.items() for i in products] * 2
                                  + [("D", None)], "sls_ord_num string, sls_prd_key string")
    whole = sorted(map(tuple, analysis.companion_products(lines).collect()))
    monkeypatch.setattr(analysis, "BASKET_BLOCK", 4)
    assert sorted(map(tuple, analysis.companion_products(lines).collect())) == whole
    assert len(whole) == 23 * 5
    assert [r[1:4] for r in whole if r[0] == "P03"] == [
        (1, "P04", 3), (2, "P05", 2), (3, "P00", 1), (4, "P01", 1), (5, "P02", 1)]
    assert [r[4] for r in whole if r[:3] == ("P03", 1, "P04")] == [3 * 4 / 9]
