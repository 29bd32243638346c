"""Reports over silver sales: margins, customer scores, companion products, restatements."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import fold
from strata.operators.ranks import score_columns
from strata.sources.workspace import written

BASKET_BLOCK = 500  # products of one order that a task pairs with the others at a time
TASK_ROWS = 500_000  # sales lines that a task groups, on average
ORDER_SLOTS = 16  # tasks that may share the orders of one customer


def product_margin_by_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, cost and margin per product number and order year.

    A line costs what the product version valid on its order date cost.  Lines
    are summed by product and day first, so versions meet days instead of
    lines, however many lines a product has.  Lines without a version, a
    quantity or an amount are counted apart.
    """
    complete = F.col("sls_quantity").isNotNull() & F.col("sls_sales").isNotNull()
    days = sales.groupBy(fold("sls_prd_key").alias("product_number"), "sls_order_dt").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(complete).alias("complete"),
        F.sum(F.when(complete, F.col("sls_sales"))).alias("amount"),
        F.sum(F.when(complete, F.col("sls_quantity"))).alias("quantity"))
    versions = products.select(fold("prd_key").alias("number"), "prd_start_dt", "prd_end_dt", "prd_id", "prd_cost")
    valid = ((F.col("product_number") == F.col("number")) & (F.col("sls_order_dt") >= F.col("prd_start_dt"))
             & (F.col("prd_end_dt").isNull() | (F.col("sls_order_dt") <= F.col("prd_end_dt"))))
    newest = F.max(F.struct("prd_start_dt", "prd_id", "prd_cost"))
    costs = (days.select("product_number", "sls_order_dt").join(versions, valid)
             .groupBy("product_number", "sls_order_dt").agg(newest["prd_cost"].alias("cost"))
             .withColumnsRenamed({"product_number": "number", "sls_order_dt": "day"}))
    costed = days.join(costs, (F.col("product_number") == F.col("number")) & (F.col("sls_order_dt") == F.col("day")), "left")
    known = F.col("cost").isNotNull()
    sales_amount = F.coalesce(F.sum(F.when(known, F.col("amount"))), F.lit(0))
    cost_amount = F.coalesce(F.sum(F.col("quantity") * F.col("cost")), F.lit(0))
    return costed.groupBy("product_number", F.year("sls_order_dt").alias("order_year")).agg(
        F.sum("lines").alias("lines"),
        F.sum(F.col("lines") - F.when(known, F.col("complete")).otherwise(0)).alias("uncosted_lines"),
        sales_amount.alias("sales_amount"), cost_amount.alias("cost_amount"), (sales_amount - cost_amount).alias("margin"))


def tasks_for(rows: DataFrame) -> int:
    """Into how many tasks to deal ``rows``: well compressed ones would fill too few by their size in bytes."""
    return max(1, math.ceil(rows.count() / TASK_ROWS))


def known_buyers(sales: DataFrame, customers: DataFrame, tasks: int) -> DataFrame:
    """Rows of ``sales``, at most a few hundred per customer, whose ``customer_id`` the CRM knows; dealt by customer."""
    ids = customers.select(F.col("cst_id").alias("customer_id"))
    return sales.repartition(tasks, "customer_id").join(ids, "customer_id", "left_semi")


def customer_rfm(sales: DataFrame, customers: DataFrame, today: dt.date) -> DataFrame:
    """Days since the last order, orders and sales of every known customer, each with a score from 1 to 5.

    A customer's orders are dealt into slots, so that many tasks share those of a very large one.
    """
    tasks = tasks_for(sales)
    order = fold("sls_ord_num")
    by_order = (sales.filter("sls_cust_id IS NOT NULL")
                .select(F.col("sls_cust_id").alias("customer_id"), order.alias("order"),
                        F.pmod(F.xxhash64(order), F.lit(ORDER_SLOTS)).alias("slot"), "sls_order_dt", "sls_sales")
                .repartition(tasks, "customer_id", "slot").groupBy("customer_id", "slot", "order")
                .agg(F.max("sls_order_dt").alias("last_order"), F.sum("sls_sales").alias("amount")))
    by_slot = by_order.groupBy("customer_id", "slot").agg(
        F.max("last_order").alias("last_order"), F.count("order").alias("orders"), F.sum("amount").alias("amount"))
    known = written(known_buyers(by_slot, customers, tasks).groupBy("customer_id").agg(
        F.unix_date(F.max("last_order")).cast("bigint").alias("last_day"), F.sum("orders").alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("sales_amount")), "customer_totals")
    scores = score_columns(known, ["last_day", "orders", "sales_amount"])
    return known.select(
        "customer_id", (F.unix_date(F.lit(today)) - F.col("last_day")).cast("int").alias("recency_days"), "orders", "sales_amount",
        scores["last_day"].alias("recency_score"), scores["orders"].alias("frequency_score"),
        scores["sales_amount"].alias("monetary_score"))


def customer_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers and sales by month of the first order and months since then."""
    tasks = tasks_for(sales)
    by_month = (sales.filter("sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL")
                .select(F.col("sls_cust_id").alias("customer_id"), F.trunc("sls_order_dt", "month").alias("month"), "sls_sales")
                .repartition(tasks, "customer_id", "month").groupBy("customer_id", "month").agg(F.sum("sls_sales").alias("amount")))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))  # one row per month
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    active = known_buyers(by_month, customers, tasks).withColumn("cohort_month", cohort).groupBy("cohort_month", later).agg(
        F.count(F.lit(1)).alias("active_customers"), F.coalesce(F.sum("amount"), F.lit(0)).alias("sales_amount"))
    # All customers of a cohort are active in its first month.
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_later", everyone.alias("cohort_customers"), "active_customers", "sales_amount")


def companion_products(sales: DataFrame, first: int = 5) -> DataFrame:
    """The products most often ordered together with each product.

    Pairs are counted once per order and direction-free, before they are
    ranked for both sides.  The products of a very large order are paired in
    blocks by several tasks.
    """
    items = written(sales.select(fold("sls_ord_num").alias("order"), fold("sls_prd_key").alias("product"))
                    .dropna().distinct(), "order_products")
    orders = items.agg(F.count_distinct("order")).first()[0]
    held = items.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))

    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("order")) / BASKET_BLOCK)
    sized = items.withColumn("blocks", blocks)
    left = sized.select("order", F.col("product").alias("a"), F.pmod(F.xxhash64("product"), "blocks").alias("block"))
    right = sized.select("order", F.col("product").alias("b"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    pairs = (left.join(right, ["order", "block"]).filter("a < b").groupBy("a", "b")
             .agg(F.count(F.lit(1)).alias("orders_together")))

    sides = F.explode(F.array(F.struct(F.col("a").alias("product_number"), F.col("b").alias("companion_number")),
                              F.struct(F.col("b").alias("product_number"), F.col("a").alias("companion_number"))))
    by_product = Window.partitionBy("product_number").orderBy(F.desc("orders_together"), "companion_number")
    ranked = (pairs.select(sides.alias("side"), "orders_together").select("side.*", "orders_together")
              .withColumn("companion_rank", F.row_number().over(by_product)).filter(F.col("companion_rank") <= first))
    of_product = held.select(F.col("product").alias("product_number"), F.col("orders").alias("n"))
    of_companion = held.select(F.col("product").alias("companion_number"), F.col("orders").alias("m"))
    expected = F.col("n").cast("double") * F.col("m")
    return ranked.join(of_product, "product_number").join(of_companion, "companion_number").select(
        "product_number", "companion_rank", "companion_number", "orders_together",
        (F.col("orders_together").cast("double") * F.lit(orders) / expected).alias("lift"))


def sales_restatements(lines: DataFrame) -> DataFrame:
    """What each load added to and corrected in the sales of each order month.

    ``lines`` are cleansed sales lines of all loads, with ``load_date`` and
    ``sls_line_num``.  A line sent again moves its amount from the month it was
    in to its present one.
    """
    key = ["sls_ord_num", "sls_line_num"]
    sent = (lines.select(*key, "load_date", F.trunc("sls_order_dt", "month").alias("order_month"),
                         F.coalesce(F.col("sls_sales").cast("long"), F.lit(0)).alias("amount"))
            .repartition(*key).dropDuplicates([*key, "load_date"]))
    before = F.lag(F.struct("order_month", "amount")).over(Window.partitionBy(*key).orderBy("load_date"))
    none = F.lit(0).cast("long")

    def entry(month, new_lines, new_amount, resent_lines, corrected_amount):
        return F.struct(month.alias("order_month"), new_lines.alias("new_lines"), new_amount.alias("new_amount"),
                        resent_lines.alias("resent_lines"), corrected_amount.alias("corrected_amount"))

    one, month, amount = F.lit(1).cast("long"), F.col("order_month"), F.col("amount")
    entries = F.when(F.col("before").isNull(), F.array(entry(month, one, amount, none, none))).otherwise(F.array(
        entry(month, none, none, one, amount),
        entry(F.col("before.order_month"), none, none, none, -F.col("before.amount"))))
    return (sent.withColumn("before", before).select("load_date", F.inline(entries))
            .groupBy("load_date", "order_month")
            .agg(*[F.sum(c).alias(c) for c in ("new_lines", "new_amount", "resent_lines", "corrected_amount")]))
