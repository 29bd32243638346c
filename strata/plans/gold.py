"""Gold builds: the star schema over silver.

Dimensions join their sources on folded business keys and are numbered with
gap-free surrogate keys.  The fact swaps natural keys for surrogate keys; a
sales line always points to the current product version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import fold, prefer_known
from strata.operators.history import current_versions
from strata.operators.keys import full_order, with_surrogate_key
from strata.operators.lookup import DEFAULT_BROADCAST_BYTES, left_lookup
from strata.sources import schemas


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """CRM customers enriched with ERP birth date, gender and country.

    Every matching ERP row joins (several matches multiply the customer);
    CRM gender wins unless it is unknown.
    """
    crm = customers.select("cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_gndr",
                           "cst_create_date", fold("cst_key").alias("_customer_match"))
    erp = demographics.select(fold("cid").alias("_demo_match"), "bdate",
                              F.col("gen").alias("_erp_gen"))
    loc = locations.select(fold("cid").alias("_loc_match"), "cntry")
    joined = left_lookup(crm, erp, F.col("_customer_match"), "_demo_match",
                         limit_bytes=broadcast_bytes)
    joined = left_lookup(joined, loc, F.col("_customer_match"), "_loc_match",
                         limit_bytes=broadcast_bytes)
    rows = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        prefer_known("cst_gndr", "_erp_gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"))
    order = full_order(rows, [F.col("customer_id").asc_nulls_first()])
    return with_surrogate_key(rows, order, "customer_key").select(*schemas.DIM_CUSTOMERS.names)


def dim_product(products: DataFrame, categories: DataFrame,
                broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Current product versions with their ERP category."""
    current = current_versions(products, "prd_end_dt").select(
        "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt")
    cats = categories.select(fold("id").alias("_cat_match"), "cat", "subcat", "maintenance")
    joined = left_lookup(current, cats, fold("cat_id"), "_cat_match", limit_bytes=broadcast_bytes)
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"))
    order = full_order(rows, [F.col("start_date").asc_nulls_first(),
                              F.col("product_number").asc_nulls_first(),
                              F.col("product_id").asc_nulls_first()])
    return with_surrogate_key(rows, order, "product_key").select(*schemas.DIM_PRODUCT.names)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame,
               product_rows: int | None = None, customer_rows: int | None = None,
               broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Silver sales lines with product and customer surrogate keys.

    ``products`` and ``customers`` are the published dimensions; passing
    their row counts (known from publishing) saves a count before the
    broadcast decision.
    """
    product_keys = products.select(fold("product_number").alias("_product_match"), "product_key")
    customer_keys = customers.select(F.col("customer_id").alias("_customer_match"), "customer_key")
    lines = sales.select(
        F.col("sls_ord_num").alias("order_number"), "sls_prd_key", "sls_cust_id",
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"))
    with_product = left_lookup(lines, product_keys, fold("sls_prd_key"), "_product_match",
                               right_rows=product_rows, limit_bytes=broadcast_bytes)
    with_both = left_lookup(with_product, customer_keys, F.col("sls_cust_id"), "_customer_match",
                            right_rows=customer_rows, limit_bytes=broadcast_bytes)
    return with_both.select(*schemas.FACT_SALES.names)


def star_line_counts(facts: DataFrame, customers: DataFrame, products: DataFrame,
                     broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Fact lines by customer country, product line and order year.

    The fact is first reduced to one row per (customer key, product key,
    year), so only distinct combinations travel to the dimension joins.
    """
    combos = (facts.groupBy("customer_key", "product_key",
                            F.year("order_date").alias("order_year"))
              .agg(F.count(F.lit(1)).alias("_lines")))
    countries = customers.select(F.col("customer_key").alias("_ck"), "country")
    lines = products.select(F.col("product_key").alias("_pk"), "product_line")
    joined = left_lookup(combos, countries, F.col("customer_key"), "_ck",
                         limit_bytes=broadcast_bytes)
    joined = left_lookup(joined, lines, F.col("product_key"), "_pk", limit_bytes=broadcast_bytes)
    return (joined.groupBy("country", "product_line", "order_year")
            .agg(F.sum("_lines").cast("bigint").alias("lines")))


def sales_by_category_month(facts: DataFrame, products: DataFrame,
                            broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Sales amount, quantity and lines per product category and order month.

    Facts without a product, category or date form groups of their own.
    They are summed by product first, so few rows meet the dimension.
    """
    by_product = (facts.groupBy("product_key", F.trunc("order_date", "month").alias("order_month"))
                  .agg(F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"),
                       F.count(F.lit(1)).alias("lines")))
    categories = products.select(F.col("product_key").alias("_pk"), "category")
    joined = left_lookup(by_product, categories, F.col("product_key"), "_pk", limit_bytes=broadcast_bytes)
    return (joined.groupBy("category", "order_month")
            .agg(*[F.sum(c).alias(c) for c in ("sales_amount", "quantity", "lines")]))
