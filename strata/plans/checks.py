"""The warehouse's configured quality checks and diagnostics.

Checks read a dict of tables keyed by name: the bronze sales table
``crm_sales_details``, the six silver tables (``silver_customers`` ...) and
the three gold tables (``dim_customers``, ``dim_product``, ``fact_sales``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import breaks_sales_identity, fold, int_date_cause, text_length
from strata.functions.dates import CAUSE_OK
from strata.operators.dedup import superseded_rows
from strata.operators.lookup import left_lookup
from strata.operators.quality import (
    PROFILE,
    VIOLATION,
    Check,
    RowCheck,
    any_padded,
    duplicate_keys,
    missing_parents,
)
from strata.plans.silver import DEFAULT_AS_OF, customer_ties
from strata.sources import schemas

OLDEST_BIRTHDATE = dt.date(1924, 1, 1)
# Plausible range of raw yyyyMMdd due dates.
DUE_DATE_LOW, DUE_DATE_HIGH = 19000101, 20500101


dq_customer_pk = Check(
    "dq_customer_pk", VIOLATION, lambda t: duplicate_keys(t["silver_customers"], "cst_id", "cnt"))
dq_customer_key_spaces = RowCheck(
    "dq_customer_key_spaces", VIOLATION, "silver_customers", lambda: any_padded("cst_key"), ("cst_key",))
dq_marital_domain = RowCheck(
    "dq_marital_domain", PROFILE, "silver_customers", output=("cst_marital_status",), distinct=True)

dq_product_pk = Check(
    "dq_product_pk", VIOLATION, lambda t: duplicate_keys(t["silver_products"], "prd_id", "cnt"))
dq_product_name_spaces = RowCheck(
    "dq_product_name_spaces", VIOLATION, "silver_products", lambda: any_padded("prd_nm"), ("prd_nm",))
dq_product_cost = RowCheck(
    "dq_product_cost", VIOLATION, "silver_products",
    lambda: F.col("prd_cost").isNull() | (F.col("prd_cost") < 0), ("prd_cost",))
dq_product_line_domain = RowCheck(
    "dq_product_line_domain", PROFILE, "silver_products", output=("prd_line",), distinct=True)
dq_product_date_order = RowCheck(
    "dq_product_date_order", VIOLATION, "silver_products", lambda: F.col("prd_end_dt") < F.col("prd_start_dt"))


def bad_raw_due_date() -> Column:
    """Whether a raw due date is no plausible yyyyMMdd number."""
    d = F.col("sls_due_dt")
    return (d <= 0) | (F.length(d.cast("string")) != 8) | (d > DUE_DATE_HIGH) | (d < DUE_DATE_LOW)


def ordered_too_late() -> Column:
    """Whether an order is dated after its shipping or due date."""
    o = F.col("sls_order_dt")
    return (o > F.col("sls_ship_dt")) | (o > F.col("sls_due_dt"))


_MEASURES = ("sls_sales", "sls_quantity", "sls_price")

dq_raw_due_date = RowCheck(
    "dq_raw_due_date", VIOLATION, "crm_sales_details", bad_raw_due_date, ("nullif(sls_due_dt, 0) AS sls_due_dt",))
dq_sales_date_order = RowCheck("dq_sales_date_order", VIOLATION, "silver_sales", ordered_too_late)
dq_sales_identity = RowCheck(
    "dq_sales_identity", VIOLATION, "silver_sales", lambda: breaks_sales_identity(*_MEASURES), _MEASURES, distinct=True)


def dq_birthdate_range(as_of: dt.datetime = DEFAULT_AS_OF) -> RowCheck:
    return RowCheck("dq_birthdate_range", VIOLATION, "silver_demographics",
                    lambda: (F.col("bdate") < F.lit(OLDEST_BIRTHDATE)) | (F.col("bdate") > F.lit(as_of.date())),
                    ("bdate",), distinct=True)


dq_gender_domain = RowCheck("dq_gender_domain", PROFILE, "silver_demographics", output=("gen",), distinct=True)
dq_country_domain = RowCheck("dq_country_domain", PROFILE, "silver_locations", output=("cntry",), distinct=True)
dq_category_spaces = RowCheck(
    "dq_category_spaces", VIOLATION, "silver_categories", lambda: any_padded("cat", "subcat", "maintenance"))
dq_maintenance_domain = RowCheck(
    "dq_maintenance_domain", PROFILE, "silver_categories", output=("maintenance",), distinct=True)

dq_customer_key_unique = Check(
    "dq_customer_key_unique", VIOLATION,
    lambda t: duplicate_keys(t["dim_customers"], "customer_key", "duplicate_count", null_is_violation=False))
dq_product_key_unique = Check(
    "dq_product_key_unique", VIOLATION,
    lambda t: duplicate_keys(t["dim_product"], "product_key", "duplicate_count", null_is_violation=False))


def _fact_orphans(t: dict[str, DataFrame]) -> DataFrame:
    customers = t["dim_customers"]
    products = t["dim_product"]
    out = missing_parents(t["fact_sales"], [("customer_key", customers, "customer_key"),
                                            ("product_key", products, "product_key")])
    cust_cols = [c for c in schemas.DIM_CUSTOMERS.names if c != "customer_key"]
    prod_cols = [c for c in schemas.DIM_PRODUCT.names if c != "product_key"]
    return out.select(*schemas.FACT_SALES.names, *cust_cols, *prod_cols)


dq_fact_orphans = Check("dq_fact_orphans", VIOLATION, _fact_orphans)


def standard_checks(as_of: dt.datetime = DEFAULT_AS_OF) -> tuple[Check | RowCheck, ...]:
    """The nineteen checks run after every load, in reporting order."""
    return (
        dq_customer_pk,
        dq_customer_key_spaces,
        dq_marital_domain,
        dq_product_pk,
        dq_product_name_spaces,
        dq_product_cost,
        dq_product_line_domain,
        dq_product_date_order,
        dq_raw_due_date,
        dq_sales_date_order,
        dq_sales_identity,
        dq_birthdate_range(as_of),
        dq_gender_domain,
        dq_country_domain,
        dq_category_spaces,
        dq_maintenance_domain,
        dq_customer_key_unique,
        dq_product_key_unique,
        dq_fact_orphans,
    )


# -- diagnostics beyond the standard checks ------------------------------------

def _rows_per_key(df: DataFrame, key: str, count_name: str) -> DataFrame:
    """Row count per folded key (NULL keys dropped: they never match)."""
    return (df.select(fold(key).alias("_match")).filter(F.col("_match").isNotNull())
            .groupBy("_match").agg(F.count(F.lit(1)).alias(count_name)))


def dq_customer_fanout(customers: DataFrame, demographics: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """Customers whose key matches more than one ERP demographics or
    location row.  Both sides are counted per key before joining."""
    demo = _rows_per_key(demographics, "cid", "demographic_rows")
    loc = _rows_per_key(locations, "cid", "location_rows")
    base = customers.select(F.col("cst_id").alias("customer_id"),
                            F.col("cst_key").alias("customer_number"))
    joined = left_lookup(base, demo, fold("customer_number"), "_match")
    joined = left_lookup(joined, loc.withColumnRenamed("_match", "_match_loc"),
                         fold("customer_number"), "_match_loc")
    out = joined.select("customer_id", "customer_number",
                        F.coalesce("demographic_rows", F.lit(0)).cast("bigint").alias("demographic_rows"),
                        F.coalesce("location_rows", F.lit(0)).cast("bigint").alias("location_rows"))
    return out.filter((F.col("demographic_rows") > 1) | (F.col("location_rows") > 1))


def dq_product_number_fanout(products: DataFrame) -> DataFrame:
    """Product numbers (folded) that match more than one dimension row."""
    return (products.groupBy(fold("product_number").alias("product_number"))
            .agg(F.count(F.lit(1)).alias("dimension_rows"))
            .filter(F.col("dimension_rows") > 1))


def dq_fact_rowcount_reconcile(bronze_sales: DataFrame, silver_sales: DataFrame,
                               facts: DataFrame) -> DataFrame:
    """Row counts from bronze through silver to the fact, in one pass over
    the three inputs."""
    tagged = (bronze_sales.select(F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("p"),
                                  F.lit(None).cast("bigint").alias("c"))
              .unionByName(silver_sales.select(F.lit(1).alias("_src"),
                                               F.lit(None).cast("bigint").alias("p"),
                                               F.lit(None).cast("bigint").alias("c")))
              .unionByName(facts.select(F.lit(2).alias("_src"), F.col("product_key").alias("p"),
                                        F.col("customer_key").alias("c"))))
    src = F.col("_src")
    counts = tagged.agg(
        F.count_if(src == 0).alias("bronze_rows"),
        F.count_if(src == 1).alias("silver_rows"),
        F.count_if(src == 2).alias("fact_rows"),
        F.count_if((src == 2) & F.col("p").isNull()).alias("missing_product_key"),
        F.count_if((src == 2) & F.col("c").isNull()).alias("missing_customer_key"))
    return counts.select(
        "bronze_rows", "silver_rows", "fact_rows",
        (F.col("fact_rows") - F.col("silver_rows")).alias("extra_fact_rows"),
        "missing_product_key", "missing_customer_key")


def _coverage(customers: DataFrame, source: DataFrame, name: str) -> DataFrame:
    """Match counts between customers and one ERP source.  Both sides are
    counted per folded key first, so the full join runs over distinct keys;
    NULL keys form groups that never match."""
    rows = source.groupBy(fold("cid").alias("_match")).agg(F.count(F.lit(1)).alias("_rows"))
    cust = customers.groupBy(fold("cst_key").alias("_match")).agg(
        F.count(F.lit(1)).alias("_customers"))
    both = cust.join(rows, cust["_match"] == rows["_match"], "full")
    has_cust = F.col("_customers").isNotNull()
    has_rows = F.col("_rows").isNotNull()
    return both.agg(
        F.sum(F.when(has_cust & has_rows, F.col("_customers")).otherwise(0)).alias("m"),
        F.sum(F.when(has_cust & ~has_rows, F.col("_customers")).otherwise(0)).alias("u"),
        F.sum(F.when(has_rows & ~has_cust, F.col("_rows")).otherwise(0)).alias("o"),
    ).select(F.lit(name).alias("source"),
             F.coalesce(F.col("m"), F.lit(0)).cast("bigint").alias("matched_customers"),
             F.coalesce(F.col("u"), F.lit(0)).cast("bigint").alias("unmatched_customers"),
             F.coalesce(F.col("o"), F.lit(0)).cast("bigint").alias("orphan_rows"))


def dq_cross_system_coverage(customers: DataFrame, demographics: DataFrame,
                             locations: DataFrame) -> DataFrame:
    """How CRM customers and ERP rows match on the folded customer key."""
    return (_coverage(customers, demographics, "erp_cust_az12")
            .unionByName(_coverage(customers, locations, "erp_loc_a101")))


def dq_sales_parse_failures(bronze_sales: DataFrame) -> DataFrame:
    """Raw sales dates that do not parse, counted by column and cause in a
    single aggregate (no shuffle of rows)."""
    columns = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]
    causes = bronze_sales.select(*[int_date_cause(c).alias(c) for c in columns])
    pairs = causes.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cause")) for c in columns
    ])).alias("p")).select("p.*")
    return (pairs.filter(F.col("cause") != CAUSE_OK)
            .groupBy("column_name", "cause").agg(F.count(F.lit(1)).alias("rows")))


def superseded_customer_rows(crm_cust_info: DataFrame) -> DataFrame:
    """Bronze customer records that deduplication drops."""
    return superseded_rows(crm_cust_info.select(*schemas.CRM_CUST_INFO.names), ["cst_id"],
                           "cst_create_date", customer_ties())


def _unpivot_columns(df: DataFrame, table: str, columns: list[str], value_name: str = "value") -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(c).cast("string").alias(value_name)) for c in columns
    ])).alias("p")).select("p.*")


# Raw code columns whose stored values drive the code mappings.
CODE_COLUMNS = {
    "crm_cust_info": ["cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["maintenance"],
}


def code_value_profile(bronze: dict[str, DataFrame]) -> DataFrame:
    """Each stored code value with its row count, per table and column.
    Each table is scanned once; counts aggregate before the shuffle."""
    parts = [_unpivot_columns(bronze[t], t, cols) for t, cols in CODE_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def dq_text_length_limits(bronze: dict[str, DataFrame]) -> DataFrame:
    """Text columns holding values longer than declared: one aggregate per
    table computes every column's longest value and overflow count."""
    parts = []
    for name, df in bronze.items():
        limits = schemas.BRONZE[name].text_limits
        aggs = []
        for col, limit in limits.items():
            n = text_length(col)
            aggs += [F.max(n).alias(f"{col}__max"), F.count_if(n > limit).alias(f"{col}__over")]
        stats = df.agg(*aggs)
        parts.append(stats.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                     F.col(f"{col}__max").cast("int").alias("max_length"),
                     F.col(f"{col}__over").cast("bigint").alias("rows_over"))
            for col in limits
        ])).alias("p")).select("p.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("rows_over") > 0)


# Business keys whose distinct counts are monitored on every load.
KEY_COLUMNS = {
    "crm_cust_info": ["cst_id", "cst_key"],
    "crm_prd_info": ["prd_key"],
    "crm_sales_details": ["sls_ord_num", "sls_prd_key", "sls_cust_id"],
    "erp_cust_az12": ["cid"],
    "erp_loc_a101": ["cid"],
}


def approx_distinct_keys(bronze: dict[str, DataFrame], relative_error: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-NULL keys per table and
    column.  Keys are unpivoted to text (which keeps distinct values
    distinct) so a single sketch aggregate serves every column; sketches
    merge across tasks, so memory stays constant."""
    parts = [_unpivot_columns(bronze[name], name, cols) for name, cols in KEY_COLUMNS.items()]
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    return (keys.groupBy("table_name", "column_name")
            .agg(F.approx_count_distinct("value", relative_error).cast("double").alias("approx_distinct")))
