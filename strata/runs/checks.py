"""Runnable quality checks and diagnostics over a folder of bronze tables.

The individual checks build only the silver or gold tables that they
inspect and return the check's rows.  ``run_quality_checks`` runs the
whole load first and checks the tables as published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.operators.quality import Check, RowCheck, summarize
from strata.plans import checks
from strata.plans.silver import DEFAULT_AS_OF
from strata.runs.layers import dim_customers, dim_product, publish_star, silver_frames
from strata.sources import schemas
from strata.sources.tables import read_source
from strata.sources.warehouse import Warehouse

GOLD_TABLES = ("dim_customers", "dim_product", "fact_sales")


def _silver_tables(spark: SparkSession, source_dir: str, as_of: dt.datetime) -> dict[str, DataFrame]:
    tables = silver_frames(spark, source_dir, as_of)
    tables.add("crm_sales_details", lambda: read_source(spark, source_dir, "crm_sales_details"))
    return tables


def _star_tables(spark: SparkSession, source_dir: str, as_of: dt.datetime,
                 warehouse: Warehouse | None = None) -> dict[str, DataFrame]:
    """Silver frames plus the gold tables published into a warehouse."""
    wh = warehouse or Warehouse.create(spark, "checks")
    tables = _silver_tables(spark, source_dir, as_of)
    publish_star(wh, tables)
    for name in GOLD_TABLES:
        tables[name] = wh.read("gold", name)
    return tables


def _silver_check(check: Check | RowCheck):
    def run(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
        return check(_silver_tables(spark, source_dir, as_of))
    run.__name__ = check.name
    run.__doc__ = f"Run check {check.name} over freshly built silver tables."
    return run


dq_customer_pk = _silver_check(checks.dq_customer_pk)
dq_customer_key_spaces = _silver_check(checks.dq_customer_key_spaces)
dq_marital_domain = _silver_check(checks.dq_marital_domain)
dq_product_pk = _silver_check(checks.dq_product_pk)
dq_product_name_spaces = _silver_check(checks.dq_product_name_spaces)
dq_product_cost = _silver_check(checks.dq_product_cost)
dq_product_line_domain = _silver_check(checks.dq_product_line_domain)
dq_product_date_order = _silver_check(checks.dq_product_date_order)
dq_raw_due_date = _silver_check(checks.dq_raw_due_date)
dq_sales_date_order = _silver_check(checks.dq_sales_date_order)
dq_sales_identity = _silver_check(checks.dq_sales_identity)
dq_gender_domain = _silver_check(checks.dq_gender_domain)
dq_country_domain = _silver_check(checks.dq_country_domain)
dq_category_spaces = _silver_check(checks.dq_category_spaces)
dq_maintenance_domain = _silver_check(checks.dq_maintenance_domain)


def dq_birthdate_range(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Birth dates that are implausible on the day of the load."""
    return checks.dq_birthdate_range(as_of)(_silver_tables(spark, source_dir, as_of))


def dq_customer_key_unique(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Surrogate keys that several rows of the customer dimension share."""
    return checks.dq_customer_key_unique({"dim_customers": dim_customers(spark, source_dir, as_of)})


def dq_product_key_unique(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Surrogate keys that several rows of the product dimension share."""
    return checks.dq_product_key_unique({"dim_product": dim_product(spark, source_dir, as_of)})


def dq_fact_orphans(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fact rows without a customer or a product in a freshly published star schema."""
    return checks.dq_fact_orphans(_star_tables(spark, source_dir, as_of))


def load_and_publish(spark: SparkSession, source_dir: str, as_of: dt.datetime,
                     warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish silver and gold from the bronze source tables; return every
    table as published (plus bronze sales, which one check reads)."""
    frames = silver_frames(spark, source_dir, as_of)
    for layout in schemas.SILVER_LOAD_ORDER:
        warehouse.publish("silver", layout.name, frames[layout.name], layout)
    published = {layout.name: warehouse.read("silver", layout.name)
                 for layout in schemas.SILVER_LOAD_ORDER}
    publish_star(warehouse, published)
    for name in GOLD_TABLES:
        published[name] = warehouse.read("gold", name)
    published["crm_sales_details"] = read_source(spark, source_dir, "crm_sales_details")
    return published


def run_quality_checks(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Load silver and gold, then count the rows of all nineteen checks."""
    wh = warehouse or Warehouse.create(spark, "quality")
    tables = load_and_publish(spark, source_dir, as_of, wh)
    return summarize(checks.standard_checks(as_of), tables)


def dq_customer_fanout(spark: SparkSession, source_dir: str,
                       as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers whose key matches several ERP demographics or location rows."""
    t = silver_frames(spark, source_dir, as_of)
    return checks.dq_customer_fanout(t["silver_customers"], t["silver_demographics"],
                                     t["silver_locations"])


def dq_product_number_fanout(spark: SparkSession, source_dir: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Product numbers that match several product dimension rows."""
    return checks.dq_product_number_fanout(dim_product(spark, source_dir, as_of))


def dq_fact_rowcount_reconcile(spark: SparkSession, source_dir: str,
                               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Row counts from bronze sales through silver to the fact."""
    t = _star_tables(spark, source_dir, as_of)
    return checks.dq_fact_rowcount_reconcile(t["crm_sales_details"], t["silver_sales"],
                                             t["fact_sales"])


def dq_cross_system_coverage(spark: SparkSession, source_dir: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Match coverage between CRM customers and the ERP sources."""
    t = silver_frames(spark, source_dir, as_of)
    return checks.dq_cross_system_coverage(t["silver_customers"], t["silver_demographics"],
                                           t["silver_locations"])


def dq_sales_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales dates that the silver load turns into NULL, by cause."""
    return checks.dq_sales_parse_failures(read_source(spark, source_dir, "crm_sales_details"))


def superseded_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze customer records dropped by deduplication."""
    return checks.superseded_customer_rows(read_source(spark, source_dir, "crm_cust_info"))


def _bronze(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_source(spark, source_dir, n) for n in names}


def code_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored code value with its row count."""
    return checks.code_value_profile(_bronze(spark, source_dir, checks.CODE_COLUMNS))


# Tables whose text lengths are checked against the declared limits.
LENGTH_CHECKED_TABLES = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
                         "erp_loc_a101", "erp_px_cat_g1v2", "cust_contacts", "cust_contact_updates")


def dq_text_length_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze text values longer than their declared column length."""
    return checks.dq_text_length_limits(_bronze(spark, source_dir, LENGTH_CHECKED_TABLES))


def approx_distinct_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct business keys per large bronze table."""
    return checks.approx_distinct_keys(_bronze(spark, source_dir, checks.KEY_COLUMNS))
