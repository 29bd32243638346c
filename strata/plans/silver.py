"""Silver builds: cleaned, conformed copies of the bronze tables.

Each build is one projection over its bronze table (plus a window where the
rule needs one) and stamps every row with the load time ``as_of``.  All
expressions read the raw bronze columns, never a value computed earlier in
the same build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    fold,
    map_country,
    map_crm_gender,
    map_erp_gender,
    map_marital_status,
    map_product_line,
    not_after,
    parse_int_date,
    remove_all,
    repair_price,
    repair_sales,
    split_key_head,
    split_key_tail,
    strip_prefix_ci,
    to_day,
    trim_spaces,
)
from strata.functions.dates import as_timestamp_ntz, day_before
from strata.operators.dedup import latest_per_key
from strata.operators.history import next_in_order
from strata.sources import schemas

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)

CUSTOMER_TEXT_COLUMNS = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def customer_rules() -> dict[str, Column]:
    """Row-level customer rules: trimmed names, labelled codes."""
    return {
        "cst_key": F.col("cst_key"),
        "cst_firstname": trim_spaces("cst_firstname"),
        "cst_lastname": trim_spaces("cst_lastname"),
        "cst_marital_status": map_marital_status("cst_marital_status"),
        "cst_gndr": map_crm_gender("cst_gndr"),
    }


def customer_ties() -> list[Column]:
    """Tie-break among records of one id dated alike: the cleansed values,
    then the raw ones.  Records that cleanse alike give the same silver row,
    so cleansing before or after deduplication yields the same table."""
    rules = customer_rules()
    return [*[rules[c] for c in CUSTOMER_TEXT_COLUMNS], *[F.col(c) for c in CUSTOMER_TEXT_COLUMNS]]


def cleanse_customers(df: DataFrame) -> DataFrame:
    rules = customer_rules()
    return df.select("cst_id", *[rules[c].alias(c) for c in CUSTOMER_TEXT_COLUMNS], "cst_create_date")


def newest_customer_records(crm_cust_info: DataFrame) -> DataFrame:
    """The raw record that wins for each customer id."""
    return latest_per_key(crm_cust_info.select(*schemas.CRM_CUST_INFO.names), ["cst_id"],
                          "cst_create_date", customer_ties())


def silver_customers(crm_cust_info: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One cleaned row per customer id, the newest record winning."""
    return (cleanse_customers(newest_customer_records(crm_cust_info))
            .withColumn("dwh_create_date", as_timestamp_ntz(as_of)))


def silver_products(crm_prd_info: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Product versions with split keys, default cost, labelled lines and
    validity ends rebuilt from the next version's start."""
    order = [F.col(c).asc_nulls_first()
             for c in ("prd_start_dt", "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")]
    raw = crm_prd_info.select(*schemas.CRM_PRD_INFO.names)
    with_next = next_in_order(raw, fold("prd_key"), order, F.col("prd_start_dt"), "_next_start")
    return with_next.select(
        "prd_id",
        split_key_head("prd_key", 5).alias("cat_id"),
        split_key_tail("prd_key", 7).alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        map_product_line("prd_line").alias("prd_line"),
        to_day("prd_start_dt").alias("prd_start_dt"),
        day_before(to_day("_next_start")).alias("prd_end_dt"),
        as_timestamp_ntz(as_of).alias("dwh_create_date"))


def cleanse_sales(df: DataFrame) -> list:
    """Silver sales columns (without the load stamp) as expressions over raw
    columns; row-level, so it also serves streams."""
    return [
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repair_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    ]


def silver_sales(crm_sales_details: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every sales line with parsed dates and repaired amounts; no shuffle."""
    return crm_sales_details.select(*cleanse_sales(crm_sales_details),
                                    as_timestamp_ntz(as_of).alias("dwh_create_date"))


def silver_demographics(erp_cust_az12: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """ERP demographics with conformed ids, plausible birth dates and labels."""
    return erp_cust_az12.select(
        strip_prefix_ci("cid", "NAS").alias("cid"),
        not_after("bdate", as_of).alias("bdate"),
        map_erp_gender("gen").alias("gen"),
        as_timestamp_ntz(as_of).alias("dwh_create_date"))


def silver_locations(erp_loc_a101: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """ERP locations with hyphen-free ids and country names."""
    return erp_loc_a101.select(
        remove_all("cid", "-").alias("cid"),
        map_country("cntry").alias("cntry"),
        as_timestamp_ntz(as_of).alias("dwh_create_date"))


def silver_categories(erp_px_cat_g1v2: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The category extract unchanged, stamped."""
    return erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance",
                                  as_timestamp_ntz(as_of).alias("dwh_create_date"))


# Builds by silver table name, with the bronze table each one reads.
SILVER_BUILDS = {
    "silver_customers": ("crm_cust_info", silver_customers),
    "silver_products": ("crm_prd_info", silver_products),
    "silver_sales": ("crm_sales_details", silver_sales),
    "silver_demographics": ("erp_cust_az12", silver_demographics),
    "silver_locations": ("erp_loc_a101", silver_locations),
    "silver_categories": ("erp_px_cat_g1v2", silver_categories),
}
