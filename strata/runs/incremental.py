"""Runnable incremental loads over a folder of source tables.

The bronze customer table starts as the ``crm_cust_info`` source table and
the staged batch is ``crm_cust_batch``; the contact table starts as
``cust_contacts`` and receives ``cust_contact_updates``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.operators.incremental import (
    high_water_mark,
    merge_upsert,
    refresh_latest,
    rows_after_mark,
    rows_not_after_mark,
    upsert_actions,
)
from strata.plans.silver import DEFAULT_AS_OF, cleanse_customers, customer_ties
from strata.plans import silver
from strata.functions.dates import as_timestamp_ntz
from strata.sources import schemas
from strata.sources.tables import read_source
from strata.sources.warehouse import Warehouse


class IncrementalLoadError(RuntimeError):
    """An incremental load failed; the target table is unchanged."""


def load_customer_batch(warehouse: Warehouse, batch: DataFrame, table: str = "crm_cust_info",
                        date_col: str = "cst_create_date") -> int:
    """Stage ``batch`` (replacing the previous stage) and append its rows
    dated after the bronze table's high-water mark.  Returns rows appended.

    Appends commit atomically, so on failure the target keeps its rows.
    """
    stage = f"stg_{table}"
    try:
        warehouse.publish("staging", stage, batch, schemas.BRONZE[table])
        target = warehouse.read("bronze", table)
        mark = high_water_mark(target, date_col)
        new_rows = rows_after_mark(warehouse.read("staging", stage), date_col, mark)
        return warehouse.append("bronze", table, new_rows, schemas.BRONZE[table])
    except Exception as exc:
        raise IncrementalLoadError(
            f"incremental load of {warehouse.qualified('bronze', table)} from stage {stage} failed: {exc}"
        ) from exc


def _bronze_customers(spark: SparkSession, source_dir: str, warehouse: Warehouse | None) -> Warehouse:
    wh = warehouse or Warehouse.create(spark, "incremental")
    if not wh.exists("bronze", "crm_cust_info"):
        wh.publish("bronze", "crm_cust_info", read_source(spark, source_dir, "crm_cust_info"),
                   schemas.CRM_CUST_INFO)
    return wh


def load_incremental_customers(spark: SparkSession, source_dir: str,
                               warehouse: Warehouse | None = None) -> DataFrame:
    """Append the staged customer batch's new rows to bronze customers and
    return the bronze table after the load."""
    wh = _bronze_customers(spark, source_dir, warehouse)
    load_customer_batch(wh, read_source(spark, source_dir, "crm_cust_batch"))
    return wh.read("bronze", "crm_cust_info")


def incremental_new_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customer rows that a high-water-mark append would add."""
    target = read_source(spark, source_dir, "crm_cust_info")
    mark = high_water_mark(target, "cst_create_date")
    return rows_after_mark(read_source(spark, source_dir, "crm_cust_batch"), "cst_create_date", mark)


def incremental_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customer rows the append drops, with the mark and the reason."""
    target = read_source(spark, source_dir, "crm_cust_info")
    mark = high_water_mark(target, "cst_create_date")
    dropped = rows_not_after_mark(read_source(spark, source_dir, "crm_cust_batch"),
                                  "cst_create_date", mark)
    return dropped.select("cst_id", "cst_key", "cst_create_date", "mark", "reason")


def refresh_silver_customers(warehouse: Warehouse, batch: DataFrame,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> int:
    """Fold a raw customer batch into the published silver customers: per id
    the newest record wins, whether it is already in silver or new."""
    current = warehouse.read("silver", "silver_customers").drop("dwh_create_date")
    incoming = cleanse_customers(batch)
    ties = list(schemas.CRM_CUST_INFO.names[1:6])
    merged = refresh_latest(current, incoming, "cst_id", "cst_create_date", ties)
    stamped = merged.withColumn("dwh_create_date", as_timestamp_ntz(as_of))
    return warehouse.publish("silver", "silver_customers", stamped, schemas.SILVER_CUSTOMERS).rows


def incremental_silver_customers(spark: SparkSession, source_dir: str,
                                 as_of: dt.datetime = DEFAULT_AS_OF,
                                 warehouse: Warehouse | None = None) -> DataFrame:
    """Silver customers from the main extract, then refreshed with the batch."""
    wh = warehouse or Warehouse.create(spark, "silver_refresh")
    if not wh.exists("silver", "silver_customers"):
        base = silver.silver_customers(read_source(spark, source_dir, "crm_cust_info"), as_of)
        wh.publish("silver", "silver_customers", base, schemas.SILVER_CUSTOMERS)
    refresh_silver_customers(wh, read_source(spark, source_dir, "crm_cust_batch"), as_of)
    return wh.read("silver", "silver_customers")


CONTACT_KEY = "customerid"
CONTACT_UPDATES = ("name", "email", "updatedate")


def upsert_contacts(warehouse: Warehouse, changes: DataFrame) -> int:
    """Stage contact changes and merge them into the contact table; the
    table is replaced only after the merged rows are written."""
    warehouse.publish("staging", "stg_cust_contacts", changes, schemas.CUST_CONTACTS)
    merged = merge_upsert(warehouse.read("bronze", "cust_contacts"),
                          warehouse.read("staging", "stg_cust_contacts"),
                          CONTACT_KEY, list(CONTACT_UPDATES))
    return warehouse.publish("bronze", "cust_contacts", merged, schemas.CUST_CONTACTS).rows


def merge_upsert_contacts(spark: SparkSession, source_dir: str,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """The contact table after upserting the staged contact changes."""
    wh = warehouse or Warehouse.create(spark, "contacts")
    if not wh.exists("bronze", "cust_contacts"):
        wh.publish("bronze", "cust_contacts", read_source(spark, source_dir, "cust_contacts"),
                   schemas.CUST_CONTACTS)
    upsert_contacts(wh, read_source(spark, source_dir, "cust_contact_updates"))
    return wh.read("bronze", "cust_contacts")


def upsert_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many contact rows the upsert updates, inserts and keeps."""
    return upsert_actions(read_source(spark, source_dir, "cust_contacts"),
                          read_source(spark, source_dir, "cust_contact_updates"), CONTACT_KEY)
