"""Runnable streaming jobs over a folder of source tables.

Each job streams a source table through its pipeline until all available
input is processed (``availableNow``), with its checkpoint and output in a
fresh run folder, and returns the sink's contents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import gold
from strata.plans.silver import DEFAULT_AS_OF
from strata.runs.layers import silver_frames
from strata.sources import schemas
from strata.sources.extracts import CUSTOMER_EXTRACT, lineage_layout
from strata.sources.tables import read_source
from strata.sources.warehouse import Warehouse
from strata.sources.workspace import new_run_folder
from strata.streaming import pipelines as P


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_sales_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines cleansed as they arrive, appended to silver sales."""
    run = new_run_folder(spark, "stream_silver_sales")
    sales = P.table_stream(spark, source_dir, "crm_sales_details", schemas.CRM_SALES_DETAILS)
    _run(P.append_files(P.silver_sales_stream(sales), f"{run}/silver_sales", f"{run}/_checkpoint"))
    return spark.read.parquet(f"{run}/silver_sales")


def stream_fact_sales(spark: SparkSession, source_dir: str,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sales lines turned into fact rows against dimensions published once."""
    run = new_run_folder(spark, "stream_fact_sales")
    wh = Warehouse(spark, f"{run}/warehouse")
    frames = silver_frames(spark, source_dir, as_of)
    wh.publish("gold", "dim_customers", gold.dim_customers(
        frames["silver_customers"], frames["silver_demographics"], frames["silver_locations"]),
        schemas.DIM_CUSTOMERS)
    wh.publish("gold", "dim_product", gold.dim_product(
        frames["silver_products"], frames["silver_categories"]), schemas.DIM_PRODUCT)
    sales = P.table_stream(spark, source_dir, "crm_sales_details", schemas.CRM_SALES_DETAILS)
    facts = P.fact_sales_stream(sales, wh.read("gold", "dim_product"), wh.read("gold", "dim_customers"))
    _run(P.append_files(facts, f"{run}/fact_sales", f"{run}/_checkpoint"))
    return spark.read.parquet(f"{run}/fact_sales")


def stream_quality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running counts of sales rule violations, final values."""
    run = new_run_folder(spark, "stream_quality")
    wh = Warehouse(spark, f"{run}/warehouse")
    sales = P.table_stream(spark, source_dir, "crm_sales_details", schemas.CRM_SALES_DETAILS)

    def keep_latest(batch: DataFrame, batch_id: int) -> None:
        wh.publish("audit", "sales_rule_counts", batch)

    _run(P.for_each_batch(P.sales_violation_counts(sales), keep_latest, f"{run}/_checkpoint",
                          output_mode="complete"))
    counts = wh.read("audit", "sales_rule_counts")
    names = ["raw_due_date", "date_order", "sales_identity"]
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("rows")) for n in names
    ])).alias("c")).select("c.*")


def stream_customer_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest cleansed record per customer id, maintained per micro-batch."""
    run = new_run_folder(spark, "stream_customer_latest")
    wh = Warehouse(spark, f"{run}/warehouse")
    customers = P.table_stream(spark, source_dir, "crm_cust_info", schemas.CRM_CUST_INFO)
    _run(P.for_each_batch(customers, P.latest_customers_handler(wh), f"{run}/_checkpoint"))
    return wh.read("silver", "customer_latest")


def stream_contact_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The contact table after streamed changes; each key ends with its
    latest change whatever the arrival order."""
    run = new_run_folder(spark, "stream_contacts")
    wh = Warehouse(spark, f"{run}/warehouse")
    base = read_source(spark, source_dir, "cust_contacts")
    wh.publish("bronze", "cust_contacts_base", base, schemas.CUST_CONTACTS)
    wh.publish("bronze", "cust_contacts", wh.read("bronze", "cust_contacts_base"), schemas.CUST_CONTACTS)
    changes = P.table_stream(spark, source_dir, "cust_contact_updates", schemas.CUST_CONTACT_UPDATES)
    _run(P.for_each_batch(changes, P.contact_changes_handler(wh), f"{run}/_checkpoint"))
    return wh.read("bronze", "cust_contacts")


def stream_incremental_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze customers after high-water-mark appends of each micro-batch of
    the customer batch stream."""
    run = new_run_folder(spark, "stream_incremental")
    wh = Warehouse(spark, f"{run}/warehouse")
    wh.publish("bronze", "crm_cust_info", read_source(spark, source_dir, "crm_cust_info"),
               schemas.CRM_CUST_INFO)
    batches = P.table_stream(spark, source_dir, "crm_cust_batch", schemas.CRM_CUST_BATCH)
    _run(P.for_each_batch(batches, P.customer_append_handler(wh), f"{run}/_checkpoint"))
    return wh.read("bronze", "crm_cust_info")


def stream_customer_extracts_from(spark: SparkSession, landing_dir: str,
                                  file_name_pattern: str = r"(source_[^/]+/[^/]+)$") -> DataFrame:
    """Customer extract files ingested as they land in ``landing_dir``."""
    run = new_run_folder(spark, "stream_extracts")
    wh = Warehouse(spark, f"{run}/warehouse")
    lines = P.extract_file_stream(spark, landing_dir, file_name_pattern=file_name_pattern)
    _run(P.for_each_batch(lines, P.extract_files_handler(wh), f"{run}/_checkpoint"))
    return wh.read("bronze", lineage_layout(CUSTOMER_EXTRACT).name)
