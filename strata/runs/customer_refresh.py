"""New customer files taken all the way to the customer dimension.

Each step leaves its table whole and can be repeated without effect, so a job
that stopped anywhere is simply started again with the same files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.operators.incremental import high_water_mark, replay_in_order
from strata.plans import gold, silver
from strata.plans.silver import DEFAULT_AS_OF
from strata.runs.ingest import ingest_extracts
from strata.runs.loads import LoadAudit, run_layer
from strata.sources import extracts, schemas
from strata.sources.extracts import CUSTOMER_EXTRACT
from strata.sources.tables import read_source
from strata.sources.warehouse import Warehouse

STAGE = extracts.lineage_layout(CUSTOMER_EXTRACT).name


def refresh_steps(warehouse: Warehouse, lines: DataFrame, as_of: dt.datetime) -> list[tuple[str, str, Callable[[], int]]]:
    """The layer and table that each step writes, and the step, which returns its rows."""
    def stage() -> int:
        # Bad lines are set aside and rejected files reported by file; files that are staged already are left out.
        return ingest_extracts(warehouse, lines, CUSTOMER_EXTRACT, layer="staging", once_per_file=True).accepted_rows

    def append() -> int:
        # All new rows come in one commit and raise the mark, so a repeated step finds none.
        mark = high_water_mark(warehouse.read("bronze", "crm_cust_info"), "cst_create_date")
        new = replay_in_order(mark, warehouse.read("staging", STAGE), "file_name", "cst_create_date")
        return warehouse.append("bronze", "crm_cust_info", new, schemas.CRM_CUST_INFO)

    def cleanse() -> int:
        customers = silver.silver_customers(warehouse.read("bronze", "crm_cust_info"), as_of)
        return warehouse.publish("silver", "silver_customers", customers, schemas.SILVER_CUSTOMERS, enforce_lengths=True).rows

    def publish() -> int:
        dimension = gold.dim_customers(*(warehouse.read("silver", name) for name in (
            "silver_customers", "silver_demographics", "silver_locations")))
        return warehouse.publish("gold", "dim_customers", dimension, schemas.DIM_CUSTOMERS, enforce_lengths=True).rows

    return [("staging", STAGE, stage), ("bronze", "crm_cust_info", append),
            ("silver", "silver_customers", cleanse), ("gold", "dim_customers", publish)]


def refresh_customers(warehouse: Warehouse, lines: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, int]:
    """Stage customer files, append their new rows to bronze, rebuild silver and publish the dimension.

    Returns the rows written by table; each is also in the audit table.
    """
    audit, rows = LoadAudit(warehouse), {}
    for layer, table, step in refresh_steps(warehouse, lines, as_of):
        rows |= run_layer(audit, layer, [(table, step)])
    return rows


def refresh_customers_from_files(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                                 warehouse: Warehouse | None = None) -> DataFrame:
    """The customer dimension after the delivered customer files, as a later session reads it."""
    wh = warehouse or Warehouse.create(spark, "customer_refresh")
    if not wh.exists("bronze", "crm_cust_info"):
        wh.publish("bronze", "crm_cust_info", read_source(spark, source_dir, "crm_cust_info"),
                   schemas.CRM_CUST_INFO, enforce_lengths=True)
    for layout in (schemas.SILVER_DEMOGRAPHICS, schemas.SILVER_LOCATIONS):
        source, build = silver.SILVER_BUILDS[layout.name]
        wh.publish("silver", layout.name, build(read_source(spark, source_dir, source), as_of), layout, enforce_lengths=True)
    refresh_customers(wh, read_source(spark, source_dir, "extract_lines"), as_of)
    return spark.newSession().table(wh.qualified("gold", "dim_customers"))
