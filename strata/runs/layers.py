"""Runnable silver and gold jobs over a folder of bronze source tables.

Each job takes the session and the folder holding the raw tables, builds
its layer, publishes it into a warehouse (a fresh one unless given) and
returns the published table as read back from storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold, silver
from strata.plans.silver import DEFAULT_AS_OF
from strata.sources import schemas
from strata.sources.tables import read_source
from strata.sources.warehouse import Staged, Warehouse

SILVER_LAYOUTS = {layout.name: layout for layout in schemas.SILVER_LOAD_ORDER}


def _silver_frame(spark: SparkSession, source_dir: str, name: str, as_of: dt.datetime) -> DataFrame:
    bronze_name, build = silver.SILVER_BUILDS[name]
    return build(read_source(spark, source_dir, bronze_name), as_of)


def _publish_silver(spark: SparkSession, source_dir: str, name: str, as_of: dt.datetime,
                    warehouse: Warehouse | None) -> DataFrame:
    wh = warehouse or Warehouse.create(spark, name)
    wh.publish("silver", name, _silver_frame(spark, source_dir, name, as_of), SILVER_LAYOUTS[name])
    return wh.read("silver", name)


def silver_customers(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Cleaned customers, one row per id, written to the silver layer."""
    return _publish_silver(spark, source_dir, "silver_customers", as_of, warehouse)


def silver_products(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Product history with rebuilt validity, written to the silver layer."""
    return _publish_silver(spark, source_dir, "silver_products", as_of, warehouse)


def silver_sales(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 warehouse: Warehouse | None = None) -> DataFrame:
    """Sales lines with parsed dates and repaired amounts, written to silver."""
    return _publish_silver(spark, source_dir, "silver_sales", as_of, warehouse)


def silver_demographics(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Conformed ERP demographics, written to silver."""
    return _publish_silver(spark, source_dir, "silver_demographics", as_of, warehouse)


def silver_locations(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Conformed ERP locations, written to silver."""
    return _publish_silver(spark, source_dir, "silver_locations", as_of, warehouse)


def silver_categories(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """ERP categories copied into silver."""
    return _publish_silver(spark, source_dir, "silver_categories", as_of, warehouse)


class TablesOnDemand(dict):
    """Tables by name, each built when it is first asked for."""

    def __init__(self, builds: dict[str, Callable[[], DataFrame]]):
        super().__init__()
        self._builds = builds

    def add(self, name: str, build: Callable[[], DataFrame]) -> None:
        self._builds[name] = build

    def __missing__(self, name: str) -> DataFrame:
        self[name] = table = self._builds[name]()
        return table


def silver_frames(spark: SparkSession, source_dir: str,
                  as_of: dt.datetime = DEFAULT_AS_OF) -> TablesOnDemand:
    """The six silver builds as unwritten DataFrames."""
    return TablesOnDemand({name: partial(_silver_frame, spark, source_dir, name, as_of)
                           for name in silver.SILVER_BUILDS})


def star_steps(warehouse: Warehouse,
               silver_tables: dict[str, DataFrame]) -> list[tuple[str, Callable[[], int]]]:
    """The steps that publish both dimensions and the fact as one unit, to be run in order.

    All three are written first, the fact over the written dimensions.  The
    tables switch to them only at the end of the last step, so a failure
    leaves the old star whole.  Each step returns the rows of its table.
    """
    written: dict[str, Staged] = {}

    def write(layout: schemas.Layout, table: DataFrame) -> int:
        written[layout.name] = warehouse.write_version("gold", layout.name, table, layout)
        return written[layout.name].rows

    def customers() -> int:
        return write(schemas.DIM_CUSTOMERS, gold.dim_customers(
            silver_tables["silver_customers"], silver_tables["silver_demographics"], silver_tables["silver_locations"]))

    def products() -> int:
        return write(schemas.DIM_PRODUCT, gold.dim_product(
            silver_tables["silver_products"], silver_tables["silver_categories"]))

    def facts() -> int:
        read = warehouse.spark.read.parquet
        cust, prod = written["dim_customers"], written["dim_product"]
        rows = write(schemas.FACT_SALES, gold.fact_sales(
            silver_tables["silver_sales"], read(prod.location), read(cust.location),
            product_rows=prod.rows, customer_rows=cust.rows))
        warehouse.commit_together(list(written.values()))
        return rows

    return [("dim_customers", customers), ("dim_product", products), ("fact_sales", facts)]


def publish_star(warehouse: Warehouse, silver_tables: dict[str, DataFrame]) -> dict[str, int]:
    """Publish both dimensions and the fact as one unit; rows by table."""
    return {table: step() for table, step in star_steps(warehouse, silver_tables)}


def _star(spark: SparkSession, source_dir: str, as_of: dt.datetime,
          warehouse: Warehouse | None) -> Warehouse:
    wh = warehouse or Warehouse.create(spark, "gold")
    publish_star(wh, silver_frames(spark, source_dir, as_of))
    return wh


def dim_customers(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """The customer dimension, published as a gold table."""
    wh = warehouse or Warehouse.create(spark, "dim_customers")
    frames = silver_frames(spark, source_dir, as_of)
    wh.publish("gold", "dim_customers",
               gold.dim_customers(frames["silver_customers"], frames["silver_demographics"],
                                  frames["silver_locations"]), schemas.DIM_CUSTOMERS)
    return wh.read("gold", "dim_customers")


def dim_product(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                warehouse: Warehouse | None = None) -> DataFrame:
    """The product dimension, published as a gold table."""
    wh = warehouse or Warehouse.create(spark, "dim_product")
    frames = silver_frames(spark, source_dir, as_of)
    wh.publish("gold", "dim_product",
               gold.dim_product(frames["silver_products"], frames["silver_categories"]),
               schemas.DIM_PRODUCT)
    return wh.read("gold", "dim_product")


def fact_sales(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
               warehouse: Warehouse | None = None) -> DataFrame:
    """The sales fact, published with the dimensions it references."""
    return _star(spark, source_dir, as_of, warehouse).read("gold", "fact_sales")


def star_line_counts(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Fact lines by country, product line and order year."""
    wh = _star(spark, source_dir, as_of, warehouse)
    return gold.star_line_counts(wh.read("gold", "fact_sales"), wh.read("gold", "dim_customers"),
                                 wh.read("gold", "dim_product"))


def sales_by_category_month(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Sales amount, quantity and lines by product category and order month."""
    wh = _star(spark, source_dir, as_of, warehouse)
    return gold.sales_by_category_month(wh.read("gold", "fact_sales"), wh.read("gold", "dim_product"))
