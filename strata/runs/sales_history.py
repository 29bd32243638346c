"""Sales lines that show each customer as they were when they ordered.

Four tables are kept from load to load: what customer and location loads said,
the customer periods that follow from it, and the sales lines with the period
of their order date.  All but the locations are dealt into parts by customer,
so a load rewrites only the parts of the customers it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import fold
from strata.operators.dedup import latest_per_key
from strata.plans import customer_history as history
from strata.plans.silver import cleanse_sales
from strata.sources import schemas
from strata.sources.parts import PartedTable
from strata.sources.tables import read_source
from strata.sources.warehouse import Warehouse

_LINE = ["order_number", "line_number"]


class SalesHistory:
    """The stored customer periods and sales lines of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        by_customer = {"dealt_by": ["customer_id"]}
        self.records = PartedTable(warehouse, "silver", schemas.CUSTOMER_RECORDS, ["customer_id", "load_date"],
                                   "cst_create_date", **by_customer)
        self.places = PartedTable(warehouse, "silver", schemas.CUSTOMER_PLACES, ["place", "located"], "located",
                                  dealt_by=["place"])
        self.periods = PartedTable(warehouse, "silver", schemas.CUSTOMER_PERIODS, ["customer_id", "start_date"],
                                   "start_date", **by_customer)
        self.lines = PartedTable(warehouse, "gold", schemas.HISTORICAL_SALES, _LINE, "load_date", **by_customer)

    def apply(self, customers: DataFrame | None = None, locations: DataFrame | None = None,
              sales: DataFrame | None = None) -> None:
        """Add what a load delivered of the three source tables.

        Loads may come in any order, or twice.  The tables switch together
        after all are written; on failure all stay as they were.
        """
        revisions = []
        if customers is not None or locations is not None:
            revisions, changed = self._revise_periods(customers, locations)
        else:
            changed = set()
        periods = revisions[-1] if revisions else None
        held = self.lines.locations()
        touched = changed & set(held)
        rows = []
        if sales is not None:
            incoming = _order_lines(sales)
            # A line may have belonged to another customer before, and so to another part.
            earlier = self.lines.read().join(incoming.select(*_LINE), _LINE, "left_semi")
            touched |= self.lines.parts_of(earlier.select("customer_id").unionByName(incoming.select("customer_id")))
            rows = [incoming]
        if touched:
            stored = self.lines.read(touched).drop("version_start", *history.ATTRIBUTES)
            for new in rows:
                stored = latest_per_key(stored.unionByName(new), _LINE, "load_date")
            described = history.as_ordered(stored, self.periods.read(touched, periods))
            revisions.append(self.lines.revise(touched, described))
        self.warehouse.commit_together([r.staged for r in revisions])

    def _revise_periods(self, customers, locations):
        """New revisions of records, places and periods, and the parts whose customers may have changed."""
        spark = self.warehouse.spark
        new_records = (history.customer_records(customers) if customers is not None
                       else spark.createDataFrame([], schemas.CUSTOMER_RECORDS.struct))
        new_places = (history.customer_places(locations) if locations is not None
                      else spark.createDataFrame([], schemas.CUSTOMER_PLACES.struct))
        renewed = self.records.parts_of(new_records)
        records = self.records.revise(renewed, history.newest_records(
            self.records.read(renewed).unionByName(new_records)))
        moved = self.places.parts_of(new_places)
        places = self.places.revise(moved, history.highest_countries(self.places.read(moved).unionByName(new_places)))
        relocated = self.records.read(revision=records).join(
            new_places.select("place"), fold("cst_key") == F.col("place"), "left_semi")
        changed = renewed | self.records.parts_of(relocated)
        periods = self.periods.revise(changed, history.customer_history(
            self.records.read(changed, records), self.places.read(revision=places)))
        return [records, places, periods], changed


def _order_lines(sales: DataFrame) -> DataFrame:
    """Cleansed sales lines under the names of the sales fact."""
    return sales.select("sls_line_num", "load_date", *cleanse_sales(sales)).select(
        F.col("sls_ord_num").alias("order_number"), F.col("sls_line_num").alias("line_number"),
        F.col("sls_prd_key").alias("product_number"), F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"), "load_date")


def customer_history(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Periods of unchanged marital status, gender and country per customer."""
    kept = SalesHistory(warehouse or Warehouse.create(spark, "customer_history"))
    kept.apply(read_source(spark, source_dir, "crm_cust_loads"), read_source(spark, source_dir, "erp_loc_loads"))
    return kept.periods.read()


def historical_fact_sales(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every sales line after all loads, with its customer as of the order date.  Loads are applied by date."""
    kept = SalesHistory(warehouse or Warehouse.create(spark, "sales_history"))
    tables = {"customers": "crm_cust_loads", "locations": "erp_loc_loads", "sales": "crm_sales_loads"}
    loads = {argument: read_source(spark, source_dir, name) for argument, name in tables.items()}
    dates = {argument: {r["load_date"] for r in table.select("load_date").distinct().collect()}  # one row per load
             for argument, table in loads.items()}
    for date in sorted(set().union(*dates.values())):
        kept.apply(**{argument: table.filter(F.col("load_date") == date)
                      for argument, table in loads.items() if date in dates[argument]})
    return kept.lines.read().drop("load_date")
