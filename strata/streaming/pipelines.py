"""Structured Streaming versions of the warehouse loads.

Each pipeline reads a stream, applies the same row rules as the batch
loads and writes with a checkpoint, so a restart neither loses nor repeats
input.  Row-level rules (sales cleansing, key lookups) use append-mode file
sinks, which are exactly-once.  Keyed upserts run per micro-batch in
``foreachBatch`` and write a new table version each time; replaying a batch
after a failure recomputes the same version, so those sinks are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions import breaks_sales_identity, fold
from strata.operators.dedup import latest_per_key
from strata.operators.incremental import latest_changes, merge_upsert, refresh_latest
from strata.plans.checks import bad_raw_due_date, ordered_too_late
from strata.plans.silver import cleanse_customers, cleanse_sales
from strata.sources import schemas
from strata.sources.extracts import CUSTOMER_EXTRACT, number_lines
from strata.sources.schemas import Layout
from strata.sources.tables import table_path
from strata.sources.warehouse import Warehouse

# --- sources ---------------------------------------------------------------------


def table_stream(spark: SparkSession, source_dir: str, name: str, layout: Layout | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """A source table read as a stream of its files.  A table stored as a
    single file is streamed through a filter on its parent folder."""
    path = table_path(source_dir, name)
    schema = (layout.struct if layout is not None else spark.read.parquet(path).schema)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
    return reader.parquet(path)


def extract_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 500,
                        file_name_pattern: str = r"(source_[^/]+/[^/]+)$") -> DataFrame:
    """Lines of the extract files that land in a folder.

    Returns file_name (taken from the decoded file URI by
    ``file_name_pattern``, then URL-decoded, so a name may be an encoded
    folder name), block and line, for ``extracts.number_lines``.  A file's
    lines all arrive in one micro-batch.  Files that wait together share one,
    since a batch costs seconds however small its files are.
    """
    root = landing_dir.rstrip("/") + "/"
    lines = (spark.readStream.option("recursiveFileLookup", True)
             .option("maxFilesPerTrigger", files_per_batch).option("lineSep", "\n").text(root))
    path = F.url_decode(F.col("_metadata.file_path"))
    return lines.select(F.url_decode(F.regexp_extract(path, file_name_pattern, 1)).alias("file_name"),
                        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


# --- sinks -----------------------------------------------------------------------


def append_files(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append to a Parquet folder with Spark's exactly-once file sink and
    process everything available."""
    return (df.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())


def for_each_batch(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "append") -> StreamingQuery:
    return (df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .outputMode(output_mode).trigger(availableNow=True).start())


# --- pipelines -------------------------------------------------------------------


def silver_sales_stream(sales: DataFrame) -> DataFrame:
    """Sales lines cleansed one by one; stamped with the micro-batch time."""
    return sales.select(*cleanse_sales(sales),
                        F.current_timestamp().cast("timestamp_ntz").alias("dwh_create_date"))


def fact_sales_stream(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleansed sales lines with surrogate keys from static dimensions."""
    clean = sales.select(*cleanse_sales(sales))
    product_keys = products.select(fold("product_number").alias("_product_match"), "product_key")
    customer_keys = customers.select(F.col("customer_id").alias("_customer_match"), "customer_key")
    joined = (clean.join(product_keys, fold("sls_prd_key") == F.col("_product_match"), "left")
              .join(customer_keys, F.col("sls_cust_id") == F.col("_customer_match"), "left"))
    return joined.select(
        F.col("sls_ord_num").alias("order_number"), "product_key", "customer_key",
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("ship_date"),
        F.col("sls_due_dt").alias("due_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"))


def sales_violation_counts(sales: DataFrame) -> DataFrame:
    """Running counts of three sales rules: raw due dates out of range,
    orders after ship or due date, and broken sales identities.  A global
    aggregate: its state is three numbers."""
    clean = sales.select(bad_raw_due_date().alias("_raw_due"), *cleanse_sales(sales))
    return clean.agg(
        F.count_if("_raw_due").alias("raw_due_date"),
        F.count_if(ordered_too_late()).alias("date_order"),
        F.count_if(breaks_sales_identity("sls_sales", "sls_quantity", "sls_price")).alias("sales_identity"))


def latest_customers_handler(warehouse: Warehouse, table: str = "customer_latest"):
    """foreachBatch handler keeping the newest cleansed record per id."""
    ties = list(schemas.CRM_CUST_INFO.names[1:6])

    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = cleanse_customers(batch)
        if warehouse.exists("silver", table):
            merged = refresh_latest(warehouse.read("silver", table), incoming, "cst_id",
                                    "cst_create_date", ties)
        else:
            merged = latest_per_key(incoming, ["cst_id"], "cst_create_date", ties)
        warehouse.publish("silver", table, merged, schemas.CRM_CUST_INFO)
    return handle


def contact_changes_handler(warehouse: Warehouse, base_table: str = "cust_contacts_base",
                            changes_table: str = "contact_latest_changes",
                            target_table: str = "cust_contacts"):
    """foreachBatch handler: fold the batch into the newest change per key
    (order of arrival does not matter) and republish the contact table as
    the base table upserted with those changes."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = latest_changes(batch, "customerid", "updatedate")
        keyed = incoming.filter(F.col("customerid").isNotNull())
        unkeyed = incoming.filter(F.col("customerid").isNull()).withColumn(
            "_batch", F.lit(batch_id).cast("bigint"))
        if warehouse.exists("staging", changes_table):
            state = warehouse.read("staging", changes_table)
            current = state.filter(F.col("customerid").isNotNull()).drop("_batch")
            earlier_unkeyed = state.filter(F.col("customerid").isNull() & (F.col("_batch") != batch_id))
            merged = refresh_latest(current, keyed, "customerid", "updatedate")
            state_new = (merged.withColumn("_batch", F.lit(None).cast("bigint"))
                         .unionByName(earlier_unkeyed).unionByName(unkeyed))
        else:
            state_new = keyed.withColumn("_batch", F.lit(None).cast("bigint")).unionByName(unkeyed)
        warehouse.publish("staging", changes_table, state_new)
        changes = warehouse.read("staging", changes_table).drop("_batch")
        result = merge_upsert(warehouse.read("bronze", base_table), changes, "customerid",
                              ["name", "email", "updatedate"], check=False)
        warehouse.publish("bronze", target_table, result, schemas.CUST_CONTACTS)
    return handle


def customer_append_handler(warehouse: Warehouse):
    """foreachBatch handler applying the high-water-mark append to each
    micro-batch; a replayed batch appends nothing the second time."""
    from strata.runs.incremental import load_customer_batch

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_customer_batch(warehouse, batch)
    return handle


def extract_files_handler(warehouse: Warehouse):
    """foreachBatch handler ingesting whole extract files.  A replayed batch
    adds only what its first try did not store."""
    from strata.runs.ingest import ingest_extracts

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_extracts(warehouse, number_lines(batch), CUSTOMER_EXTRACT, once_per_file=True)
    return handle


__all__ = [
    "append_files", "contact_changes_handler", "customer_append_handler",
    "extract_file_stream", "extract_files_handler", "fact_sales_stream", "for_each_batch",
    "latest_customers_handler", "sales_violation_counts", "silver_sales_stream", "table_stream",
]
