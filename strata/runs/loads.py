"""Full loads of the warehouse: bronze from CSV extracts, silver from
bronze, gold from silver, with an audit row per table and per layer.

Every table is replaced by writing a new version and repointing the table
only after the write succeeded.  A failing table raises at once; tables
published earlier in the run stay published and later ones are not written.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import as_timestamp_ntz
from strata.operators.quality import summarize
from strata.plans import checks
from strata.plans.gold_views import publish_star_views
from strata.plans import silver as silver_plans
from strata.plans.silver import DEFAULT_AS_OF
from strata.runs.incremental import refresh_silver_customers
from strata.runs.layers import star_steps
from strata.sources import schemas
from strata.sources.extracts import with_parsed_text
from strata.sources.schemas import Layout
from strata.sources.tables import read_source
from strata.sources.warehouse import Warehouse

MAX_BAD_ROWS = 10
AUDIT_TABLE = "load_log"
REJECTED_TABLE = "rejected_rows"
CHECKS_TABLE = "quality_checks"

STATUS_SUCCESS = "success"
STATUS_FAILED = "failed"

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("seconds", T.DoubleType()),
])


class LoadError(RuntimeError):
    """A table failed to load; earlier tables of the run stay published."""


@dataclass
class LoadAudit:
    """Collects one row per table and per layer and appends them to the
    warehouse's audit table (a handful of rows per run)."""
    warehouse: Warehouse
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    rows: list = field(default_factory=list)

    def record(self, layer: str, table: str | None, rows: int | None, status: str,
               error: str | None, started_at: dt.datetime, seconds: float) -> None:
        self.rows.append((self.run_id, layer, table, rows, status, error, started_at, float(seconds)))

    def flush(self) -> None:
        if not self.rows:
            return
        df = self.warehouse.spark.createDataFrame(self.rows, AUDIT_SCHEMA)
        if self.warehouse.exists("audit", AUDIT_TABLE):
            self.warehouse.append("audit", AUDIT_TABLE, df)
        else:
            self.warehouse.publish("audit", AUDIT_TABLE, df)
        self.rows = []

    def run_rows(self) -> DataFrame:
        """This run's audit rows as stored."""
        log = self.warehouse.read("audit", AUDIT_TABLE)
        return log.filter(F.col("run_id") == self.run_id).drop("run_id")


def run_layer(audit: LoadAudit, layer: str, steps) -> dict[str, int]:
    """Run ``(table, callable -> rows)`` steps in order, auditing each, and
    stop at the first failure after recording it."""
    layer_start = dt.datetime.now()
    clock = time.monotonic()
    results: dict[str, int] = {}
    try:
        for table, step in steps:
            started = dt.datetime.now()
            t0 = time.monotonic()
            try:
                rows = step()
            except Exception as exc:
                audit.record(layer, table, None, STATUS_FAILED, f"{type(exc).__name__}: {exc}",
                             started, time.monotonic() - t0)
                audit.record(layer, None, sum(results.values()), STATUS_FAILED,
                             f"stopped at {table}", layer_start, time.monotonic() - clock)
                raise LoadError(f"{layer} load stopped at table {table}: {exc}") from exc
            results[table] = rows
            audit.record(layer, table, rows, STATUS_SUCCESS, None, started, time.monotonic() - t0)
        audit.record(layer, None, sum(results.values()), STATUS_SUCCESS, None, layer_start,
                     time.monotonic() - clock)
    finally:
        audit.flush()
    return results


def read_extract(spark: SparkSession, path: str, in_parts: bool = False) -> DataFrame:
    """Lines of a comma-separated extract file (or folder of files) without
    the first line of each file, its header whatever it says, and empty lines.

    The separator is a character that text never holds, so a line stays
    whole; a file that holds it all the same fails.  Returns ``file_name``
    (the full path) and ``line``.  With ``in_parts`` the files of a folder are
    parts of one file, which has the folder's name.
    """
    lines = (spark.read.schema("line string").option("header", True).option("sep", "\x01").option("quote", "")
             .option("mode", "FAILFAST").csv(path))
    file = F.col("_metadata.file_path")
    name = F.regexp_replace(file, "/[^/]*$", "") if in_parts else file
    return lines.select(name.alias("file_name"), "line").filter(F.col("line") != "")


def load_bronze_table(warehouse: Warehouse, path: str, layout: Layout,
                      max_bad_rows: int = MAX_BAD_ROWS, in_parts: bool = False) -> int:
    """Load one extract into its bronze table.

    Fields bind by position to the declared types; a row with a wrong field
    count, an unparsable value or overlong text is set aside, with its file
    and the version that the load wrote.  If one file has more than
    ``max_bad_rows`` of them, that version is not published and the load
    fails.  Without bad rows the files are read once.  With ``in_parts`` the
    files of a folder count as one.
    """
    parsed = with_parsed_text(read_extract(warehouse.spark, path, in_parts), F.col("line"), layout)
    seen = Observation(f"bad_{layout.name}_{uuid.uuid4().hex[:6]}")
    observed = parsed.observe(seen, F.count_if(F.col("reason").isNotNull()).alias("bad"))
    staged = warehouse.write_version("bronze", layout.name,
                                     observed.filter(F.col("reason").isNull()), layout, enforce_lengths=True)
    if seen.get.get("bad"):
        rejected = parsed.filter(F.col("reason").isNotNull()).select(
            F.lit(layout.name).alias("table_name"), F.lit(staged.location.rsplit("/", 1)[1]).alias("version"),
            "file_name", "line", "reason")
        warehouse.append("bronze", REJECTED_TABLE, rejected)
        worst = rejected.groupBy("file_name").agg(F.count(F.lit(1)).alias("bad")).orderBy(F.desc("bad")).first()
        if worst["bad"] > max_bad_rows:
            raise LoadError(f"{worst['file_name']}: {worst['bad']} rows do not fit {layout.name} "
                            f"(at most {max_bad_rows} allowed)")
    return warehouse.commit(staged).rows


def extract_path(extract_dir: str, table: str) -> str:
    return f"{extract_dir.rstrip('/')}/{table}.csv"


def load_bronze(warehouse: Warehouse, extract_dir: str, audit: LoadAudit | None = None,
                max_bad_rows: int = MAX_BAD_ROWS, in_parts: bool = False) -> dict[str, int]:
    """Fully refresh the six bronze tables from ``<extract_dir>/<table>.csv``,
    CRM first; stop and raise at the first failing table.  With ``in_parts``
    each of these is a folder that holds one extract in parts."""
    audit = audit or LoadAudit(warehouse)
    steps = [(layout.name,
              (lambda layout=layout: load_bronze_table(
                  warehouse, extract_path(extract_dir, layout.name), layout, max_bad_rows, in_parts)))
             for layout in schemas.BRONZE_LOAD_ORDER]
    return run_layer(audit, "bronze", steps)


def load_silver(warehouse: Warehouse, bronze: dict[str, DataFrame] | None = None,
                as_of: dt.datetime = DEFAULT_AS_OF, audit: LoadAudit | None = None) -> dict[str, int]:
    """Fully refresh the six silver tables from bronze (the warehouse's
    bronze tables unless given); stop and raise at the first failure."""
    audit = audit or LoadAudit(warehouse)

    def source(name: str) -> DataFrame:
        return bronze[name] if bronze is not None else warehouse.read("bronze", name)

    steps = []
    for layout in schemas.SILVER_LOAD_ORDER:
        bronze_name, build = silver_plans.SILVER_BUILDS[layout.name]
        steps.append((layout.name, (lambda layout=layout, b=bronze_name, build=build:
                                    warehouse.publish("silver", layout.name,
                                                      build(source(b), as_of), layout).rows)))
    return run_layer(audit, "silver", steps)


def publish_gold(warehouse: Warehouse, audit: LoadAudit | None = None) -> dict[str, int]:
    """Publish both dimensions and the fact from the warehouse's silver, as
    one unit: after a failure all three tables are the old ones."""
    silver_tables = {layout.name: warehouse.read("silver", layout.name)
                     for layout in schemas.SILVER_LOAD_ORDER}
    return run_layer(audit or LoadAudit(warehouse), "gold", star_steps(warehouse, silver_tables))


def run_checks(warehouse: Warehouse, as_of: dt.datetime = DEFAULT_AS_OF) -> int:
    """Run the nineteen checks over the published tables and store the
    results in the audit layer."""
    tables = {layout.name: warehouse.read("silver", layout.name)
              for layout in schemas.SILVER_LOAD_ORDER}
    for name in ("dim_customers", "dim_product", "fact_sales"):
        tables[name] = warehouse.read("gold", name)
    tables["crm_sales_details"] = warehouse.read("bronze", "crm_sales_details")
    results = summarize(checks.standard_checks(as_of), tables).withColumn(
        "checked_at", as_timestamp_ntz(dt.datetime.now()))
    return warehouse.publish("audit", CHECKS_TABLE, results).rows


def refresh_warehouse(warehouse: Warehouse, extract_dir: str,
                      as_of: dt.datetime = DEFAULT_AS_OF, in_parts: bool = False) -> list[tuple[str, str, int]]:
    """Bronze load, silver load, gold publish and quality checks, in order.
    Returns ``(layer, table, rows)`` for every table written."""
    audit = LoadAudit(warehouse)
    out = [("bronze", t, n) for t, n in load_bronze(warehouse, extract_dir, audit, in_parts=in_parts).items()]
    out += [("silver", t, n) for t, n in load_silver(warehouse, None, as_of, audit).items()]
    out += [("gold", t, n) for t, n in publish_gold(warehouse, audit).items()]
    run_checks(warehouse, as_of)
    return out


# -- runnable over a folder of source tables ------------------------------------

def _counts_frame(spark: SparkSession, counts: dict[str, int], count_name: str) -> DataFrame:
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField(count_name, T.LongType())])
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], schema)


def load_silver_from_tables(spark: SparkSession, source_dir: str,
                            as_of: dt.datetime = DEFAULT_AS_OF,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Load the six silver tables from the bronze source tables; one row per
    silver table with the rows written."""
    wh = warehouse or Warehouse.create(spark, "load_silver")
    bronze = {layout.name: read_source(spark, source_dir, layout.name)
              for layout in schemas.BRONZE_LOAD_ORDER}
    return _counts_frame(spark, load_silver(wh, bronze, as_of), "rows_written")


def publish_gold_from_tables(spark: SparkSession, source_dir: str,
                             as_of: dt.datetime = DEFAULT_AS_OF,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Load silver from the bronze source tables, then publish the star
    schema; one row per gold table with its rows."""
    wh = warehouse or Warehouse.create(spark, "publish_gold")
    bronze = {layout.name: read_source(spark, source_dir, layout.name)
              for layout in schemas.BRONZE_LOAD_ORDER}
    load_silver(wh, bronze, as_of)
    return _counts_frame(spark, publish_gold(wh), "rows")


def publish_gold_views(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the star schema as views, then add a customer batch to silver.

    One row per view with its rows before and after, each counted by a new session.
    """
    wh = warehouse or Warehouse.create(spark, "gold_views")
    load_silver(wh, {layout.name: read_source(spark, source_dir, layout.name) for layout in schemas.BRONZE_LOAD_ORDER}, as_of)
    views = publish_star_views(wh)

    def count() -> list[int]:
        later = spark.newSession()
        return [later.table(wh.qualified("gold", view)).count() for view in views]

    before = count()
    refresh_silver_customers(wh, read_source(spark, source_dir, "crm_cust_batch"), as_of)
    return spark.createDataFrame(list(zip(views, before, count())), "view_name string, rows_before bigint, rows_after bigint")
