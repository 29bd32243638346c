"""Runnable extract ingestion over the ``extract_lines`` source table.

``ingest_extracts`` is the load step: it parses one kind of extract file,
appends the accepted rows (with their file and line) to the bronze table,
sets bad lines aside in a quarantine table and records a per-file summary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.incremental import high_water_mark, replay_in_order
from strata.sources import extracts
from strata.sources.extracts import CUSTOMER_EXTRACT, EXTRACT_FORMATS, SALES_EXTRACT, ExtractFormat
from strata.sources.tables import read_source
from strata.sources.warehouse import Warehouse
from strata.sources.workspace import written

QUARANTINE_TABLE = "quarantine_lines"
SUMMARY_TABLE = "extract_files"


@dataclass
class IngestResult:
    accepted_rows: int
    bad_lines: int
    rejected_files: int


def ingest_extracts(warehouse: Warehouse, lines: DataFrame, fmt: ExtractFormat,
                    strip_carriage_return: bool = True, layer: str = "bronze",
                    once_per_file: bool = False) -> IngestResult:
    """Parse ``lines`` of one extract kind, once, and load them.

    Accepted rows go to ``<layer>.<table>_extracts`` with their file name and
    line number; bad lines of every file (rejected or not) go to the
    quarantine table; the per-file summary goes to the audit layer.

    A file sent again is loaded again, judged on its new lines.  With
    ``once_per_file`` each table takes only files that it doesn't hold yet,
    so a delivery that was interrupted can be repeated.
    """
    parsed = written(extracts.parse_lines(lines, fmt, strip_carriage_return), "parsed_lines")
    summary = written(extracts.file_summary(parsed, fmt), "parsed_files")

    def add(layer: str, table: str, rows: DataFrame, layout=None) -> int:
        if once_per_file and warehouse.exists(layer, table):
            files = [r["file_name"] for r in summary.select("file_name").collect()]
            held = warehouse.read(layer, table).filter(F.col("file_name").isin(files)).select("file_name").distinct()
            rows = rows.filter(~F.col("file_name").isin([r["file_name"] for r in held.collect()]))
        return warehouse.append(layer, table, rows, layout)

    add("audit", SUMMARY_TABLE, summary)
    layout = extracts.lineage_layout(fmt)
    loaded = add(layer, layout.name, extracts.accepted_rows(parsed, summary, fmt), layout)
    bad = add(layer, QUARANTINE_TABLE, extracts.bad_lines(parsed))
    rejected = summary.filter(summary.status == extracts.STATUS_REJECTED).count()
    return IngestResult(loaded, bad, rejected)


def _extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "extract_lines")


def ingest_customer_extracts(spark: SparkSession, source_dir: str,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Typed customer rows from the raw customer extract files."""
    wh = warehouse or Warehouse.create(spark, "ingest_customers")
    ingest_extracts(wh, _extract_lines(spark, source_dir), CUSTOMER_EXTRACT)
    return wh.read("bronze", extracts.lineage_layout(CUSTOMER_EXTRACT).name)


def ingest_sales_extracts(spark: SparkSession, source_dir: str,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Typed sales lines from the raw sales extract files."""
    wh = warehouse or Warehouse.create(spark, "ingest_sales")
    ingest_extracts(wh, _extract_lines(spark, source_dir), SALES_EXTRACT)
    return wh.read("bronze", extracts.lineage_layout(SALES_EXTRACT).name)


def ingest_customer_extracts_lf(spark: SparkSession, source_dir: str,
                                warehouse: Warehouse | None = None) -> DataFrame:
    """Customer extract files split at line feeds only, as a staging load
    reads them: a carriage return stays in the last field."""
    wh = warehouse or Warehouse.create(spark, "stage_customers")
    parsed = extracts.parse_lines(_extract_lines(spark, source_dir), CUSTOMER_EXTRACT,
                                  strip_carriage_return=False)
    summary = extracts.file_summary(parsed, CUSTOMER_EXTRACT)
    rows = extracts.accepted_rows(parsed, summary, CUSTOMER_EXTRACT)
    layout = extracts.lineage_layout(CUSTOMER_EXTRACT)
    table = f"stg_{layout.name}"
    wh.publish("staging", table, rows, layout)
    return wh.read("staging", table)


def _ingest_all(spark: SparkSession, source_dir: str, warehouse: Warehouse | None) -> Warehouse:
    wh = warehouse or Warehouse.create(spark, "ingest")
    lines = _extract_lines(spark, source_dir)
    for fmt in EXTRACT_FORMATS:
        ingest_extracts(wh, lines, fmt)
    return wh


def quarantine_bad_lines(spark: SparkSession, source_dir: str,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Every malformed extract line with its file, line number and reason."""
    return _ingest_all(spark, source_dir, warehouse).read("bronze", QUARANTINE_TABLE)


def ingest_extract_summary(spark: SparkSession, source_dir: str,
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Per extract file: data lines, bad lines, lines loaded and status."""
    return _ingest_all(spark, source_dir, warehouse).read("audit", SUMMARY_TABLE)


PROGRESS_TABLE = "applied_extract_files"
REPLAY_TABLE = "replayed_lines"


def replay_customer_files(warehouse: Warehouse, lines: DataFrame) -> int:
    """Apply customer extract files to bronze customers one after another
    in file name order with the high-water-mark rule.

    Files already recorded as applied are skipped, so a restart resumes
    after the last applied file.  The appended lines are recorded with
    their file and line number; the append itself commits atomically.
    """
    parsed = extracts.parse_lines(lines, CUSTOMER_EXTRACT)
    summary = extracts.file_summary(parsed, CUSTOMER_EXTRACT)
    accepted = extracts.accepted_rows(parsed, summary, CUSTOMER_EXTRACT)
    if warehouse.exists("audit", PROGRESS_TABLE):
        done = warehouse.read("audit", PROGRESS_TABLE).select("file_name")
        accepted = accepted.join(done, "file_name", "left_anti")
    target = warehouse.read("bronze", CUSTOMER_EXTRACT.layout.name)
    mark = high_water_mark(target, "cst_create_date")
    appended = replay_in_order(mark, accepted, "file_name", "cst_create_date")
    staged = warehouse.write_version("audit", REPLAY_TABLE, appended,
                                     extracts.lineage_layout(CUSTOMER_EXTRACT))
    replayed = warehouse.commit(staged)
    warehouse.append("bronze", CUSTOMER_EXTRACT.layout.name,
                     warehouse.read("audit", REPLAY_TABLE), CUSTOMER_EXTRACT.layout)
    applied = summary.filter(F.col("status") == extracts.STATUS_LOADED).select("file_name")
    warehouse.append("audit", PROGRESS_TABLE, applied)
    return replayed.rows


def replay_customer_extract_files(spark: SparkSession, source_dir: str,
                                  warehouse: Warehouse | None = None) -> DataFrame:
    """Lines each customer extract file appended when the files are applied
    in order to the bronze customers."""
    wh = warehouse or Warehouse.create(spark, "replay")
    if not wh.exists("bronze", CUSTOMER_EXTRACT.layout.name):
        wh.publish("bronze", CUSTOMER_EXTRACT.layout.name,
                   read_source(spark, source_dir, CUSTOMER_EXTRACT.layout.name),
                   CUSTOMER_EXTRACT.layout)
    replay_customer_files(wh, _extract_lines(spark, source_dir))
    return wh.read("audit", REPLAY_TABLE)
