"""Parsing raw CSV extract lines into typed rows.

Extract files arrive as text lines ``(file_name, line_no, line)``.  Line 1
is a header; empty lines are skipped; every other line is split at each
comma (quotes are ordinary characters) and an empty field is NULL.  A line
is *bad* when its field count is wrong, a number or date does not parse, or
text is longer than declared.  A file with more than ``max_bad_lines`` bad
lines is rejected whole.

Everything is a column expression over one line, so parsing runs inside
whole-stage code generation; the only shuffle is the per-file count of bad
lines, which aggregates before it moves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources import schemas
from strata.sources.schemas import Layout
from strata.sources.workspace import written

REASON_FIELD_COUNT = "field_count"
REASON_BAD_VALUE = "bad_value"

STATUS_LOADED = "loaded"
STATUS_REJECTED = "rejected"

INTEGER_TEXT = r"^-?[0-9]+\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


@dataclass(frozen=True)
class ExtractFormat:
    """One kind of extract file: which files, and the layout they bind to."""
    kind: str
    file_prefix: str
    layout: Layout
    max_bad_lines: int = 10


CUSTOMER_EXTRACT = ExtractFormat("customers", "source_crm/cust_info_", schemas.CRM_CUST_INFO)
SALES_EXTRACT = ExtractFormat("sales", "source_crm/sales_details_", schemas.CRM_SALES_DETAILS)
EXTRACT_FORMATS = (CUSTOMER_EXTRACT, SALES_EXTRACT)


def number_lines(lines: DataFrame) -> DataFrame:
    """``lines`` of whole text files with their ``line_no``, from 1 in each file.

    ``lines`` comes straight from a text source, with file_name, line and
    block: where the part of the file starts that the line was read with.
    Spark reads a part's lines in order, so a line's number is its place in
    its part plus the lines of the parts before.
    """
    placed = written(lines.withColumn("place", F.monotonically_increasing_id()), "placed_lines")
    parts = placed.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("file_name", "block",
                          (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return (placed.join(shifts, ["file_name", "block"])
            .select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line"))


def _parsed(value: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return F.when(value.rlike(INTEGER_TEXT), value.try_cast(data_type))
    if isinstance(data_type, T.DateType):
        return F.when(value.rlike(DATE_TEXT), F.try_to_date(value, "yyyy-MM-dd"))
    if isinstance(data_type, T.TimestampNTZType):
        return F.when(value.rlike(TIMESTAMP_TEXT), value.try_cast(data_type))
    return value


def _fits(value: Column, parsed: Column, column: schemas.Column) -> Column:
    """Empty (NULL) fields always fit; others must parse and respect lengths."""
    if isinstance(column.type, T.StringType):
        ok = F.length(value) <= column.max_length if column.max_length else F.lit(True)
    else:
        ok = parsed.isNotNull()
    return value.isNull() | ok


def with_parsed_text(df: DataFrame, text: Column, layout: Layout) -> DataFrame:
    """``df`` with ``reason`` and the typed columns of ``layout``, from one comma-separated line per row.

    ``reason`` is NULL for a good line, else ``field_count`` or ``bad_value``.
    A typed column is NULL where the field is empty or does not parse.  Every
    step builds on columns of the step before, so a line is split once and a
    field is parsed once.
    """
    cols, kept = layout.columns, df.columns
    values, parsed = [f"_value_{i}" for i in range(len(cols))], [f"_parsed_{i}" for i in range(len(cols))]
    fields = df.select(*kept, F.split(text, ",", -1).alias("_fields"))
    raw = fields.select(*kept, F.size("_fields").alias("_n"),
                        *[F.try_element_at("_fields", F.lit(i + 1)).alias(v) for i, v in enumerate(values)])
    filled = raw.select(*kept, "_n", *[F.nullif(F.col(v), F.lit("")).alias(v) for v in values])
    typed = filled.select(*kept, "_n", *values,
                          *[_parsed(F.col(v), c.type).cast(c.type).alias(p) for v, p, c in zip(values, parsed, cols)])
    values_ok = F.lit(True)
    for v, p, c in zip(values, parsed, cols):
        values_ok = values_ok & _fits(F.col(v), F.col(p), c)
    reason = (F.when(F.col("_n") != len(cols), F.lit(REASON_FIELD_COUNT))
              .when(~values_ok, F.lit(REASON_BAD_VALUE)))
    return typed.select(*kept, reason.alias("reason"), *[F.col(p).alias(c.name) for p, c in zip(parsed, cols)])


def parse_lines(lines: DataFrame, fmt: ExtractFormat, strip_carriage_return: bool = True) -> DataFrame:
    """Every line of the format's files with its verdict.

    Output: file_name, line_no, line, is_data, is_bad, reason (NULL for good
    lines) and the layout's typed columns (NULL on bad lines).
    """
    mine = lines.filter(F.col("file_name").startswith(fmt.file_prefix))
    line = F.col("line")
    text = F.regexp_replace(line, r"\r\z", "") if strip_carriage_return else line
    is_data = (F.col("line_no") != 1) & (F.col("_text") != "")
    told = mine.select("file_name", "line_no", "line", text.alias("_text")).withColumn("is_data", is_data)
    out = with_parsed_text(told, F.col("_text"), fmt.layout).drop("_text")
    return (out.withColumn("reason", F.when(F.col("is_data"), F.col("reason")))
            .withColumn("is_bad", F.col("reason").isNotNull()))


def file_summary(parsed: DataFrame, fmt: ExtractFormat) -> DataFrame:
    """Per file: kind, data_lines, bad_lines, loaded_lines, status."""
    stats = parsed.groupBy("file_name").agg(
        F.count_if("is_data").alias("data_lines"),
        F.count_if("is_bad").alias("bad_lines"))
    rejected = F.col("bad_lines") > fmt.max_bad_lines
    return stats.select(
        "file_name", F.lit(fmt.kind).alias("kind"),
        F.col("data_lines").cast("bigint").alias("data_lines"),
        F.col("bad_lines").cast("bigint").alias("bad_lines"),
        F.when(rejected, F.lit(0)).otherwise(F.col("data_lines") - F.col("bad_lines"))
        .cast("bigint").alias("loaded_lines"),
        F.when(rejected, F.lit(STATUS_REJECTED)).otherwise(F.lit(STATUS_LOADED)).alias("status"))


def accepted_rows(parsed: DataFrame, summary: DataFrame, fmt: ExtractFormat) -> DataFrame:
    """Good lines of files that were not rejected, as typed rows with their
    file name and line number."""
    rejected = summary.filter(F.col("status") == STATUS_REJECTED).select("file_name")
    good = parsed.filter(F.col("is_data") & ~F.col("is_bad"))
    return good.join(rejected, "file_name", "left_anti").select(
        "file_name", "line_no", *fmt.layout.names)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Bad lines as stored, with the reason."""
    return parsed.filter("is_bad").select("file_name", "line_no", "line", "reason")


def lineage_layout(fmt: ExtractFormat) -> Layout:
    """Rows of the format with their source file and line number, a table of its own."""
    lineage = (schemas.Column("file_name", T.StringType()), schemas.Column("line_no", T.LongType()))
    return Layout(f"{fmt.layout.name}_extracts", (*lineage, *fmt.layout.columns))
