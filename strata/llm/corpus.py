"""Helpers that the corpus operators share: words, row numbers, stored tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.workspace import ensure_checkpoint_dir, new_run_folder, remove_made

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"
SPACE_CHARS = " \t\n\x0b\x0c\r"

ROW = "_row"

_folders: list[str] = []


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later jobs read the files instead of repeating the work, also after
    executors are lost.
    """
    path = new_run_folder(df.sparkSession, purpose)
    _folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_folders() -> list[str]:
    """The folders that this process stored tables in and hasn't removed."""
    return list(_folders)


def remove_stored(spark: SparkSession, folders: Iterable[str]) -> None:
    """Remove stored tables that no result needs any more; folders of other processes stay."""
    for folder in folders:
        if folder in _folders:
            remove_made(spark, folder)
            _folders.remove(folder)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` in the shared checkpoint folder, for whole texts that only the
    running job needs: Spark can remove them once nothing refers to them
    (``spark.cleaner.referenceTracking.cleanCheckpoints``)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, an empty array if it has none or is NULL."""
    trimmed = F.btrim(text_or_empty(text), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, for use in expressions
    that refer to it many times."""
    return F.element_at(F.transform(F.array(value), body), 1)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a fixed number for each row, so that decisions on rows
    can be joined back even where ids are missing or repeated."""
    return checkpointed(docs.withColumn(ROW, F.monotonically_increasing_id()))
