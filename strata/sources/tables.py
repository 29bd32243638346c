"""Reading source tables.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``.
Columns are bound by name to the declared layout, so extra columns are
pruned at the scan and a missing column fails early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table, restricted to its declared columns when it has a layout."""
    df = spark.read.parquet(table_path(source_dir, name))
    layout = schemas.BRONZE.get(name)
    if layout is None:
        return df
    return df.select(*[df[c.name].cast(c.type).alias(c.name) for c in layout.columns])
