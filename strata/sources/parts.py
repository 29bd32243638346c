"""Keyed tables that a load rewrites only in part.

The rows of a table are dealt by a hash of their key into a fixed number of
parts, each in a folder of its own.  A small catalog table lists the folders.
An upsert rewrites the parts that its keys fall into and then publishes a new
list, so readers see all of a load or nothing of it, and untouched files stay.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.sources.schemas import Layout
from strata.sources.warehouse import Staged, Warehouse
from strata.sources.workspace import new_run_folder, written

_LIST = "part int, parts int, location string"


@dataclass(frozen=True)
class Revision:
    """Parts that are written but not published: the folders of all parts, and the list to publish."""
    locations: dict[int, str]
    staged: Staged


class PartedTable:
    """A table of one row per ``keys``, of which the newest by ``version`` stays.

    Rows are dealt into parts by the columns ``dealt_by``, or else by their
    keys.  ``parts`` counts only when the table is new; later on the stored
    number holds.
    """

    def __init__(self, warehouse: Warehouse, layer: str, layout: Layout, keys: Sequence[str], version: str,
                 parts: int = 64, dealt_by: Sequence[str] | None = None):
        self.warehouse, self.layer, self.layout = warehouse, layer, layout
        self.keys, self.version, self._parts = list(keys), version, parts
        self.dealt_by = list(dealt_by or keys)
        self.list_name = f"{layout.name}_parts"

    def locations(self) -> dict[int, str]:
        """The folder of each part that has rows."""
        if not self.warehouse.exists(self.layer, self.list_name):
            return {}
        rows = self.warehouse.read(self.layer, self.list_name).collect()  # one row per part
        self._parts = rows[0]["parts"] if rows else self._parts
        return {r["part"]: r["location"] for r in rows}

    def _read(self, locations: Iterable[str]) -> DataFrame:
        spark, paths = self.warehouse.spark, list(locations)
        if not paths:
            return spark.createDataFrame([], self.layout.struct)
        return spark.read.schema(self.layout.struct).parquet(*paths)

    def read(self, parts: Iterable[int] | None = None, revision: Revision | None = None) -> DataFrame:
        """The rows of all parts or of some, as published or as in a ``revision``."""
        held = revision.locations if revision else self.locations()
        return self._read(held.values() if parts is None else [held[p] for p in parts if p in held])

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.dealt_by), F.lit(self._parts)).cast("int").alias("part")

    def parts_of(self, rows: DataFrame) -> set[int]:
        """The parts that ``rows`` fall into."""
        self.locations()
        return {r["part"] for r in rows.select(self._part()).distinct().collect()}  # at most one row per part

    def _rewrite(self, parts: Iterable[int], rows: DataFrame) -> tuple[dict[int, str], DataFrame]:
        """Write ``rows`` as all that ``parts`` hold; returns the folders of all parts, also as a table."""
        spark, rewritten = self.warehouse.spark, set(parts)
        kept = {p: where for p, where in self.locations().items() if p not in rewritten}
        folder = new_run_folder(spark, self.layout.name)
        # Rows of a part go together, but a large part isn't forced into one task.
        dealt = rows.select(*self.layout.names, self._part())
        dealt.hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        filled = spark.read.schema(dealt.schema).parquet(folder).select("part").distinct().collect()
        held = kept | {r["part"]: f"{folder}/part={r['part']}" for r in filled}
        return held, spark.createDataFrame([(p, self._parts, where) for p, where in held.items()], _LIST)

    def revise(self, parts: Iterable[int], rows: DataFrame) -> Revision:
        """Write ``rows`` as the new content of ``parts``, to be published later, alone or with other tables."""
        held, listed = self._rewrite(parts, rows)
        return Revision(held, self.warehouse.write_version(self.layer, self.list_name, listed))

    def upsert(self, rows: DataFrame) -> list[int]:
        """Put ``rows`` in place of older ones with their keys; returns the parts rewritten.

        A stored row with a later ``version`` stays, so loads may come in any
        order or twice.  On failure the table is as before.  For tables that
        are dealt by their keys.
        """
        incoming = written(rows.select(*self.layout.names), f"{self.layout.name}_load")
        touched = sorted(self.parts_of(incoming))
        if touched:
            merged = latest_per_key(self.read(touched).unionByName(incoming), self.keys, self.version)
            self.warehouse.publish(self.layer, self.list_name, self._rewrite(touched, merged)[1])
        return touched
