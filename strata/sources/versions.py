"""Earlier versions of a table, readable for a set time after they were replaced."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from strata.sources.schemas import Layout
from strata.sources.warehouse import Warehouse
from strata.sources.workspace import remove_made

_REGISTER = "version date, location string, replaced date, pins int"


class TableVersions:
    """The versions of a warehouse table, each named by a day.

    A register of one row per version says where it is stored, when it was
    replaced and how many hold on to it.
    """

    def __init__(self, warehouse: Warehouse, layer: str, layout: Layout):
        self.warehouse, self.layer, self.layout = warehouse, layer, layout
        self.register = f"{layer}_{layout.name}_versions"

    def _entries(self) -> dict[dt.date, dict]:
        if not self.warehouse.exists("audit", self.register):
            return {}
        return {r["version"]: r.asDict() for r in self.warehouse.read("audit", self.register).collect()}

    def _store(self, entries: dict[dt.date, dict]) -> None:
        rows = [(e["version"], e["location"], e["replaced"], e["pins"]) for e in entries.values()]
        self.warehouse.publish("audit", self.register, self.warehouse.spark.createDataFrame(rows, _REGISTER))

    def versions(self) -> list[dt.date]:
        return sorted(self._entries())

    def read(self, version: dt.date) -> DataFrame:
        return self.warehouse.spark.read.schema(self.layout.struct).parquet(self._entries()[version]["location"])

    def publish(self, version: dt.date, rows: DataFrame) -> None:
        """Write ``rows`` as a new version and make it the current table."""
        staged = self.warehouse.write_version(self.layer, self.layout.name, rows, self.layout)
        entries = self._entries()
        for entry in entries.values():
            entry["replaced"] = entry["replaced"] or version
        entries[version] = {"version": version, "location": staged.location, "replaced": None, "pins": 0}
        self._store(entries)
        self.warehouse.commit(staged)

    def pin(self, version: dt.date, by: int = 1) -> None:
        """Keep a version until it is released with ``by=-1``."""
        entries = self._entries()
        entries[version]["pins"] += by
        self._store(entries)

    @contextmanager
    def reading(self, version: dt.date) -> Iterator[DataFrame]:
        """A version that stays while it is being read."""
        self.pin(version)
        try:
            yield self.read(version)
        finally:
            self.pin(version, -1)

    def remove_old(self, today: dt.date, keep_days: int) -> list[dt.date]:
        """Remove versions replaced more than ``keep_days`` before ``today``, unless pinned or current.

        Only files that this process wrote are deleted, so versions of
        earlier processes stay listed and readable.  Returns those removed.
        """
        entries, removed = self._entries(), []
        for version, entry in list(entries.items()):
            old = entry["replaced"] and (today - entry["replaced"]).days > keep_days
            if old and not entry["pins"] and remove_made(self.warehouse.spark, entry["location"]):
                removed.append(version)
                del entries[version]
        if removed:
            self._store(entries)
        return removed
