"""Layered warehouse storage: bronze, silver and gold tables in the catalog.

Each layer is a catalog database named ``<warehouse>_<layer>``; each table is
a Parquet table whose files live under ``<root>/<layer>/<table>/``.  A full
refresh writes a new version folder and repoints the table only after the
write succeeded, so a failed load leaves the previous rows readable and a
reader never sees a half-written table.  Appends add files to the current
version through Spark's commit protocol, which publishes them only when the
job succeeds.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.sources.schemas import Layout
from strata.sources.workspace import new_run_folder

LAYERS = ("bronze", "silver", "gold", "audit", "staging")


def _ident(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _sql_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


@dataclass
class Staged:
    layer: str
    table: str
    location: str
    columns: str  # as declared in CREATE TABLE
    rows: int
    seconds: float


@dataclass
class Published:
    table: str
    location: str
    rows: int
    seconds: float


def refuse_longer_text(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    """``df``, whose write fails at the first text longer than its column's limit."""
    def checked(name: str, limit: int):
        error = F.raise_error(F.lit(f"{table}.{name} longer than {limit}"))
        return F.when(F.length(name) > limit, error).otherwise(F.col(name))

    return df.withColumns({name: checked(name, limit) for name, limit in limits.items()})


class Warehouse:
    """A named warehouse rooted at a shared folder."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = _ident(name or f"wh_{uuid.uuid4().hex[:10]}")

    @classmethod
    def create(cls, spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
        """A new, empty warehouse in a fresh folder of the shared root."""
        return cls(spark, new_run_folder(spark, purpose))

    # -- names -------------------------------------------------------------

    def database(self, layer: str) -> str:
        return f"{self.name}_{_ident(layer)}"

    def qualified(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{_ident(table)}`"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{_ident(table)}")

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, table))

    def location(self, layer: str, table: str) -> str:
        row = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, table)}") \
            .filter(F.col("col_name") == "Location").select("data_type").first()
        return row[0]

    def declared(self, layer: str, table: str) -> dict[str, str]:
        """The table's columns with their types as declared, text lengths included."""
        rows = self.spark.sql(f"DESCRIBE TABLE {self.qualified(layer, table)}").collect()
        return {r["col_name"]: r["data_type"] for r in rows}

    # -- writes ------------------------------------------------------------

    def _conform(self, df: DataFrame, layout: Layout | None, enforce_lengths: bool) -> DataFrame:
        """Bind by name to the layout's columns and types; optionally fail
        the write on text longer than declared."""
        if layout is None:
            return df
        bound = df.select(*[F.col(c.name).cast(c.type).alias(c.name) for c in layout.columns])
        return refuse_longer_text(bound, layout.name, layout.text_limits) if enforce_lengths else bound

    def write_version(self, layer: str, table: str, df: DataFrame, layout: Layout | None = None,
                      enforce_lengths: bool = False) -> Staged:
        """Write ``df`` to a new version folder without publishing it.

        With ``enforce_lengths`` text longer than declared fails the write,
        and the table declares its text columns with their lengths.
        """
        started = time.monotonic()
        version = f"{self.root}/{layer}/{table}/v{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"
        observed = Observation(f"write_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        conformed = self._conform(df, layout, enforce_lengths)
        conformed = conformed.observe(observed, F.count(F.lit(1)).alias("rows"))
        conformed.write.mode("errorifexists").parquet(version)
        columns = (layout.ddl() if layout is not None and enforce_lengths else
                   ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in conformed.schema))
        return Staged(layer, table, version, columns, int(observed.get.get("rows", 0) or 0),
                      time.monotonic() - started)

    def commit(self, staged: Staged) -> Published:
        """Point the table at a written version; readers switch at once."""
        started = time.monotonic()
        self._point(staged)
        return Published(staged.table, staged.location, staged.rows,
                         staged.seconds + time.monotonic() - started)

    def commit_together(self, staged: Sequence[Staged]) -> None:
        """Point several tables at their written versions, all or none: if one
        can't switch, those before it go back to what they were."""
        before = {(s.layer, s.table): self._current(s.layer, s.table) for s in staged}
        switched = []
        try:
            for new in staged:
                switched.append(new)
                self._point(new)
        except Exception:
            for new in reversed(switched):
                old = before[new.layer, new.table]
                if old is not None:
                    self._point(old)
                elif self.exists(new.layer, new.table):
                    self.spark.sql(f"DROP TABLE {self.qualified(new.layer, new.table)}")
            raise

    def _current(self, layer: str, table: str) -> Staged | None:
        """What a table points to now; its files stay when it is declared anew."""
        if not self.exists(layer, table):
            return None
        columns = ", ".join(f"`{name}` {kind}" for name, kind in self.declared(layer, table).items())
        return Staged(layer, table, self.location(layer, table), columns, 0, 0.0)

    def publish(self, layer: str, table: str, df: DataFrame, layout: Layout | None = None,
                enforce_lengths: bool = False) -> Published:
        """Replace the table's rows with ``df`` (full refresh)."""
        return self.commit(self.write_version(layer, table, df, layout, enforce_lengths))

    def append(self, layer: str, table: str, df: DataFrame, layout: Layout | None = None) -> int:
        """Add rows to the table's current version; the files become visible
        only when the write job commits.  Text longer than the table declares
        fails the write."""
        data = self._conform(df, layout, False)
        if not self.exists(layer, table):
            return self.publish(layer, table, data).rows
        declared = self.declared(layer, table)
        limits = {name: int(kind[8:-1]) for name, kind in declared.items() if kind.startswith("varchar(")}
        observed = Observation(f"append_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        data = refuse_longer_text(data, table, limits).observe(observed, F.count(F.lit(1)).alias("rows"))
        data.write.mode("append").parquet(self.location(layer, table))
        self.spark.sql(f"REFRESH TABLE {self.qualified(layer, table)}")
        return int(observed.get.get("rows", 0) or 0)

    def publish_view(self, layer: str, view: str, query: str) -> None:
        """Create or replace a view that later sessions see too.

        It reads the tables named in ``query`` whenever it is read, so it
        shows what has been published since.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, view)} AS {query}")

    def _point(self, staged: Staged) -> None:
        name = self.qualified(staged.layer, staged.table)
        location = _sql_path(staged.location)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(staged.layer)}`")
        if self.exists(staged.layer, staged.table):
            def layout(df: DataFrame) -> list:
                return [(f.name, f.dataType) for f in df.schema]

            if layout(self.read(staged.layer, staged.table)) == layout(self.spark.read.parquet(staged.location)):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
                self.spark.sql(f"REFRESH TABLE {name}")
                return
            # Columns changed, so the table is declared anew.  The old one stays aside until that worked.
            aside = self.qualified(staged.layer, f"{staged.table}_{uuid.uuid4().hex[:8]}")
            self.spark.sql(f"ALTER TABLE {name} RENAME TO {aside}")
            try:
                self._create(name, staged)
            except Exception:
                self.spark.sql(f"ALTER TABLE {aside} RENAME TO {name}")
                raise
            self.spark.sql(f"DROP TABLE {aside}")
            return
        self._create(name, staged)

    def _create(self, name: str, staged: Staged) -> None:
        self.spark.sql(f"CREATE TABLE {name} ({staged.columns}) USING parquet LOCATION '{_sql_path(staged.location)}'")
