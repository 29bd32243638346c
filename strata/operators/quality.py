"""General data-quality check operators.

A *violation* check returns the offending rows and passes when it returns
none; a *profile* lists values for a person to review.  All operators are
plain DataFrame transformations: grouping checks aggregate partially before
the shuffle, so a frequent key costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import has_surrounding_spaces
from strata.operators.lookup import left_lookup

VIOLATION = "violation"
PROFILE = "profile"


def duplicate_keys(df: DataFrame, key: str, count_name: str = "cnt",
                   null_is_violation: bool = True) -> DataFrame:
    """Keys that occur more than once, plus the NULL key group when asked."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    bad = F.col(count_name) > 1
    if null_is_violation:
        bad = bad | F.col(key).isNull()
    return counts.filter(bad)


def any_padded(*columns: str) -> Column:
    """Whether any of ``columns`` has leading or trailing spaces; NULL never does."""
    return reduce(or_, (F.coalesce(has_surrounding_spaces(c), F.lit(False)) for c in columns))


def missing_parents(facts: DataFrame, parents: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Fact rows lacking a match in at least one parent, with the parents'
    columns alongside (NULL where unmatched).

    ``parents`` lists (fact key column, parent table, parent key column).
    A NULL fact key never matches.  The facts meet the parents' keys only;
    the other columns are looked up for the rows found.
    """
    out = facts
    for i, (fact_key, parent, parent_key) in enumerate(parents):
        keys = parent.select(F.col(parent_key).alias(f"_pk_{i}")).distinct().withColumn(f"_hit_{i}", F.lit(True))
        out = left_lookup(out, keys, F.col(fact_key), f"_pk_{i}")
    hits = [f"_hit_{i}" for i in range(len(parents))]
    out = out.filter(reduce(or_, (F.col(hit).isNull() for hit in hits))).drop(*hits)
    for i, (fact_key, parent, parent_key) in enumerate(parents):
        out = left_lookup(out, parent.withColumnRenamed(parent_key, f"_pk_{i}"), F.col(fact_key), f"_pk_{i}")
    return out


@dataclass(frozen=True)
class Check:
    """A named check; called with a dict of tables, it returns its rows."""
    name: str
    kind: str
    run: Callable[[dict[str, DataFrame]], DataFrame]

    def __call__(self, tables: dict[str, DataFrame]) -> DataFrame:
        return self.run(tables)


@dataclass(frozen=True)
class RowCheck:
    """A check that looks at the rows of one table one by one.

    It returns the SQL expressions ``output`` (all columns if there are none)
    of the rows for which ``condition`` is true, or of all rows without a
    condition.  With ``distinct`` each result appears once, in order.
    """
    name: str
    kind: str
    table: str
    condition: Callable[[], Column] = lambda: F.lit(True)
    output: tuple[str, ...] = ()
    distinct: bool = False

    def __call__(self, tables: dict[str, DataFrame]) -> DataFrame:
        found = tables[self.table].filter(self.condition()).selectExpr(*(self.output or ("*",)))
        return found.distinct().orderBy(*[F.col(c).asc_nulls_first() for c in found.columns]) if self.distinct else found

    def count(self) -> Column:
        """The number of rows that the check returns, as an aggregate over its table."""
        if self.distinct:
            return F.count_distinct(F.when(self.condition(), F.struct(*map(F.expr, self.output))))
        return F.count_if(self.condition())


def summarize(checks: Sequence[Check | RowCheck], tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check: check_name, kind, result_rows, passed (NULL for profiles).

    One aggregate counts all row checks of a table.
    """
    by_table: dict[str, list[RowCheck]] = {}
    counts = []
    for check in checks:
        if isinstance(check, RowCheck):
            by_table.setdefault(check.table, []).append(check)
        else:
            counts.append(([check], check(tables).agg(F.count(F.lit(1)).alias(check.name))))
    for table, group in by_table.items():
        counts.append((group, tables[table].agg(*[check.count().alias(check.name) for check in group])))

    def result(check: Check | RowCheck) -> Column:
        passed = F.col(check.name) == 0 if check.kind == VIOLATION else F.lit(None).cast("boolean")
        return F.struct(F.lit(check.name).alias("check_name"), F.lit(check.kind).alias("kind"),
                        F.col(check.name).alias("result_rows"), passed.alias("passed"))

    return reduce(DataFrame.unionByName, (counted.select(F.inline(F.array(*map(result, group)))) for group, counted in counts))
