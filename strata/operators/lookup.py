"""Left lookups of attributes and surrogate keys.

A lookup side is broadcast only after its size has been measured against a
limit.  Beyond it both sides are exchanged by key.  Adaptive execution splits
the left rows of a frequent key, or of those without one, among tasks; a key
that is frequent in the lookup side is dealt into parts, and its left rows go to each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup side, in estimated bytes, that is sent whole to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Rows of one key in a large lookup side that go to one task together.
KEY_ROWS = 100_000


# Bytes per value that Spark's size estimates assume for each type.
_TYPE_WIDTH = {"string": 20, "bigint": 8, "int": 4, "date": 4, "timestamp": 8,
               "timestamp_ntz": 8, "double": 8, "boolean": 1}


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Rows times an estimated row width (8 bytes of row overhead)."""
    width = 8 + sum(_TYPE_WIDTH.get(f.dataType.simpleString(), 16) for f in df.schema.fields)
    return rows * width


def fits_broadcast(df: DataFrame, rows: int | None = None,
                   limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` is small enough to broadcast; counts it unless the row
    count is already known (for example from the write that produced it)."""
    if rows is None:
        rows = df.count()
    return estimated_bytes(df, rows) <= limit_bytes


def left_lookup(left: DataFrame, right: DataFrame, left_key: Column, right_key: str,
                right_rows: int | None = None,
                limit_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right[right_key]``.

    Every left row is kept; several matches multiply it; the right key
    column is not part of the result.  ``left`` is read once, whatever the
    size of ``right``.
    """
    rows = right.count() if right_rows is None else right_rows
    if fits_broadcast(right, rows, limit_bytes):
        return left.join(F.broadcast(right), left_key == right[right_key], "left").drop(right[right_key])
    # At most a thousand keys can hold a thousandth of the rows each.
    frequent = (right.filter(F.col(right_key).isNotNull()).groupBy(F.col(right_key).alias("_frequent"))
                .agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > max(KEY_ROWS, rows // 1_000))
                .select("_frequent", F.ceil(F.col("_n") / KEY_ROWS).alias("_parts")))
    if frequent.isEmpty():
        return left.join(right, left_key == right[right_key], "left").drop(right[right_key])
    return _join_in_parts(left, right, left_key, right_key, frequent)


def _join_in_parts(left: DataFrame, right: DataFrame, left_key: Column, right_key: str, frequent: DataFrame) -> DataFrame:
    """A left join in which the rows of ``frequent`` keys are dealt into ``_parts``."""
    parts = F.coalesce("_parts", F.lit(1).cast("long"))
    dealt = (right.join(F.broadcast(frequent), F.col(right_key) == F.col("_frequent"), "left")
             .select(*[F.col(c).alias(f"_right_{c}") for c in right.columns],
                     F.pmod(F.xxhash64(*right.columns), parts).alias("_part")))
    asked = (left.withColumn("_left_key", left_key)
             .join(F.broadcast(frequent), F.col("_left_key") == F.col("_frequent"), "left")
             .withColumn("_asked", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))))
    joined = asked.join(dealt, (F.col("_left_key") == F.col(f"_right_{right_key}")) & (F.col("_asked") == F.col("_part")), "left")
    # A frequent key has matches in some part; where a part has none, nothing is missing.
    whole = joined.filter(F.col("_parts").isNull() | F.col("_part").isNotNull())
    return whole.select(*left.columns, *[F.col(f"_right_{c}").alias(c) for c in right.columns if c != right_key])
