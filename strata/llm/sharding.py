"""Histogram sort: dealing a table into sorted shards of equal bytes.

Candidate boundaries between keys are probed by counting exactly how many
bytes lie below each of them, in one aggregation over all partitions.
Around every wanted boundary the probes are then refined, until the bytes
below it are within the tolerance.  Only then are the rows exchanged, once.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate, groupby
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PROBE_BITS = 10  # each round splits an interval at up to 1023 candidate keys
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class Splitter:
    """Rows with a key up to ``key`` lie below it."""
    key: tuple[int, ...]
    rows_below: int


@dataclass(frozen=True)
class _Interval:
    """Keys that start with ``fixed`` and whose next part has the leading bits ``bits``."""
    fixed: tuple[int, ...]
    bits: int
    bytes_below: int
    rows_below: int


def find_splitters(rows: DataFrame, keys: list[str], size: str, parts: int, tolerance: float) -> list[Splitter]:
    """Splitters that cut ``rows`` into ``parts`` ranges of equal summed ``size``.

    ``keys`` are long columns without NULLs.  A boundary may be off by
    ``tolerance`` bytes; only one key whose rows are larger than that can
    put it further off.  The driver sees at most 1,024 counts for each boundary.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    found: dict[int, Splitter] = {}
    open_ = {_Interval((), 0, 0, 0): [total * i // parts for i in range(1, parts)]} if total else {}
    part, shift = 0, 64
    while open_:
        finer = max(shift - _PROBE_BITS, 0)
        deeper: dict[_Interval, list[int]] = {}
        for interval, bins in _count(rows, keys, size, part, shift, finer, list(open_)):
            bytes_up_to = list(accumulate((b for _, b, _ in bins), initial=interval.bytes_below))
            rows_up_to = list(accumulate((n for _, _, n in bins), initial=interval.rows_below))
            for target in open_[interval]:
                i = min(max(bisect_left(bytes_up_to, target), 1), len(bins))  # the bin that holds the target
                near = min((j for j in (i - 1, i) if j), key=lambda j: abs(bytes_up_to[j] - target))
                last = finer == 0 and part == len(keys) - 1
                if last or abs(bytes_up_to[near] - target) <= tolerance:
                    top = ((bins[near - 1][0] + 1) << finer) - 1
                    rest = (_HIGHEST,) * (len(keys) - part - 1)
                    found[target] = Splitter((*interval.fixed, top, *rest), rows_up_to[near])
                else:
                    bits = bins[i - 1][0]
                    inner = _Interval((*interval.fixed, bits) if finer == 0 else interval.fixed,
                                      0 if finer == 0 else bits, bytes_up_to[i - 1], rows_up_to[i - 1])
                    deeper.setdefault(inner, []).append(target)
        open_ = deeper
        part, shift = (part + 1, 64) if finer == 0 else (part, finer)
    return sorted((found[total * i // parts] for i in range(1, parts)), key=lambda s: s.key) if total else []


def _count(rows, keys, size, part, shift, finer, intervals):
    """For each interval its non-empty bins as (leading bits, bytes, rows), in order."""
    def leading(bits: int):  # a shift by all 64 bits would be none
        return F.lit(0).cast("long") if bits == 64 else F.shiftright(keys[part], bits)

    names = [f"fixed_{i}" for i in range(part)]
    wanted = rows.sparkSession.createDataFrame(
        [(n, i.bits, *i.fixed) for n, i in enumerate(intervals)],
        "interval int, bits long" + "".join(f", {n} long" for n in names))
    match = leading(shift) == F.col("bits")
    for name, key in zip(names, keys):
        match &= F.col(name) == F.col(key)
    # At most one row for each boundary, so it can be sent to every task.
    counted = (rows.select(*keys, size).join(F.broadcast(wanted), match)
               .groupBy("interval", leading(finer).alias("bin"))
               .agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows")).collect())
    for n, bins in groupby(sorted(counted), key=lambda r: r["interval"]):
        yield intervals[n], [(r["bin"], r["bytes"], r["rows"]) for r in bins]


def _splitters_below(splitters: list[Splitter], key: Column) -> Column:
    """How many splitters lie below ``key``: whole blocks of them first, then those of one block.

    A row is compared with about twice the square root of their number.
    """
    bounds = [F.struct(*[F.lit(k).cast("long") for k in s.key]) for s in splitters]
    width = isqrt(len(bounds))
    blocks = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    passed = F.array_size(F.filter(F.array(*[block[-1] for block in blocks]), lambda b: b < key))
    block = F.get(F.array(*[F.array(*block) for block in blocks]), passed)  # NULL above all splitters
    within = F.array_size(F.filter(block, lambda b: b < key))
    return F.coalesce(passed * width + within, F.lit(len(bounds)))


def histogram_sort(rows: DataFrame, keys: list[str], size: str, shards: int, tolerance: float = 0.01) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in
    the shard's key order, from 0 without gaps).

    Shards are ranges of ``keys`` (long columns; NULL sorts first) whose
    summed ``size`` is equal up to ``tolerance``, a share of one shard.  Rows
    that agree in the first keys stay together unless a boundary can only be
    met inside them.  Every shard is exchanged in several ranges, as many as
    shuffle partitions allow, so no task takes a whole shard.  ``rows`` is
    read once per round of probing: pass a stored table.  Columns named
    ``shard`` or ``slot`` are replaced.  An empty table stays empty.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = -(-partitions // shards)
    parts = {f"_key_{i}": F.coalesce(F.col(k).cast("long"), F.lit(_LOWEST)) for i, k in enumerate(keys)}
    keyed = rows.withColumns(parts)
    total = rows.agg(F.sum(size)).first()[0] or 0
    splitters = find_splitters(keyed, list(parts), size, shards * ranges, tolerance * total / shards)
    below = [0, *(s.rows_below for s in splitters)]
    offsets = [below[i] - below[i - i % ranges] for i in range(len(below))]
    at = _splitters_below(splitters, F.struct(*parts)) if splitters else F.lit(0)
    position = F.row_number().over(Window.partitionBy("_range").orderBy(*parts)) - 1
    return (keyed.withColumn("_range", at)
            .withColumn("slot", F.get(F.array(*[F.lit(o).cast("long") for o in offsets]), "_range") + position)
            .withColumn("shard", F.floor(F.col("_range") / ranges).cast("int"))
            .drop("_range", *parts))
