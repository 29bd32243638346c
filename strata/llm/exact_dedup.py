"""Exact deduplication against an index of the texts that are known already.

The digests of the historical texts are put into minimal perfect hash tables:
each digest has a slot of its own and no slot stays empty.  A slot holds the
whole digest and where the winner of its group is, so a lookup compares all
bytes and can't be wrong.  New digests that are not members are grouped among
themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.corpus import ROW, SPACE, stored, text_or_empty

_BLOCK = 2_000  # digests in one hash table, on average
_BUCKET = 4  # digests that share a pilot, on average
_PILOTS = 1_024  # pilots tried at once
_NO_ID = -(2**63)  # stands for a missing id in the slots

_GROUP = "digest binary, keep_id long, keep_row long, group_size long"
_INDEX = "block int, pilots array<int>, digests binary, ids array<long>, rows array<long>, sizes array<long>"


def digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one space; NULL counts as empty."""
    filled = text_or_empty(text)
    one_space = F.when(F.regexp_like(filled, F.lit(r"[\x09-\x0D]|\x20\x20")),
                       F.regexp_replace(filled, f"[{SPACE}]+", " ")).otherwise(filled)
    return F.unhex(F.sha2(one_space, 256))


def _as_keys(digests: np.ndarray) -> np.ndarray:
    """Digests as rows of four unsigned numbers, from rows of 32 bytes."""
    return np.ascontiguousarray(digests).view(np.uint64).reshape(-1, 4)


def _slots(keys: np.ndarray, pilots: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key under each pilot, of ``n`` slots."""
    mixed = keys[:, 1] ^ (pilots.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(n)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pilots of a minimal perfect hash function for distinct ``keys``, and each key's slot.

    Keys are dealt into buckets.  From the fullest bucket on, each one gets
    the first pilot that sends all of its keys to free slots.
    """
    n = len(keys)
    buckets = (keys[:, 2] % np.uint64(max(n // _BUCKET, 1))).astype(np.int64)
    counts = np.bincount(buckets, minlength=max(n // _BUCKET, 1))
    members = np.split(np.argsort(buckets, kind="stable"), np.cumsum(counts)[:-1])
    pilots, slots = np.zeros(len(counts), np.int32), np.empty(n, np.int64)
    free = np.ones(n, bool)
    for b in np.argsort(-counts, kind="stable"):
        if not counts[b]:
            break
        own, first = keys[members[b]], 0
        while True:
            tried = np.arange(first, first + _PILOTS)
            at = _slots(np.repeat(own, _PILOTS, axis=0), np.tile(tried, len(own)), n).reshape(len(own), _PILOTS)
            in_order = np.sort(at, axis=0)
            fits = free[at].all(axis=0) & (in_order[1:] != in_order[:-1]).all(axis=0)
            if fits.any():
                break
            first += _PILOTS
        k = int(fits.argmax())
        pilots[b], slots[members[b]] = first + k, at[:, k]
        free[at[:, k]] = False
    return pilots, slots


def _digest_rows(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 32)


def _build(groups: pd.DataFrame) -> pd.DataFrame:
    digests = _digest_rows(groups["digest"])
    pilots, slots = perfect_hash(_as_keys(digests))
    order = np.argsort(slots)
    columns = [groups[c].to_numpy()[order] for c in ("keep_id", "keep_row", "group_size")]
    return pd.DataFrame([[groups["block"].iloc[0], pilots, digests[order].tobytes(), *columns]],
                        columns=["block", "pilots", "digests", "ids", "rows", "sizes"])


def _look_up(index: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    """The groups of one block: the known ones with the new copies added, then the other new ones."""
    columns = ["digest", "keep_id", "keep_row", "group_size"]
    if index.empty:
        return new[columns]
    known = index.iloc[0]
    held = np.frombuffer(known["digests"], np.uint8).reshape(-1, 32)
    sizes = np.array(known["sizes"])
    if len(new):
        digests = _digest_rows(new["digest"])
        keys, pilots = _as_keys(digests), np.asarray(known["pilots"])
        slots = _slots(keys, pilots[(keys[:, 2] % np.uint64(len(pilots))).astype(np.int64)], len(held))
        member = (held[slots] == digests).all(axis=1)
        sizes[slots[member]] += new["group_size"].to_numpy()[member]
        new = new[~member]
    groups = pd.DataFrame({"digest": [d.tobytes() for d in held], "keep_id": known["ids"],
                           "keep_row": known["rows"], "group_size": sizes})
    return pd.concat([groups, new[columns]]) if len(new) else groups


def _groups(fingerprints: DataFrame, blocks: int) -> DataFrame:
    """Distinct digests with their first row; repeated digests are combined before the exchange."""
    # Ids and row numbers order rows; a missing id comes last.
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", ROW)
    block = F.pmod(F.xxhash64("digest"), F.lit(blocks)).cast("int")
    return (fingerprints.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("group_size"))
            .select(block.alias("block"), "digest", F.coalesce("first.id", F.lit(_NO_ID)).alias("keep_id"),
                    F.col(f"first.{ROW}").alias("keep_row"), "group_size"))


def build_index(history: DataFrame, blocks: int) -> DataFrame:
    """The index of the historical fingerprints (digest, id, row number), one row per hash table."""
    return _groups(history, blocks).groupBy("block").applyInPandas(_build, _INDEX)


def group_by_text(index: DataFrame, new: DataFrame, blocks: int) -> DataFrame:
    """All groups of equal texts after ``new`` fingerprints arrive: digest, winner and size."""
    return (index.groupBy("block").cogroup(_groups(new, blocks).groupBy("block"))
            .applyInPandas(_look_up, _GROUP))


def deduplicate(docs: DataFrame, id: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """Finds for every document the first one with an equal text.

    Texts are equal if they agree after each run of white space is made one
    space; NULL counts as empty.  The row with the smallest id stays; rows
    without id come last, and rows that share an id go by ``row``, a column of
    row numbers (made here if there is none).  The documents up to the median
    id are the history that the index holds; the others are looked up in it.
    Returns id, ``_row``, keep_id, group_size, kept and digest (binary) for
    every row.  Nothing else of ``docs`` is read.  An empty table stays empty.
    """
    place = F.col(row) if row else F.monotonically_increasing_id()
    prints = stored(docs.select(F.col(id).cast("long").alias("id"), place.alias(ROW), digest(F.col(text)).alias("digest")),
                    "fingerprints")
    n, median = prints.agg(F.count(F.lit(1)), F.percentile_approx("id", 0.5)).first()
    blocks = n // _BLOCK + 1
    is_old = F.coalesce(F.col("id") <= F.lit(median).cast("long"), F.lit(False))
    index = stored(build_index(prints.filter(is_old), blocks), "text-index")
    groups = group_by_text(index, prints.filter(~is_old), blocks)
    # Adaptive execution splits the rows of a digest that many documents share.
    return (prints.join(groups, "digest")
            .select("id", ROW, F.nullif("keep_id", F.lit(_NO_ID)).alias("keep_id"), "group_size", (F.col(ROW) == F.col("keep_row")).alias("kept"), "digest"))
