"""Fill-in-the-middle training texts.

A text is cut at two places and its middle moves to the end, so that a model
learns to write what belongs between a prefix and a suffix.  Cuts are drawn in
tokens or code points, while the text is stored as bytes.  An index of the
multibyte characters alone converts between the two: between its entries
positions differ by a constant.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_BLOCK = 1 << 20  # bytes of a text that are indexed together
_BATCH = 32 << 20  # bytes of output passed on together

_LETTER = np.zeros(256, bool)
_LETTER[np.r_[ord("A"):ord("Z") + 1, ord("a"):ord("z") + 1]] = True


class CharacterIndex:
    """The multibyte characters of a piece of UTF-8: where they are, and the
    bytes beyond one that they and those before them take."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        first = data[self.bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))])
        self.characters = self.bytes - self.excess[:-1]

    def byte_of(self, character: int) -> int:
        return int(character + self.excess[np.searchsorted(self.characters, character)])

    def character_of(self, byte: int) -> int:
        return int(byte - self.excess[np.searchsorted(self.bytes, byte)])


def _blocks(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive spans of ``data`` that end between characters."""
    first = 0
    while first < len(data):
        last = min(first + _BLOCK, len(data))
        for _ in range(3):
            if last < len(data) and data[last] & 0xC0 == 0x80:
                last -= 1
        yield first, last
        first = last


def _unit_starts(data: np.ndarray, first: int, last: int, unit: str) -> np.ndarray:
    """Which bytes of a span start a unit: a character, or a token (a run of ASCII letters, or any other character)."""
    part = data[first:last]
    starts = part & 0xC0 != 0x80
    if unit == "token":
        letters = _LETTER[part]
        follows = np.concatenate([[first > 0 and _LETTER[data[first - 1]]], letters[:-1]])
        starts &= ~(letters & follows)
    return starts


@dataclass(frozen=True)
class Cuts:
    units: int  # of the whole text
    bytes: tuple[int, int]
    characters: tuple[int, int]


def find_cuts(data: np.ndarray, draws: tuple[int, int], unit: str = "token") -> Cuts:
    """Two cuts of a UTF-8 text, each after ``draw % (units + 1)`` units, in order."""
    spans = list(_blocks(data))
    units = np.cumsum([0, *(_unit_starts(data, *span, unit).sum() for span in spans)])
    characters = np.cumsum([0, *(_unit_starts(data, *span, "character").sum() for span in spans)])
    n, found = int(units[-1]), []
    for after in sorted(draw % (n + 1) for draw in draws):
        if after == n:
            found.append((len(data), int(characters[-1])))
            continue
        at = int(np.searchsorted(units, after, "right")) - 1
        first, last = spans[at]
        index, left = CharacterIndex(data[first:last]), int(after - units[at])
        byte = (index.byte_of(left) if unit == "character" else
                int(np.flatnonzero(_unit_starts(data, first, last, unit))[left]))
        found.append((first + byte, int(characters[at]) + index.character_of(byte)))
    return Cuts(n, *zip(*found))


def _rearranged(data: bytes, key: str, seed: int, unit: str, plain: int, suffix_first: int) -> tuple:
    """``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of one text."""
    first, second, third, fourth = struct.unpack(">4I", hashlib.sha256(f"{seed}:{key}".encode()).digest()[:16])
    cuts = find_cuts(np.frombuffer(data, np.uint8), (first, second), unit)
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    if not data or p in data or s in data or m in data or third % 100 >= 100 - plain:
        return cuts.units, PLAIN, None, None, data
    (a, b), (chars, end) = cuts.bytes, cuts.characters
    if fourth % 100 < suffix_first:
        return cuts.units, SUFFIX_FIRST, chars, end - chars, b"".join([s, data[b:], p, data[:a], m, data[a:b]])
    return cuts.units, PREFIX_FIRST, chars, end - chars, b"".join([p, data[:a], s, data[b:], m, data[a:b]])


_RESULT = pa.schema([("units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                     ("middle_chars", pa.int64()), ("output", pa.binary())])


def fill_in_middle(docs: DataFrame, id: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ("doc_id",),
                   seed: int = 1, unit: str = "token", plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Every text with its middle moved to the end, marked by ``<P>``, ``<S>`` and ``<M>``.

    Returns ``row`` (the columns ``carry``), ``units`` (tokens or characters,
    as ``unit`` says), ``form``, ``prefix_chars`` and ``middle_chars`` (code
    points; NULL for plain texts) and ``output``.  ``plain`` percent of the
    texts stay as they are, and of the others ``suffix_first`` percent begin
    with the suffix.  Draws depend on ``seed`` and ``id`` alone, so reruns
    agree and rows that share an id, or have none, share their draws.  Texts
    that are empty or hold a marker stay plain; NULL counts as empty.
    """
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, first, done, size = batch["key"], batch["text"], 0, [], 0
            for i in range(batch.num_rows):
                done.append(_rearranged(texts[i].as_py(), keys[i].as_py(), seed, unit, plain, suffix_first))
                size += len(done[-1][-1])
                if size >= _BATCH or i == batch.num_rows - 1:
                    columns = [pa.array(column, field.type) for column, field in zip(zip(*done), _RESULT)]
                    yield pa.RecordBatch.from_arrays([batch["row"].slice(first, len(done)), *columns],
                                                     names=["row", *_RESULT.names])
                    first, done, size = i + 1, [], 0

    given = docs.select(F.struct(*carry).alias("row"), F.coalesce(F.col(id).cast("string"), F.lit("")).alias("key"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    schema = T.StructType([given.schema["row"], *T.StructType.fromDDL(
        "units long, form string, prefix_chars long, middle_chars long, output binary").fields])
    return given.mapInArrow(rearrange, schema).withColumn("output", F.col("output").cast("string"))


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged.

    No marker stands in the text, so the output has each of them once.
    """
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1]))
            .otherwise(output))
