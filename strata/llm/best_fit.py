"""Packing of token sequences by best fit, planned on lengths alone.

How many pieces of each length there are is a table as long as the capacity,
however many documents there are.  Best fit runs over these counts and plans
slots by length.  Then every piece takes the slot with its own length and its
rank among the pieces of that length.
"""

from __future__ import annotations

import bisect
import os
import re
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.corpus import ROW, SPACE, stored
from strata.llm.latin_words import LatinWords

_SPAN = 8 << 20  # characters that are tokenized together
_KNOWN = 8 << 20  # characters of words whose ids a process remembers
_BATCH = 2_000  # pieces passed on together
_TOGETHER = 100_000  # slots that one row of the plan unfolds into

_GAP = re.compile(f"[{SPACE}]")


def _as_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def spans(texts: Iterable[str]) -> Iterator[list[tuple[int, str]]]:
    """Groups of (number of the text, part of it) of about ``_SPAN`` characters; long texts are cut at white space."""
    group, size = [], 0
    for number, text in enumerate(texts):
        first = 0
        while first < max(len(text), 1):
            gap = _GAP.search(text, first + _SPAN)
            last = gap.start() if gap else max(len(text), 1)
            group.append((number, text[first:last]))
            size += last - first
            first = last
            if size >= _SPAN:
                yield group
                group, size = [], 0
    if group:
        yield group


class WordTokenizer:
    """Token ids of texts, for tokenizers that drop white space.

    No token of theirs spans two words, so each word is tokenized once and its
    ids are remembered.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.latin = LatinWords.of(definition)
        self.known: dict[str, bytes] = {}
        self.size = 0

    def ids(self, texts: Iterable[str]) -> Iterator[tuple[int, bytes]]:
        """The number of each text and its ids, long texts in several parts."""
        for group in spans(texts):
            words = pc.ascii_split_whitespace(pa.array([text for _, text in group], pa.string()))
            distinct = words.flatten().dictionary_encode()
            ids = pa.array(self._ids_of(distinct.dictionary.to_pylist()), pa.binary()).take(distinct.indices)
            joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")
            yield from zip((number for number, _ in group), joined.to_pylist())

    def _ids_of(self, words: list[str]) -> list[bytes]:
        if self.size > _KNOWN:
            self.known, self.size = {}, 0
        new = [word for word in words if word not in self.known]
        latin = list(filter(self.latin.covers, new)) if self.latin else []
        self.known.update(zip(latin, self.latin.ids(latin) if latin else []))
        others = [word for word in new if word not in self.known]
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update(zip(others, (_as_bytes(e.ids) for e in found)))
        self.size += sum(map(len, new))
        return [self.known[word] for word in words]


@lru_cache(1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per process, so that later tasks know the words of earlier ones."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has a core of its own
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer: str, text: str = "text", carry: tuple[str, ...] = ("doc_id",),
                 capacity: int = 4_096, end: int = 1) -> DataFrame:
    """The token ids of every text, followed by the id ``end``, in pieces of at most ``capacity``.

    Returns ``row`` (the columns ``carry``), ``piece`` from 0, ``start`` (ids
    of the document before it), ``length`` and ``ids`` (unsigned 32-bit
    numbers, little-endian).  Only the last piece of a document may be shorter
    than ``capacity``.  ``tokenizer`` is the path of a definition for the
    ``tokenizers`` library that drops white space.  NULL counts as empty.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(parts: Iterator[bytes]) -> Iterator[tuple[int, int, int, bytes]]:
        left, piece = b"", 0
        for part in chain(parts, [_as_bytes([end])]):
            left += part
            full = range(0, len(left) - 1, 4 * capacity)[:-1]
            for first in full:
                yield piece, piece * capacity, capacity, left[first:first + 4 * capacity]
                piece += 1
            left = left[len(full) * 4 * capacity:]
        yield piece, piece * capacity, len(left) // 4, left

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokenizer(definition.value)
        for batch in batches:
            rows, done = [], []
            for row, parts in groupby(tokens.ids(t.as_py() for t in batch["text"]), key=itemgetter(0)):
                for piece in cut(ids for _, ids in parts):
                    rows.append(row)
                    done.append(piece)
                    if len(done) == _BATCH:
                        yield _as_batch(batch, rows, done)
                        rows, done = [], []
            if done:
                yield _as_batch(batch, rows, done)

    given = docs.select(F.struct(*carry).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = T.StructType([given.schema["row"], *T.StructType.fromDDL(
        "piece int, start long, length long, ids binary").fields])
    return given.mapInArrow(tokenize, schema)


def _as_batch(batch: pa.RecordBatch, rows: list[int], done: list[tuple]) -> pa.RecordBatch:
    types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([batch["row"].take(pa.array(rows)), *map(pa.array, zip(*done), types)],
                                      names=["row", "piece", "start", "length", "ids"])


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> pd.DataFrame:
    """Slots for ``counts[length]`` pieces of every length, longest first, each where it fits most tightly.

    A row stands for ``n`` slots, for the pieces of a ``length`` from ``rank``
    on: ``each`` of them per sequence from ``sequence`` on, and the first of a
    sequence at ``offset``.  Sequences with the same room are kept as runs, so
    the plan grows with the number of lengths, not of pieces.
    """
    runs: dict[int, list[tuple[int, int]]] = {}  # room -> (first sequence, number of sequences)
    rooms: list[int] = []  # those in runs, ascending
    plan, sequences = [], 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in runs:
                bisect.insort(rooms, room)
            runs.setdefault(room, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = room // length
            placed = min(left, n * each)
            full, rest = divmod(placed, each)
            plan.append((length, rank, placed, first, each, capacity - room))
            leave(room - each * length, first, full)
            leave(room - rest * length, first + full, 1 if rest else 0)
            leave(room, first + full + bool(rest), n - full - bool(rest))
            rank, left = rank + placed, left - placed
    return pd.DataFrame(plan, columns=["length", "rank", "n", "sequence", "each", "offset"], dtype="int64")


def _slots(plan: DataFrame, tasks: int) -> DataFrame:
    """One row per planned slot: ``length``, ``rank``, ``sequence_id`` and ``offset``."""
    parts = plan.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(n - 1) div {_TOGETHER}"))))
    number = F.sequence(F.col("part") * _TOGETHER, F.least("n", (F.col("part") + 1) * _TOGETHER) - 1)
    return (parts.repartition(tasks, "length", "rank", "part").withColumn("i", F.explode(number))
            .select("length", (F.col("rank") + F.col("i")).alias("rank"),
                    (F.col("sequence") + F.expr("i div each")).alias("sequence_id"),
                    (F.col("offset") + F.expr("i % each") * F.col("length")).alias("offset")))


def ranked(pieces: DataFrame) -> DataFrame:
    """``_row``, ``length`` and ``rank``, counted from 0 within each length.

    Rows are ranked within the task that wrote them and start behind those of
    earlier tasks, so no task gets all pieces of a length.
    """
    task = F.shiftright(ROW, 33)
    placed = pieces.select(ROW, "length", task.alias("task"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "task").orderBy(ROW))
    return (placed.withColumn("within", within).join(counts, ["length", "task"])
            .select(ROW, "length", (F.col("before") + F.col("within") - 1).alias("rank")))


def pack_best_fit(pieces: DataFrame, capacity: int = 4_096) -> DataFrame:
    """Pieces of 1 to ``capacity`` tokens in few sequences of at most ``capacity``.

    Adds ``sequence_id`` and ``offset``, the tokens before the piece in its
    sequence, to the columns of ``pieces``, which has a ``length``.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.withColumn(ROW, F.monotonically_increasing_id()), "token-pieces")
    lengths = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()  # at most one row per token of capacity
    plan = spark.createDataFrame(plan_best_fit({r["length"]: r["n"] for r in lengths}, capacity),
                                 "length long, rank long, n long, sequence long, each long, offset long")
    slots = _slots(plan, int(spark.conf.get("spark.sql.shuffle.partitions")))
    places = ranked(pieces).join(slots, ["length", "rank"]).select(ROW, "sequence_id", "offset")
    return pieces.join(places, ROW).drop(ROW)


def token_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids``, the joined token ids of its pieces; one row holds ``capacity`` ids at most."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(pieces["ids"], "")).alias("ids"))
