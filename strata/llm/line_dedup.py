"""Dropping lines that many documents share.

Hashes of the lines are range-partitioned and sorted by document, so all
occurrences of a line stream by one after another, a very common line over
several partitions.  The first occurrence stays.  What comes back for each
document is a compressed bitmap of its lines, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.corpus import SPACE_CHARS, stored, text_or_empty

_BITS = 64  # lines in one word of a bitmap
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lines(text: Column) -> Column:
    return F.split(text_or_empty(text), "\n")


def _identity(id: Column, text: Column) -> list[Column]:
    """Rows that agree in id and text are one document."""
    return [id.alias("id"), F.xxhash64(text_or_empty(text)).alias("text_hash")]


def _lower(text: Column) -> Column:
    """The text with A to Z in lower case and all other letters as they are."""
    ascii_only = ~F.regexp_like(text, F.lit(r"[^\x00-\x7F]"))
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))


def line_occurrences(docs: DataFrame, id: str, text: str, min_chars: int) -> DataFrame:
    """One row per line of at least ``min_chars`` characters: its hash, document and position."""
    def keyed(line: Column, at: Column) -> Column:
        key = F.btrim(line, F.lit(SPACE_CHARS))
        return F.struct(F.when(F.length(key) >= min_chars, F.xxhash64(key)).alias("line"), at.alias("at"))

    found = F.filter(F.transform(F.split(_lower(text_or_empty(F.col(text))), "\n"), keyed),
                     lambda x: x["line"].isNotNull())
    return (docs.select(*_identity(F.col(id), F.col(text)), F.explode(found).alias("x"))
            .select("x.line", "id", "text_hash", "x.at"))


def repeated_lines(occurrences: DataFrame, min_docs: int) -> DataFrame:
    """The occurrences to drop: those of lines in ``min_docs`` documents or more, but for the largest id's."""
    order = [F.col("id").desc_nulls_last(), F.col("text_hash")]
    partitions = int(occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A document's copies of a line stay together; a line of many documents may span partitions.
    ranged = stored(occurrences.repartitionByRange(partitions, "line", *order)
                    .withColumn("part", F.spark_partition_id()), "line-ranges")
    piece = Window.partitionBy("part", "line")
    ranked = (ranged.withColumn("nth", F.dense_rank().over(piece.orderBy(*order)))
              .withColumn("docs", F.max("nth").over(piece)))
    # Only the first and the last line of a partition can go on in another one.
    edges = (ranged.groupBy("part").agg(F.min("line").alias("low"), F.max("line").alias("high"))
             .select("part", F.explode(F.array_distinct(F.array("low", "high"))).alias("line")))
    spanning = edges.groupBy("line").agg(F.count(F.lit(1)).alias("parts")).filter("parts > 1").select("line")
    # These tables have at most two rows per partition, whatever the data.
    pieces = (ranged.join(F.broadcast(spanning), "line").groupBy("part", "line")
              .agg(F.count_distinct(F.struct("id", "text_hash")).alias("n")))
    whole = Window.partitionBy("line")
    spans = pieces.select("part", "line", F.sum("n").over(whole).alias("all_docs"),
                          (F.min("part").over(whole) < F.col("part")).alias("continued"))
    first = (F.col("nth") == 1) & ~F.coalesce("continued", F.lit(False))
    return (ranked.join(F.broadcast(spans), ["part", "line"], "left")
            .filter((F.coalesce("all_docs", "docs") >= min_docs) & ~first)
            .select("id", "text_hash", "at"))


def drop_bitmaps(docs: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = 20,
                 min_docs: int = 3) -> DataFrame:
    """Compressed bitmaps of the lines that go, for documents that lose any.

    Lines are compared without white space at their ends and with A to Z in
    lower case.  Returns id, text_hash and ``dropped``: 64-bit words of a
    bitmap by their number.  Words without a dropped line are left out.
    """
    word = F.floor(F.col("at") / _BITS).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % _BITS).cast("int"))
    words = (repeated_lines(line_occurrences(docs, id, text, min_chars), min_docs)
             .groupBy("id", "text_hash", word.alias("word")).agg(F.bit_or(bit).alias("bits")))
    return words.groupBy("id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def keep_lines(text: Column, dropped: Column) -> Column:
    """The lines of ``text`` that a bitmap of ``drop_bitmaps`` leaves, as an array."""
    def stays(line: Column, at: Column) -> Column:
        bits = F.coalesce(F.try_element_at(dropped, F.floor(at / _BITS).cast("int")), F.lit(0).cast("long"))
        return F.bit_get(bits, (at % _BITS).cast("int")) == 0

    return F.when(dropped.isNull(), lines(text)).otherwise(F.filter(lines(text), stays))


def deduplicate_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = 20,
                      min_docs: int = 3) -> DataFrame:
    """``id``, the number of lines before and after, and the text that is left.

    A line of at least ``min_chars`` characters that ``min_docs`` documents
    hold stays in the one with the largest id only, there as often as it
    occurs.  Rows without id come last; rows that agree in id and text count
    as one document and get the same result.  A NULL text is one empty line.
    """
    bitmaps = drop_bitmaps(docs, id, text, min_chars, min_docs)
    texts = docs.select(*_identity(F.col(id), F.col(text)), F.col(text).alias("text"))
    joined = texts.alias("d").join(bitmaps.alias("b"), (F.col("d.text_hash") == F.col("b.text_hash"))
                                   & F.col("d.id").eqNullSafe(F.col("b.id")), "left")
    left = keep_lines(F.col("text"), F.col("dropped"))
    return (joined.select(F.col("d.id").alias("id"), F.size(lines(F.col("text"))).cast("long").alias("n_lines"),
                          left.alias("left"))
            .select("id", "n_lines", F.size("left").cast("long").alias("n_kept"), F.array_join("left", "\n").alias("text")))
