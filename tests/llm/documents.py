"""Small documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, shard double"

_SYLLABLES = ("ba", "den", "ki", "lo", "mur", "ne", "pra", "si", "tu", "vel")


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(_SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


def frame(spark: SparkSession, rows: list[tuple[int | None, str | None, str | None]]) -> DataFrame:
    """Documents from (id, text, source), with columns whose names operators use for results."""
    return spark.createDataFrame([(i, t, None, s, None, "x", 0.5) for i, t, s in rows], SCHEMA)


def odd_rows() -> list[tuple[int | None, str | None, str | None]]:
    """NULLs, empty and long texts, ties, repeated rows, and one text that a third of the rows share."""
    common = "A line that very many documents share.\nand another one of that kind\n"
    rows: list = [(i, prose(i, 5 + i), f"s{i % 3}") for i in range(30)]
    rows += [(100 + i, common + prose(i, 30), "s0") for i in range(20)]
    rows += [(200 + i, common, "s1") for i in range(30)]
    rows += [(300, None, None), (301, "", "s2"), (302, " \t\r\n ", None), (303, "\n\n", "s2"), (304, "word", "é"),
             (305, prose(5, 20_000), "s2"), (306, "Ünïcödé  𝒳 text here\x0bvertical", "s1"), (306, "same id", "s1"),
             (307, "twice the same row", "s1"), (307, "twice the same row", "s1"), (None, "no id", "s0"),
             (None, common, "s0"), (None, None, None), (-5, "AND ANOTHER ONE OF THAT KIND  \n\tÀ capital line of more letters", "s0")]
    return rows
