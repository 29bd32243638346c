from __future__ import annotations

from collections import defaultdict

import pytest

from strata.llm.line_dedup import deduplicate_lines, drop_bitmaps
from tests.llm.documents import frame, odd_rows, prose

SPACE = " \t\n\x0b\x0c\r"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def _expected(rows):
    holders = defaultdict(set)
    order = lambda i: (i is not None, i or 0)
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            holders[_key(line)].add((order(i), text or ""))
    out = []
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < 20 or len(holders[_key(x)]) < 3 or max(holders[_key(x)])[0] == order(i)]
        out.append((i, len(lines), len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("partitions", ["1", "8", "40"])
def test_matches_plain_count(spark, partitions):
    repeated = [(600 + i, f"{prose(1, 9)}\nshort\n{prose(1, 9)}\nÉcole of twenty letters{'' if i % 2 else ' '}", None) for i in range(5)]
    many = [(700, "\n".join(prose(i % 90, 6) for i in range(300)), None), (701, "\n".join(prose(i, 6) for i in range(90)), None),
            (702, "\n".join(prose(i, 6).upper() for i in range(89, -1, -1)), None)]
    rows = odd_rows() + repeated + many
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = [tuple(r) for r in deduplicate_lines(frame(spark, rows)).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(got, key=str) == sorted(_expected(rows), key=str)


def test_only_documents_that_lose_lines_have_a_bitmap(spark):
    line = "a line of more than twenty letters"
    rows = [(i, f"{prose(i, 8)}\n{line}", None) for i in range(4)]
    assert {(r["id"], str(r["dropped"])) for r in drop_bitmaps(frame(spark, rows)).collect()} == {(i, "{0: 2}") for i in range(3)}
    assert drop_bitmaps(frame(spark, [])).count() == 0
