from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import fill_in_middle as fim
from strata.llm import queries
from tests.llm.documents import frame, odd_rows, prose

TOKEN = re.compile("[A-Za-z]+|[^A-Za-z]", re.S)


def expected(doc_id: int | None, text: str | None) -> tuple:
    """The result for one document, cut with Python's own strings."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    tokens = TOKEN.findall(text)
    a, b = sorted(d % (len(tokens) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def rows():
    letters = "aZ<é𝒳ß P\n>語'1"
    made = [(1000 + i, "".join(letters[(i * j * 7 + j) % len(letters)] for j in range(i % 40)), None) for i in range(300)]
    return odd_rows() + made + [(2000 + i, t, None) for i, t in enumerate(["a <P> b", "<M>", "<", "<S", "P>", "<<S>"])]


def test_outputs_match_plain_strings(spark):
    given = rows()
    got = fim.fill_in_middle(frame(spark, given), carry=("doc_id", "kept")).withColumn(
        "restored", fim.original_text(F.col("output"), F.col("form"))).collect()
    found = sorted((str(r["row"]["doc_id"]), r["units"], r["form"], r["prefix_chars"] or 0, r["middle_chars"] or 0,
                    r["output"], r["restored"]) for r in got)
    wanted = sorted((str(i), n, form, p or 0, m or 0, out, t or "")
                    for i, t, _ in given for n, form, p, m, out in [expected(i, t)])
    assert found == wanted
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit", ["token", "character"])
def test_cuts_across_blocks(monkeypatch, unit):
    monkeypatch.setattr(fim, "_BLOCK", 16)
    text = "".join(f"{prose(i, 3)}é語𝒳{'letters' * 9}--" for i in range(5))
    units = TOKEN.findall(text) if unit == "token" else list(text)
    data = np.frombuffer(text.encode(), np.uint8)
    for after in range(len(units) + 1):
        cuts = fim.find_cuts(data, (after, len(units)), unit)
        before = "".join(units[:after])
        assert cuts == fim.Cuts(len(units), (len(before.encode()), len(data)), (len(before), len(text)))


def test_registered_result_restores_every_text(spark, tmp_path):
    given = rows()
    frame(spark, given).write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.rearranged_documents(spark, str(tmp_path)).collect()
    sha = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    assert (sorted((str(r["doc_id"]), r["n"], r["output_sha256"], r["restored_sha256"]) for r in got)
            == sorted((str(i), expected(i, t)[0], sha(expected(i, t)[-1]), sha(t)) for i, t, _ in given))


def test_empty_table(spark):
    assert fim.fill_in_middle(frame(spark, [])).count() == 0
