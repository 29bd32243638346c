from __future__ import annotations

import random
import re
from collections import Counter

from strata.llm.quality_rules import estimate_trust, judge_quality
from tests.llm.documents import frame, odd_rows, prose


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_count(spark):
    rows = odd_rows() + [(400, "a b c a b c d", None), (401, "x x x x", None), (402, "x\nx\n\n \nx # | <b>", None)]
    got = judge_quality(frame(spark, rows), carry=("doc_id", "text", "kept")).collect()
    assert len(got) == len(rows)
    for r in got:
        counts = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert counts == _counts(r["row"]["text"])
        failed = r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"]
        assert r["base_failed"] == failed and not (failed and r["kept"])
        assert r["row"]["kept"] == "x"


def test_junk_goes_and_prose_stays(spark):
    good = [(i, prose(i, 200).capitalize() + ".", None) for i in range(80)]
    junk = [(1_000 + i, " ".join(w + "###" for w in prose(i, 200).split()), None) for i in range(8)]
    junk += [(2_000 + i, " ".join(w.upper() + "!!" for w in prose(i, 200).split()), None) for i in range(8)]
    kept = {r["row"]["doc_id"] for r in judge_quality(frame(spark, good + junk)).filter("kept").collect()}
    assert kept == set(range(80))


def test_empty_table(spark):
    assert judge_quality(frame(spark, [])).count() == 0


def test_trust_is_found_from_agreement_alone():
    draw, rights, seen = random.Random(3), {"a": (0.98, 0.9), "b": (0.95, 0.8), "c": (0.9, 0.7), "d": (0.97, 0.85)}, Counter()
    for _ in range(40_000):
        good = draw.random() < 0.8
        seen[tuple(None if draw.random() < 0.1 else (draw.random() < right[not good]) == good for right in rights.values())] += 1
    share, trust = estimate_trust(list(seen.items()), list(rights))
    assert abs(share - 0.8) < 0.03
    for rule, right in rights.items():
        assert all(abs(x - y) < 0.05 for x, y in zip(trust[rule], right)), (rule, trust[rule])
