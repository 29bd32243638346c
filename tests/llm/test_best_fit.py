from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import best_fit, queries
from strata.llm.latin_words import LatinWords
from tests.llm.documents import frame, odd_rows, prose


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts() -> list[tuple]:
    marks = "It's  a test of 'quotes' we'll  kéep, é ́x a\x1cb 1234 <|endoftext|>x İΣ ﬁ 語学 \x85 end"
    return odd_rows() + [(700, marks, None), (701, "x" * 5_000 + " " + marks * 50, None), (702, marks.replace(" ", "\t"), None)]


def test_ids_equal_those_of_whole_texts(path, monkeypatch):
    monkeypatch.setattr(best_fit, "_SPAN", 100)
    with open(path, encoding="utf-8") as file:
        tokens = best_fit.WordTokenizer(file.read())
    whole = Tokenizer.from_file(path)
    given = [text or "" for _, text, _ in texts()]
    got = defaultdict(bytes)
    for number, ids in tokens.ids(given):
        got[number] += ids
    assert [np.frombuffer(got[i], "<u4").tolist() for i in range(len(given))] == [
        whole.encode(text, add_special_tokens=False).ids for text in given]


def slot_list(plan) -> list[tuple[int, int, int, int]]:
    return [(r.length, r.rank + i, r.sequence + i // r.each, r.offset + i % r.each * r.length)
            for r in plan.itertuples() for i in range(r.n)]


def test_plan_equals_best_fit_piece_by_piece():
    draw = random.Random(3)
    for case in range(60):
        capacity = draw.choice([7, 20, 100])
        counts = {n: draw.randint(1, 30) for n in draw.sample(range(1, capacity + 1), draw.randint(1, min(capacity, 12)))}
        room: list[int] = []
        for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
            fitting = [(r, i) for i, r in enumerate(room) if r >= length]
            if fitting:
                room[min(fitting)[1]] -= length
            else:
                room.append(capacity - length)
        slots = slot_list(best_fit.plan_best_fit(counts, capacity))
        assert Counter(s[0] for s in slots) == counts and len({s[:2] for s in slots}) == len(slots)
        filled = defaultdict(list)
        for length, _, sequence, offset in slots:
            filled[sequence].append((offset, length))
        for pieces in filled.values():
            ends = np.cumsum([0, *(length for _, length in sorted(pieces))])
            assert [offset for offset, _ in sorted(pieces)] == list(ends[:-1]) and ends[-1] <= capacity
        assert sorted(capacity - sum(n for _, n in p) for p in filled.values()) == sorted(room)


def test_plan_does_not_grow_with_the_pieces():
    counts = {n: 10**9 // n for n in range(1, 513)}
    plan = best_fit.plan_best_fit(counts, 512)
    assert len(plan) < 20_000
    sequences = (plan.sequence + -(-plan.n // plan.each)).max()
    assert sequences <= 1.001 * sum(n * c for n, c in counts.items()) / 512


def test_registered_result(spark, tmp_path, path):
    given = texts() + [(5_000 + i, prose(i, 9), None) for i in range(300)] + [(6_000 + i, "same text", None) for i in range(300)]
    frame(spark, given).write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.best_fit_sequences(spark, str(tmp_path)).collect()
    whole, wanted = Tokenizer.from_file(path), []
    for i, text, _ in given:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        wanted += [(str(i), k, 4096 * k, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
                   for k, part in enumerate(ids[j:j + 4096] for j in range(0, len(ids), 4096))]
    assert sorted((str(r["doc_id"]), r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == sorted(wanted)
    filled = defaultdict(list)
    for r in got:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in filled.values():
        ends = np.cumsum([0, *(length for _, length in sorted(pieces))])
        assert [offset for offset, _ in sorted(pieces)] == list(ends[:-1]) and ends[-1] <= 4096
    assert len(filled) == -(-sum(w[3] for w in wanted) // 4096)


def test_sequences_hold_the_ids_in_order(spark, path):
    docs = frame(spark, [(i, prose(i, 40), None) for i in range(20)])
    packed = best_fit.pack_best_fit(best_fit.token_pieces(docs, path, capacity=128), 128).cache()
    joined = {r["sequence_id"]: r["ids"] for r in best_fit.token_sequences(packed).collect()}
    for r in packed.collect():
        assert joined[r["sequence_id"]][4 * r["offset"]:4 * (r["offset"] + r["length"])] == r["ids"]
    assert sum(map(len, joined.values())) == 4 * packed.agg(F.sum("length")).first()[0]


def test_empty_table(spark, path):
    assert best_fit.pack_best_fit(best_fit.token_pieces(frame(spark, []), path)).count() == 0


def test_latin_words_equal_the_tokenizer(path):
    with open(path, encoding="utf-8") as file:
        latin = LatinWords.of(file.read())
    whole, draw = Tokenizer.from_file(path), random.Random(5)
    letters = [chr(c) for c in (*range(0x21, 0x7F), *range(0xA1, 0x100))]
    words = letters + [a + b for a in letters for b in letters] + [t.removesuffix("</w>") for t in whole.get_vocab()]
    words += ["".join(draw.choices(words, k=3)) for _ in range(20_000)] + ["IT'S", "we'LL,'s"]
    words = [word for word in words if latin.covers(word)]
    wanted = whole.encode_batch_fast(words, add_special_tokens=False)
    assert latin.ids(words) == [np.array(e.ids, "<u4").tobytes() for e in wanted]
    assert not any(map(latin.covers, ["語", "a\x00b", "a b", "a\xa0b", "x<|endoftext|>", ""]))
    assert LatinWords.of(without_word_ends(path)) is None


def without_word_ends(path: str) -> str:
    """The definition of a tokenizer without word ends."""
    with open(os.path.join(os.path.dirname(path), "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
