"""Quality and toxicity scores, by their accuracy on texts that weren't learned from."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.llm.quality_classifier import score_quality
from strata.llm.toxicity import Lexicon, fold, learn_lexicon, score_toxicity
from tests.llm.documents import frame, odd_rows, prose

LABELS = "doc_id long, quality int, toxic int"


def _corpus(spark):
    """Plain texts, shouted ones and insulting ones with an insult invented for this test."""
    rows, labels = [], []
    for i in range(600):
        text, shouted, toxic = prose(i, 60 + i % 50), i % 4 == 0, i % 5 == 0
        if toxic:
            words = text.split()
            words[i % 40 + 5] = ("gromwit", "gromwits", "GR0MWIT!", "grоmwit")[i % 4]
            text = " ".join(words)
        rows.append((i, text.upper() + "!!!" * 9 if shouted else text, None))
        labels.append((i, int(not shouted), int(toxic)))
    return frame(spark, rows + [(i + 10_000 if i else i, t, s) for i, t, s in odd_rows() if i is None or i > 99]), spark.createDataFrame(labels, LABELS)


@pytest.mark.parametrize("score,label", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_held_out_texts_are_scored_right(spark, score, label):
    docs, labels = _corpus(spark)
    got = score(docs, labels)
    assert got.count() == docs.count()
    assert got.filter("score IS NULL OR score < 0 OR score > 1").count() == 0
    held_out = got.filter("held_out").join(labels, "doc_id")
    right, n = held_out.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.count("*")).first()
    assert n > 80 and right > 0.97


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_without_labels_or_documents(spark, score):
    docs, none = frame(spark, odd_rows()), spark.createDataFrame([], LABELS)
    assert score(docs, none).filter("score IS NOT NULL").count() == docs.count()
    assert score(frame(spark, []), none).count() == 0


def test_rare_and_short_insults_are_learned(spark):
    """The insults are made up for the test; one is in under 1% of the toxic texts."""
    insults = ["frobnak"] * 11 + ["gub"] * 300 + ["gromwit"] * 889
    texts = [(f"{prose(i, 8)} {insult}", 1.0) for i, insult in enumerate(insults)]
    texts += [(prose(i, 9), 0.0) for i in range(2_000, 6_800)]
    lexicon = learn_lexicon(spark.createDataFrame(texts, "text string, label double"))
    assert all(lexicon.score(f"you {insult} there") > 0.5 for insult in set(insults))
    assert lexicon.score("you gubernator there") == 0


def test_folding_and_exceptions():
    assert fold("Тrаsh, 1d10t​! É") == " trash idiot e "
    lexicon = Lexicon({"trash": 2.0, "idiot": 3.0}, 0.5)
    assert lexicon.score("the trash can is full") == 0
    assert lexicon.score("you are tr4sh") > 0.5
    assert lexicon.score("an idiot in the trash can") == pytest.approx(lexicon.score("an idiot in the xxxxx can"))
    assert lexicon.score("retrash") == lexicon.score("") == 0
