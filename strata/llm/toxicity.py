"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters become Latin ones, accents go and
digits that stand for letters are read as such.  One Aho-Corasick automaton
then finds all lexicon entries in one pass.  An entry matches at the start of
a word, so it covers inflected forms.  Exception phrases cancel the entries
inside them.  The summed weights are divided by a slowly growing measure of
length.  Entries, weights and the threshold are learned from labelled texts.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from math import log, log2

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.corpus import stored
from strata.llm.quality_classifier import is_held_out, labelled_sample

# Harmless phrases with words that are insults elsewhere.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "trash collection", "clown fish", "circus clown", "pond scum",
              "soap scum", "worthless check", "idiot proof", "idiot light")

# Cyrillic and Greek letters that look like Latin ones.
_HOMOGLYPHS = dict(zip("авеёкмнорстухіјѕԁһԛԝαβεικνορτυχ", "abeekmhopctyxijsdhqwabeiknoptux"))
_DIGITS = dict(zip("0134578@$", "oieastbas"))

_SHORTEST, _LONGEST = 4, 12  # letters of the beginning of a word; shorter words are entries as a whole, with the space after


class _Fold(dict):
    """Maps code points to folded letters, and everything else to a space."""

    def __missing__(self, code: int) -> str:
        low = unicodedata.normalize("NFKD", chr(code)).lower()
        letters = "".join(_HOMOGLYPHS.get(c, c) for c in low if not unicodedata.combining(c))
        letters = "".join(_DIGITS.get(c, c) for c in letters)
        self[code] = folded = letters if letters.isalpha() else "" if unicodedata.category(chr(code)) in ("Cf", "Mn") else " "
        return folded


_FOLD = _Fold()


def fold(text: str) -> str:
    """The words of a text in plain lower-case letters, one space before each and after the last."""
    return f" {' '.join(text.translate(_FOLD).split())} "


@dataclass(frozen=True)
class Lexicon:
    """Weights by entry and the density from which a text counts as toxic."""
    weights: dict[str, float]
    threshold: float
    exceptions: tuple[str, ...] = field(default=EXCEPTIONS)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            automaton.add_word(f" {entry}", (len(entry), weight))
        for phrase in self.exceptions:
            automaton.add_word(fold(phrase), (len(fold(phrase)) - 2, 0.0))
        if len(automaton):
            automaton.make_automaton()
        return automaton

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_automaton"}

    def density(self, text: str) -> float:
        """Summed weights of the entries, for the length of the text."""
        folded = fold(text)
        if not len(self._automaton):
            return 0.0
        found: dict[int, float] = {}  # by start; of entries that start alike the heaviest counts
        harmless: list[tuple[int, int]] = []
        for end, (length, weight) in self._automaton.iter(folded):
            if weight:
                found[end - length] = max(weight, found.get(end - length, 0.0))
            else:
                harmless.append((end - length - 1, end))
        total = sum(w for at, w in found.items() if not any(a <= at < b for a, b in harmless)) if found else 0.0
        return total / log2(2 + folded.count(" "))

    def score(self, text: str) -> float:
        """0 without any entry, 0.5 at the threshold, near 1 far above it."""
        density = self.density(text)
        return density / (density + self.threshold)


def count_prefixes(sample: DataFrame) -> DataFrame:
    """In how many toxic and other texts each beginning of a word occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["label"]):
                words = set(fold(text).split())
                found = {w[:n] for w in words for n in range(_SHORTEST, min(len(w), _LONGEST) + 1)}
                found |= {f"{w} " for w in words if len(w) < _SHORTEST}
                seen.update((p, toxic > 0) for p in found)
        yield pd.DataFrame([(p, t, n) for (p, t), n in seen.items()], columns=["prefix", "toxic", "n"])

    return (sample.mapInPandas(count, "prefix string, toxic boolean, n long").groupBy("prefix")
            .agg(F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
                 F.sum(F.when(~F.col("toxic"), F.col("n")).otherwise(0)).alias("other")))


def choose_entries(counts: dict[str, tuple[int, int]], n_toxic: int, n_other: int, least_weight: float) -> dict[str, float]:
    """Weights of the beginnings of words that tell toxic texts from others.

    The weight is the log of how much likelier a toxic text holds the entry.
    Of entries that start alike, the one whose weight no longer one beats
    stays, in its longest form that is as common.
    """
    def weight(toxic: int, other: int) -> float:
        return log((toxic + 0.1) / (n_toxic + 0.2)) - log((other + 0.5) / (n_other + 1))

    weights = {p: weight(*n) for p, n in counts.items()}
    entries: dict[str, float] = {}
    for prefix in sorted(counts, key=len):
        shorter = [prefix[:n] for n in range(_SHORTEST, len(prefix))]
        taken = next((p for p in shorter if p in entries), None)
        if taken and counts[prefix][0] >= 0.98 * counts[taken][0]:
            del entries[taken]
            entries[prefix] = weights[prefix]
        elif not taken and weights[prefix] >= least_weight:
            entries[prefix] = weights[prefix]
    return entries


def evidence(toxic: Column, other: Column, share: float) -> Column:
    """How unlikely it is that so many of an entry's texts are toxic by chance, as a negative log.

    The Chernoff bound for a binomial draw in which ``share`` of all texts are toxic.
    """
    def part(n: Column, expected: float) -> Column:
        return F.when(n > 0, n * F.log(n / ((toxic + other) * expected))).otherwise(0.0)

    return part(toxic, share) + part(other, 1 - share)


def learn_lexicon(sample: DataFrame, least_weight: float = 3.0, least_texts: int = 3) -> Lexicon:
    """A lexicon from labelled texts (``text``, ``label``), a bounded sample.

    Equal texts count once.  Entries occur in at least ``least_texts`` toxic
    ones, and so much more often than in others that among all beginnings of
    words less than one would by chance.
    """
    sample = stored(sample.dropDuplicates(["text"]), "labelled")
    sizes = {bool(r["toxic"]): r["n"] for r in sample.groupBy((F.col("label") > 0).alias("toxic"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_other = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_other:
        return Lexicon({}, 1.0)
    prefixes = stored(count_prefixes(sample), "prefixes")
    chance = evidence(F.col("toxic"), F.col("other"), n_toxic / (n_toxic + n_other))
    telling = prefixes.filter((F.col("toxic") >= least_texts) & (F.col("toxic") * n_other > 5 * F.col("other") * n_toxic)
                              & (chance > log(max(prefixes.count(), 1))))
    counts = {r["prefix"]: (r["toxic"], r["other"]) for r in telling.collect()}
    lexicon = Lexicon(choose_entries(counts, n_toxic, n_other, least_weight), 1.0)

    density = F.pandas_udf(lambda texts: texts.map(lexicon.density), "double")
    seen = sample.select(density("text").alias("density"), "label").toPandas().sort_values("density")
    # The threshold with the fewest mistakes, in the middle between two texts.
    toxic = (seen["label"] > 0).to_numpy()
    mistakes = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(~toxic[::-1])[::-1], [0]])
    edges = np.concatenate([[0.0], seen["density"], [seen["density"].max() + 1]])
    between = (edges[1:] + edges[:-1]) / 2
    mistakes = np.where(edges[1:] > edges[:-1], mistakes, len(seen))
    return Lexicon(lexicon.weights, float(max(between[mistakes.argmin()], 1e-6)))


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", id: str = "doc_id", text: str = "text",
                   most_labelled: int = 10_000, threshold: float = 0.5) -> DataFrame:
    """``id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every document.

    The lexicon is learned from at most ``most_labelled`` labelled texts.
    NULL, empty and word-free texts score 0, as do all texts if no labelled
    one is toxic.
    """
    lexicon = learn_lexicon(labelled_sample(docs, labels, label, most_labelled, id, text))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lexicon.score)

    held_out = F.coalesce(is_held_out(F.col(id)), F.lit(False))
    return (docs.select(F.col(id).alias(id), held_out.alias("held_out"), score(F.coalesce(text, F.lit(""))).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
