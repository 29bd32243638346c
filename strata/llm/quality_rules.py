"""Quality filtering by weak supervision.

Simple rules look at counts of a text and vote for good or bad, or abstain.
How far each rule can be trusted is not set by hand: expectation-maximisation
estimates it from how the rules agree and disagree over the whole corpus.
The probability that a text is good, given all votes, replaces a filter that
every rule must pass.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.corpus import SPACE_CHARS, checkpointed, let, text_or_empty, words

_SYMBOLS = "#*$%&|<>"


def repeated_window_words(tokens: Column) -> Column:
    """How many words lie in a window of three words that the text holds twice or more."""
    windows = let(tokens, lambda t: F.transform(
        F.slice(t, 1, F.greatest(F.size(t) - 2, F.lit(0))),
        lambda first, i: F.xxhash64(first, F.get(t, i + 1), F.get(t, i + 2))))

    def repeated(w: Column) -> Column:
        placed = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("window"), i.alias("at"))))
        twice = let(placed, lambda p: F.filter(p, lambda x, i: (
            F.get(p, i - 1)["window"].eqNullSafe(x["window"]) | F.get(p, i + 1)["window"].eqNullSafe(x["window"]))))
        covered = F.flatten(F.transform(twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
        return F.size(F.array_distinct(covered))

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(repeated(w)))


def text_counts(text: Column) -> dict[str, Column]:
    """The counts that the rules look at, by name.  A NULL text has none of anything."""
    filled = text_or_empty(text)
    with_word = F.filter(F.split(filled, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    stats = let(words(text), lambda w: F.struct(
        F.size(w).alias("n_words"), repeated_window_words(w).alias("n_repeat_words")))

    def without(characters: str) -> Column:
        return F.length(F.translate(filled, characters, "")).cast("long")

    return {
        "word_stats": stats,
        "word_chars": without(SPACE_CHARS),
        "n_symbols": F.length(filled) - without(_SYMBOLS),
        "n_dup_lines": let(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_capitals": F.regexp_count(filled, F.lit(r"\p{Lu}")).cast("long"),
        "n_marks": F.regexp_count(filled, F.lit(r"[^\p{L}\s]")).cast("long"),
    }


def votes() -> dict[str, Column]:
    """The rules by name: true votes for good, false for bad, NULL abstains."""
    n, chars = F.col("n_words"), F.col("word_chars")

    def vote(value: Column, good_up_to: float, bad_from: float) -> Column:
        return F.when(n == 0, None).when(value <= good_up_to, True).when(value >= bad_from, False)

    mean_length = chars / n
    return {
        "symbols": vote(F.col("n_symbols") / n, 0.02, 0.1),
        "repeated_windows": vote(F.col("n_repeat_words") / n, 0.15, 0.3),
        "repeated_lines": vote(F.col("n_dup_lines") / n, 0.0, 0.02),
        "capitals": vote(F.col("n_capitals") / chars, 0.15, 0.4),
        "word_length": F.when(n == 0, None).when(mean_length.between(3, 9), True)
        .when(~mean_length.between(2, 15), False),
        "marks": vote(F.col("n_marks") / chars, 0.08, 0.12),
    }


def estimate_trust(patterns: list[tuple[tuple[bool | None, ...], int]], rules: list[str], good_share: float = 0.8,
                   rounds: int = 200, until: float = 1e-6) -> tuple[float, dict[str, tuple[float, float]]]:
    """The share of good texts and, for each rule, how often it is right on good and on bad texts.

    ``patterns`` counts the texts by their combination of votes, at most 3 to
    the power of the number of rules, whatever the corpus.  Each round weighs
    the votes by the posterior probabilities of the round before.  A rule is
    taken to be right at least half the time on either kind of text.  At the
    start few rules fault a good text, and half of them miss what is bad.
    """
    trust = [(0.99, 0.5)] * len(rules)
    for _ in range(rounds):
        good_sum, right, voted = 1.0, [[1.0, 1.0] for _ in rules], [[2.0, 2.0] for _ in rules]
        for votes_, n in patterns:
            odds = good_share / (1 - good_share)
            for vote, (on_good, on_bad) in zip(votes_, trust):
                if vote is not None:
                    odds *= on_good / (1 - on_bad) if vote else (1 - on_good) / on_bad
            good = odds / (1 + odds)
            good_sum += n * good
            for i, vote in enumerate(votes_):
                if vote is not None:
                    for kind, weight in ((0, n * good), (1, n * (1 - good))):
                        voted[i][kind] += weight
                        right[i][kind] += weight * (vote == (kind == 0))
        share = good_sum / (sum(n for _, n in patterns) + 2)
        better = [tuple(max(0.5, r / v) for r, v in zip(*rule)) for rule in zip(right, voted)]
        change = max(abs(x - y) for new, old in zip([(share,), *better], [(good_share,), *trust]) for x, y in zip(new, old))
        good_share, trust = share, better
        if change < until:
            break
    return good_share, dict(zip(rules, trust))


def posterior(good_share: float, trust: dict[str, tuple[float, float]]) -> Column:
    """The probability that a text is good given its votes; rules that abstain say nothing."""
    odds = F.lit(log(good_share / (1 - good_share)))
    for rule, (on_good, on_bad) in trust.items():
        odds += (F.when(F.col(rule), log(on_good / (1 - on_bad)))
                 .when(~F.col(rule), log((1 - on_good) / on_bad)).otherwise(0.0))
    return 1 / (1 + F.exp(-odds))


def judge_quality(docs: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",),
                  threshold: float = 0.1) -> DataFrame:
    """Counts, posterior quality and verdict for every row of ``docs``.

    Returns a struct ``row`` with the columns ``carry``, then n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, ``base_failed``
    (fewer than 50 words, or more than half of them in repeated windows),
    ``quality`` and ``kept``: not failed and of a quality of at least
    ``threshold``.  NULL texts have no words and fail.
    """
    counts = text_counts(F.col(text))
    measured = docs.select(F.struct(*carry).alias("row"), *[c.alias(name) for name, c in counts.items()])
    long = [F.col(f"word_stats.{c}").cast("long").alias(c) for c in ("n_words", "n_repeat_words")]
    rules = votes()
    plain = ("word_chars", "n_symbols", "n_dup_lines", "n_capitals", "n_marks")
    voted = checkpointed(measured.select("row", *long, *plain).withColumns(rules))
    patterns = [(tuple(r)[:-1], r["n"]) for r in voted.groupBy(*rules).agg(F.count(F.lit(1)).alias("n")).collect()]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (voted.withColumn("quality", posterior(*estimate_trust(patterns, list(rules))))
            .withColumn("base_failed", failed)
            .select("row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "quality",
                    "base_failed", (~failed & (F.col("quality") >= threshold)).alias("kept")))
