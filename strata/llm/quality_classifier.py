"""Quality scores by the votes of the most similar labelled texts.

Texts become vectors of latent semantic analysis: TF-IDF weights of their
letter pairs and of how much they repeat themselves, projected on the
strongest directions among labelled texts.
Cosines between every document and every labelled text are computed exactly,
a block of documents at a time, and the nearest labelled texts vote with
their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TERMS = 2_048  # columns that letter pairs are hashed to
_LEVELS = 6  # terms that stand for levels of repetition, from none to all
_REPEATS = 0.5  # weight of repetition against that of all letter pairs
_BLOCK = 256  # documents compared at a time


def is_held_out(id: Column) -> Column:
    """A fifth of the documents, never learned from."""
    return F.crc32(id.cast("string")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Up to ``most`` labelled documents that aren't held out: ``id``, ``text`` and ``label``.

    The hash of the id picks them, so a rerun learns from the same rows.
    """
    picked = (labels.filter(F.col(label).isNotNull() & F.col(id).isNotNull() & ~is_held_out(F.col(id)))
              .select(F.col(id).alias("id"), F.col(label).cast("double").alias("label"))
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(most))
    return (docs.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
            .join(F.broadcast(picked), "id"))


def _repetition(letters: np.ndarray) -> float:
    """The share of windows of 16 letters that the text holds already."""
    if len(letters) < 17:
        return 0.0
    eights = np.lib.stride_tricks.sliding_window_view(letters, 8).copy().view(np.uint64).ravel()
    windows = eights[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ eights[8:]
    windows.sort()
    return float((windows[1:] == windows[:-1]).mean())


def term_counts(texts: pd.Series) -> np.ndarray:
    """One row per text: damped counts of hashed letter pairs, then levels of repetition."""
    counts = np.zeros((len(texts), _TERMS + _LEVELS), np.float32)
    levels = np.arange(_LEVELS)
    for row, text in zip(counts, texts):
        letters = np.frombuffer(text.encode(), np.uint8)
        wide = letters.astype(np.uint32)
        pairs = (wide[:-1] << 8 | wide[1:]) * np.uint32(2654435761) >> np.uint32(21)
        row[:_TERMS] = np.log1p(np.bincount(pairs, minlength=_TERMS))
        level = _repetition(letters) * (_LEVELS - 1)
        row[_TERMS:] = np.maximum(0, 1 - np.abs(levels - level)) * (np.linalg.norm(row[:_TERMS]) + 1) * _REPEATS
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class NeighbourVotes:
    """Labelled texts in the latent space; a few megabytes, whatever the corpus."""
    projection: np.ndarray  # terms x directions, with the IDF weights
    vectors: np.ndarray  # labelled texts x directions, of length 1
    labels: np.ndarray
    neighbours: int

    def score(self, texts: pd.Series) -> np.ndarray:
        """The share of label 1 among the neighbours of each text, weighted by similarity."""
        cosines = _unit(_unit(term_counts(texts)) @ self.projection) @ self.vectors.T
        k = min(self.neighbours, cosines.shape[1])
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        # Far from all labelled texts the votes become equal.
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6)
        return (weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1)


def learn(sample: DataFrame, directions: int = 48, neighbours: int = 15) -> NeighbourVotes | None:
    """Places a bounded sample (``text``, ``label``) in the latent space; None if it is empty.

    Texts are counted where they are; the driver gets their vectors only.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), _BLOCK):
                part = batch.iloc[i:i + _BLOCK]
                yield pd.DataFrame({"id": part["id"], "label": part["label"],
                                    "terms": [row.tobytes() for row in term_counts(part["text"]).astype(np.float16)]})

    rows = sample.mapInPandas(count, "id long, label double, terms binary").toPandas().sort_values("id")
    if rows.empty:
        return None
    terms = np.frombuffer(b"".join(rows["terms"]), np.float16).reshape(-1, _TERMS + _LEVELS).astype(np.float32)
    idf = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = _unit(terms) * idf
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    projection = idf[:, None] * axes[:, ::-1][:, :directions].astype(np.float32)
    return NeighbourVotes(projection, _unit(_unit(terms) @ projection), rows["label"].to_numpy(np.float32), neighbours)


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id: str = "doc_id", text: str = "text",
                  most_labelled: int = 4_000, threshold: float = 0.3) -> DataFrame:
    """``id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every document.

    At most ``most_labelled`` labelled texts are learned from.  NULL texts
    count as empty and get a score like all others; without any label every
    score is 0.5.
    """
    model = learn(labelled_sample(docs, labels, label, most_labelled, id, text))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(0.5, index=texts.index)
        blocks = [model.score(texts.iloc[i:i + _BLOCK]) for i in range(0, len(texts), _BLOCK)]
        return pd.Series(np.concatenate(blocks).astype(float).clip(0, 1)) if blocks else pd.Series([], dtype=float)

    held_out = F.coalesce(is_held_out(F.col(id)), F.lit(False))
    return (docs.select(F.col(id).alias(id), held_out.alias("held_out"), score(F.coalesce(text, F.lit(""))).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
