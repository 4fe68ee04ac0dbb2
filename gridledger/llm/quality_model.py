"""A quality classifier: regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of a text.  Its
covariance is drawn towards its own diagonal, so that it can be factored
however few labels there are.  A score compares the two log densities, which
are Mahalanobis distances under Cholesky factors computed once per fit.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.vectors import summed_vectors

# Share of each covariance that is replaced by its diagonal, and the least variance of a statistic.
SHRINKAGE, LEAST_VARIANCE = 0.1, 1e-4
# Characters, words or lines below which a share says little.
LITTLE = 20
# Marks of ordinary prose; all other characters that are no letter, digit or white space are symbols.
PROSE_MARKS = ".,;:?'\"()-"
UPPER, DIGIT, WHITE, MARK, SYMBOL, OTHER = range(6)


@cache
def _kinds() -> np.ndarray:
    """The kind of character of each code point."""
    kinds = np.full(0x110000, SYMBOL, dtype=np.uint8)
    for code in range(0x110000):
        character = chr(code)
        category = unicodedata.category(character)
        if character in PROSE_MARKS:
            kinds[code] = MARK
        elif character.isspace():
            kinds[code] = WHITE
        elif category[0] in "LMN":
            kinds[code] = UPPER if category == "Lu" else DIGIT if category[0] == "N" else OTHER
    return kinds


def _share(part: int, whole: int) -> float:
    """Root of a share, which evens out its spread, drawn towards 0 where there is little to count."""
    return np.sqrt(part / (whole + LITTLE))


def statistics(text: str | None) -> list[float]:
    """What the classifier sees of a text: its size, its characters and how much it repeats itself."""
    text = text or ""
    kinds = np.bincount(_kinds()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)], minlength=6)
    words, lines = text.split(), text.split("\n")
    pairs = list(zip(words, words[1:], strict=False))
    letters = kinds[UPPER] + kinds[OTHER]
    return [
        np.log1p(len(words)),
        np.log((len(text) - kinds[WHITE] + 1) / (len(words) + 1)),
        _share(kinds[UPPER], letters),
        _share(kinds[DIGIT], len(text)),
        _share(kinds[MARK], len(text)),
        _share(kinds[SYMBOL], len(text)),
        _share(len(words) - len(set(words)), len(words)),
        _share(len(pairs) - len(set(pairs)), len(pairs)),
        _share(len(lines) - len(set(lines)), len(lines)),
    ]


class Gaussian(NamedTuple):
    """One class: its mean, the inverse Cholesky factor of its covariance, and its log prior less half the log determinant."""

    mean: np.ndarray
    whiten: np.ndarray
    constant: float

    @classmethod
    def from_sums(cls, sums: np.ndarray, total: float) -> Gaussian:
        """From count, sums and summed outer products of the statistics of ``total`` labelled texts' share."""
        n, size = sums[0], int(np.sqrt(len(sums)))
        mean = sums[1:size + 1] / n
        covariance = sums[size + 1:].reshape(size, size) / n - np.outer(mean, mean)
        spread = np.diag(np.maximum(np.diag(covariance), LEAST_VARIANCE))
        factor = np.linalg.cholesky((1 - SHRINKAGE) * (covariance - np.diag(np.diag(covariance))) + spread)
        return cls(mean, np.linalg.inv(factor), float(np.log(n / total) - np.log(np.diag(factor)).sum()))

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.constant - (((rows - self.mean) @ self.whiten.T) ** 2).sum(axis=1) / 2


def fit_quality(docs: DataFrame, labels: DataFrame) -> dict[int, Gaussian]:
    """The Gaussians of labels 0 and 1, from all rows of ``docs(doc_id, text)`` that ``labels(doc_id, quality)`` marks.

    Other labels and NULLs teach nothing; a repeated row counts as often as it
    occurs.  A class without rows is missing from the result.
    """
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality = batch.column(0).to_numpy()
            rows = batch.column(1).flatten().to_numpy().reshape(len(quality), -1)
            present = np.unique(quality)
            sums = [np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()]) for q in present for own in [rows[quality == q]]]
            yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(sums, pa.list_(pa.float64()))], names=["quality", "sums"])

    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    marked = docs.select("doc_id", measured("text").alias("measured")).join(known, "doc_id").select("quality", "measured")
    sums = summed_vectors(marked.mapInArrow(total, "quality int, sums array<double>"), "quality", "sums")
    everything = sum(s[0] for s in sums.values())
    return {quality: Gaussian.from_sums(s, everything) for quality, s in sums.items()}


def quality_of(text: Column, model: dict[int, Gaussian]) -> Column:
    """Probability, from 0 to 1, that a text belongs to label 1.

    Every text is scored, NULL as an empty one.  A model that saw only one
    label gives that label, and one that saw none gives 0.5.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if len(model) < 2:
            return pd.Series(np.full(len(texts), float(next(iter(model), 0.5))))
        rows = np.array([statistics(t) for t in texts]).reshape(len(texts), -1)
        odds = model[1].log_density(rows) - model[0].log_density(rows)
        return pd.Series(1 / (1 + np.exp(-odds.clip(-500, 500))))

    return score(text)


def score_quality(docs: DataFrame, model: dict[int, Gaussian]) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text)``; an empty table gives no rows."""
    return docs.select("doc_id", quality_of(F.col("text"), model).alias("score"))
