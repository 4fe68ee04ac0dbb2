"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs.  A letter triple is the product of
its letters' vectors, each rotated by its place; a text is the sum of its
triples and a language the sum of its texts.  A text gets the language whose
profile lies at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.vectors import summed_vectors

DIMENSIONS = 1024
UNKNOWN = "und"
# Texts and characters bundled together, triples expanded to vectors at a time, and letters remembered: bound the memory of a task.
BLOCK_TEXTS, BLOCK_CHARS, BLOCK_TRIPLES, REMEMBERED_LETTERS = 128, 1 << 19, 1 << 12, 1 << 13

# Labelled texts of a language and size that their scores are judged by, and how many times as far below the median
# as the lower quartile a score may lie.
LEAST_TEXTS, SPREADS = 20, 12


@cache
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


@lru_cache(maxsize=REMEMBERED_LETTERS)
def letter_vector(code: int) -> np.ndarray:
    """The random signs of a code point; 0 stands for the space between words."""
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1


def letter_codes(text: str) -> np.ndarray:
    """Lower-case letters as code points, with one 0 before, between and after words; empty without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0), [0]])
    kept = codes[np.r_[True, (codes[1:] > 0) | (codes[:-1] > 0)]]
    return kept if kept.any() else kept[:0]


def bundle(texts: list[np.ndarray], owners: np.ndarray, n_owners: int) -> np.ndarray:
    """Sum of the triple vectors of all texts of each owner; ``texts`` are letter codes."""
    sums = np.zeros((n_owners, DIMENSIONS), dtype=np.float64)
    lengths = np.array([max(0, len(t) - 2) for t in texts])
    if not lengths.sum():
        return sums
    alphabet, places = np.unique(np.concatenate(texts), return_inverse=True)
    inside = np.ones(len(places), dtype=bool)
    ends = np.cumsum([len(t) for t in texts if len(t)])
    inside[ends - 1] = inside[ends - 2] = False
    at = np.flatnonzero(inside)
    size = len(alphabet)
    triples, which = np.unique((places[at] * size + places[at + 1]) * size + places[at + 2], return_inverse=True)
    owner = np.repeat(owners, lengths)
    vectors = np.stack([letter_vector(int(c)) for c in alphabet])
    turned = np.roll(vectors, 1, axis=1), np.roll(vectors, 2, axis=1)
    for start in range(0, len(triples), BLOCK_TRIPLES):
        part = triples[start:start + BLOCK_TRIPLES]
        here = (which >= start) & (which < start + len(part))
        counts = np.bincount(owner[here] * len(part) + which[here] - start, minlength=n_owners * len(part))
        bound = turned[1][part // size**2] * turned[0][part // size % size] * vectors[part % size]
        sums += counts.reshape(n_owners, -1).astype(np.float32) @ bound.astype(np.float32)
    return sums


def _blocks(texts: pd.Series) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Letter codes of consecutive texts, a bounded number at a time."""
    start, chars, codes = 0, 0, []
    for at, text in enumerate(texts, 1):
        codes.append(letter_codes(text or ""))
        chars += len(codes[-1])
        if len(codes) == BLOCK_TEXTS or chars >= BLOCK_CHARS or at == len(texts):
            yield slice(start, at), codes
            start, chars, codes = at, 0, []


def fit_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The profile of each language in ``labelled(text, lang)``; rows that lack either teach nothing."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = batch.to_pandas()
            for part, codes in _blocks(rows["text"]):
                owners, names = pd.factorize(rows["lang"][part])
                for name, vector in zip(names, bundle(codes, owners, len(names)), strict=True):
                    sums[name] = sums.get(name, 0) + vector
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.astype(np.int64) for v in sums.values()], pa.list_(pa.int64()))],
            names=["lang", "vector"])

    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    profiles = summed_vectors(known.mapInArrow(learn, "lang string, vector array<long>"), "lang", "vector")
    return {lang: v for lang, v in profiles.items() if v.any()}


def language_of(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """``struct<lang, score>`` of a text: the language at the smallest angle, and its cosine, at least 0.

    A NULL text, one without letters and any text when there are no profiles
    get the language ``und`` and score 0.  Of equally close languages the first
    by name is taken.
    """
    names = np.array([*profiles, UNKNOWN], dtype=object)
    directions = np.stack([v / np.linalg.norm(v) for v in profiles.values()] or [np.zeros(DIMENSIONS)])

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        for part, codes in _blocks(texts):
            sums = bundle(codes, np.arange(len(codes)), len(codes))
            lengths = np.linalg.norm(sums, axis=1)
            cosines = sums @ directions.T / np.maximum(lengths, 1e-9)[:, None]
            best[part] = np.where([len(c) > 0 for c in codes], cosines.argmax(axis=1), len(names) - 1)
            score[part] = np.where(best[part] < len(names) - 1, cosines.max(axis=1).clip(0, 1), 0)
        return pd.DataFrame({"lang": names[best], "score": score})

    return identify(text)


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs(doc_id, text)``; an empty table gives no rows."""
    found = docs.select("doc_id", language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def clearly_in_language(scored: DataFrame, found: str = "found") -> DataFrame:
    """The rows of ``scored(text, lang, found)`` whose text fits the language that ``language_of`` has ``found``.

    Scores grow with the number of letters, so a text is measured against the
    labelled texts (``lang`` not NULL) of its language with as many letters, to
    a power of two.  Where these are few, the next smaller size with enough of
    them decides; without one the text stays.  Texts without letters go.
    """
    size = F.floor(F.log2(F.length(F.regexp_replace("text", r"\P{L}+", "")) + 1)).cast("int")
    quartiles = F.percentile_approx(f"{found}.score", F.array(F.lit(0.25), F.lit(0.5)), F.lit(10_000))
    usual = (scored.where(F.col("lang").isNotNull() & (F.col(f"{found}.lang") != UNKNOWN))
             .groupBy(F.col(f"{found}.lang").alias("__lang"), size.alias("__size")).agg(quartiles.alias("q"), F.count(F.lit(1)).alias("n")))
    floor = F.when(F.col("n") >= LEAST_TEXTS, F.col("q")[1] - SPREADS * (F.col("q")[1] - F.col("q")[0]))
    sizes = usual.select("__lang").distinct().select("__lang", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("__size"))
    smaller = Window.partitionBy("__lang").orderBy("__size")
    floors = sizes.join(usual.select("__lang", "__size", floor.alias("floor")), ["__lang", "__size"], "left").select(
        "__lang", "__size", F.last("floor", ignorenulls=True).over(smaller).alias("__floor"))
    judged = scored.where(F.col(f"{found}.lang") != UNKNOWN).withColumns({"__lang": F.col(f"{found}.lang"), "__size": size}).join(
        F.broadcast(floors), ["__lang", "__size"], "left")
    return judged.where(F.col(f"{found}.score") >= F.coalesce("__floor", F.lit(0.0))).select(*scored.columns)
