"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors X are factored as Q R without ever forming the inverse of
their covariance: each pass over the rows sums up their Gram matrix, takes its
Cholesky factor and solves the rows by it, until Q is orthonormal.  The first
pass shifts the diagonal, so that it can't fail.  The factors multiply to R,
whose singular vectors are the principal components, with small variances as
exact as large ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.vectors import summed_vectors
from gridledger.session import materialize

# Passes at most, how near to orthonormal is near enough, and the squared length, next to 1, below which a direction is rounding noise.
MOST_PASSES, ORTHONORMAL, NO_LENGTH = 8, 1e-12, 1e-13
# Rows worked on together.
BLOCK_ROWS = 4_096


class Whitening(NamedTuple):
    """Components of the vectors of one length: unit columns by falling variance, and shares of the whole variance."""

    n: int
    sums: np.ndarray  # exact integers
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _apart(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times each row's distance from the mean, exactly: Python's own integers take over where 64 bits are too few."""
    if max(n * int(np.abs(rows).max()), *map(abs, sums)) < 2**62:
        return rows * n - sums.astype(np.int64)
    return rows.astype(object) * n - sums


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean; the difference is taken in integers and rounded once."""
    return _apart(rows, n, sums).astype(np.float64) / n


def _squared_lengths(apart: np.ndarray) -> list[Decimal | None]:
    """Exact sums of squares; None beyond 38 digits."""
    if int(np.abs(apart).max()) ** 2 * apart.shape[1] >= 2**62:
        apart = apart.astype(object)
    return [Decimal(int(d)) if d < 10**38 else None for d in (apart * apart).sum(axis=1)]


def _rows_by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    lengths = pc.list_value_length(batch.column("vector")).to_numpy()
    for size in np.unique(lengths):
        part = batch.filter(pa.array(lengths == size))
        for start in range(0, len(part), BLOCK_ROWS):
            some = part.slice(start, BLOCK_ROWS)
            yield int(size), some, some.column("vector").flatten().to_numpy().reshape(len(some), -1)


def _summed(vectors: DataFrame, measure) -> dict[int, np.ndarray]:
    """For each length of vector, the element-wise sum over all rows of the matrices that ``measure`` gives for a block."""
    def part_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, rows in _rows_by_length(batch):
                totals[size] = totals.get(size, 0) + measure(size, rows).ravel()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()), pa.array(list(totals.values()), pa.list_(pa.float64()))], names=["size", "sums"])

    return summed_vectors(vectors.select("vector").mapInArrow(part_sums, "size int, sums array<double>"), "size", "sums")


def _means(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Number of vectors of each length, with the exact sum of each dimension."""
    each = vectors.select(F.size("vector").alias("size"), F.posexplode("vector").alias("at", "value"))
    sums = each.groupBy("size", "at").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("value").cast("decimal(20,0)")).alias("total"))
    found: dict[int, list] = {}
    for row in sorted(sums.collect()):
        found.setdefault(row["size"], []).append((row["n"], int(row["total"])))
    return {size: (rows[0][0], np.array([total for _, total in rows], dtype=object)) for size, rows in found.items()}


def _solved(rows: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Rows of Q so far: for every pass the kept directions, solved by the pass's triangular factor."""
    for kept, factor in steps:
        rows = np.linalg.solve(factor.T, (rows @ kept).T).T
    return rows


def _step(gram: np.ndarray, n: int, first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Directions to keep and the Cholesky factor of their Gram matrix."""
    size = len(gram)
    lengths, directions = np.linalg.eigh(gram)
    kept = np.eye(size)
    if first:
        # The shift of Fukaya and others (2020): more than all rounding errors of the sum together.
        shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * lengths[-1]
        gram = gram + shift * np.eye(size)
    elif lengths[0] < NO_LENGTH:
        kept = directions[:, lengths >= NO_LENGTH]
        gram = kept.T @ gram @ kept
    return kept, np.linalg.cholesky(gram).T


def fit_whitening(vectors: DataFrame) -> dict[int, Whitening]:
    """Principal components of ``vectors(vector)``, whole numbers without NULLs, for each length of vector.

    Directions in which the vectors don't vary give no component, so that
    vectors that are all equal have none.
    """
    means = _means(vectors)
    steps: dict[int, list] = {size: [] for size in means}
    done: set[int] = set()

    def gram(size: int, rows: np.ndarray) -> np.ndarray:
        q = _solved(_centred(rows, *means[size]), steps[size])
        return q.T @ q

    for _ in range(MOST_PASSES):
        for size, sums in _summed(vectors, gram).items():
            found = sums.reshape(int(np.sqrt(len(sums))), -1)
            if not found.any() or (steps[size] and np.abs(found - np.eye(len(found))).max() < ORTHONORMAL):
                done.add(size)
            elif size not in done:
                steps[size].append(_step(found, means[size][0], first=not steps[size]))
        if done == set(means):
            break
    fitted = {}
    for size, (n, sums) in means.items():
        r = np.eye(size)
        for kept, factor in steps[size]:
            r = factor @ kept.T @ r
        _, lengths, components = np.linalg.svd(r, full_matrices=False) if steps[size] else (None, np.zeros(0), np.zeros((0, size)))
        fitted[size] = Whitening(n, sums, components.T, lengths**2 / n, lengths**2 / max((lengths**2).sum(), 1e-300))
    return fitted


def whiten(vectors: DataFrame, most_components: int) -> DataFrame:
    """Whitened coordinates of every row of ``vectors(vec_id, vector)``, one row per vector and component.

    Vectors are arrays of whole numbers, such as embeddings in fixed point, so that sums are exact over
    any number of rows and a rerun gives the same.  Returned are ``vec_id, component`` (from 1, by falling variance),
    ``n`` (vectors in the fit), ``deviation`` (squared distance from the mean times n squared, exact, as
    ``decimal(38,0)``; NULL beyond that), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``: the largest difference between the covariance of the whitened rows and the identity.

    Rows whose vector is NULL, empty or holds a NULL are left out; repeated rows count as often as they occur.
    Vectors of different length are whitened apart.  Directions without any variance have no component, so
    vectors that are all equal, or a single one, give no rows, like an empty table.  Other columns are ignored.
    """
    whole = F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0)
    usable = materialize(vectors.where(whole).select("vec_id", F.col("vector").cast("array<long>").alias("vector")))
    fitted = {size: w._replace(components=w.components[:, :most_components]) for size, w in fit_whitening(usable).items()}

    def coordinates(size: int, rows: np.ndarray) -> np.ndarray:
        w = fitted[size]
        return _centred(rows, w.n, w.sums) @ w.components / np.sqrt(w.variances[:w.components.shape[1]])

    def moments(size: int, rows: np.ndarray) -> np.ndarray:
        z = np.c_[np.ones(len(rows)), coordinates(size, rows)]
        return z.T @ z

    errors = {}
    for size, sums in _summed(usable, moments).items():
        sums = sums.reshape(int(np.sqrt(len(sums))), -1) / fitted[size].n
        covariance = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
        errors[size] = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, part, rows in _rows_by_length(batch):
                w, z = fitted[size], coordinates(size, rows)
                count = z.shape[1]
                squares = _squared_lengths(_apart(rows, w.n, w.sums))
                row = pa.array(np.repeat(np.arange(len(rows)), count))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(row), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                     pa.array(np.full(len(row), w.n)), pa.array(squares, pa.decimal128(38, 0)).take(row), pa.array(z.ravel()),
                     pa.array(np.tile(w.explained[:count], len(rows))), pa.array(np.full(len(row), errors[size]))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return usable.mapInArrow(project, f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, "
                                      "explained double, identity_error double")
