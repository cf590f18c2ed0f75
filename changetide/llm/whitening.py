"""Whitening of embeddings by a distributed, shifted CholeskyQR.

Vectors are quantised to whole numbers, so that sums over them are exact, and
each distinct vector counts once in the fit.  The centred fit rows A are never
collected.  A pass over them adds up the Gram matrix of the rows, its Cholesky
factor R gives orthonormal rows by a triangular solve, and further passes repeat
this on the solved rows, which removes the rounding errors of the first.  The
first factor is shifted, so that it exists for nearly dependent columns too.
The product of all factors is the R of A = QR, and its singular vectors are the
principal components of the data, without the loss of precision that the
eigenvectors of a covariance matrix have.

The driver holds only matrices of the vectors' dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from changetide.sinks.storage import materialised

#: Quantised values are cut off at this size, so that their sums fit into 64 bits.
LARGEST = 2**40
_PASSES = 3


@dataclass(frozen=True)
class Whitening:
    """What the fit found: ``n`` distinct vectors with per-dimension sums ``sums``.

    ``components`` holds one unit vector per column by falling variance;
    directions without variance are left out.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors minus the mean; the difference is taken in whole numbers."""
        return (self.n * vectors - self.sums) / self.n

    def whitened(self, vectors: np.ndarray, k: int) -> np.ndarray:
        return self.centred(vectors) @ self.components[:, :k] / np.sqrt(self.variances[:k])


def quantised(vector: Column, scale: int = 64, shift: int = 1_000_000) -> Column:
    """floor(scale * entry) + shift of every entry; null for a vector that cannot be used.

    That is a null vector, or one with a null or non-finite entry.
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    large = F.lit(float(LARGEST))
    whole = F.transform(
        vector,
        lambda c: F.floor(F.greatest(-large, F.least(large, c.cast("double") * scale))).cast("long") + shift,
    )
    return F.when(usable & (F.size(vector) > 0), whole)


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, function: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``function(block)`` over blocks of all vectors, flat.

    Each task adds up its own blocks; Spark adds up the tasks' results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = function(_matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    parts = vectors.mapInArrow(run, f"place long, value {kind}")
    return parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toArrow()["value"].to_numpy()


def _solved(rows: np.ndarray, factors: Sequence[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor."""
    for r in factors:
        rows = np.linalg.solve(r.T, rows.T).T
    return rows


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """An upper triangular R with R'R = gram; shifted by ``shift``, or more where there is none."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(4 * shift, np.finfo(float).eps * len(gram) * max(np.trace(gram), np.finfo(float).tiny))


def fit(vectors: DataFrame, x_col: str = "x") -> Whitening | None:
    """The components of the distinct vectors in ``x_col`` (whole numbers of one length).

    None if there is no vector.
    """
    distinct = materialised(vectors.select(F.col(f"`{x_col}`").alias("x")).distinct(), "distinct-vectors")
    n = distinct.count()
    if not n:
        return None
    sums = _summed(distinct, lambda x: x.sum(axis=0), "long")
    d = len(sums)
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        rows = _solved((n * x - sums) / n, factors)
        return rows.T @ rows

    for turn in range(_PASSES):
        products = _summed(distinct, gram, "double").reshape(d, d)
        if turn == 0:
            total = np.trace(products)
            # The shift that makes the first factor safe for any n x d matrix in double precision.
            shift = 11 * (n * d + d * (d + 1)) * np.finfo(float).eps / 2 * total
            factors.append(_factor(products, shift or 1.0))
        elif turn < _PASSES - 1:
            factors.append(_factor(products, 0.0))
    # The last products are the identity but for directions without variance, which have no Cholesky factor.
    values, turned = np.linalg.eigh(products)
    r = np.sqrt(np.maximum(values, 0))[:, None] * turned.T
    for factor in reversed(factors):
        r = r @ factor
    _, spread, axes = np.linalg.svd(r)
    real = spread > 1e-11 * spread[0]
    return Whitening(n, sums, axes[real].T, spread[real] ** 2 / n, float((spread**2).sum() / n))


def identity_error(vectors: DataFrame, model: Whitening, k: int, x_col: str = "x") -> float:
    """The largest difference between the covariance of the whitened distinct vectors and the identity."""

    def products(x: np.ndarray) -> np.ndarray:
        rows = np.column_stack([model.whitened(x, k), np.ones(len(x))])
        return rows.T @ rows

    found = _summed(vectors.select(F.col(f"`{x_col}`").alias("x")).distinct(), products, "double") / model.n
    found = found.reshape(int(len(found) ** 0.5), -1)
    means = found[-1, :-1]
    return float(np.abs(found[:-1, :-1] - np.outer(means, means) - np.eye(len(means))).max(initial=0.0))


def usable_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with a column ``x`` of whole numbers, without rows that cannot be used.

    All vectors must have one length.  Rows of another length than most have
    (of two as frequent lengths the greater one counts) are left out as well.
    """
    found = vectors.withColumn("x", quantised(F.col(f"`{vector_col}`"))).where("x IS NOT NULL")
    usual = found.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return found.where(F.size("x") == (usual["d"] if usual else 0))


def whitened(vectors: DataFrame, model: Whitening, k: int, carry: Sequence[str], x_col: str = "x") -> DataFrame:
    """The columns in ``carry``, the first ``k`` whitened coordinates and the deviation of every vector.

    ``deviation`` is the exact sum of (n * x - sums)^2 over the dimensions;
    null where it has more than 63 bits.
    """
    carried = [f"_c{i}" for i in range(len(carry))]
    schema = StructType([StructField(name, vectors.schema[c].dataType) for c, name in zip(carry, carried)])
    schema = schema.add("whitened", ArrayType(DoubleType())).add("deviation", LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(len(carry)))
            apart = model.n * x - model.sums
            # Whole numbers wrap around modulo 2^64, so the sum is exact wherever the true one fits.
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            rows = model.whitened(x, k)
            ends = np.arange(len(x) + 1, dtype=np.int32) * rows.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(i) for i in range(len(carry))],
                    pa.ListArray.from_arrays(ends, rows.ravel()),
                    pa.array((apart**2).sum(axis=1), mask=~fits),
                ],
                [*carried, "whitened", "deviation"],
            )

    given = vectors.select(*[F.col(f"`{c}`") for c in carry], F.col(f"`{x_col}`"))
    found = given.mapInArrow(run, schema)
    return found.select(*[F.col(n).alias(c) for c, n in zip(carry, carried)], "whitened", "deviation")
