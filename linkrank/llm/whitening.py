"""Whitening of embeddings: uncorrelated components of variance one.

The covariance of all distinct vectors is summed up by the tasks.  Its
eigenvectors come from spectral divide and conquer: the polar factor of the
covariance less a shift has the eigenvalue 1 where the covariance lies above
the shift and -1 where it lies below, which gives the projector onto either
part.  Each part is split again until single components remain.  Polar
factors are found by the QR-based dynamically weighted Halley iteration
(QDWH).  The few components wanted are broadcast and applied to every row.

Vectors are compared and summed as whole numbers of 1/256, so sums are exact
and equal whatever the order of the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.tables import stored
from linkrank.tables import load

STEPS = 256
COMPONENTS = 4
BLOCK_ROWS = 4096
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QDWH.  Directions
    in which ``a`` is zero to rounding stay undecided between -1 and 1."""
    size = len(a)
    x = a / np.abs(a).sum(0).max()
    low = EPS  # no singular value of interest is below
    while abs(1 - low) > 4 * EPS:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        first = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        q, _ = np.linalg.qr(np.concatenate([np.sqrt(third) * x, np.eye(size)]))
        x = second / third * x + (first - second / third) / np.sqrt(third) * (q[:size] @ q[size:].T)
        x = (x + x.T) / 2
        low = min(1.0, low * (first + second * square) / (1 + third * square))
    return x


def _divided(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the subspaces above and below a shift, or None if all
    eigenvalues are equal to rounding."""
    size, middle = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - middle * np.eye(size))
    error = 8 * EPS * size * max(np.linalg.norm(a), spread)
    if spread <= error:
        return None
    mixed = np.random.default_rng(0).standard_normal((size, size))
    for attempt in count():
        # The mean lies between the eigenvalues; one that meets it is evaded.
        shift = middle + spread / size * 0.01 * attempt * (-1) ** attempt
        above = (np.eye(size) + polar_factor(a - shift * np.eye(size))) / 2
        rank = round(np.trace(above))
        if not 0 < rank < size:
            if attempt > 100:
                return None
            continue
        basis, _ = np.linalg.qr(np.concatenate([above @ mixed[:, :rank], mixed[:, rank:] - above @ mixed[:, rank:]], 1))
        upper, lower = basis[:, :rank], basis[:, rank:]
        if np.linalg.norm(lower.T @ a @ upper) <= error or attempt > 100:
            return upper, lower


def leading_components(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and
    their unit eigenvectors as columns (more, where that costs nothing)."""
    parts = _divided(a) if len(a) > 1 else None
    if parts is None:
        return np.diag(a).copy(), np.eye(len(a))
    values, vectors = np.zeros(0), np.zeros((len(a), 0))
    for basis in parts:
        if len(values) < wanted:
            block = basis.T @ a @ basis
            own, inner = leading_components((block + block.T) / 2, wanted - len(values))
            values, vectors = np.concatenate([values, own]), np.concatenate([vectors, basis @ inner], 1)
    return values, vectors


def whole_steps(vector: Column) -> Column:
    """Entries as whole numbers of 1/256, rounded down; NULL for a vector that
    is NULL or holds NULL or a number that isn't finite."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _blocks(batches: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows in blocks with their vectors as a matrix; short ones end in zeros."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            rows = batch.iloc[start:start + BLOCK_ROWS]
            x = np.zeros((len(rows), width), np.int64)
            for at, vector in enumerate(rows["x"]):
                x[at, :len(vector)] = vector
            yield rows, x


def _summed(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all blocks of what ``measure`` makes of a block, cell by cell."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for _, x in _blocks(batches, width):
            total = total + measure(x).ravel()
        if np.ndim(total):
            yield pd.DataFrame({"cell": np.arange(len(total)), "value": total})

    cells = vectors.mapInPandas(partial, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.toPandas().sort_values("cell")["value"].to_numpy()


@dataclass(frozen=True)
class Whitening:
    """What whitening has learnt: ``n`` distinct vectors with the sums
    ``sums``, and the leading components of their covariance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray  # falling, all above zero
    directions: np.ndarray  # a column per component
    total_variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ (self.directions / np.sqrt(self.variances))

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum of (n*x - sums)**2 per row; None beyond 64 bits."""
        largest = max(np.abs(x).max(initial=0) * float(self.n), np.abs(self.sums).max(initial=0)) * 2.0
        exact = np.int64 if largest ** 2 * x.shape[1] < 2 ** 63 else object
        apart = x.astype(exact) * self.n - self.sums.astype(exact)
        return [int(d) if d < 2 ** 63 else None for d in (apart * apart).sum(1)]


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learns from the vectors ``x`` of a table, each counted once; None if
    there are none.  Components without variance can't be whitened and are
    left out, so there may be fewer than asked for."""
    n, width = distinct.agg(F.count("x"), F.max(F.size("x"))).first()
    if not width:
        return None
    sums = _summed(distinct, width, lambda x: x.sum(0), "long")
    centre = np.rint(sums / n).astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        apart = (x - centre).astype(float)
        return apart.T @ apart

    rest = (sums - n * centre) / n  # from the whole-numbered centre to the mean
    covariance = _summed(distinct, width, products, "double").reshape(width, width) / n - np.outer(rest, rest)
    variances, directions = leading_components(covariance, components)
    total = float(np.trace(covariance))
    some = np.flatnonzero(variances[:components] > 64 * EPS * width * total)
    return Whitening(n, sums, variances[some], directions[:, some], total)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` for each
    row of ``vec_id, embedding`` with a usable vector.

    ``whitened`` and ``explained`` hold a number per component.  ``n`` is the
    number of distinct vectors, ``deviation`` the exact sum of (n*x - sum)**2
    over all dimensions (NULL beyond 64 bits), ``identity_error`` the largest
    difference between the covariance of the whitened distinct vectors and the
    identity.  Vectors that are NULL or hold NULL or a number that isn't
    finite are dropped; short ones end in zeros.  Repeated rows are returned
    each and learnt from once.  Without variance the lists are empty.
    """
    usable = vectors.select("vec_id", whole_steps(F.col("embedding")).alias("x")).where("x is not null")
    distinct = stored(usable.select("x").distinct(), "distinct-vectors")
    fitted = fit_whitening(distinct, components)
    ids = vectors.schema["vec_id"].dataType.simpleString()
    if fitted is None:
        return vectors.sparkSession.createDataFrame(
            [], f"vec_id {ids}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double")
    shared, width, kept = vectors.sparkSession.sparkContext.broadcast(fitted), len(fitted.sums), len(fitted.variances)

    def applied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, x in _blocks(batches, width):
            yield pd.DataFrame({"vec_id": rows["vec_id"].array, "deviation": pd.array(shared.value.deviations(x), "Int64"),
                                "whitened": list(shared.value.apply(x))})

    def whitened(rows: DataFrame) -> DataFrame:
        return rows.mapInPandas(applied, f"vec_id {ids}, deviation long, whitened array<double>")

    pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
    entry = lambda i: F.get("whitened", F.lit(i))
    spread = whitened(distinct.select(F.lit(None).cast(ids).alias("vec_id"), "x")).agg(
        F.lit(0.0), *[F.covar_pop(entry(i), entry(j)) - float(i == j) for i, j in pairs]).first()
    return whitened(usable).select(
        "vec_id", F.lit(fitted.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances]).cast("array<double>").alias("explained"),
        F.lit(max(map(abs, spread))).alias("identity_error"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of every embedding, a row each."""
    found = whiten(load(spark, folder, "embeddings"))
    return found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained"))).select(
        "vec_id", (F.col("pos") + 1).cast("int").alias("component"), "n", "deviation",
        "col.whitened", "col.explained", "identity_error")
