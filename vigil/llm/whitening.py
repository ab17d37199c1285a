"""Embeddings whitened by their leading principal components.

Spark sums the covariance over all vectors; its size depends on the dimensions
only, so the driver solves it: Householder reflections make it tridiagonal, Sturm
counts and bisection find the leading eigenvalues, inverse iteration their vectors.
The few components then go back to every task, which projects its rows on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries are taken in steps of 1 / SCALE and shifted to be positive, so that their sums are exact.
SCALE, SHIFT = 1024, 100_000
#: Entries from here on do not fit the exact sums.
LARGEST = float(1 << 38)
#: Components with less than this share of the greatest variance have no direction of their own.
LEAST_VARIANCE = 1e-12


def whiten(vectors: DataFrame, components: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """A row for every usable vector and leading component: ``id, component, n, deviation, whitened, explained, identity_error``.

    ``n`` is the number of vectors, ``deviation`` the exact sum of ``(n * x - sum of x) ** 2`` over a vector's
    entries ``x = floor(SCALE * entry) + SHIFT``, null where it needs more than 38 digits. ``whitened`` is the
    centred ``x`` along the component, divided by its standard deviation, ``explained`` the component's share of
    all variance and ``identity_error`` how far the covariance of ``whitened`` is from the identity at most.

    Left out are vectors that are null or empty, hold null, infinite or undefined entries or some of 2^38 and
    more, or have another length than most (of equally common lengths, the greatest counts). Repeated rows count
    each time; null ids give rows as well. Components without variance are left out, so equal vectors, a single
    one or an empty table give no rows. Other columns of ``vectors`` are ignored.
    """
    entries = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    rows = vectors.select(F.col(id_col).alias("id"), entries.alias("x")).where(F.col(vector_col).isNotNull() & usable & (F.size("x") > 0))
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dims, n = (sizes["size"], sizes["count"]) if sizes else (0, 0)
    rows = rows.where(F.size("x") == dims)

    sums = _summed(rows, lambda x: _grid(x).sum(axis=0).astype(object), dims, exact=True) if n else np.zeros(0, object)
    centre = _centring(n, sums)
    upper = np.triu_indices(dims)
    variances = _summed(rows, lambda x: _products(centre(x)[0])[upper], len(upper[0])) / n if n else np.zeros(0)
    covariance = np.zeros((dims, dims))
    covariance[upper] = variances
    covariance = covariance + np.triu(covariance, 1).T
    values, axes = leading_components(covariance, components)
    kept = len(values)
    scaled = axes / np.sqrt(values)

    def project(x: np.ndarray) -> np.ndarray:
        return np.einsum("ni,ik->nk", centre(x)[0], scaled)

    off = np.zeros(1)
    if kept:
        means = _summed(rows, lambda x: project(x).sum(axis=0), kept) / n
        spread = _summed(rows, lambda x: _products(project(x) - means).ravel(), kept * kept) / n
        off = np.abs(spread.reshape(kept, kept) - np.eye(kept))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches):
            deviation = [d if d < 10**38 else None for d in centre(x)[1]]
            whitened = project(x)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(deviation, pa.decimal128(38, 0)),
                 pa.FixedSizeListArray.from_arrays(pa.array(whitened.ravel()), kept).cast(pa.list_(pa.float64()))],
                ["id", "deviation", "whitened"])

    id_type = rows.schema["id"].dataType.simpleString()
    shares = F.array(*(F.lit(float(v / np.trace(covariance))) for v in values)).cast("array<double>")
    found = (rows if kept else rows.limit(0)).mapInArrow(projected, f"id {id_type}, deviation decimal(38,0), whitened array<double>")
    return (found.select("id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("k")).alias("explained"),
                    F.lit(float(off.max())).alias("identity_error")))


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Up to ``count`` of them; those that are not above rounding errors are left out.
    """
    diagonal, beside, reflections = tridiagonal(matrix)
    values = greatest_eigenvalues(diagonal, beside, min(count, len(diagonal)))
    values = values[values > LEAST_VARIANCE * values[:1].sum()]
    vectors = inverse_iteration(diagonal, beside, values)
    for k in range(len(reflections) - 1, -1, -1):
        part, v = vectors[k + 1:], reflections[k]
        part -= 2 * np.outer(v, (part * v[:, None]).sum(axis=0))
    return values, vectors / np.sqrt((vectors**2).sum(axis=0))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The diagonal and the side diagonal of a similar matrix, and the unit vectors of the reflections that lead there."""
    a, reflections = matrix.astype(float).copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.sqrt((v**2).sum()), v[0])
        length = np.sqrt((v**2).sum())
        v = v / length if length else v
        # Both sides at once: A - 2vw' - 2wv' with w = Av - (v'Av)v.
        rest = a[k + 1:, k + 1:]
        w = (rest * v).sum(axis=1)
        w -= (v * w).sum() * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1:, k] -= 2 * v * (v * a[k + 1:, k]).sum()
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def greatest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """Eigenvalues 1 to ``count`` from above, each halved in by counting how many lie below a guess."""
    if not count:
        return np.zeros(0)
    reach = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted, tiny = len(diagonal) - np.arange(count), np.finfo(float).tiny
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return high
        pivot, below = np.ones(count), np.zeros(count, int)
        for d, b in zip(diagonal, np.concatenate([[0.0], beside])):
            pivot = d - middle - b * b / np.where(pivot == 0, tiny, pivot)
            below += pivot < 0
        low, high = np.where(below < wanted, middle, low), np.where(below < wanted, high, middle)


def inverse_iteration(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix as columns; those of close eigenvalues are kept at right angles."""
    size = max(np.abs(diagonal).max(initial=0), np.abs(beside).max(initial=0))
    vectors = np.zeros((len(diagonal), len(values)))
    for k, value in enumerate(values):
        # Equal eigenvalues get slightly different shifts.
        shift = value - k * 4 * np.finfo(float).eps * size
        close = vectors[:, :k][:, np.abs(values[:k] - value) < 1e-3 * size]
        v = np.random.default_rng(k).uniform(0.5, 1.0, len(diagonal))
        for _ in range(5):
            v = _solve(diagonal - shift, beside, v, size)
            for _ in range(2):
                for other in close.T:
                    v = v - (v * other).sum() * other
            v = v / np.sqrt((v**2).sum())
        vectors[:, k] = v
    return vectors


def _solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, size: float) -> np.ndarray:
    """The solution of a tridiagonal system by elimination with row exchanges, scaled to a greatest entry of 1."""
    n, least = len(diagonal), np.finfo(float).eps * size
    rows = np.zeros((n, 3))  # of the upper triangle: the diagonal and two entries to its right
    right = right.copy()
    current = np.array([diagonal[0], beside[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        following = np.array([beside[i], diagonal[i + 1], beside[i + 1] if i + 2 < n else 0.0])
        if abs(following[0]) > abs(current[0]):
            current, following = following, current
            right[i], right[i + 1] = right[i + 1], right[i]
        factor = following[0] / current[0] if current[0] else 0.0
        rows[i] = current
        current = np.append((following - factor * current)[1:], 0.0)
        right[i + 1] -= factor * right[i]
    rows[n - 1] = current
    x = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        pivot = rows[i, 0] if abs(rows[i, 0]) > least else least
        x[i] = (right[i] - rows[i, 1] * x[i + 1] - rows[i, 2] * x[i + 2]) / pivot
        if abs(x[i]) > 1e100:  # keep the scale within reach
            x, right = x / abs(x[i]), right / abs(x[i])
    return x[:n] / np.abs(x).max()


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _grid(x: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * x).astype(np.int64) + SHIFT


def _centring(n: int, sums: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, list[int]]]:
    """A function from vectors to their centred entries and their exact deviations."""
    totals = np.array([int(s) for s in sums], object)

    def centred(x: np.ndarray) -> tuple[np.ndarray, list[int]]:
        # With one whole number near the mean taken off first, most differences fit 64 bits.
        near = np.array([s // n for s in totals], object)
        moved, rest = _grid(x) - near.astype(np.int64), (totals - near * n).astype(np.int64)
        widest = int(np.abs(moved).max(initial=0)) * n + n
        if widest**2 * len(totals) < 1 << 63:
            apart = n * moved - rest
            return apart / n, (apart**2).sum(axis=1).tolist()
        apart = n * moved.astype(object) - rest
        return moved - rest / n, (apart**2).sum(axis=1).tolist()

    return centred


def _products(x: np.ndarray) -> np.ndarray:
    # Not a matrix product: its threads do not survive a forked process.
    return np.einsum("ni,nj->ij", x, x)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, exact: bool = False) -> np.ndarray:
    """The sum over all vectors of ``part`` of a matrix of them: ``size`` numbers, added up in each task first."""
    kind, name = (pa.decimal128(38, 0), "decimal(38,0)") if exact else (pa.float64(), "double")

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches):
            total = part(x) if total is None else total + part(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total.tolist(), kind)], ["k", "part"])

    added = rows.select("x").mapInArrow(partial, f"k int, part {name}").groupBy("k").agg(F.sum("part").alias("total"))
    return np.array([r["total"] for r in sorted(added.collect())], object if exact else float)
