"""Whitening of embeddings on exact integer statistics.

Entries are stored as integers, so the sums over any number of vectors are exact
in any order.  The covariance's eigenvalues are the roots of its exact
characteristic polynomial, and each component spans the null space that one of
them leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetwise.llm.polynomial import characteristic_polynomial, largest_roots
from sheetwise.session import run_folder

#: Entries from this on, in steps, are out of range; sums over 10^13 vectors then fit Spark's decimals.
LARGEST = 1 << 40
#: Components whose eigenvalues differ by less than this share of the variance are found together.
CLOSE = 1e-9
#: Steps of inverse iteration, each of which gains several digits.
ITERATIONS = 6
FRACTION_BITS = 96


def fixed_point(vectors: DataFrame, steps: int, zero: int = 0, vector: str = "embedding") -> DataFrame:
    """Add ``x``, the vector in whole steps (``steps`` to a unit, rounded down) counted from ``-zero``.

    Rows whose vector is null or empty, or has a null, non-finite or
    out-of-range entry, are left out.
    """
    def bad(c):
        return c.isNull() | F.isnan(c) | (F.abs(c) * steps >= LARGEST)

    return (vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, bad))
            .withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(zero).cast("bigint"))))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _totals(entries: DataFrame) -> dict[tuple[int, int], object]:
    return {(r.i, r.j): r.total for r in entries.groupBy("i", "j").agg(F.sum("value").alias("total")).collect()}


def exact_moments(fit: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, sums, products) of the vectors in ``x`` as Python integers: counts, entries and their products."""
    high, low = np.triu_indices(size + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            for k in range(0, len(batch), 4096):
                x = _matrix(batch["x"].slice(k, 4096), size)
                # Close to one another, vectors have small products, which floating point adds without loss.
                first = x[0].copy()
                near = np.hstack([np.ones((len(x), 1), np.int64), x - first])
                small = int(np.abs(near).max()) ** 2 * len(near) < 1 << 53
                near = near.astype(float if small else object)
                part = near.T @ near
                part = part.astype(np.int64).astype(object) if small else part
                shift = np.eye(size + 1, dtype=int).astype(object)
                shift[0, 1:] = first.astype(object)
                total = total + shift.T @ part @ shift
        values = [int(v) for v in total[high, low]]
        if values[0]:
            yield pa.RecordBatch.from_arrays(
                [pa.array(high, pa.int32()), pa.array(low, pa.int32()), pa.array([str(v) for v in values])], ["i", "j", "value"])

    sums = _totals(fit.select("x").mapInArrow(add, "i int, j int, value string")
                   .withColumn("value", F.col("value").cast("decimal(38,0)")))
    whole = np.zeros((size + 1, size + 1), object)
    for (i, j), value in sums.items():
        whole[i, j] = whole[j, i] = int(value)
    return whole[0, 0], whole[0, 1:], whole[1:, 1:]


@dataclass
class Whitening:
    """``n`` vectors' sums, and the components (rows) with their eigenvalues and shares of the variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(deviation, whitened) of vectors: n * x - sums squared and added up, and the scaled components."""
        reach = self.n * max(int(np.abs(x).max(initial=0)), 1) + max(map(abs, self.sums))
        kind = np.int64 if reach ** 2 * 4 * len(self.sums) < 1 << 63 else object
        moved = x.astype(kind) * self.n - self.sums.astype(kind)
        if kind is np.int64 or int(np.abs(moved).max(initial=0)) ** 2 * len(self.sums) < 1 << 63:
            moved = moved.astype(np.int64)
        return (moved * moved).sum(axis=1), (moved.astype(float) / self.n) @ self.components.T / np.sqrt(self.eigenvalues)


def null_vectors(scatter: np.ndarray, root: int, count: int) -> np.ndarray:
    """``count`` unit vectors that ``scatter - root / 2^FRACTION_BITS`` takes closest to zero, by inverse iteration."""
    size = len(scatter)
    exact = scatter * (1 << FRACTION_BITS) - np.diag([root] * size).astype(object)
    scale = int(np.trace(scatter)) << FRACTION_BITS
    rest = np.array([[v / scale for v in row] for row in exact])
    tilted = rest + np.eye(size) * 2.0 ** -50           # keeps the system solvable
    found = np.linalg.qr(np.random.default_rng(size).normal(size=(size, count)))[0]
    for _ in range(ITERATIONS):
        found = np.linalg.qr(np.linalg.solve(tilted, found))[0]
    turn = np.linalg.eigh(found.T @ rest @ found)[1]    # tells close eigenvalues' vectors apart
    return (found @ turn).T[::-1]


def fit_whitening(fit: DataFrame, size: int, components: int) -> Whitening:
    """The ``components`` directions of largest variance of the vectors in ``x``; fewer if the others have none."""
    n, sums, products = exact_moments(fit, size)
    scatter = products * n - np.outer(sums, sums)       # n^2 times the covariance
    trace = int(np.trace(scatter))
    roots = largest_roots(characteristic_polynomial(fit.sparkSession, scatter), components, FRACTION_BITS) if trace else []
    groups: list[list[int]] = []
    for root in [r for r, times in roots for _ in range(times)]:
        if groups and (groups[-1][-1] - root) / (trace << FRACTION_BITS) < CLOSE:
            groups[-1].append(root)
        else:
            groups.append([root])
    found = [v for group in groups for v in null_vectors(scatter, group[0], len(group))][:components]
    values = [r for group in groups for r in group][:components]
    return Whitening(n, sums, np.array(found).reshape(-1, size), np.array([r / (n * n << FRACTION_BITS) for r in values]),
                     np.array([r / (trace << FRACTION_BITS) for r in values]))


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """The largest difference between the whitened vectors' covariance and the identity."""
    size, count = len(model.sums), len(model.eigenvalues)
    i, j = (x.ravel() for x in np.indices((count, count)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, count))
        for batch in batches:
            white = model.project(_matrix(batch["x"], size))[1]
            total += white.T @ white                    # centred already, on the exact mean
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], ["i", "j", "value"])

    sums = _totals(fit.select("x").mapInArrow(add, "i int, j int, value double"))
    return max((abs(v / model.n - (a == b)) for (a, b), v in sums.items()), default=0.0)


def whiten(vectors: DataFrame, components: int, keep: list[str] | None = None) -> DataFrame:
    """One row for each vector and component, with the vector's place on it in standard deviations.

    ``vectors`` has integer vectors in ``x``.  The model is fitted on every
    distinct one once: ``n`` of them, with sums S.  ``deviation`` is the exact
    sum of (n * x - S)^2, and ``whitened`` the centred vector on ``component``
    (from 1, by falling variance) divided by its standard deviation.
    ``explained`` is the component's share of the variance, and
    ``identity_error`` the same value in all rows: how far the whitened
    vectors' covariance is from the identity.

    Components without variance are left out, so equal vectors give no rows.
    Vectors of another length than most have take no part.
    """
    names = [c for c in (vectors.columns if keep is None else keep) if c not in ADDED]
    spark = vectors.sparkSession
    lengths = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 1
    vectors = vectors.where(F.size("x") == size)
    path = f"{run_folder(spark, 'whitening')}/vectors"
    vectors.select("x").distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    model = fit_whitening(fit, size, components)
    error = identity_error(fit, model)
    schema = vectors.select(*names).schema.add("deviation", "string").add("whitened", T.ArrayType(T.DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviation, white = model.project(_matrix(batch["_x"], size))
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in names] + [pa.array([str(v) for v in deviation.tolist()]), pa.array(list(white), pa.list_(pa.float64()))],
                [*names, "deviation", "whitened"])

    rows = vectors.select(*names, F.col("x").alias("_x")).mapInArrow(run, schema)
    shares = F.array(*(F.lit(float(e)) for e in model.explained)).cast("array<double>")
    return (rows.select(*names, F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened"))
            .select(*names, (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
                    F.col("col").alias("whitened"), F.element_at(shares, F.col("pos") + 1).alias("explained"),
                    F.lit(error).alias("identity_error")))


ADDED = ("component", "n", "deviation", "whitened", "explained", "identity_error")
