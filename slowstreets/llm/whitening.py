"""Whitening of embeddings by their leading principal components, found by spectrum slicing.

Spark sums the covariance; the matrix, as large as the embeddings are wide, is solved here. An
LDL' factorisation of the covariance less a shift has as many positive pivots as there are
eigenvalues above the shift. Such counts halve an interval until it holds one eigenvalue alone,
whose number is then certain; Rayleigh quotient iteration takes it from there to full precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import store

#: Components with a smaller part of the largest one's spread are rounding errors.
LEAST_SPREAD = 1e-10
LARGEST = 1 << 62
PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`, by the signs of LDL' pivots.

    Pivots are single or 2 by 2 (Bunch-Kaufman); one of the latter has a value of each sign."""
    m, above = matrix - shift * np.eye(len(matrix)), 0
    while len(m):
        column = np.abs(m[1:, 0])
        r = int(column.argmax()) + 1 if len(column) else 0
        most = column[r - 1] if r else 0.0
        pair = False
        if abs(m[0, 0]) < PIVOT * most:
            other = np.abs(m[r]).copy()
            other[r] = 0
            if abs(m[0, 0]) * other.max() < PIVOT * most**2:
                pair = abs(m[r, r]) < PIVOT * other.max()
                at = 1 if pair else 0
                m[[at, r]] = m[[r, at]]
                m[:, [at, r]] = m[:, [r, at]]
        size = 2 if pair else 1
        above += 1 if pair else int(m[0, 0] > 0)
        if pair or m[0, 0]:
            left = m[size:, :size]
            m = m[size:, size:] - left @ np.linalg.solve(m[:size, :size], left.T)
        else:
            m = m[1:, 1:]  # nothing but zeros in this column: an eigenvalue equal to the shift
    return above


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as columns.
    Vectors of equal eigenvalues are any orthogonal ones of their space."""
    d, top = len(matrix), float(np.trace(matrix))
    values, vectors = np.zeros(0), np.zeros((d, 0))
    if not top > 0:
        return values, vectors
    close, counts = 1e-13 * top, {-1e-9 * top: d, (1 + 1e-9) * top: 0}
    across = lambda v: v - vectors @ (vectors.T @ v)

    def step(shift: float, v: np.ndarray) -> np.ndarray:
        """Inverse iteration; a shift that hits the eigenvalue exactly is moved by a rounding error."""
        try:
            v = across(np.linalg.solve(matrix - shift * np.eye(d), v))
        except np.linalg.LinAlgError:
            v = across(np.linalg.solve(matrix - (shift + close / 8) * np.eye(d), v))
        return v / np.linalg.norm(v)

    for k in range(1, min(most, d) + 1):
        value = None
        while value is None:
            low = max(s for s, n in counts.items() if n >= k)
            high = min(s for s, n in counts.items() if n < k)
            middle = (low + high) / 2
            alone = counts[low] == k and counts[high] == k - 1
            if alone or high - low <= close:
                v = across(np.random.default_rng(k).normal(size=d))
                for _ in range(3):
                    v = step(middle, v)
                for _ in range(8 if alone else 0):
                    shift = float(v @ matrix @ v)
                    if np.linalg.norm(matrix @ v - shift * v) <= close / 100:
                        break
                    v = step(shift, v)
                found = float(v @ matrix @ v)
                if low - close <= found <= high + close:
                    value = found
            if value is None:  # still several eigenvalues here, or the iteration left for another one
                counts[middle] = count_above(matrix, middle)
        if value <= LEAST_SPREAD * (values[0] if len(values) else value):
            break
        v = across(across(v))
        values, vectors = np.append(values, value), np.column_stack([vectors, v / np.linalg.norm(v)])
    return values, vectors


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - sums, exactly; as Python integers if they don't fit 64 bits."""
    fits = max(int(np.abs(x).max(initial=0)) * n, max(map(abs, sums.tolist()), default=0)) < LARGEST
    return n * x - sums.astype(np.int64) if fits else n * x.astype(object) - sums


def rows_of(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("x").flatten()).reshape(batch.num_rows, -1)


@dataclass
class Whitening:
    """Components of the vectors that `n` and `sums` stand for."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    def apply(self, exact: np.ndarray) -> np.ndarray:
        return (exact.astype(np.float64) / self.n) @ self.vectors / np.sqrt(self.values)


def _halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the upper and lower 32 bits in each dimension, which can't overflow."""
    total: np.ndarray | None = None
    for x in map(rows_of, batches):
        part = np.stack([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)])
        total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.shape[1])), pa.array(total[0]), pa.array(total[1])], ["i", "upper", "lower"])


def _products(batches: Iterator[pa.RecordBatch], values: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    total: np.ndarray | float = 0.0
    for x in map(rows_of, batches):
        y = values(x)
        total = total + y.T @ y
    if isinstance(total, np.ndarray):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))], ["i", "line"])


def _added(key: tuple, lines: pa.Table) -> pa.Table:
    line = np.asarray(lines.column("line").combine_chunks().flatten()).reshape(len(lines), -1).sum(axis=0)
    return pa.table({"i": pa.array([key[0].as_py()], pa.int64()), "line": pa.array([line], pa.list_(pa.float64()))})


def products(vectors: DataFrame, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the outer products of `values` over all rows. One small matrix reaches the driver."""
    parts = vectors.mapInArrow(partial(_products, values=values), "i long, line array<double>")
    lines = parts.groupBy("i").applyInArrow(_added, "i long, line array<double>").collect()
    return np.array([r.line for r in sorted(lines, key=lambda r: r.i)])


def fit(vectors: DataFrame, most: int) -> Whitening | None:
    """The leading components of the distinct rows of `x`; None if there is no row."""
    distinct = store.checkpoint(vectors.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    if not n:
        return None
    halves = distinct.mapInArrow(_halves, "i long, upper long, lower long").groupBy("i").agg(
        F.sum(F.col("upper").cast("decimal(38,0)")).alias("upper"), F.sum(F.col("lower").cast("decimal(38,0)")).alias("lower")).orderBy("i").collect()
    sums = np.array([(int(r.upper) << 32) + int(r.lower) for r in halves], object)
    covariance = products(distinct, lambda x: centred(x, n, sums).astype(np.float64) / n) / n
    made = Whitening(n, sums, *leading_components((covariance + covariance.T) / 2, most), float(np.trace(covariance)))
    if len(made.values):
        raw = products(distinct, lambda x: np.column_stack([made.apply(centred(x, n, sums)), np.ones(len(x))])) / n
        spread = raw[:-1, :-1] - np.outer(raw[-1, :-1], raw[-1, :-1])
        made.identity_error = float(np.abs(spread - np.eye(len(spread))).max())
    return made


COLUMNS = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _whitened(batches: Iterator[pa.RecordBatch], made: Whitening) -> Iterator[pa.RecordBatch]:
    k = len(made.values)
    for batch in batches:
        for part in (batch.slice(a, 4096) for a in range(0, batch.num_rows, 4096)):
            exact, m = centred(rows_of(part), made.n, made.sums), part.num_rows
            most = int(np.abs(exact).max(initial=0))
            squares = (exact if most**2 * exact.shape[1] < LARGEST else exact.astype(object)) ** 2
            deviation = pa.array([s if s < 1 << 63 else None for s in squares.sum(axis=1).tolist()], pa.int64())
            again = pa.array(np.repeat(np.arange(m), k))
            yield pa.RecordBatch.from_arrays([
                part.column("vec_id").take(again), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)), pa.array(np.full(m * k, made.n)), deviation.take(again),
                pa.array(made.apply(exact).ravel()), pa.array(np.tile(made.values / made.trace, m)), pa.array(np.full(m * k, made.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def whitened(vectors: DataFrame, most: int = 16, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Every vector on each of the `most` leading components, scaled to a variance of one.

    Takes `vec_id` and `embedding`. A component c counts as the whole number floor(scale * c) +
    shift, at most 2^61 in size. Vectors that are null, empty or hold a null or non-finite
    component take no part, nor do those whose length isn't the most common one. The components
    are those of the distinct vectors. Directions in which these don't differ are left out, so
    equal vectors alone give no rows.

    Returns vec_id, component (from 1), n (distinct vectors), deviation (squared distance from
    the mean, times n * n; null beyond 64 bits), whitened, explained (the component's share of
    the variance) and identity_error (how far the whitened covariance is from the identity)."""
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    edge = float(1 << 61)
    whole = F.transform("embedding", lambda c: F.greatest(F.least(F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(edge)), F.lit(-edge))) + shift, F.lit(1 << 61)), F.lit(-(1 << 61))))
    usable = vectors.filter((F.size("embedding") > 0) & finite).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("x"))
    widths = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).head(1)
    usable = usable.filter(F.size("x") == (widths[0].width if widths else 0))
    made = fit(usable, most)
    if made is None or not len(made.values):
        return vectors.sparkSession.createDataFrame([], COLUMNS)
    return usable.mapInArrow(partial(_whitened, made=made), COLUMNS)
