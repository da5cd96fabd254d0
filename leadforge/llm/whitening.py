"""Whiten embeddings: project them on the leading principal components and scale each to variance 1.

Spark adds up the covariance of the distinct vectors; only that matrix, whose size depends on
the number of dimensions alone, reaches the driver. Its leading eigenvalues are found by
slicing the spectrum: the signs of D in the LDL' factors of the shifted matrix tell how many
eigenvalues lie above the shift. Bisection by these counts isolates an eigenvalue, Rayleigh
quotient iteration then converges to it cubically, and two more counts prove its number.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.llm.common import stored

# Entries are counted in steps of 1/64 from this number on.
STEPS, ORIGIN = 64, 1_000_000
COMPONENTS = 16
# Eigenvalues below this share of the largest are noise of rounding, not directions of the data.
SMALLEST_SHARE = 1e-12
LARGEST_ENTRY = float(2**40)


def whole_steps(entry: Column) -> Column:
    return F.floor(entry.cast("double") * STEPS) + ORIGIN


def usable(entry: Column) -> Column:
    """Whether an entry is there and finite; NaN compares as larger than all numbers."""
    return F.coalesce(F.abs(entry) < LARGEST_ENTRY, F.lit(False))


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, x`` of each row whose vector has usable entries only, with ``x`` in whole steps of 1/64."""
    rows = embeddings.where((F.size("embedding") > 0) & F.forall("embedding", usable))
    return rows.select("vec_id", F.transform("embedding", whole_steps).alias("x"))


def matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each dimension, for the most common length of vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = Counter(), defaultdict(int)
        for batch in batches:
            lengths = pc.list_value_length(batch.column(0))
            for length in lengths.unique().to_pylist():
                x = matrix(batch.column(0).filter(pc.equal(lengths, length)))
                counts[length] += len(x)
                totals[length] = totals[length] + x.sum(axis=0).astype(object)
        rows = [(length, i, n, Decimal(t)) for length, n in counts.items() for i, t in enumerate(totals[length])]
        types = (pa.int32(), pa.int32(), pa.int64(), pa.decimal128(38))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["length", "i", "n", "total"])

    added = vectors.select("x").mapInArrow(add, "length int, i int, n long, total decimal(38)")
    by_length = defaultdict(list)
    for row in added.groupBy("length", "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("i").collect():
        by_length[row.length].append(row)
    usual = max(by_length.values(), key=lambda rows: (rows[0].n, len(rows)), default=[])
    return (usual[0].n if usual else 0), [int(row.total) for row in usual]


def covariance(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance with divisor ``n``; each task adds up the products of its centred vectors."""
    size = len(mean)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = matrix(batch.column(0)) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size)), pa.array(total.ravel())], ["at", "total"])

    found = vectors.select("x").mapInArrow(add, "at long, total double").groupBy("at").agg(F.sum("total")).toPandas()
    out = np.zeros(size * size)
    out[found["at"]] = found.iloc[:, 1]
    return out.reshape(size, size) / n


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = symmetric.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if length := np.linalg.norm(v):
            v /= length
            a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def above(shift: float, diagonal: np.ndarray, beside: np.ndarray) -> int:
    """How many eigenvalues exceed ``shift``: the positive entries of D in LDL' of the shifted matrix.

    On a tridiagonal matrix this count needs no exchange of rows to be reliable.
    """
    count, d = 0, 1.0
    for entry, square in zip(diagonal.tolist(), [0.0, *(beside**2).tolist()], strict=True):
        d = entry - shift - square / d
        if d == 0:
            d = -np.finfo(float).tiny ** 0.5
        count += d > 0
    return count


def rayleigh(symmetric: np.ndarray, shift: float, earlier: np.ndarray) -> tuple[float, np.ndarray]:
    """Eigenvalue and unit eigenvector near ``shift``, at right angles to the ``earlier`` ones (as rows)."""
    size, scale = len(symmetric), np.abs(symmetric).max()
    v = np.random.default_rng(len(earlier)).standard_normal(size)
    value = shift
    for step in range(50):
        try:
            v = np.linalg.solve(symmetric - value * np.eye(size), v)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            v = np.linalg.solve(symmetric - (value + scale * 1e-15) * np.eye(size), v)
        for _ in range(2):
            v -= earlier.T @ (earlier @ v)
            v /= np.linalg.norm(v)
        if step > 1:  # the first steps keep the isolated shift, so that the iteration can't leave it
            value = v @ symmetric @ v
            if np.linalg.norm(symmetric @ v - value * v) <= 4e-15 * scale * size**0.5:
                break
    return float(v @ symmetric @ v), v


def leading_eigenpairs(symmetric: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues from the largest down, and their unit eigenvectors as rows.

    Directions without variance are left out. Equal eigenvalues get vectors at right angles.
    """
    if not len(symmetric):
        return np.zeros(0), np.zeros((0, 0))
    diagonal, beside = tridiagonal(symmetric)
    top = np.abs(symmetric).sum(axis=1).max()
    smallest = SMALLEST_SHARE * top
    count = min(most, above(smallest, diagonal, beside))
    values, vectors = [], np.zeros((0, len(symmetric)))
    for number in range(1, count + 1):
        low, high = smallest, top * (1 + 1e-12)  # eigenvalue `number` lies above low, at most high
        apart = False
        while high - low > 1e-14 * top:
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle, diagonal, beside) >= number else (low, middle)
            apart = above(high, diagonal, beside) == number - 1 and above(low, diagonal, beside) == number
            if not apart or high - low > 1e-3 * high:
                continue
            value, vector = rayleigh(symmetric, (low + high) / 2, vectors)
            margin = 1e-12 * top
            if above(value + margin, diagonal, beside) < number <= above(value - margin, diagonal, beside):
                break  # the counts prove that this is eigenvalue `number`
        else:  # equal to its neighbours within rounding
            value, vector = rayleigh(symmetric, (low + high) / 2, vectors)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def whiten(embeddings: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` per usable row and component.

    ``embeddings`` has ``vec_id`` and ``embedding``. Rows are left out whose vector is null or
    empty, has a null or non-finite entry or one of 2**40 and more, or another length than most.
    Mean and covariance are those of the ``n`` distinct vectors; components are numbered from 1
    by falling variance. Vectors that span fewer directions have fewer components, a table with
    a single distinct vector none. ``deviation`` is null where a long can't hold it. Repeated
    rows are all returned.
    """
    rows = whole_vectors(embeddings)
    distinct = stored(rows.select("x").distinct(), "distinct_vectors")
    n, total = sums(distinct)
    size, mean = len(total), np.array([t / n for t in total])
    v = covariance(distinct.where(F.size("x") == size), mean, n) if n else np.zeros((0, 0))
    values, vectors = leading_eigenpairs(v, most)
    k, scaled = len(values), vectors / np.sqrt(values)[:, None]
    error = float(np.abs(scaled @ v @ scaled.T - np.eye(k)).max(initial=0))
    explained = values / np.trace(v)
    exact = np.array(total, object)

    def deviations(x: np.ndarray) -> list[int | None]:
        rough = ((n * (x - mean)) ** 2).sum(axis=1)
        if rough.max() < 2**62 and np.abs(x).max() * n < 2**62:  # no step of the sum exceeds a long
            return ((n * x - exact.astype(np.int64)) ** 2).sum(axis=1).tolist()
        whole = [int(((n * row.astype(object) - exact) ** 2).sum()) if near < 2**64 else None for row, near in zip(x, rough, strict=True)]
        return [w if w is not None and w < 2**63 else None for w in whole]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if k and batch.num_rows:
                x, each = matrix(batch.column(1)), pa.array(np.repeat(np.arange(batch.num_rows), k))
                columns = {
                    "vec_id": batch.column(0).take(each),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(len(each), n)),
                    "deviation": pa.array(deviations(x), pa.int64()).take(each),
                    "whitened": pa.array(((x - mean) @ scaled.T).ravel()),
                    "explained": pa.array(np.tile(explained, len(x))),
                    "identity_error": pa.array(np.full(len(each), error)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return rows.where(F.size("x") == size).mapInArrow(
        project, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
