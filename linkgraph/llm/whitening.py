"""Whitening of vectors with exact statistics.

Vectors are rounded to whole numbers, so that counts, sums and the scatter matrix
are exact whatever the order in which tasks add them up.  Spark adds up one small
matrix for each task; what reaches the driver depends on the dimension only.

The scatter matrix's characteristic polynomial is computed modulo many primes, by
reduction to Hessenberg form, and put together by Chinese remaindering.  All its
roots are real, so the sign changes of the shifted polynomial count exactly the
roots above a point; halving intervals gives every eigenvalue with its
multiplicity, to any precision.  Inverse iteration in long decimals turns
eigenvalues into axes.  The cost on the driver grows with the fourth power of the
dimension: about a second for 64 dimensions, minutes for 256.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from itertools import islice
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.sources.shipping import ship_package

#: Steps into which a unit is divided when vectors are rounded down to whole numbers.
STEPS = 1024
COMPONENTS = 8
#: Entries below the first bound, in blocks of so many rows, have exact sums of products in double precision.
_SMALL, _BLOCK = 1 << 20, 1 << 13
#: Sums travel in this many parts of so many bits each.
_PARTS, _PART_BITS = 4, 40
#: Bits after the point of an eigenvalue, and digits of the arithmetic that finds its axis.
_FRACTION_BITS, _DIGITS = 128, 90


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` vectors: exact sums, and an axis for each component, scaled to variance one."""

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    explained: tuple[float, ...]


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """``floor(1024 * v)`` of each entry in double precision; beyond 2^62 it stops there."""
    return np.clip(np.floor(vectors.astype(np.float64) * STEPS), -2.0**62, 2.0**62).astype(np.int64)


def usable(vector: str) -> Column:
    """Whether a vector has entries, none of them NULL or non-finite."""
    x = F.col(vector).cast("array<double>")
    return F.coalesce((F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))


def _by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and entries of a list column, one table for each length of vector."""
    lengths = pc.list_value_length(column).to_numpy()
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        yield own, column.take(pa.array(own)).flatten().to_numpy().reshape(len(own), -1)


def products(rows: np.ndarray) -> np.ndarray:
    """The exact sum of each row's products with itself, as unbounded integers."""
    large = np.abs(rows).max(axis=1) >= _SMALL
    unbounded = rows[large].astype(object)
    total = unbounded.T @ unbounded if large.any() else np.zeros((rows.shape[1],) * 2, dtype=object)
    small = rows[~large].astype(np.float64)
    for at in range(0, len(small), _BLOCK):
        block = small[at:at + _BLOCK]
        total = total + (block.T @ block).astype(np.int64).astype(object)
    return total


def exact_sums(df: DataFrame, vector: str) -> tuple[int, list[int], np.ndarray]:
    """``(n, sums, sums of products)`` of the whole numbers of all vectors of the most frequent length."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for own, vectors in _by_length(batch.column(0)):
                rows = np.hstack([np.ones((len(own), 1), dtype=np.int64), whole_numbers(vectors)])
                totals[rows.shape[1]] = totals.get(rows.shape[1], 0) + products(rows)
        for width, total in totals.items():
            flat = total[np.triu_indices(width)].tolist()
            parts = [[v >> _PART_BITS * k & (1 << _PART_BITS) - 1 for v in flat] for k in range(_PARTS - 1)]
            parts.append([v >> _PART_BITS * (_PARTS - 1) for v in flat])
            yield pa.RecordBatch.from_arrays(
                [pa.array([width] * len(flat)), pa.array(range(len(flat))), *map(pa.array, parts)],
                names=["width", "at", *names])

    names = [f"p{k}" for k in range(_PARTS)]
    added = (df.where(usable(vector)).select(vector)
             .mapInArrow(summed, "width long, at long, " + ", ".join(f"{p} long" for p in names))
             .groupBy("width", "at").agg(*[F.sum(p).alias(p) for p in names]).collect())
    found = {(r["width"], r["at"]): sum(r[p] << _PART_BITS * k for k, p in enumerate(names)) for r in added}
    if not found:
        return 0, [], np.zeros((0, 0), dtype=object)
    width = max((n, width) for (width, at), n in found.items() if at == 0)[1]
    table = np.zeros((width, width), dtype=object)
    for at, (i, j) in enumerate(zip(*np.triu_indices(width))):
        table[i, j] = table[j, i] = found[width, at]
    return table[0, 0], table[0, 1:].tolist(), table[1:, 1:]


def _primes() -> Iterator[int]:
    """Primes below 2^31, from the largest down."""
    small = np.arange(3, 46342, 2)
    small = small[[all(n % d for d in range(3, int(n**0.5) + 1, 2)) for n in small.tolist()]]
    return (p for p in range(2**31 - 1, 2**30, -2) if (p % small).all())


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Inverses modulo each prime (0 for 0), as powers of ``prime - 2``."""
    result, exponent = np.ones_like(values), primes - 2
    for bit in range(31):
        result = np.where(exponent >> bit & 1, result * values % primes, result)
        values = values * values % primes
    return result


def _residues(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo each prime, constant first."""
    h = np.stack([(matrix % p).astype(np.int64) for p in primes.tolist()])
    each, size, p = np.arange(len(primes)), len(matrix), primes[:, None]
    for k in range(size - 2):
        pivot = (h[:, k + 1:, k] != 0).argmax(axis=1) + k + 1
        h[each, pivot], h[:, k + 1] = h[:, k + 1].copy(), h[each, pivot]
        h[each, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), h[each, :, pivot]
        factor = h[:, k + 2:, k] * _inverse(h[:, k + 1, k], primes)[:, None] % p
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, k + 1, None] % p[:, None]) % p[:, None]
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None] % p[:, None]).sum(axis=2)) % p
    leading = np.zeros((size + 1, len(primes), size + 1), dtype=np.int64)  # polynomials of the leading blocks
    leading[0, :, 0] = 1
    for k in range(size):
        step = np.roll(leading[k], 1, axis=1) - h[:, k, k, None] * leading[k] % p
        below = np.ones(len(primes), dtype=np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            step -= (h[:, i, k] * below % primes)[:, None] * leading[i] % p
        leading[k + 1] = step % p
    return leading[size]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, for a positive semidefinite matrix of integers.

    A coefficient is at most the product of all ``1 + diagonal entry``, which says
    how many primes it takes.
    """
    needed, primes, candidates = 2 * prod(1 + v for v in matrix.diagonal().tolist()), [], _primes()
    while prod(primes) <= needed:
        primes += islice(candidates, 16)
    whole = prod(primes)
    units = [whole // p * pow(whole // p, -1, p) for p in primes]
    sums = [sum(r * unit for r, unit in zip(column, units)) % whole for column in _residues(matrix, np.array(primes)).T.tolist()]
    return [v - whole if 2 * v > whole else v for v in sums]


def _roots_above(polynomial: list[int], point: int) -> int:
    """How many roots lie above ``point``: the sign changes of the polynomial shifted there, as all roots are real."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += point * shifted[i - 1]
    signs = [v > 0 for v in shifted if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], wanted: int, bits: int = _FRACTION_BITS) -> list[tuple[int, int]]:
    """``(root * 2^bits rounded up, multiplicity)`` of the largest positive roots, at least ``wanted`` if there are so many.

    Halves the interval that holds the next root until it is one unit wide.  Once
    a root is alone in its interval, the polynomial's sign tells its half.
    """
    size = len(polynomial) - 1
    scaled = [c << bits * (size - i) for i, c in enumerate(polynomial)]

    def sign(point: int) -> int:
        value = 0
        for c in reversed(scaled):
            value = value * point + c
        return (value > 0) - (value < 0)

    roots, top, above = [], 1 - scaled[size - 1] if size else 1, 0  # the roots' sum bounds each of them
    positive = _roots_above(scaled, 0)
    while above < min(wanted, positive):
        low, high, n_low, n_high = 0, top, positive, above
        while high - low > 1:
            middle = (low + high) // 2
            if n_low - n_high == 1:
                beyond = n_high + (sign(middle) == (-1)**(n_high + 1))
            else:
                beyond = _roots_above(scaled, middle)
            low, high, n_low, n_high = (middle, high, beyond, n_high) if beyond > above else (low, middle, n_low, beyond)
        roots.append((high, n_low - above))
        top, above = high, n_low
    return roots


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination with pivots; a pivot of zero counts as the smallest step of the arithmetic."""
    table, size = np.hstack([matrix, right]), len(matrix)
    for k in range(size):
        best = k + int(np.abs(table[k:, k]).argmax())
        table[[k, best]] = table[[best, k]]
        table[k, k] = table[k, k] or Decimal(10)**-_DIGITS
        table[k + 1:, k:] -= (table[k + 1:, k] / table[k, k])[:, None] * table[k, k:]
    for k in range(size - 1, -1, -1):
        table[k, size:] = (table[k, size:] - table[k, k + 1:size] @ table[k + 1:, size:]) / table[k, k]
    return table[:, size:]


def _eigenvectors(matrix: np.ndarray, value: Decimal, count: int) -> np.ndarray:
    """``count`` orthonormal rows that the matrix stretches by ``value``, by inverse iteration."""
    moved = matrix - np.diag([value] * len(matrix))
    start = np.random.default_rng(len(matrix)).integers(1, 1000, (len(matrix), count))
    columns = np.array([[Decimal(v) for v in row] for row in start.tolist()], dtype=object)
    for _ in range(2):
        rows = []
        for row in _solve(moved, columns).T:
            for earlier in rows + rows:
                row = row - (row @ earlier) * earlier
            rows.append(row / (row @ row).sqrt())
        columns = np.array(rows, dtype=object).T
    return columns.T


def fit_whitening(df: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn the axes of largest variance from every usable vector of the most frequent length.

    There are as many components as the vectors have dimensions with variance,
    ``components`` at most: none for an empty table or equal vectors.
    """
    ship_package(df.sparkSession)
    n, sums, squares = exact_sums(df, vector)
    if not n:
        return Whitening(0, (), np.zeros((0, 0)), ())
    scatter = n * squares - np.outer(np.array(sums, dtype=object), np.array(sums, dtype=object))  # n^2 times the covariance
    axes, explained = [], []
    with localcontext() as context:
        context.prec = _DIGITS + len(str(max(scatter.diagonal())))
        exact = np.array([[Decimal(v) for v in row] for row in scatter.tolist()], dtype=object)
        for root, count in largest_roots(characteristic_polynomial(scatter), components):
            value = Decimal(root) / 2**_FRACTION_BITS
            axes += [axis * n / value.sqrt() for axis in _eigenvectors(exact, value, count)]
            explained += [float(value / Decimal(sum(scatter.diagonal())))] * count
    return Whitening(n, tuple(sums), np.array(axes[:components], dtype=np.float64).reshape(-1, len(sums)).T, tuple(explained[:components]))


def whiten(df: DataFrame, model: Whitening, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(id, whitened, deviation)`` for each vector that can be whitened.

    ``whitened`` holds one coordinate for each component, with mean 0 and variance
    1 over the vectors that the model was fitted on.  ``deviation`` is the exact
    squared distance from their mean in whole numbers, times ``n`` squared; NULL
    from 10^38 on.  Vectors that are NULL or empty, hold a NULL or non-finite
    entry, or have another length than the model's are left out; so are other columns.
    """
    ship_package(df.sparkSession)
    n, sums = model.n, np.array(model.sums, dtype=object)

    def deviations(rows: np.ndarray) -> pa.Array:
        reach = n * int(np.abs(rows).max(initial=0)) + max(map(abs, model.sums))
        if reach**2 * len(sums) < 2**63:
            return pa.array(((n * rows - sums.astype(np.int64))**2).sum(axis=1)).cast(pa.decimal128(38, 0))
        found = ((n * rows.astype(object) - sums)**2).sum(axis=1).tolist()
        return pa.array([Decimal(v) if v < 10**38 else None for v in found], type=pa.decimal128(38, 0))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean = np.array([float(Decimal(s) / n) for s in model.sums])
        for batch in batches:
            for own, vectors in _by_length(batch.column(1)):
                if vectors.shape[1] == len(sums):
                    rows = whole_numbers(vectors)
                    white = pa.array(list((rows - mean) @ model.axes), type=pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(own)), white, deviations(rows)], names=[id, "whitened", "deviation"])

    kind = df.schema[id].dataType.simpleString()
    return df.where(usable(vector)).select(id, vector).mapInArrow(
        projected, f"{id} {kind}, whitened array<double>, deviation decimal(38,0)")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry by which the covariance of ``whitened`` differs from the identity (0 without rows)."""
    at = lambda i: F.col("whitened")[i]
    entries = [F.abs(F.covar_pop(at(i), at(j)) - int(i == j)) for i in range(components) for j in range(i + 1)]
    return max([v or 0.0 for v in whitened.agg(*entries).first()], default=0.0) if entries else 0.0
