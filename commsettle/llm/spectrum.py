"""Eigenvalues and eigenvectors of an integer matrix, from its exact characteristic polynomial.

The matrix is symmetric and has no negative eigenvalue, as every scatter matrix.
Its polynomial is found modulo many primes, one Spark row each, and put together
by the Chinese remainder theorem. All roots are real, so the sign changes of the
polynomial moved to a point count the roots above it, and halving an interval
isolates each root to any precision. Inverse iteration in long decimals then
gives the vectors.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Binary places of the eigenvalues, and decimal places of the vectors' arithmetic.
ROOT_BITS, DIGITS = 128, 80


def primes_below(limit: int, count: int) -> list[int]:
    """The largest `count` primes under `limit`."""
    small = [n for n in range(2, isqrt(limit) + 1) if all(n % k for k in range(2, isqrt(n) + 1))]
    found: list[int] = []
    top = limit
    while len(found) < count and top > 2:
        low = max(2, top - 65_536)
        sieve = np.ones(top - low, bool)
        for p in small:
            sieve[max(p * p, -(-low // p) * p) - low :: p] = False
        found += (np.flatnonzero(sieve)[::-1] + low).tolist()
        top = low
    return found[:count]


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo the prime p, lowest power first.

    Row and column steps bring the matrix to Hessenberg form, which keeps its
    polynomial; the leading blocks' polynomials then follow one from another.
    """
    h, n = np.array(matrix % p, np.int64), len(matrix)
    for m in range(1, n - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        if (i := m + below[0]) != m:
            h[[i, m]] = h[[m, i]]
            h[:, [i, m]] = h[:, [m, i]]
        factor = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factor[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factor % p).sum(axis=1)) % p
    block = np.zeros((n + 1, n + 1), np.int64)
    block[0, 0] = 1
    for m in range(1, n + 1):
        weights, path = np.zeros(m, np.int64), 1
        for i in range(m - 1, -1, -1):
            weights[i] = path * int(h[i, m - 1]) % p
            path = path * int(h[i, i - 1]) % p if i else 0
        block[m, 1:] = block[m - 1, :-1]
        block[m] = (block[m] - (weights[:, None] * block[:m] % p).sum(axis=0)) % p
    return block[n].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact integer coefficients of det(x - matrix), lowest power first.

    With eigenvalues of at least 0, no coefficient exceeds (1 + trace / n) ** n.
    That bounds the number of primes, so what comes back to the driver depends on
    the size of the matrix alone.
    """
    n = len(matrix)
    bound = (1 + -(-int(np.trace(matrix)) // n)) ** n
    primes = primes_below(1 << 31, (2 * bound).bit_length() // 30 + 1)
    schema = pa.schema([("prime", pa.int64()), ("coefficients", pa.list_(pa.int64()))])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["prime"].to_pylist()
            yield pa.RecordBatch.from_pydict({"prime": found, "coefficients": [polynomial_modulo(matrix, p) for p in found]}, schema)

    rows = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    residues = {r.prime: r.coefficients for r in rows.mapInArrow(reduce, "prime long, coefficients array<long>").collect()}
    modulus = prod(residues)
    parts = [(modulus // p * pow(modulus // p, -1, p), c) for p, c in residues.items()]
    totals = [sum(unit * c[k] for unit, c in parts) % modulus for k in range(n + 1)]
    return [t - modulus if 2 * t > modulus else t for t in totals]


def largest_roots(polynomial: list[int], count: int, bits: int = ROOT_BITS) -> list[int]:
    """The `count` largest roots times 2**bits, rounded up, largest first; a multiple root repeats.

    For a polynomial with real roots of at least 0 only. Its number of roots above
    a point is that of sign changes among the coefficients once moved there.
    """
    n = len(polynomial) - 1
    scaled = [c << bits * (n - k) for k, c in enumerate(polynomial)]

    @lru_cache(maxsize=None)
    def above(point: int) -> int:
        moved = scaled[::-1]
        for end in range(n, 0, -1):
            for i in range(1, end + 1):
                moved[i] += moved[i - 1] * point
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:], strict=False))

    def is_above(point: int, rank: int) -> bool:
        """Whether the single root of this rank near the point lies above it."""
        value = 0
        for c in reversed(scaled):
            value = value * point + c
        return value != 0 and (value > 0) == (rank % 2 == 0)

    roots = []
    for rank in range(1, min(count, n) + 1):
        low, high = -1, 1 << (-scaled[n - 1]).bit_length()
        n_low, n_high = n, 0
        while high - low > 1:
            middle = (low + high) // 2
            if n_low - n_high > 1:
                found = above(middle)
            else:
                found = rank if is_above(middle, rank) else rank - 1
            if found >= rank:
                low, n_low = middle, found
            else:
                high, n_high = middle, found
        roots.append(high)
    return roots


def eigenvectors(matrix: np.ndarray, roots: list[int], bits: int = ROOT_BITS) -> np.ndarray:
    """One unit vector per root, as columns; those of a multiple root are orthogonal."""
    n, found = len(matrix), []
    with decimal.localcontext(decimal.Context(prec=DIGITS, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN)):
        number = np.frompyfunc(lambda x: decimal.Decimal(int(x)), 1, 1)
        least = (decimal.Decimal(int(np.trace(matrix))) + 1).scaleb(10 - DIGITS)
        for root in roots:
            a = number(matrix)
            a[np.diag_indices(n)] -= decimal.Decimal(root) / (1 << bits)
            order = list(range(n))
            for k in range(n):
                pivot = k + int(np.argmax(np.abs(a[k:, k])))
                if pivot != k:
                    a[[k, pivot]] = a[[pivot, k]]
                    order[k], order[pivot] = order[pivot], order[k]
                if abs(a[k, k]) < least:
                    a[k, k] = least
                a[k + 1 :, k] /= a[k, k]
                a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
            vector = number(np.array([1 + (k * k + 7 * len(found) * k) % 101 for k in range(n)], object))
            for _ in range(3):
                for other in found:
                    vector = vector - other * (other @ vector)
                vector = vector[order]
                for k in range(1, n):
                    vector[k] -= a[k, :k] @ vector[:k]
                for k in range(n - 1, -1, -1):
                    vector[k] = (vector[k] - a[k, k + 1 :] @ vector[k + 1 :]) / a[k, k] if k < n - 1 else vector[k] / a[k, k]
                for other in found:
                    vector = vector - other * (other @ vector)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array(found, object).T.astype(float)
