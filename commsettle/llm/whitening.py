"""Whitening of embeddings with principal components from exact integer statistics.

Entries are put on an integer grid, so their sums and products are exact however
the rows are spread over tasks, and a rerun gives the same components to the last
bit. `spectrum` takes the components from the scatter matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import gcd, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commsettle.llm.common import slices, written
from commsettle.llm.spectrum import ROOT_BITS, characteristic_polynomial, eigenvectors, largest_roots

#: Entries beyond this on the grid are set to it, as a cast to long would do.
_FARTHEST = 1 << 62
#: Products are summed in two parts, so that each sum fits 38 digits at any number of rows.
_LOW = 1 << 60


def grids(vectors: pa.Array, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Usable vectors by length: (length, their row numbers, entries on the grid)."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        entries = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
        usable = np.isfinite(entries).all(axis=1)
        if usable.any():
            entries = np.clip(np.floor(scale * entries[usable]), -_FARTHEST, _FARTHEST)
            yield length, rows[usable], entries.astype(np.int64)


def _products(x: np.ndarray) -> np.ndarray:
    """x transposed times x, exactly."""
    largest = len(x) * max(abs(int(x.min())), abs(int(x.max()))) ** 2
    if largest < 1 << 53:
        return (x.T.astype(float) @ x.astype(float)).astype(np.int64).astype(object)
    if largest < 1 << 63:
        return (x.T @ x).astype(object)
    return x.T.astype(object) @ x.astype(object)


def moments(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """Exact counts, sums and products of the grid entries, for each length of vector.

    One row per pair of dimensions i <= j; j is -1 for the sum of i, and both
    are -1 for the count. The value is high * 2**60 + low.
    """
    schema = pa.schema([("length", pa.int32()), ("i", pa.int32()), ("j", pa.int32()), ("high", pa.decimal128(38, 0)), ("low", pa.decimal128(38, 0))])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in slices(batches):
            for length, _, x in grids(batch["vector"], scale):
                found = len(x), x.astype(object).sum(axis=0), _products(x)
                totals[length] = [a + b for a, b in zip(totals[length], found, strict=True)] if length in totals else list(found)
        for length, (count, sums, products) in totals.items():
            upper = np.triu_indices(length)
            i, j = np.concatenate([[-1], np.arange(length), upper[0]]), np.concatenate([np.full(length + 1, -1), upper[1]])
            high, low = zip(*(divmod(int(v), _LOW) for v in [count, *sums, *products[upper]]), strict=True)
            columns = [np.full(len(i), length), i, j, high, low]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    parts = vectors.select(F.col(vector_col).alias("vector")).mapInArrow(collect, "length int, i int, j int, high decimal(38,0), low decimal(38,0)")
    return parts.groupBy("length", "i", "j").agg(F.sum("high").cast("decimal(38,0)").alias("high"), F.sum("low").cast("decimal(38,0)").alias("low"))


class Whitener:
    """Components of the largest variance, from the exact sums of the grid entries."""

    def __init__(self, spark, count: int, sums: list[int], products: np.ndarray, components: int):
        scatter = count * products - np.outer(np.array(sums, object), np.array(sums, object))
        unit = gcd(*scatter.ravel().tolist()) or 1
        scatter //= unit
        total = int(np.trace(scatter))
        polynomial = characteristic_polynomial(spark, scatter)
        rank = len(polynomial) - 1 - next(k for k, c in enumerate(polynomial) if c)
        roots = largest_roots(polynomial, min(components, rank))
        self.count, self.sums, self.length = count, sums, len(sums)
        self.directions = eigenvectors(scatter, roots) if roots else np.zeros((len(sums), 0))
        self.variances = [float(Fraction(r * unit, count * count << ROOT_BITS)) for r in roots]
        self.explained = [float(Fraction(r, total << ROOT_BITS)) for r in roots]
        self.scaled = self.directions / [sqrt(v) for v in self.variances]

    def whiten(self, x: np.ndarray) -> np.ndarray:
        whole = np.array([s // self.count for s in self.sums], np.int64)
        rest = np.array([s % self.count / self.count for s in self.sums])
        return ((x - whole).astype(float) - rest) @ self.scaled

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum over the dimensions of (count * x - sum) ** 2, exactly."""
        n, sums = self.count, np.array(self.sums, object)
        small = int(np.abs(x).max()) ** 2 * self.length < 1 << 63 and int(np.abs(x).max()) * sum(map(abs, self.sums)) < 1 << 63
        x, sums = (x, sums.astype(np.int64)) if small else (x.astype(object), sums)
        constant = sum(s * s for s in self.sums)
        return [n * n * a - 2 * n * b + constant for a, b in zip((x * x).sum(axis=1).tolist(), (x @ sums).tolist(), strict=True)]


def fit_whitener(vectors: DataFrame, vector_col: str = "embedding", scale: int = 1024, components: int = 8) -> Whitener | None:
    """Fit on all usable vectors of the most frequent length (the longest of equals); None without any."""
    found = written(moments(vectors, vector_col, scale), "moments")
    top = found.where("i = -1").orderBy(F.desc("low"), F.desc("length")).first()
    if top is None:
        return None
    sums, products = [0] * top.length, np.zeros((top.length, top.length), object)
    for r in found.where((F.col("length") == top.length) & (F.col("i") >= 0)).collect():
        value = int(r.high) * _LOW + int(r.low)
        if r.j < 0:
            sums[r.i] = value
        else:
            products[r.i, r.j] = products[r.j, r.i] = value
    return Whitener(vectors.sparkSession, int(top.low), sums, products, components)


def whitened_vectors(vectors: DataFrame, fitted: Whitener, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """vec_id, deviation and whitened (one value per component) of every usable vector."""
    schema = pa.schema([("vec_id", pa.int64()), ("deviation", pa.decimal128(38, 0)), ("whitened", pa.list_(pa.float64()))])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for length, rows, x in grids(batch["vector"], scale):
                if length == fitted.length:
                    values = fitted.whiten(x)
                    ends = pa.array(np.arange(len(x) + 1) * values.shape[1], pa.int32())
                    exact = [v if v < 10**38 else None for v in fitted.deviations(x)]
                    columns = [batch["vec_id"].take(pa.array(rows)), pa.array(exact, pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, values.ravel())]
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)

    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"))
    return rows.mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>")


def largest_identity_error(whitened: DataFrame, components: int) -> float:
    """Largest absolute entry of the whitened values' covariance minus the identity."""
    w = [F.col("whitened")[k] for k in range(components)]
    means = whitened.agg(*[F.avg(c).alias(f"m{k}") for k, c in enumerate(w)]).first()
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[F.avg((w[i] - means[i]) * (w[j] - means[j])).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, pairs, strict=True))


def whiten_embeddings(vectors: DataFrame, components: int = 8, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component, components numbered from 1 by falling variance.

    An entry c counts as floor(scale * c). n: vectors fitted on. deviation: the
    sum over the dimensions of (n * entry - sum of entries) ** 2, null where it
    exceeds a long. whitened: the centred vector on the component, in units of
    its standard deviation. explained: the component's share of all variance.
    identity_error: how far the covariance of `whitened` is from the identity.

    Vectors that are null or empty, or hold a null or a value that is not finite,
    are left out; so are all but the most frequent length. Components without
    variance do not exist: with fewer than `components` others there are fewer
    rows, and none for an empty table or equal vectors. Repeated rows count each.
    Other columns are ignored.
    """
    fitted = fit_whitener(vectors, vector_col, scale, components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not fitted.variances:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = written(whitened_vectors(vectors, fitted, id_col, vector_col, scale), "whitened")
    error = largest_identity_error(rows, len(fitted.variances))
    explained = F.array(*[F.lit(e) for e in fitted.explained])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "value")).select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        explained[F.col("k")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
