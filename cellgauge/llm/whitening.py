"""Whitening of embeddings: uncorrelated components of equal variance.

Entries become fixed-point integers. A task packs each bit of a dimension across its rows
into 64-bit words, and the cross-product of two dimensions is the sum of the popcounts of
their ANDed words, weighted by the bits' values. Sums of integers are exact in any order, so
the covariance doesn't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.common import read

SCALE, SHIFT = 64, 1_000_000
_LARGEST = 2.0**48


def fixed_point(batch: pa.RecordBatch, column: str, dims: int) -> np.ndarray:
    """The batch's vectors as rows of integers, floor(SCALE * entry) + SHIFT; entries
    beyond 2**42 count as that."""
    entries = batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    return np.clip(np.floor(SCALE * entries), -_LARGEST, _LARGEST).astype(np.int64) + SHIFT


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact column sums and sums of products of column pairs, as Python integers."""
    n, dims = x.shape
    low = x.min(axis=0)
    above = (x - low).astype(np.uint64)
    bits = max(1, int(above.max()).bit_length())
    planes = np.zeros((bits, dims, -(-n // 64) * 8), np.uint8)
    for b in range(bits):
        packed = np.packbits((above >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=0)
        planes[b, :, : len(packed)] = packed.T
    words = planes.reshape(bits * dims, -1).view(np.uint64)
    counts = np.zeros((bits * dims,) * 2, np.int64)
    for i, plane in enumerate(words):
        counts[i, i:] = counts[i:, i] = np.bitwise_count(words[i:] & plane).sum(axis=1, dtype=np.int64)
    kind = np.int64 if 2 * bits + n.bit_length() < 63 else object
    weights = np.array([1 << b for b in range(bits)], kind)
    pairs = counts.reshape(bits, dims, bits, dims).astype(kind)
    products = np.tensordot(weights, np.tensordot(pairs, weights, (2, 0)), (0, 0)).astype(object)
    sums = np.tensordot(weights, counts.diagonal().reshape(bits, dims).astype(kind), (0, 0)).astype(object)
    low = low.astype(object)
    moved = np.outer(sums, low)
    return sums + n * low, products + moved + moved.T + n * np.outer(low, low)


@dataclass
class Whitening:
    """Projection of fixed-point vectors onto the strongest components of ``n`` of them."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None

    @classmethod
    def from_sums(cls, n: int, sums: np.ndarray, products: np.ndarray, components: int) -> Whitening:
        """Centre as integers, then decompose the covariance (divisor ``n``)."""
        covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(float)
        values, vectors = np.linalg.eigh(covariance)
        values, axes = values[::-1][:components], vectors[:, ::-1][:, :components]
        trace = covariance.trace()
        varied = values > trace * len(sums) * np.finfo(float).eps
        white = axes[:, varied] / np.sqrt(values[varied])
        error = np.abs(white.T @ covariance @ white - np.eye(white.shape[1])).max() if varied.any() else None
        return cls(n, sums, axes, np.where(varied, values, np.nan), np.where(varied, values, 0) / (trace or 1), error)

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates, NaN on components along which the vectors don't vary."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((x - whole) - rest) @ self.axes / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Exact squared distance of each vector from the mean, times n squared."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        apart, rest = x - whole, np.array([s % self.n for s in self.sums], object)
        most = (int(np.abs(apart).max(initial=0)) + 1) * self.n
        kind = np.int64 if most * most * x.shape[1] < 1 << 63 else object
        found = ((self.n * apart.astype(kind) - rest.astype(kind)) ** 2).sum(axis=1)
        return pa.array([v if v < 10**38 else None for v in found.tolist()], pa.decimal128(38, 0))


def usable_vectors(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows with a complete vector, as doubles, and its number of dimensions.

    A vector is complete if it has no null, NaN or infinite entry and is as long as most.
    """
    entries = F.col(vector).cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    whole = rows.withColumn(vector, entries).filter(finite & (F.size(vector) > 0))
    common = whole.groupBy(F.size(vector).alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = common["dims"] if common else 0
    return whole.filter(F.size(vector) == dims), dims


def fit_whitening(vectors: DataFrame, vector: str, dims: int, components: int = 32) -> Whitening | None:
    """Learn from all ``vectors``. Tasks reduce their rows to one number for each pair of
    dimensions; the driver receives the dims * (dims + 1) / 2 totals."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            if batch.num_rows:
                s, p = cross_products(fixed_point(batch, vector, dims))
                n, sums, products = n + batch.num_rows, sums + s, products + p
        if n:
            i, j = np.triu_indices(dims)
            cells = [(-1, -1, n), *((-1, k, s) for k, s in enumerate(sums)), *zip(i.tolist(), j.tolist(), products[i, j])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*cells), (pa.int64(), pa.int64(), pa.decimal128(38, 0)))], ["i", "j", "total"])

    parts = vectors.select(vector).mapInArrow(totals, "i long, j long, total decimal(38,0)")
    cells = {(r.i, r.j): int(r.total) for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    if not cells:
        return None
    sums = np.array([cells[-1, k] for k in range(dims)], object)
    products = np.array([[cells[min(i, j), max(i, j)] for j in range(dims)] for i in range(dims)], object)
    return Whitening.from_sums(cells[-1, -1], sums, products, components)


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 32) -> DataFrame:
    """Per complete vector: the key, n (vectors learnt from), deviation, whitened and
    explained (arrays with one entry for each component, strongest first), identity_error.

    Rows whose vector is null, empty, incomplete or of another length than most have no
    result; repeated rows and null keys count like others. Along a component without
    variance ``whitened`` is null. An empty table gives no rows; other columns are ignored.
    """
    vectors, dims = usable_vectors(rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector")
    model = fit_whitening(vectors, "vector", dims, components) if dims else None
    schema = f"key {dict(rows.dtypes)[key]}, deviation decimal(38,0), whitened array<double>"

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = fixed_point(batch, "vector", dims)
            white = model.project(x)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], pa.array(white.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([batch.column("key"), model.deviations(x), lists], ["key", "deviation", "whitened"])

    if model is None:
        found, model = rows.sparkSession.createDataFrame([], schema), Whitening(0, *[np.array([])] * 4, None)
    else:
        found = vectors.mapInArrow(project, schema)
    return found.select(
        F.col("key").alias(key), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(model.explained.tolist()).cast("array<double>").alias("explained"), F.lit(model.identity_error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest whitened components of all embeddings, one row for each."""
    found = whiten(read(spark, data_dir, "embeddings"))
    rows = found.select("*", F.posexplode("whitened").alias("pos", "value"))
    return rows.select(
        "vec_id", (F.col("pos") + 1).cast("int").alias("component"), "n", F.expr("try_cast(deviation AS long)").alias("deviation"),
        F.col("value").alias("whitened"), F.expr("explained[pos]").alias("explained"), "identity_error",
    )
