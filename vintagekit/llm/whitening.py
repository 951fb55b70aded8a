"""Whitening of embeddings, with an exact covariance from bit planes.

Entries are scaled to whole numbers, so their sums and cross-products can be exact.  A
task takes its vectors in chunks.  In a chunk each dimension is shifted to start at zero
and cut into bit planes, and the bits of one plane are packed across the rows into 64-bit
words.  The cross-product of two dimensions is then the number of ones that each pair of
their planes has in common, weighted by the planes' powers of two.  Chunks, tasks and the
centring add up in whole numbers; only the centred covariance becomes floating point.

What reaches the driver is one covariance for each vector length, however many vectors
there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.llm.arrow_rows import slices
from vintagekit.sources.tables import read_table

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
CHUNK = 4096
#: Scaled entries count as at most this far from zero.
FARTHEST = 2.0**61
_LIMB = 32


def whole_entries(vectors: np.ndarray) -> np.ndarray:
    """``floor(SCALE * entry) + SHIFT`` as 64-bit integers."""
    with np.errstate(over="ignore"):
        return np.clip(np.floor(SCALE * vectors), -FARTHEST, FARTHEST).astype(np.int64) + SHIFT


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums and cross-products of the columns of ``x``, as Python integers."""
    rows, dims = x.shape
    low = x.min(axis=0)
    shifted = x - low
    bits = np.maximum(1, [int(top).bit_length() for top in shifted.max(axis=0)])
    first = np.concatenate([[0], np.cumsum(bits)[:-1]])
    dim = np.repeat(np.arange(dims), bits)
    power = np.arange(bits.sum()) - first[dim]
    words = -(-rows // 64)
    planes = np.zeros((len(dim), 8 * words), np.uint8)
    planes[:, : -(-rows // 8)] = np.packbits(shifted.T[dim] >> power[:, None] & 1, axis=1)
    planes = planes.view(np.uint64)
    # Two powers and the number of rows must fit 63 bits; beyond that Python integers count.
    kind = np.int64 if 2 * bits.max() + rows.bit_length() < 63 else object
    weight = np.left_shift(1, power.astype(kind))
    total = np.add.reduceat(np.bitwise_count(planes).sum(axis=1, dtype=np.int64) * weight, first).astype(object)
    product = np.zeros((dims, dims), object)
    for d in range(dims):
        own, rest = slice(first[d], first[d] + bits[d]), slice(first[d], None)
        ones = np.bitwise_count(planes[own, None] & planes[None, rest]).sum(axis=2, dtype=np.int64)
        weighted = (ones * weight[own, None]).sum(axis=0) * weight[rest]
        product[d, d:] = product[d:, d] = np.add.reduceat(weighted, first[d:] - first[d])
    low = low.astype(object)
    moved = np.outer(low, total)
    return total + rows * low, product + moved + moved.T + rows * np.outer(low, low)


class Whitening(NamedTuple):
    """What whitening needs to know about all vectors of one length."""

    n: int
    sums: np.ndarray  # of whole entries, exact
    components: np.ndarray  # one unit vector in each column, the largest variance first
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None


def centred_covariance(n: int, sums: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Covariance with divisor ``n``, centred before it leaves the whole numbers."""
    return ((n * products - np.outer(sums, sums)) / (n * n)).astype(float)


def principal_axes(n: int, sums: np.ndarray, products: np.ndarray, components: int = COMPONENTS) -> Whitening:
    """The whitening that follows from exact sums and cross-products.

    A component along which the vectors don't differ has variance 0 and can't be whitened.
    """
    covariance = centred_covariance(n, sums, products)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    values = np.where(values > len(values) * np.finfo(float).eps * max(values[0], 0), values, 0.0)
    kept, trace = min(components, len(values)), np.trace(covariance)
    spread = vectors[:, :kept][:, values[:kept] > 0] / np.sqrt(values[:kept][values[:kept] > 0])
    error = np.abs(spread.T @ covariance @ spread - np.eye(spread.shape[1])).max() if spread.size else None
    return Whitening(n, sums, vectors[:, :kept], values[:kept], values[:kept] / trace if trace else values[:kept],
                     None if error is None else float(error))


def _finite(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    entry = F.col("embedding")
    return vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("embedding")).where(
        F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(entry) > 0))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of each vector length, with their vectors as a matrix."""
    lengths = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
    for dims in np.unique(lengths).tolist():
        part = batch.filter(pa.array(lengths == dims))
        yield part, part.column("embedding").flatten().to_numpy().reshape(-1, dims)


def fit_whitening(vectors: DataFrame, *, vector_col: str = "embedding", components: int = COMPONENTS) -> dict[int, Whitening]:
    """The whitening of each vector length that occurs, fitted on all finite vectors."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple] = {}
        for batch in slices(batches, CHUNK):
            for _, x in _by_length(batch):
                n, sums, products = found.get(x.shape[1], (0, 0, 0))
                more_sums, more_products = cross_products(whole_entries(x))
                found[x.shape[1]] = n + len(x), sums + more_sums, products + more_products
        for dims, (n, sums, products) in found.items():
            for i in range(dims):
                # Column 0 holds the number of rows, column 1 the sums, the others the cross-products.
                values = [n if i == 0 else 0, sums[i], *products[i, i:]]
                columns = [0, 1, *range(i + 2, dims + 2)]
                limbs = []  # whole numbers of any size, in digits that a 64-bit sum can't overflow
                while any(values):
                    last = all(-(1 << _LIMB) < v < 1 << _LIMB for v in values)
                    limbs.append(values if last else [v & (1 << _LIMB) - 1 for v in values])
                    values = [] if last else [v >> _LIMB for v in values]
                rows = [(dims, i, j, k, v) for k, digits in enumerate(limbs) for j, v in zip(columns, digits) if v]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 5,
                                                 names=["dims", "i", "j", "limb", "value"])

    parts = _finite(vectors, vector_col, vector_col).select("embedding").mapInArrow(
        scatter, "dims long, i long, j long, limb long, value long")
    totals: dict[int, np.ndarray] = {}
    for dims, i, j, limb, value in parts.groupBy("dims", "i", "j", "limb").agg(F.sum("value")).collect():
        table = totals.setdefault(dims, np.zeros((dims, dims + 2), object))
        table[i, j] += value << _LIMB * limb
    out = {}
    for dims, table in totals.items():
        upper = table[:, 2:]
        products = upper + np.triu(upper, 1).T
        out[dims] = principal_axes(table[0, 0], table[:, 1], products, components)
    return out


def _deviations(n: int, centred: np.ndarray) -> list[Decimal | None]:
    """Sum of squares of each row, exact; None beyond 38 digits."""
    widest = int(np.abs(centred).max())
    if widest * widest * centred.shape[1] >= 1 << 63:
        centred = centred.astype(object)
    return [Decimal(s) if s < 10**38 else None for s in (centred * centred).sum(axis=1).tolist()]


WHITENED = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
            "identity_error double")


def whiten(vectors: DataFrame, fitted: dict[int, Whitening], *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each finite vector and component.

    ``deviation`` is the squared distance from the mean, times ``n`` squared, exact (null
    beyond 38 digits).  ``whitened`` has mean 0 and variance 1 over the fitted vectors, and
    no correlation with other components; it is null where a component has no variance.
    ``identity_error`` says how far the covariance of the whitened values is from the
    identity.  Vectors that are null, empty, or hold null or non-finite entries give no
    rows, nor do those of a length that wasn't fitted.  Repeated rows count each for
    itself.  An empty table gives no rows.
    """
    schema = pa.schema([("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.decimal128(38, 0)),
                        ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, CHUNK):
            for part, vector in _by_length(batch):
                if (fit := fitted.get(vector.shape[1])) is None:
                    continue
                x, k = whole_entries(vector), len(fit.variances)
                if fit.n * (int(np.abs(x).max()) + 1) >= 1 << 62:
                    x = x.astype(object)
                centred = fit.n * x - fit.sums.astype(x.dtype)
                spread = np.sqrt(np.where(fit.variances > 0, fit.variances, np.nan))
                values = (centred / fit.n).astype(float) @ fit.components / spread
                row = np.repeat(np.arange(len(x)), k)
                each = lambda column: pa.array(np.tile(column, len(x)))
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id").take(pa.array(row)), each(np.arange(1, k + 1, dtype=np.int32)), each(np.full(k, fit.n)),
                    pa.array(_deviations(fit.n, centred), pa.decimal128(38, 0)).take(pa.array(row)),
                    pa.array(values.ravel(), from_pandas=True), each(fit.explained),
                    pa.array([fit.identity_error] * len(row), pa.float64())], schema=schema)

    return _finite(vectors, id_col, vector_col).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(run, WHITENED)


def whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all stored embeddings.  Deviations beyond 64 bits are null here."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return whiten(vectors, fit_whitening(vectors)).withColumn("deviation", F.col("deviation").try_cast("long"))
