"""Whitening of embeddings: rotated and scaled, so that components are uncorrelated.

The covariance comes from whole numbers.  Entries are rounded down to steps of
1/256.  Each task shifts a dimension's numbers so that the smallest is 0 and packs
their bits over many rows into machine words: one row of words for each dimension
and bit.  Counting the bits that two such rows share, weighted by the bits' values,
gives the sum of the products of two dimensions without any rounding.  Sums are put
together and centred as whole numbers; only their quotients become floating-point
numbers, of which the eigenvectors are taken.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import new_run_folder

STEPS = 256  # of an entry, in 1
_ENTRIES = 1 << 20  # about as many are packed together


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(1, len(column)))


def cross_products(x: np.ndarray) -> tuple[list[int], list[list[int]]]:
    """Exact sums of each column, and of the products of column i and each column from i on."""
    rows, width = x.shape
    least = x.min(axis=0)
    shifted = (x - least).astype(np.uint64)
    depth = max(1, int(shifted.max()).bit_length())
    bits = np.zeros((width, depth, -(-rows // 64) * 64), bool)
    for bit in range(depth):
        bits[:, bit, :rows] = (shifted.T >> np.uint64(bit)) & np.uint64(1)
    planes = np.packbits(bits, axis=2).view(np.uint64)
    values = [1 << bit for bit in range(depth)]
    weights = [a * b for a in values for b in values]

    def weigh(shared: np.ndarray, weights: list[int]) -> list[int]:
        """Weighted sums over the last axis, in 64 bits where these suffice."""
        kind = np.int64 if 2 * depth + rows.bit_length() < 63 else object
        return (shared.astype(kind) @ np.array(weights, kind)).tolist()

    sums = weigh(np.bitwise_count(planes).sum(axis=2, dtype=np.int64), values)
    low = least.tolist()
    products = []
    for i in range(width):
        shared = np.empty((width - i, depth, depth), np.int64)
        for bit in range(depth):
            shared[:, bit] = np.bitwise_count(planes[i:] & planes[i, bit]).sum(axis=2, dtype=np.int64)
        found = weigh(shared.reshape(width - i, depth * depth), weights)
        # Undo the shifts.
        products.append(
            [p + low[i] * sums[j] + low[j] * sums[i] + rows * low[i] * low[j] for j, p in enumerate(found, i)]
        )
    return [s + rows * m for s, m in zip(sums, low, strict=True)], products


def _totals(vectors: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """Number of vectors, sums of the dimensions and of their products, over all rows."""

    def read(batches):
        for batch in batches:
            vectors = _matrix(batch.column(0))
            step = max(64, _ENTRIES // vectors.shape[1])
            for x in (vectors[at : at + step] for at in range(0, len(vectors), step)):
                sums, products = cross_products(x)
                cells = [(-1, -1, len(x))] + [(-1, j, s) for j, s in enumerate(sums)]
                cells += [(i, j, p) for i, row in enumerate(products) for j, p in enumerate(row, i)]
                i, j, value = zip(*cells, strict=True)
                value = pa.array([Decimal(v) for v in value], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), value], ["i", "j", "value"])

    cells = vectors.select("x").mapInArrow(read, "i int, j int, value decimal(38,0)")
    # One value for each pair of dimensions, whatever the number of rows.
    found = {(i, j): int(v) for i, j, v in cells.groupBy("i", "j").agg(F.sum("value")).collect()}
    width = sum(i == -1 for i, _ in found) - 1
    products = [[found[min(i, j), max(i, j)] for j in range(width)] for i in range(width)]
    return found.get((-1, -1), 0), [found[-1, j] for j in range(width)], products


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with sums ``sums``; ``axes`` are the components, ``spread`` their variances."""

    n: int
    sums: list[int]
    axes: np.ndarray
    spread: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Centred ``x`` on each component, with variance 1; 0 where a component has none."""
        centred = x - np.array(self.sums, float) / self.n
        scale = np.where(self.spread > 0, np.sqrt(np.where(self.spread > 0, self.spread, 1)), np.inf)
        return centred @ self.axes.T / scale

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Squared distance of ``n * x`` from the sums, exact while it fits into 64 bits."""
        far = self.n * x - np.array(self.sums, np.int64)
        return (far * far).sum(axis=1)


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The leading components of distinct vectors ``x`` of whole numbers; None without vectors."""
    n, sums, products = _totals(vectors)
    if not sums:
        return None
    covariance = np.array(
        [[(n * p - a * b) / (n * n) for p, b in zip(row, sums, strict=True)] for row, a in zip(products, sums, strict=True)]
    )
    spread, axes = np.linalg.eigh(covariance)
    spread, axes = spread[::-1], axes.T[::-1]
    spread = np.where(spread > spread[0] * len(sums) * np.finfo(float).eps, spread, 0.0)
    total = np.trace(covariance)
    explained = spread / total if total else spread
    return Whitening(n, sums, axes[:components], spread[:components], explained[:components])


def whiten(
    embeddings: DataFrame, *, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 4
) -> DataFrame:
    """Every vector on the leading ``components`` of all different vectors.

    Returns the id, ``component`` (from 1), ``n`` (different vectors), ``deviation``
    (squared distance of n times the vector from the sum of all), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``: how far
    the covariance of the whitened vectors is from the identity, measured on them all.

    Rows whose vector is null, empty or holds null or non-finite entries are left out, and
    so are those of another length than most vectors have (of equally common ones, the
    longest).  Components without variance are 0 and don't count for the error.
    """
    spark = embeddings.sparkSession
    folder = new_run_folder(spark, "whitening")
    entry = F.col("vector")
    rows = (
        embeddings.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        .where(F.size(entry) > 0)
        .where(F.forall(entry, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
        .select("id", F.transform(entry, lambda c: F.floor(c * STEPS)).alias("x"))
    )
    common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = rows.where(F.size("x") == (common.width if common else 0))
    rows.select("x").distinct().write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    model = fit(vectors, components)
    kind = dict(rows.dtypes)["id"]

    def project(batches):
        for batch in batches:
            x = _matrix(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.deviation(x)), pa.array(model.apply(x).tolist(), pa.list_(pa.float64()))],
                ["id", "deviation", "whitened"],
            )

    def projected(x: DataFrame, kind: str) -> DataFrame:
        return x.mapInArrow(project, f"id {kind}, deviation bigint, whitened array<double>")

    error = 0.0
    if model:
        used = range(int((model.spread > 0).sum()))
        y = projected(vectors.select(F.lit(0).alias("id"), "x"), "int").select(*(F.get("whitened", F.lit(i)).alias(f"y{i}") for i in used))
        pairs = [F.covar_pop(f"y{i}", f"y{j}") - float(i == j) for i, j in combinations_with_replacement(used, 2)]
        error = max(map(abs, y.agg(*pairs).first())) if pairs else 0.0
    shares = F.array(*(F.lit(float(e)) for e in (model.explained if model else [0.0])))
    return (
        projected(rows, kind)
        .select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            F.col("id").alias(id_column),
            (F.col("at") + 1).alias("component"),
            F.lit(model.n if model else 0).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("at")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
