"""Pooling frame feature vectors into one vector per banner.

Mean, maximum and minimum spread vectors into ``feature0..featureN-1``
columns and pool them with one grouped aggregate, so partial aggregation runs
before the shuffle and a banner with very many frames is combined across
tasks rather than in one.

The exact median cannot be combined that way: a median aggregate keeps every
distinct value of its group in one task.  Instead the (banner, position,
value) rows are range-sorted, which splits a banner with very many frames
across tasks, and numbered globally; a banner's first number and count give
the numbers of its middle rows, and those rows are picked by an equi-join on
the number, which is unique, so no task receives more than its share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.ranking import global_rank

BANNER_KEY = ("monthly_campaign_id", "banner_name")

# Built-in pooling methods: element-wise mean, maximum and minimum as grouped
# aggregates, and the exact median (the mean of the two middle values for an
# even count) by ranking; see ``median_pool``.
POOLING: dict[str, Callable[[Column], Column]] = {
    "mean": F.avg,
    "max": F.max,
    "min": F.min,
}
METHODS = ("mean", "median", "max", "min")

# Relative rank error of the approximate median is 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def validate_pooling(method: str) -> str:
    if method not in METHODS:
        raise ValueError(f"unknown pooling method {method!r}; expected one of {sorted(METHODS)}")
    return method


def spread(vectors: DataFrame, dim: int, column: str = "features") -> DataFrame:
    """Replace an array column by ``feature0..feature{dim-1}`` double columns."""
    others = [c for c in vectors.columns if c != column]
    return vectors.select(
        *others, *[F.get(column, i).cast("double").alias(f"feature{i}") for i in range(dim)]
    )


def pool_with(
    frame_vectors: DataFrame,
    dim: int,
    aggregate: Callable[[Column], Column],
    keys=BANNER_KEY,
) -> DataFrame:
    """Pool each banner's vectors position by position with ``aggregate``."""
    wide = spread(frame_vectors, dim)
    return wide.groupBy(*keys).agg(
        *[aggregate(F.col(f"feature{i}")).cast("double").alias(f"feature{i}") for i in range(dim)]
    )


def pool(frame_vectors: DataFrame, dim: int, method: str = "mean", keys=BANNER_KEY) -> DataFrame:
    """Pool with a built-in method: mean, median, max or min."""
    if validate_pooling(method) == "median":
        return median_pool(frame_vectors, dim, keys)
    return pool_with(frame_vectors, dim, POOLING[method], keys)


def median_pool(
    frame_vectors: DataFrame, dim: int, keys=BANNER_KEY, column: str = "features"
) -> DataFrame:
    """Each banner's exact element-wise median, null where a position has no values.

    Nulls are skipped; values sort in Spark's order (NaN above every number).
    """
    keys = list(keys)
    values = (
        frame_vectors.select(*keys, F.posexplode(column).alias("_pos", "_value"))
        .withColumn("_value", F.col("_value").cast("double"))
        .filter((F.col("_pos") < dim) & F.col("_value").isNotNull())
    )
    ranked = global_rank(values, [*[F.col(k) for k in keys], F.col("_pos"), F.col("_value")], "_rank")
    groups = ranked.groupBy(*keys, "_pos").agg(
        F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    # The middle numbers: one for an odd count, two for an even count.
    middle = groups.select(
        *keys,
        "_pos",
        F.explode(
            F.array_distinct(
                F.array(
                    F.col("_first") + F.expr("(_n - 1) div 2"),
                    F.col("_first") + F.expr("_n div 2"),
                )
            )
        ).alias("_rank"),
    )
    medians = (
        ranked.select("_rank", "_value")
        .join(middle, "_rank")
        .groupBy(*keys, "_pos")
        .agg((F.min("_value") * 0.5 + F.max("_value") * 0.5).alias("_median"))
    )
    # Every banner appears once, also when none of its positions has a value.
    banners = frame_vectors.select(
        *keys, F.lit(None).cast("int").alias("_pos"), F.lit(None).cast("double").alias("_median")
    )
    return banners.unionByName(medians).groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("_pos") == i, F.col("_median"))).alias(f"feature{i}")
            for i in range(dim)
        ]
    )


def approx_median(column: Column) -> Column:
    """Median within a rank error of 1 / ``APPROX_ACCURACY`` of the group size."""
    return F.percentile_approx(column, 0.5, APPROX_ACCURACY)


def root_mean_square(column: Column) -> Column:
    """Quadratic mean: an example of a caller-supplied pooling aggregate."""
    return F.sqrt(F.avg(column * column))
