"""A global rank over a total order, computed without a single-partition window.

The rows are range-partitioned and sorted by Spark; each partition counts its
rows, a running sum over those counts (one row per partition) gives each
partition its offset, and a row's rank is its offset plus its position in the
partition.  The sorted result is checkpointed to the session's checkpoint
folder so both passes see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import ensure_checkpoint_dir


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with a 1-based ``name`` column following ``order`` (which must be total)."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_partition = ordered.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_partition.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per partition: a proven-small side.
    return (
        ordered.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_offset")
    )
