"""Streaming CTR over exposures appended to a folder.

* ``start_hourly_ctr`` keeps running impressions, clicks and CTR per ad and
  hour of day.  Totals live in Spark's checkpointed state store; each
  micro-batch's changed totals replace the same keys of a result table that is
  hash-bucketed by key, rewriting only the buckets the batch touched, by way
  of a staged copy named by the batch id.  A replayed batch writes the same
  buckets again, so a restart neither loses nor double-counts rows.
* ``start_daily_ctr`` emits per-day CTR windows once the watermark (latest
  event time minus the lateness allowance) passes the end of the day; rows
  arriving later than that are dropped.  Output goes to a file sink, whose
  commit log makes it exactly-once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.sources.catalog import path_exists
from adlens.sources.tables import stream_folder

RESULT_BUCKETS = 64


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def upsert_by_key(
    updates: DataFrame,
    table_dir: str,
    keys: Sequence[str],
    batch_id: int,
    buckets: int = RESULT_BUCKETS,
) -> None:
    """Replace the rows of ``keys`` present in ``updates``; rewrite only touched buckets.

    The merged buckets are first written whole to ``_staging/batch=<id>``
    beside the table (Spark's readers skip folders starting with ``_``), then
    copied over the table's buckets.  Spark replaces a bucket by deleting it
    and renaming the new one in, so a crash can leave a bucket missing; the
    replayed batch then finds its staged buckets complete and copies them
    again instead of merging with what is left.
    """
    spark = updates.sparkSession
    keys = list(keys)
    writer_options = {"partitionOverwriteMode": "dynamic"}
    staging = f"{table_dir.rstrip('/')}/_staging/batch={batch_id}"
    staged_now = False
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        bucketed = updates.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
        if path_exists(spark, table_dir):
            touched = bucketed.select("_bucket").distinct()
            # With its schema, since a first batch that crashed leaves a folder without files.
            existing = spark.read.schema(bucketed.schema).parquet(table_dir).join(touched, "_bucket", "left_semi")
            changed = bucketed.select(*keys)
            kept = existing.join(
                changed, [existing[k].eqNullSafe(changed[k]) for k in keys], "left_anti"
            )
            bucketed = kept.unionByName(bucketed)
        bucketed.write.mode("overwrite").parquet(staging)
        staged_now = True
    merged = spark.read.parquet(staging)
    merged.write.mode("overwrite").options(**writer_options).partitionBy("_bucket").parquet(
        table_dir
    )
    if staged_now:
        _remove_own_folder(spark, staging)


def hourly_totals(events: DataFrame) -> DataFrame:
    return (
        events.groupBy("ad_name", "event_hour")
        .agg(F.count(F.lit(1)).alias("impressions"), F.sum("click").cast("bigint").alias("clicks"))
        .withColumn("ctr", F.col("clicks") / F.col("impressions"))
    )


def start_hourly_ctr(
    spark: SparkSession,
    source_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    totals = hourly_totals(stream_folder(spark, source_dir, "exposures", files_per_batch, bytes_per_batch))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, result_dir, ["ad_name", "event_hour"], batch_id)

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_ctr(spark: SparkSession, result_dir: str) -> DataFrame:
    return spark.read.parquet(result_dir).select(
        "ad_name", "event_hour", "impressions", "clicks", "ctr"
    )


def event_time(event_date) -> F.Column:
    """Event timestamp from the text date (seconds precision), null when malformed."""
    return F.try_to_timestamp(F.substring(event_date, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss"))


def daily_windows(events: DataFrame, lateness: str = "2 days") -> DataFrame:
    timed = events.withColumn("event_time", event_time(F.col("event_date"))).filter(
        F.col("event_time").isNotNull()
    )
    return (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("impressions"), F.sum("click").cast("bigint").alias("clicks"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "impressions",
            "clicks",
            (F.col("clicks") / F.col("impressions")).alias("ctr"),
        )
    )


def start_daily_ctr(
    spark: SparkSession,
    source_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    lateness: str = "2 days",
    files_per_batch: int | None = None,
    available_now: bool = True,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    windows = daily_windows(stream_folder(spark, source_dir, "exposures", files_per_batch, bytes_per_batch), lateness)
    writer = (
        windows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", result_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
