"""The keyed upsert behind the running hourly CTR: merges, replays and a lost bucket."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from adlens.sources.tables import SCHEMAS
from adlens.streaming.ctr import read_hourly_ctr, start_hourly_ctr, upsert_by_key

SCHEMA = "ad_name string, event_hour int, impressions bigint"


def rows(spark, table_dir):
    found = spark.read.parquet(table_dir).select("ad_name", "event_hour", "impressions").collect()
    return sorted((tuple(r) for r in found), key=repr)


def test_upsert_replaces_only_the_batch_keys(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "hourly")
    first = [("a", 1, 3), ("b", 2, 5), (None, 3, 1)]
    upsert_by_key(spark.createDataFrame(first, SCHEMA), table, ["ad_name", "event_hour"], 0, buckets=4)
    second = [("a", 1, 4), (None, 3, 2), ("c", 0, 1)]
    upsert_by_key(spark.createDataFrame(second, SCHEMA), table, ["ad_name", "event_hour"], 1, buckets=4)
    assert rows(spark, table) == sorted([("a", 1, 4), ("b", 2, 5), (None, 3, 2), ("c", 0, 1)], key=repr)
    # Replaying the last batch changes nothing.
    upsert_by_key(spark.createDataFrame(second, SCHEMA), table, ["ad_name", "event_hour"], 1, buckets=4)
    assert rows(spark, table) == sorted([("a", 1, 4), ("b", 2, 5), (None, 3, 2), ("c", 0, 1)], key=repr)
    assert not os.path.exists(os.path.join(table, "_staging", "batch=1"))


def test_replay_restores_a_bucket_lost_between_delete_and_rename(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "hourly")
    keys = ["ad_name", "event_hour"]
    base = [(f"ad{i}", i % 24, i + 1) for i in range(40)]
    upsert_by_key(spark.createDataFrame(base, SCHEMA), table, keys, 0, buckets=4)
    update = [("ad0", 0, 100)]
    updates = spark.createDataFrame(update, SCHEMA)

    # Stage batch 1 the way the upsert does, then drop the touched bucket as a
    # crash between Spark's delete and rename would.
    bucketed = updates.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(4)))
    bucket = bucketed.first()["_bucket"]
    existing = spark.read.parquet(table).filter(F.col("_bucket") == bucket)
    kept = existing.join(bucketed.select(*keys), keys, "left_anti")
    kept.unionByName(bucketed).write.mode("overwrite").parquet(
        os.path.join(table, "_staging", "batch=1")
    )
    shutil.rmtree(os.path.join(table, f"_bucket={bucket}"))

    upsert_by_key(updates, table, keys, 1, buckets=4)
    want = sorted([("ad0", 0, 100)] + base[1:], key=repr)
    assert rows(spark, table) == want


def test_small_files_share_a_batch_that_is_bounded_in_bytes(spark):
    folder = tempfile.mkdtemp(prefix="hourly-")
    events = [(i, f"ad{i % 3}", "p", "o", "d", "2024-01-01 05:00:00", 5, i % 2, 1, "f") for i in range(60)]
    spark.createDataFrame(events, SCHEMAS["exposures"]).repartition(6).write.parquet(f"{folder}/source")
    batches = {}
    for size in (1, 1 << 20):
        run = f"{folder}/{size}"
        start_hourly_ctr(spark, f"{folder}/source", f"{run}/result", f"{run}/checkpoint", bytes_per_batch=size).awaitTermination()
        batches[size] = len([name for name in os.listdir(f"{run}/checkpoint/commits") if name.isdigit()])
        found = read_hourly_ctr(spark, f"{run}/result").select("ad_name", "event_hour", "impressions", "clicks").collect()
        assert sorted(map(tuple, found)) == [(f"ad{k}", 5, 20, 10) for k in range(3)]
    assert batches[1] >= 6 and batches[1 << 20] == 1
