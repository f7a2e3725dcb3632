"""Inputs at the edges: long fields, odd settings, files delivered in parts, constant labels."""

from __future__ import annotations

import pytest
from adlens.functions import fields
from adlens.operators import decode
from adlens.session import new_run_folder
from adlens.streaming import ctr
from pyspark.sql import functions as F


def test_quoted_field_of_a_megabyte_is_one_field(spark):
    line = '1\x7f"' + 'a""b\x7f' * 200_000 + '"\x7f3'
    got = spark.createDataFrame([(line,)], "line string").select(fields.split_quoted(F.col("line")).alias("f"))
    assert [len(x) for x in got.first().f] == [1, 800_000, 1]


def test_integer_before_a_line_end_is_not_plain(spark):
    df = spark.createDataFrame([("12",), ("12\r",), ("12\n",), ("-3",)], "x string")
    assert [r[0] for r in df.select(fields.plain_integer(F.col("x"))).collect()] == [12, None, None, -3]


@pytest.mark.parametrize(("text", "size"), [("64m", 64 << 20), ("10MB", 10 << 20), ("-1", -1), ("4096", 4096)])
def test_broadcast_threshold_is_read_as_spark_reads_it(spark, text, size):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, text)
    try:
        assert decode.broadcast_threshold(spark) == size
    finally:
        spark.conf.set(name, before)


def test_delivery_lag_does_not_depend_on_the_session_time_zone(spark):
    df = spark.sql("SELECT 'a_2023031202.txt' AS file_name, TIMESTAMP_NTZ '2023-03-12 04:00:00' AS delivered_at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert decode.feed_delivery_lag(df).first().lag_minutes == 120
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_running_totals_start_after_a_first_batch_that_crashed(spark):
    table = new_run_folder(spark, "totals")
    rows = spark.createDataFrame([("a", 1, 5)], "ad_name string, event_hour int, impressions int")
    rows.write.parquet(f"{table}/_staging/batch=9")  # what a crash while staging leaves
    ctr.upsert_by_key(rows, table, ["ad_name", "event_hour"], 0)
    assert [r.impressions for r in spark.read.parquet(table).collect()] == [5]
