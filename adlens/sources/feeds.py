"""Raw display-feed lines parsed into typed positional fields.

A feed line is ISO-8859-1 text whose fields are separated by the DEL byte,
with CSV quoting.  Only a few positions are used: 2 event type code, 3 event
date, 4 ad id, 6 site id and 20 OS id.  Every line is kept, whatever its
width; a field that is absent or not a plain integer parses as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.fields import plain_integer, split_quoted, stamp_of

FEED_ENCODING = "ISO-8859-1"

# 0-based positions of the fields the jobs read.
EVENT_TYPE_FIELD = 2
EVENT_DATE_FIELD = 3
AD_FIELD = 4
SITE_FIELD = 6
OS_FIELD = 20

PARSED_COLUMNS = (
    "source_file",
    "line_no",
    "stamp",
    "n_fields",
    "event_type_code",
    "event_date",
    "ad_id",
    "site_id",
    "os_id",
)


def spread_lines(feed_lines: DataFrame) -> DataFrame:
    """A scanned feed table spread over the session's cores when it has fewer splits.

    A batch held in one large Parquet row group is read by one task, and the
    field split and lookup joins downstream would run in that task too; a
    round-robin repartition lets every core take a share.  With many feed
    files the scan already has at least as many splits as cores, and the
    lines pass through untouched, without a shuffle.  Pass a plain table
    scan: counting the splits of a plan with a shuffle would run that shuffle.
    """
    if feed_lines.isStreaming:
        return feed_lines
    cores = feed_lines.sparkSession.sparkContext.defaultParallelism
    if feed_lines.rdd.getNumPartitions() >= cores:
        return feed_lines
    return feed_lines.repartition(cores)


def parse_feed_lines(feed_lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """One row per feed line with its stamp, field count and typed fields.

    ``keep_line`` also carries the original bytes, for the quarantine.
    """
    fields = split_quoted(F.decode(F.col("line"), FEED_ENCODING))
    parsed = feed_lines.select(
        "source_file", "line_no", *(["line"] if keep_line else []), fields.alias("_f")
    )
    out = parsed.select(
        "source_file",
        "line_no",
        stamp_of(F.col("source_file")).alias("stamp"),
        F.size("_f").alias("n_fields"),
        plain_integer(F.get("_f", EVENT_TYPE_FIELD), "int").alias("event_type_code"),
        F.get("_f", EVENT_DATE_FIELD).alias("event_date"),
        plain_integer(F.get("_f", AD_FIELD)).alias("ad_id"),
        plain_integer(F.get("_f", SITE_FIELD)).alias("site_id"),
        plain_integer(F.get("_f", OS_FIELD)).alias("os_id"),
        *(["line"] if keep_line else []),
    )
    return out
