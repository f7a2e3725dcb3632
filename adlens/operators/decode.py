"""Feed lines decoded into exposures, with every other line accounted for.

Each line gets exactly one status:

* ``valid``               it becomes an exposure;
* ``filtered``            the display filter drops it (no ad name, or a
                          tracking pixel) and it is not an error;
* a reject reason         ``incomplete_lookups`` when its stamp lacks an ad,
                          site or OS file, else the first failing check of
                          ``bad_event_type``, ``bad_event_hour``,
                          ``unknown_publisher``, ``unknown_os`` and
                          ``unknown_device``.

The three lookups join on (stamp, id), so a line is always decoded with the
names of its own stamp.  Each lookup's size is measured first (a small job
over the lookup files): one that fits the session's broadcast threshold is
broadcast, so the feed lines are decoded where they are read and never
shuffled; a larger one is a shuffle join, whose skewed (stamp, id)
partitions AQE splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.devices import device_class
from adlens.functions.fields import hour_of
from adlens.sources import lookups as lk
from adlens.sources.feeds import parse_feed_lines

TRACKING_PIXEL = "Tracking Pixel"

REJECT_REASONS = (
    "incomplete_lookups",
    "bad_event_type",
    "bad_event_hour",
    "unknown_publisher",
    "unknown_os",
    "unknown_device",
)

EXPOSURE_COLUMNS = (
    "source_file",
    "line_no",
    "ad_name",
    "publisher",
    "os",
    "device",
    "event_date",
    "event_hour",
    "click",
)


def complete_stamps(match_lines: DataFrame) -> DataFrame:
    """Stamps that have a file of every lookup kind."""
    return (
        lk.stamp_kinds(match_lines)
        .filter(F.size("kinds") == len(lk.KIND_NAMES))
        .select("stamp", F.lit(True).alias("complete"))
    )


# Bytes a lookup row takes besides its name, for the size estimate.
LOOKUP_ROW_OVERHEAD = 48


def broadcast_threshold(spark) -> int:
    """The session's broadcast limit in bytes (negative: never broadcast)."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def lookup_sizes(match_lines: DataFrame, stamps: DataFrame) -> dict[str, int]:
    """Bytes of each lookup kind and of the stamp table, bounded from above, in one small job.

    A lookup holds at most one entry per line of its chosen files, and an
    entry's name is part of its line, so line bytes bound the lookup's size.
    """
    per_kind = lk.chosen_lines(match_lines).groupBy("kind").agg(
        F.sum(F.octet_length("line") + LOOKUP_ROW_OVERHEAD).alias("bytes")
    )
    per_stamp = stamps.select(
        F.lit("stamps").alias("kind"), (F.octet_length("stamp") + LOOKUP_ROW_OVERHEAD).alias("b")
    ).groupBy("kind").agg(F.sum("b").alias("bytes"))
    return {r["kind"]: int(r["bytes"]) for r in per_kind.unionByName(per_stamp).collect()}


def classify_lines(feed_lines: DataFrame, match_lines: DataFrame) -> DataFrame:
    """Every feed line, decoded as far as it goes, with its ``status``."""
    lookups = lk.build_lookups(match_lines)
    stamps = complete_stamps(match_lines)
    limit = broadcast_threshold(feed_lines.sparkSession)
    sizes = lookup_sizes(match_lines, stamps) if limit >= 0 else {}

    def sized(side: DataFrame, name: str) -> DataFrame:
        # Broadcast only a side measured to fit the threshold.
        return F.broadcast(side) if name in sizes and sizes[name] <= limit else side

    def side(kind: str, key: str, value: str) -> DataFrame:
        return sized(lk.kind_lookup(lookups, kind, key, value), kind)

    parsed = parse_feed_lines(feed_lines, keep_line=True)
    joined = (
        parsed.join(sized(stamps, "stamps"), "stamp", "left")
        .join(side("ad", "ad_id", "ad_name"), ["stamp", "ad_id"], "left")
        .join(side("site", "site_id", "publisher"), ["stamp", "site_id"], "left")
        .join(side("os", "os_id", "os"), ["stamp", "os_id"], "left")
    )
    with_derived = joined.select(
        "*",
        device_class(F.col("os")).alias("device"),
        hour_of(F.col("event_date")).alias("event_hour"),
        (F.col("event_type_code") - 1).alias("click"),
    )
    status = (
        F.when(F.col("complete").isNull(), "incomplete_lookups")
        .when(
            F.col("ad_name").isNull() | (F.col("ad_name") == TRACKING_PIXEL), "filtered"
        )
        .when(
            F.col("event_type_code").isNull() | ~F.col("event_type_code").isin(1, 2),
            "bad_event_type",
        )
        .when(F.col("event_hour").isNull(), "bad_event_hour")
        .when(F.col("publisher").isNull(), "unknown_publisher")
        .when(F.col("os").isNull(), "unknown_os")
        .when(F.col("device").isNull(), "unknown_device")
        .otherwise("valid")
    )
    return with_derived.withColumn("status", status)


def decoded_events(classified: DataFrame) -> DataFrame:
    """The valid lines as exposures (identical lines stay separate rows)."""
    return classified.filter(F.col("status") == "valid").select(*EXPOSURE_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantine: rejected lines with their reason and original bytes."""
    return classified.filter(F.col("status").isin(*REJECT_REASONS)).select(
        "source_file", "line_no", F.col("status").alias("reason"), "line"
    )


def unmapped_os_names(classified: DataFrame) -> DataFrame:
    """Lines lost because their OS name has no device class, per OS name."""
    return (
        classified.filter(F.col("status") == "unknown_device")
        .groupBy("os")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("source_file").alias("files"),
        )
    )


def file_campaigns(feed_files: DataFrame) -> DataFrame:
    """Each listed file's campaign: the smallest non-null id among its listings."""
    return (
        feed_files.groupBy("file_name")
        .agg(F.min("monthly_campaign_id").alias("monthly_campaign_id"))
    )


def campaign_load_summary(feed_files: DataFrame, classified: DataFrame) -> DataFrame:
    """Per campaign: files, and how their lines split into valid, filtered and rejected."""
    owners = file_campaigns(feed_files).filter(F.col("monthly_campaign_id").isNotNull())
    per_file = classified.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count_if(F.col("status") == "valid").alias("valid_lines"),
        F.count_if(F.col("status") == "filtered").alias("filtered_lines"),
        F.count_if(F.col("status").isin(*REJECT_REASONS)).alias("rejected_lines"),
    )
    return (
        owners.join(per_file, "file_name", "left")
        .groupBy("monthly_campaign_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("valid_lines"), F.lit(0)).cast("bigint").alias("valid_lines"),
            F.coalesce(F.sum("filtered_lines"), F.lit(0)).cast("bigint").alias("filtered_lines"),
            F.coalesce(F.sum("rejected_lines"), F.lit(0)).cast("bigint").alias("rejected_lines"),
        )
    )


def incomplete_feed_files(feed_files: DataFrame, match_lines: DataFrame) -> DataFrame:
    """Listed feed files whose stamp lacks a lookup kind, with the missing kinds."""
    all_kinds = F.array(*[F.lit(k) for k in lk.KIND_NAMES])
    files = feed_files.select("file_name").distinct().withColumn(
        "stamp", F.substring_index("file_name", "_", -1)
    )
    return (
        files.join(lk.stamp_kinds(match_lines), "stamp", "left")
        .select(
            "file_name",
            "stamp",
            F.array_except(
                all_kinds, F.coalesce(F.col("kinds"), F.array().cast("array<string>"))
            ).alias("missing"),
        )
        .filter(F.size("missing") > 0)
    )


def feed_size_check(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Listed size of each file (latest listing) against the bytes of its lines."""
    latest = feed_files.groupBy("file_name").agg(
        F.max(F.struct("delivered_at", "byte_size"))["byte_size"].alias("byte_size")
    )
    sizes = feed_lines.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("line_bytes"),
    )
    out = latest.join(sizes, "file_name", "left").select(
        "file_name",
        "byte_size",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("line_bytes", F.lit(0)).cast("bigint").alias("line_bytes"),
    )
    status = (
        F.when((F.col("byte_size") == 0) & (F.col("lines") == 0), "empty")
        .when(F.col("byte_size") == F.col("line_bytes"), "ok")
        .otherwise("mismatch")
    )
    return out.withColumn("status", status)


def feed_delivery_lag(feed_files: DataFrame) -> DataFrame:
    """Minutes from each file's stamp hour to its first delivery, and its delivery count."""
    # Read without a time zone, so that no hour is skipped or moved.
    digits = F.substring(F.substring_index("file_name", "_", -1), 1, 10)
    stamp_time = F.regexp_replace(
        digits, r"\A([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})\z", "$1-$2-$3 $4:00:00"
    ).try_cast("timestamp_ntz")
    per_file = feed_files.groupBy("file_name").agg(
        F.min("delivered_at").alias("first_delivered_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    late = F.col("first_delivered_at") - F.col("stamp_time")
    seconds = sum(
        F.extract(F.lit(unit), late) * size
        for unit, size in (("DAY", 86_400), ("HOUR", 3_600), ("MINUTE", 60), ("SECOND", 1))
    )
    return (
        per_file.withColumn("stamp_time", stamp_time)
        .withColumn("lag_minutes", F.floor(seconds / 60).cast("bigint"))
        .select("file_name", "stamp_time", "first_delivered_at", "lag_minutes", "deliveries")
    )
