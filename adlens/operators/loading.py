"""Loading delivered feeds into the exposures table.

A listed feed file is loaded once, under the smallest campaign id among its
listings; a file already present in exposures, or with no campaign in any
listing, is skipped.  If a later listing names a smaller id, the file's rows
move there.  Rejected lines go to the quarantine, and files that cannot be
loaded are written to the load report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators import decode
from adlens.sources.catalog import Warehouse

LOADED_COLUMNS = (
    "id",
    "ad_name",
    "publisher",
    "os",
    "device",
    "event_date",
    "event_hour",
    "click",
    "monthly_campaign_id",
    "source_file",
    "line_no",
)

LINE_KEY = ["source_file", "line_no"]


def files_to_load(feed_files: DataFrame, stored_exposures: DataFrame) -> DataFrame:
    """Listed files not yet in exposures, each with the campaign it loads under."""
    loaded = stored_exposures.select(F.col("source_file").alias("file_name")).distinct()
    return (
        decode.file_campaigns(feed_files)
        .filter(F.col("monthly_campaign_id").isNotNull())
        .join(loaded, "file_name", "left_anti")
    )


def new_exposures(
    feed_files: DataFrame,
    feed_lines: DataFrame,
    match_lines: DataFrame,
    stored_exposures: DataFrame,
    first_id: int,
    handled_lines: DataFrame | None = None,
    keep_waiting: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Decoded rows and rejected lines of the files still to load.

    A line delivered more than once counts once, and lines in ``handled_lines``
    (``source_file``, ``line_no``) are left out, so a file may arrive in parts.
    With ``keep_waiting``, files that no listing gives a campaign yet are decoded
    too, and their rows have none.  Lines are decoded before repeats are dropped,
    so raw lines are never shuffled for that.
    Ids start at ``first_id`` and are unique within the load
    (``monotonically_increasing_id`` needs no shuffle or single task).
    """
    if keep_waiting:
        loaded = stored_exposures.select("source_file").distinct()
        lines = feed_lines.join(loaded, "source_file", "left_anti")
    else:
        todo = files_to_load(feed_files, stored_exposures).select(F.col("file_name").alias("source_file"))
        lines = feed_lines.join(todo, "source_file", "left_semi")
    classified = decode.classify_lines(lines, match_lines)
    events = decode.decoded_events(classified).dropDuplicates(LINE_KEY)
    rejects = decode.rejected_lines(classified).dropDuplicates(LINE_KEY)
    if handled_lines is not None:
        events = events.join(handled_lines, LINE_KEY, "left_anti")
    owners = decode.file_campaigns(feed_files).withColumnRenamed("file_name", "source_file")
    events = (
        events.join(owners, "source_file", "left")
        .withColumn("id", F.lit(first_id) + F.monotonically_increasing_id())
        .select(*LOADED_COLUMNS)
    )
    return events, rejects


def load_report(feed_files: DataFrame, match_lines: DataFrame) -> DataFrame:
    """Files that cannot load: no campaign in any listing, or incomplete lookups."""
    no_campaign = (
        decode.file_campaigns(feed_files)
        .filter(F.col("monthly_campaign_id").isNull())
        .select("file_name", F.lit("no_campaign").alias("problem"), F.lit(None).cast("string").alias("detail"))
    )
    incomplete = decode.incomplete_feed_files(feed_files, match_lines).select(
        "file_name",
        F.lit("incomplete_lookups").alias("problem"),
        F.array_join("missing", ",").alias("detail"),
    )
    return no_campaign.unionByName(incomplete)


def quarantine(warehouse: Warehouse, rejects: DataFrame) -> None:
    """Add rejected lines that aren't in the quarantine yet."""
    stored = warehouse.table("quarantine").select(*LINE_KEY)
    warehouse.append("quarantine", rejects.join(stored, LINE_KEY, "left_anti"))


def report_files(warehouse: Warehouse, feed_files: DataFrame, match_lines: DataFrame) -> None:
    """Add files that can't load to the load report, each problem once."""
    reported = warehouse.table("load_reports").select("file_name", "problem")
    report = load_report(feed_files, match_lines)
    warehouse.append("load_reports", report.join(reported, ["file_name", "problem"], "left_anti"))


def load_feeds(
    warehouse: Warehouse,
    feed_files: DataFrame,
    feed_lines: DataFrame,
    match_lines: DataFrame,
    stored_exposures: DataFrame | None = None,
    keep_waiting: bool = False,
) -> DataFrame:
    """Append every not-yet-loaded feed to the warehouse and return the rows added.

    ``stored_exposures`` are exposures loaded elsewhere before this warehouse
    existed; their files count as loaded.  What this warehouse has loaded or
    quarantined itself is told by file and line number, so later parts of a file
    are added and repeated ones are not.  Quarantine rows are appended first, then
    exposures, so a rerun after a failure at any point adds no duplicate row.
    With ``keep_waiting``, rows of files without a campaign are stored without one and
    move to it when a listing names it; they are not among the rows returned.
    """
    warehouse.ensure("campaigns", "exposures", "quarantine", "load_reports")
    warehouse.move_exposures(decode.file_campaigns(feed_files))
    own = warehouse.table("exposures")
    elsewhere = own.limit(0) if stored_exposures is None else stored_exposures
    elsewhere = elsewhere.select("id", "source_file")
    max_id = own.select("id").union(elsewhere.select("id")).agg(F.max("id")).first()[0]
    first_id = 1 if max_id is None else int(max_id) + 1

    events, rejects = new_exposures(
        feed_files, feed_lines, match_lines, elsewhere, first_id, own.select(*LINE_KEY), keep_waiting
    )
    quarantine(warehouse, rejects)
    report_files(warehouse, feed_files, match_lines)
    warehouse.append("exposures", events)
    loaded = warehouse.table("exposures")
    added = (F.col("id") >= F.lit(first_id)) & F.col("monthly_campaign_id").isNotNull()
    return loaded.filter(added).select(*LOADED_COLUMNS)
