"""Loading feed deliveries continuously as they land.

Delivered feed lines arrive as files in a folder (one or more per delivery)
with the columns of ``feed_lines``, listings of deliveries in another, with those
of ``feed_files``.  One stream reads both, so either may come first.  Each
micro-batch runs the same load as the batch job, which skips lines already in
exposures or in the quarantine; together with the stream checkpoint this makes
every restart resume without loss or repeats, and a redelivered file adds
nothing.  Rows of files that no listing has given a campaign yet are stored
without one and move when a listing names it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.operators import decode, loading
from adlens.sources.catalog import Warehouse
from adlens.sources.tables import SCHEMAS, stream_folder


def _start(lines: DataFrame, handle, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_feed_ingest(
    spark: SparkSession,
    source_dir: str,
    listing_dir: str,
    warehouse: Warehouse,
    match_lines: Callable[[], DataFrame],
    checkpoint_dir: str,
    stored_exposures: Callable[[], DataFrame] | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Append newly delivered lines to the warehouse exposures, under their listings' campaigns.

    ``match_lines`` returns the lookup lines as currently known; they are read again
    for every micro-batch.  Listings are kept in the warehouse's ``listings`` table.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        warehouse.append("listings", batch.filter("listing IS NOT NULL").select("listing.*"))
        lines = batch.filter("line IS NOT NULL").select("source_file", "line_no", "line")
        stored = stored_exposures() if stored_exposures else None
        loading.load_feeds(warehouse, warehouse.table("listings"), lines, match_lines(), stored, keep_waiting=True)

    listings = spark.readStream.schema(SCHEMAS["feed_files"]).parquet(listing_dir)
    both = stream_folder(spark, source_dir, "feed_lines", files_per_batch, bytes_per_batch).unionByName(
        listings.select(F.struct("*").alias("listing")), allowMissingColumns=True
    )
    return _start(both, handle, checkpoint_dir, available_now)


def start_feed_rejects(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    match_lines: Callable[[], DataFrame],
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each micro-batch's rejected lines to the quarantine, each line once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rejects = decode.rejected_lines(decode.classify_lines(batch, match_lines()))
        stored = warehouse.table("quarantine").select("source_file", "line_no")
        fresh = rejects.join(stored, ["source_file", "line_no"], "left_anti").dropDuplicates(
            ["source_file", "line_no"]
        )
        warehouse.append("quarantine", fresh)

    warehouse.ensure("quarantine")
    lines = stream_folder(spark, source_dir, "feed_lines", files_per_batch, bytes_per_batch)
    return _start(lines, handle, checkpoint_dir, available_now)


def quarantined(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("quarantine").select("source_file", "line_no", "reason", "line")


def loaded(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("exposures").select(*loading.LOADED_COLUMNS).filter(
        F.col("monthly_campaign_id").isNotNull()
    )
