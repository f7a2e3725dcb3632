"""Declared schemas of the input tables and a reader for a folder of them.

Tables are read with their declared schema, so no job depends on schema
inference or footer merging, and Parquet column pruning and filter pushdown
apply to every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "campaigns": (
        "id BIGINT, ontology STRING, name STRING, month INT, year INT, banner_root STRING"
    ),
    "feed_files": (
        "file_name STRING, monthly_campaign_id BIGINT, delivered_at TIMESTAMP_NTZ, "
        "byte_size BIGINT"
    ),
    "feed_lines": "source_file STRING, line_no BIGINT, line BINARY",
    "match_lines": "file_name STRING, line_no BIGINT, line STRING",
    "exposures": (
        "id BIGINT, ad_name STRING, publisher STRING, os STRING, device STRING, "
        "event_date STRING, event_hour INT, click INT, monthly_campaign_id BIGINT, "
        "source_file STRING"
    ),
    "banner_frames": (
        "origin STRING, height INT, width INT, n_channels INT, mode INT, data BINARY"
    ),
    "creatives": (
        "image_id BIGINT, submitted_at TIMESTAMP_NTZ, origin STRING, height INT, width INT, "
        "n_channels INT, mode INT, data BINARY"
    ),
    "score_requests": (
        "request_id BIGINT, received_at TIMESTAMP_NTZ, aggregators ARRAY<STRING>, "
        "image_id BIGINT"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_folder(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the files landing in ``folder``, which have the columns of table ``name``.

    A micro-batch takes up to so many files, or up to so many bytes of files.  With bytes,
    many small files don't make many batches, each of which has costs of its own.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(folder)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).exposures``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
