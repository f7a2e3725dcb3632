"""Data-quality reports over stored exposures and the campaign catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPOSURE_VALUE_COLUMNS = (
    "ad_name",
    "publisher",
    "os",
    "device",
    "event_date",
    "event_hour",
    "click",
    "monthly_campaign_id",
    "source_file",
)

NATURAL_KEY = ("ontology", "name", "month", "year")


def repeated_events(exposures: DataFrame) -> DataFrame:
    """Groups of exposures equal on every column but ``id``, with their size.

    Grouping treats nulls as equal; partial aggregation keeps the shuffle to
    one row per distinct event per partition.
    """
    return (
        exposures.groupBy(*EXPOSURE_VALUE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def late_exposures(exposures: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Exposures dated outside the month of the campaign they were loaded under."""
    months = campaigns.select(
        F.col("id").alias("monthly_campaign_id"),
        F.format_string("%04d-%02d", "year", "month").alias("campaign_month"),
    )
    return (
        exposures.select("id", "monthly_campaign_id", "event_date")
        .join(months, "monthly_campaign_id")
        .withColumn("event_month", F.substring("event_date", 1, 7))
        .filter(~F.col("event_month").eqNullSafe(F.col("campaign_month")))
        .select("id", "monthly_campaign_id", "event_date", "event_month", "campaign_month")
    )


def orphan_exposures(exposures: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Exposure and click counts per campaign id that is null or has no campaign row."""
    known = campaigns.select(F.col("id").alias("monthly_campaign_id"))
    return (
        exposures.select("monthly_campaign_id", "click")
        .join(known, "monthly_campaign_id", "left_anti")
        .groupBy("monthly_campaign_id")
        .agg(F.count(F.lit(1)).alias("exposures"), F.sum("click").cast("bigint").alias("clicks"))
    )


def campaign_catalog(campaigns: DataFrame) -> DataFrame:
    """One row per natural key: the first (smallest) id, its root, and the registrations."""
    first = F.min(F.struct("id", "banner_root"))
    return (
        campaigns.groupBy(*NATURAL_KEY)
        .agg(first.alias("first"), F.count(F.lit(1)).alias("registrations"))
        .select(*NATURAL_KEY, "first.id", "first.banner_root", "registrations")
    )
