"""Click-through-rate aggregates over exposures.

CTR is clicks over all rows of a group, click rows included, and repeated
events count each time.  Grouping uses Spark's partial (map-side) hash
aggregation, so a publisher holding a large share of the rows is collapsed
before the shuffle and does not skew it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.names import NameVocabulary, DEFAULT_VOCABULARY, attribute_columns

# Display dimensions a CTR can be split by.
DIMENSIONS = ("publisher", "event_hour", "os", "device")

# Aliases that requests may use for a dimension.
DIMENSION_ALIASES = {"time": "event_hour", "operatingsystem": "os"}


def validate_dimensions(dimensions: Sequence[str]) -> list[str]:
    """Check dimension names before any job starts; raises ``ValueError``."""
    dims = list(dimensions)
    unknown = [d for d in dims if d not in DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown CTR dimensions {unknown}; expected a subset of {DIMENSIONS}")
    if len(set(dims)) != len(dims):
        raise ValueError(f"repeated CTR dimensions in {dims}")
    return dims


def ctr_support(exposures: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Impressions, clicks and CTR per ad and dimension values, no threshold."""
    dims = validate_dimensions(dimensions)
    return (
        exposures.groupBy("ad_name", *dims)
        .agg(F.count(F.lit(1)).alias("impressions"), F.sum("click").cast("bigint").alias("clicks"))
        .withColumn("ctr", F.col("clicks") / F.col("impressions"))
    )


def aggregate_ctr(
    exposures: DataFrame, dimensions: Sequence[str], min_impressions: int
) -> DataFrame:
    """CTR per ad and dimension values for groups of strictly more than ``min_impressions`` rows.

    An empty dimension list groups by ad alone.  The count is not returned.
    """
    dims = validate_dimensions(dimensions)
    return (
        ctr_support(exposures, dims)
        .filter(F.col("impressions") > F.lit(int(min_impressions)))
        .select("ad_name", *dims, "ctr")
    )


def daily_volume(exposures: DataFrame) -> DataFrame:
    """Exposures and clicks per campaign and event day (first 10 characters of the date)."""
    return (
        exposures.filter(F.col("monthly_campaign_id").isNotNull())
        .groupBy("monthly_campaign_id", F.substring("event_date", 1, 10).alias("event_day"))
        .agg(F.count(F.lit(1)).alias("exposures"), F.sum("click").cast("bigint").alias("clicks"))
    )


def ctr_by_design(
    exposures: DataFrame, vocabulary: NameVocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """CTR by model, color and slot size parsed from ad names.

    Rows are first reduced to one per ad name, so the name parser runs once
    per distinct ad rather than once per event.
    """
    per_ad = exposures.groupBy("ad_name").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("click").cast("bigint").alias("clicks")
    )
    attrs = attribute_columns(F.col("ad_name"), vocabulary)
    return (
        per_ad.select(
            attrs["model"].alias("model"),
            attrs["color"].alias("color"),
            attrs["size"].alias("size"),
            "impressions",
            "clicks",
        )
        .groupBy("model", "color", "size")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.count(F.lit(1)).alias("ads"),
        )
        .withColumn("ctr", F.col("clicks") / F.col("impressions"))
        .select("model", "color", "size", "impressions", "clicks", "ctr", "ads")
    )


def name_attributes(
    names: DataFrame, name_column: str, vocabulary: NameVocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """One row per distinct name with its six parsed attributes."""
    attrs = attribute_columns(F.col(name_column), vocabulary)
    return (
        names.select(name_column)
        .filter(F.col(name_column).isNotNull())
        .distinct()
        .select(name_column, *[attrs[a].alias(a) for a in attrs])
    )
