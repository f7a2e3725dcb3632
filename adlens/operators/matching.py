"""Linking ads to banners by the attributes in their names.

An ad matches a banner when the design date, color, model, height and width
parsed from both names are equal ('' equals ''); among matching banners the
smallest banner name wins, then the smallest campaign id.  Banners are first
reduced to one per attribute key, so the link is a many-to-one equi-join:
no pair of ad and banner is ever enumerated, and each ad yields at most one
row.

A caller-supplied rule is given the same shape: a function from the ad name
column to key columns and one from the banner name column to key columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.names import (
    DEFAULT_VOCABULARY,
    MATCH_KEYS,
    NameVocabulary,
    attribute_columns,
)


@dataclass(frozen=True)
class MatchRule:
    """Ad and banner match when ``ad_keys(ad_name)`` equals ``banner_keys(banner_name)``."""

    ad_keys: Callable[[Column], Sequence[Column]]
    banner_keys: Callable[[Column], Sequence[Column]]


def attribute_rule(vocabulary: NameVocabulary = DEFAULT_VOCABULARY) -> MatchRule:
    """The standard rule: date, color, model, height and width all agree."""

    def keys(name: Column):
        attrs = attribute_columns(name, vocabulary)
        return [attrs[k] for k in MATCH_KEYS]

    return MatchRule(keys, keys)


def link_ads(
    ads: DataFrame,
    banners: DataFrame,
    rule: MatchRule | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """First matching banner of each ad: (ad_name, banner_name, monthly_campaign_id, *carry).

    ``ads`` has ``ad_name``; ``banners`` has ``monthly_campaign_id``,
    ``banner_name`` (unique together) and the ``carry`` columns, which travel
    with the chosen banner.  Unmatched ads give no row.
    """
    rule = rule or attribute_rule()
    ad_keys = list(rule.ad_keys(F.col("ad_name")))
    banner_keys = list(rule.banner_keys(F.col("banner_name")))
    if len(ad_keys) != len(banner_keys) or not ad_keys:
        raise ValueError("a match rule needs the same, non-zero number of keys on both sides")
    names = [f"_k{i}" for i in range(len(ad_keys))]
    keyed_ads = ads.select("ad_name").distinct().select(
        "ad_name", *[k.alias(n) for k, n in zip(ad_keys, names)]
    )
    first_banner = (
        banners.select(
            *[k.alias(n) for k, n in zip(banner_keys, names)],
            F.struct("banner_name", "monthly_campaign_id", *carry).alias("b"),
        )
        .groupBy(*names)
        .agg(F.min("b").alias("b"))
    )
    return keyed_ads.join(first_banner, names).select(
        "ad_name", "b.banner_name", "b.monthly_campaign_id", *[f"b.{c}" for c in carry]
    )


def unmatched_ads(exposures: DataFrame, matches: DataFrame) -> DataFrame:
    """Ads with no banner and their exposure count."""
    volume = exposures.groupBy("ad_name").agg(F.count(F.lit(1)).alias("impressions"))
    return volume.join(matches.select("ad_name"), "ad_name", "left_anti")


def ads_per_banner(matches: DataFrame) -> DataFrame:
    return matches.groupBy("monthly_campaign_id", "banner_name").agg(
        F.count(F.lit(1)).alias("ads")
    )


def match_coverage(exposures: DataFrame, matches: DataFrame) -> DataFrame:
    """Per campaign: distinct ads, those with a banner, and the share."""
    ads = exposures.select("monthly_campaign_id", "ad_name").distinct()
    flagged = ads.join(
        matches.select("ad_name", F.lit(1).alias("_m")), "ad_name", "left"
    )
    return (
        flagged.groupBy("monthly_campaign_id")
        .agg(F.count(F.lit(1)).alias("ads"), F.count("_m").alias("matched_ads"))
        .withColumn("share", F.col("matched_ads") / F.col("ads"))
    )
