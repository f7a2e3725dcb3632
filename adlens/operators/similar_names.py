"""The most similarly named banners of each ad, found without comparing all pairs.

The words of a name are its runs of ASCII letters and digits, in capitals, each once.
Two names are as similar as the share of their words that both have.

Ads look their words up in an index of the banners' words, the rarest first and one
for each round.  After some words an ad needs to go on only if a banner that has none
of them could still be among its best, and most ads are done before their common words
are reached.  An ad's best banners are found in each task before rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import new_run_folder

_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def name_words(name: Column) -> Column:
    """The different words of a name, in capitals."""
    capitals = F.translate(name, _LETTERS, _LETTERS.upper())
    return F.array_distinct(F.filter(F.split(capitals, "[^A-Z0-9]+"), lambda word: word != ""))


def suggest_links(
    ads: DataFrame, banners: DataFrame, most: int = 3, accepts: Callable[[Column, Column], Column] | None = None
) -> DataFrame:
    """Up to ``most`` banners for each ad: ``rank``, ``banner_name``, ``monthly_campaign_id``, ``similarity``.

    ``ads`` has ``ad_name``, ``banners`` has ``banner_name`` and ``monthly_campaign_id``.
    Banners without a common word are never suggested.  Ties take the smaller banner
    name, then the smaller campaign.  ``accepts`` is a rule on the ad's and the banner's
    name; only banners for which it is true are suggested.
    """
    spark = ads.sparkSession
    folder = new_run_folder(spark, "suggested-links")
    words = name_words(F.col("banner_name"))
    banners.select("banner_name", "monthly_campaign_id", words.alias("theirs")).distinct().write.parquet(f"{folder}/banners")
    banners = spark.read.parquet(f"{folder}/banners")
    index = banners.select(F.explode("theirs").alias("word"), "banner_name", "monthly_campaign_id", "theirs")

    ours = ads.select("ad_name").distinct().withColumn("ours", name_words(F.col("ad_name")))
    rarity = index.groupBy("word").agg(F.count(F.lit(1)).alias("banners"))
    (
        ours.select("ad_name", F.size("ours").alias("n"), F.col("ours"), F.explode("ours").alias("word"))
        .join(rarity, "word")
        .groupBy("ad_name", "n", "ours")
        .agg(F.array_sort(F.collect_list(F.struct("banners", "word"))).getField("word").alias("known"))
        .write.parquet(f"{folder}/ads")
    )
    asking = spark.read.parquet(f"{folder}/ads")

    best_first = (F.desc("similarity"), F.asc("banner_name"), F.asc_nulls_first("monthly_campaign_id"))
    place = F.row_number().over(Window.partitionBy("ad_name").orderBy(*best_first))
    found = spark.createDataFrame([], "ad_name string, banner_name string, monthly_campaign_id bigint, similarity double")
    for turn in range(asking.agg(F.max(F.size("known"))).first()[0] or 0):
        # A banner with none of the words asked for so far has at most the others.
        possible = (F.size("known") - turn) / F.col("n")
        last = found.groupBy("ad_name").agg(F.count(F.lit(1)).alias("held"), F.min("similarity").alias("least"))
        going_on = (
            asking.where(F.size("known") > turn)
            .join(last, "ad_name", "left")
            .where(F.col("held").isNull() | (F.col("held") < most) | (F.col("least") <= possible))
            .withColumn("word", F.get("known", F.lit(turn)))
            .withColumn("asked", F.slice("known", 1, turn))
        )
        pairs = going_on.join(index, "word").where(~F.arrays_overlap("asked", "theirs"))
        if accepts:
            pairs = pairs.where(accepts(F.col("ad_name"), F.col("banner_name")))
        common = F.size(F.array_intersect("ours", "theirs"))
        similarity = common / (F.col("n") + F.size("theirs") - common)
        more = pairs.select("ad_name", "banner_name", "monthly_campaign_id", similarity.alias("similarity"))
        path = f"{folder}/found-{turn}"
        found.union(more).withColumn("rank", place).where(F.col("rank") <= most).drop("rank").write.parquet(path)
        found = spark.read.parquet(path)
    return found.withColumn("rank", place).select("ad_name", "rank", "banner_name", "monthly_campaign_id", "similarity")
