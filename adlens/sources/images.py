"""Banner images placed under campaign banner roots.

A campaign's banners are the folders right below its ``banner_root``; a frame
is a ``.jpg`` file at any depth inside a banner folder.  "Path starts with
root" is evaluated as an equi-join: each path is expanded to its few folder
prefixes, which are joined to the (small, broadcast) table of roots, so no
image is compared with every campaign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.paths import folder_prefixes, path_of_origin, with_trailing_slash
from adlens.functions.pixels import VALID_CHANNELS

FRAME_SUFFIX = ".jpg"
IMAGE_COLUMNS = ("height", "width", "n_channels", "data")
# Campaign roots are broadcast to the image scan when there are at most this
# many (about 100 bytes each); beyond it the planner chooses the join.
MAX_BROADCAST_ROOTS = 500_000


def decodable() -> Column:
    """Rows whose bytes hold a whole image of the stated shape."""
    expected = (
        F.col("height").cast("bigint") * F.col("width").cast("bigint") * F.col("n_channels")
    )
    return (
        (F.col("height") > 0)
        & (F.col("width") > 0)
        & F.col("n_channels").isin(*VALID_CHANNELS)
        & (F.octet_length("data") == expected)
    )


def frame_candidate() -> Column:
    """Per-row test for a possible frame: a decodable image whose path ends in '.jpg'."""
    return path_of_origin(F.col("origin")).endswith(FRAME_SUFFIX) & decodable()


def campaign_roots(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        F.col("id").alias("monthly_campaign_id"),
        with_trailing_slash(F.col("banner_root")).alias("root"),
    )


def place_images(
    images: DataFrame, campaigns: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Every (campaign, image) whose path lies under the campaign's root.

    Output: monthly_campaign_id, origin, path, banner_name, status and the
    ``carry`` columns.  A root shared by two campaigns gives a row for each.
    """
    with_path = images.select(
        "origin",
        path_of_origin(F.col("origin")).alias("path"),
        decodable().alias("_ok"),
        *carry,
    )
    candidates = with_path.withColumn("root", F.explode(folder_prefixes(F.col("path"))))
    roots = campaign_roots(campaigns)
    if roots.count() <= MAX_BROADCAST_ROOTS:
        # A proven-small side: images are joined where they are read, so their
        # bytes are never shuffled.
        roots = F.broadcast(roots)
    placed = candidates.join(roots, "root")
    rest = F.expr("substring(path, length(root) + 1)")
    banner = F.when(F.locate("/", rest) > 0, F.substring_index(rest, "/", 1))
    status = (
        F.when(F.col("banner_name").isNull(), "loose")
        .when(~F.col("path").endswith(FRAME_SUFFIX), "other")
        .when(~F.col("_ok"), "undecodable")
        .otherwise("frame")
    )
    return (
        placed.withColumn("banner_name", banner)
        .withColumn("status", status)
        .select("monthly_campaign_id", "origin", "path", "banner_name", "status", *carry)
    )


def frame_inventory(banner_frames: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every image file under a campaign's root, placed in its banner and classified."""
    return place_images(banner_frames, campaigns)


def banner_frames_of(banner_frames: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Usable frames with their campaign and banner and the image columns."""
    return (
        place_images(banner_frames, campaigns, carry=IMAGE_COLUMNS)
        .filter(F.col("status") == "frame")
        .select("monthly_campaign_id", "banner_name", "path", *IMAGE_COLUMNS)
    )


def frame_keys(banner_frames: DataFrame, campaigns: DataFrame) -> DataFrame:
    """(monthly_campaign_id, banner_name, origin) of every usable frame."""
    return (
        frame_inventory(banner_frames, campaigns)
        .filter(F.col("status") == "frame")
        .select("monthly_campaign_id", "banner_name", "origin")
    )


def empty_banners(banner_frames: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Banners with files but no usable frame, with their file count."""
    return (
        frame_inventory(banner_frames, campaigns)
        .filter(F.col("banner_name").isNotNull())
        .groupBy("monthly_campaign_id", "banner_name")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("status") == "frame").alias("_frames"),
        )
        .filter(F.col("_frames") == 0)
        .drop("_frames")
    )


def banner_names(banner_frames: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct non-null banner names of the inventory."""
    return (
        frame_inventory(banner_frames, campaigns)
        .filter(F.col("banner_name").isNotNull())
        .select("banner_name")
        .distinct()
    )
