"""Image jobs: banner inventory, frame features, banner pooling and creatives."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import pixels
from adlens.operators import ctr, pooling, visual
from adlens.session import new_run_folder
from adlens.sources import images
from adlens.sources.catalog import Warehouse
from adlens.sources.tables import Tables

FIVE = pixels.FIVE_FEATURES


def frame_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return images.frame_inventory(t.banner_frames, t.campaigns)


def import_frames(target: Warehouse, banner_frames: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Write the campaigns' usable frames to the managed ``frames`` table, and return it.

    Undecodable and non-frame files are written to the load report, each once.
    """
    problems = (
        images.frame_inventory(banner_frames, campaigns)
        .filter(F.col("status") != "frame")
        .select(
            F.col("path").alias("file_name"),
            F.concat(F.lit("image_"), F.col("status")).alias("problem"),
            F.col("monthly_campaign_id").cast("string").alias("detail"),
        )
    )
    reported = target.table("load_reports")
    target.append("load_reports", problems.join(reported, ["file_name", "problem", "detail"], "left_anti"))
    target.overwrite("frames", images.banner_frames_of(banner_frames, campaigns))
    return target.table("frames").select(
        "monthly_campaign_id", "banner_name", "path", "height", "width", "n_channels", "data"
    )


def import_banner_frames(spark: SparkSession, root: str, warehouse: str | None = None):
    """Import every campaign's usable frames into a warehouse, by default a fresh one."""
    t = Tables(spark, root)
    target = Warehouse(spark, warehouse or new_run_folder(spark, "warehouse"))
    return import_frames(target, t.banner_frames, t.campaigns)


def empty_banners(spark, root):
    t = Tables(spark, root)
    return images.empty_banners(t.banner_frames, t.campaigns)


def banner_name_attributes(spark, root):
    t = Tables(spark, root)
    return ctr.name_attributes(images.banner_names(t.banner_frames, t.campaigns), "banner_name")


def frame_vectors(spark, root, codes=FIVE, extractor=None) -> DataFrame:
    """(origin, features) of every decodable banner_frames row."""
    extractor = extractor or visual.feature_extractor(codes)
    return visual.extract_features(Tables(spark, root).banner_frames, ["origin"], extractor)


def _single(spark, root, code: str, name: str, as_int: bool = False) -> DataFrame:
    value = F.get("features", 0)
    value = value.cast("int") if as_int else value
    return frame_vectors(spark, root, [code]).select("origin", value.alias(name))


def frame_glc(spark, root):
    return _single(spark, root, "GLC", "glc")


def frame_dnb(spark, root):
    return _single(spark, root, "DNB", "dnb", as_int=True)


def frame_gls(spark, root):
    return _single(spark, root, "GLS", "gls")


def frame_dnc(spark, root):
    return _single(spark, root, "DNC", "dnc", as_int=True)


def frame_dne(spark, root):
    return _single(spark, root, "DNE", "dne")


def frame_slc(spark, root):
    return _single(spark, root, "SLC", "slc", as_int=True)


def frame_ncc(spark, root):
    return _single(spark, root, "NCC", "ncc", as_int=True)


def frame_ncs(spark, root):
    return _single(spark, root, "NCS", "ncs", as_int=True)


def frame_features_five(spark, root):
    return frame_vectors(spark, root, FIVE)


def banner_frame_vectors(spark, root, codes=FIVE, extractor=None, campaigns=None) -> DataFrame:
    """(monthly_campaign_id, banner_name, features) for every usable frame of every banner.

    Frames are placed under the campaigns' roots where they are read (the
    roots are broadcast), so only the selected campaigns' frames reach the
    feature pass and no image is shuffled; afterwards only vectors move.
    """
    t = Tables(spark, root)
    extractor = extractor or visual.feature_extractor(codes)
    chosen = t.campaigns if campaigns is None else campaigns
    frames = images.banner_frames_of(t.banner_frames, chosen)
    vectors = visual.extract_features(frames, [*pooling.BANNER_KEY, "path"], extractor)
    return vectors.select(*pooling.BANNER_KEY, "features")


def banner_features(spark, root, method: str = "mean", codes=FIVE, campaigns=None) -> DataFrame:
    pooling.validate_pooling(method)
    vectors = banner_frame_vectors(spark, root, codes, campaigns=campaigns)
    return pooling.pool(vectors, len(codes), method)


def banner_features_mean(spark, root):
    return banner_features(spark, root, "mean")


def banner_features_median(spark, root):
    return banner_features(spark, root, "median")


def banner_features_max(spark, root):
    return banner_features(spark, root, "max")


def banner_features_min(spark, root):
    return banner_features(spark, root, "min")


def approx_banner_median_pooling(spark, root):
    return pooling.pool_with(banner_frame_vectors(spark, root), len(FIVE), pooling.approx_median)


def custom_pooling(spark, root):
    """Banner pooling with a caller-supplied aggregate; here the root mean square."""
    return pooling.pool_with(banner_frame_vectors(spark, root), len(FIVE), pooling.root_mean_square)


def _selected_glc(image: pixels.Image) -> list[float]:
    """GLC from the two order statistics each percentile needs, by linear-time selection."""
    g = image.gray.ravel()
    n = len(g)
    wanted = set()
    for q in (0.05, 0.95):
        k = (n - 1) * q
        f = int(np.floor(k))
        wanted.update({f, min(f + 1, n - 1)})
    order = sorted(wanted)
    part = np.partition(g, order)

    def at(q):
        k = (n - 1) * q
        f = int(np.floor(k))
        lower = float(part[f])
        return lower + (k - f) * (float(part[min(f + 1, n - 1)]) - lower)

    return [at(0.95) - at(0.05)]


def approx_frame_glc(spark, root):
    """GLC without sorting each image: selection finds just the needed order statistics."""
    extractor = visual.FrameExtractor(extract=_selected_glc, dim=1)
    return frame_vectors(spark, root, extractor=extractor).select(
        "origin", F.get("features", 0).alias("approx_glc")
    )


def creative_features(spark, root):
    return visual.creative_features(Tables(spark, root).creatives)


def encoder_input_resize(spark, root):
    return visual.encoder_inputs(Tables(spark, root).banner_frames, ["origin"], 64)


def channel_means(image: pixels.Image) -> list[float]:
    """Mean R, G and B in [0, 1]: an example of a caller-supplied frame extractor."""
    return [float(image.r.mean()) / 255, float(image.g.mean()) / 255, float(image.b.mean()) / 255]


def custom_frame_extractor(spark, root):
    """Per-banner mean of a caller-supplied frame vector (here mean R, G, B)."""
    extractor = visual.FrameExtractor(extract=channel_means, dim=3)
    return pooling.pool(banner_frame_vectors(spark, root, extractor=extractor), 3, "mean")


def projection_encoder(seed: int = 7, output_size: int = 64):
    """A fixed random linear encoder from 64 x 64 x 3 inputs to ``output_size`` values.

    It stands in for a pretrained network: any loader returning a batch
    function can be passed to ``visual.embed`` instead.
    """

    def make():
        rng = np.random.default_rng(seed)
        weights = rng.standard_normal((64 * 64 * 3, output_size)) / np.sqrt(64 * 64 * 3)

        def model(batch):
            return batch.reshape(len(batch), -1) @ weights

        return model

    return make


def frame_embedding(spark, root):
    inputs = visual.encoder_inputs(Tables(spark, root).banner_frames, ["origin"], 64)
    return visual.embed(inputs, projection_encoder(), output_size=64)


def block_means(image: np.ndarray) -> np.ndarray:
    """An example encoder: the mean of each of 8 x 8 blocks, over all channels."""
    return image.reshape(8, 8, 8, 8, 3).mean(axis=(1, 3, 4)).ravel()


def banner_embeddings(
    spark: SparkSession,
    root: str,
    encoder: Callable[[np.ndarray], np.ndarray] = block_means,
    output_size: int = 64,
) -> DataFrame:
    """The mean of each banner's frame embeddings.

    ``encoder`` maps a 64 x 64 x 3 array in [0, 1] to ``output_size`` numbers; another
    number of them fails the job.  Frames are encoded where they are read.
    """
    extractor = visual.FrameExtractor(lambda image: encoder(pixels.encoder_input(image)), output_size)
    pooled = pooling.pool(banner_frame_vectors(spark, root, extractor=extractor), output_size, "mean")
    return pooled.select(*pooling.BANNER_KEY, F.array(*(f"feature{i}" for i in range(output_size))).alias("embedding"))
