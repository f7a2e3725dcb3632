"""Matching, training-set, model and scoring jobs over a folder of tables.

The training set is built for the automobile campaigns with dimensions
event_hour, publisher and device and a support threshold of 5, the five
visual features GLC, DNB, GLS, DNC and DNE, and mean pooling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import GBTRegressor, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from adlens.functions import pixels
from adlens.functions.names import attribute_columns
from adlens.operators import ctr, forests, matching, modeling, similar_names, training, visual
from adlens.operators.ctr import validate_dimensions
from adlens.plans import images as image_plans
from adlens.plans.ctr import AUTOMOBILE, MIN_IMPRESSIONS
from adlens.session import new_run_folder
from adlens.sources import images
from adlens.sources.models import MODEL_SUFFIX, CtrModel, is_saved, load_model, model_name, save_model
from adlens.sources.tables import Tables

TRAINING_DIMENSIONS = ("event_hour", "publisher", "device")
FEATURES = pixels.FIVE_FEATURES
POOLING = "mean"
N_SPLITS = 2
N_REPEATS = 5
TREES = 100

# The nine dimension sets a model is trained and routed for.
ROUTED_DIMENSION_SETS = (
    ("publisher",),
    ("os",),
    ("device",),
    ("event_hour",),
    ("event_hour", "publisher"),
    ("event_hour", "os"),
    ("event_hour", "device"),
    ("event_hour", "publisher", "os"),
    ("event_hour", "publisher", "device"),
)


class Inputs:
    """The selected campaigns' exposures, banners and matches of one folder."""

    def __init__(self, spark: SparkSession, root: str, ontologies=AUTOMOBILE, rule=None):
        self.spark, self.root = spark, root
        t = Tables(spark, root)
        self.campaigns = t.campaigns.filter(F.col("ontology").isin(list(ontologies)))
        self.exposures = t.exposures.join(
            self.campaigns.select(F.col("id").alias("monthly_campaign_id")),
            "monthly_campaign_id",
            "left_semi",
        )
        self.banners = (
            images.frame_keys(t.banner_frames, self.campaigns)
            .select("monthly_campaign_id", "banner_name")
            .distinct()
        )
        self.rule = rule

    def matches(self) -> DataFrame:
        ads = self.exposures.select("ad_name").distinct()
        return matching.link_ads(ads, self.banners, self.rule)

    def banner_features(self, codes=FEATURES, pooling_method=POOLING) -> DataFrame:
        return image_plans.banner_features(
            self.spark, self.root, pooling_method, codes, campaigns=self.campaigns
        )

    def linked_features(self, codes=FEATURES) -> DataFrame:
        """ad_name -> its banner and that banner's pooled features.

        The banners offered to matching are the pooled ones (a banner is
        pooled exactly when it has a usable frame) and carry their features
        through the match, so image bytes are read once, by the feature pass.
        """
        features = self.banner_features(codes)
        ads = self.exposures.select("ad_name").distinct()
        carry = [c for c in features.columns if c not in ("monthly_campaign_id", "banner_name")]
        return matching.link_ads(ads, features, self.rule, carry=carry)

    def training_set(
        self,
        dims: Sequence[str],
        min_impressions: int = MIN_IMPRESSIONS,
        linked: DataFrame | None = None,
    ) -> DataFrame:
        dims = validate_dimensions(dims)
        ctr_rows = ctr.aggregate_ctr(self.exposures, dims, min_impressions)
        linked = self.linked_features() if linked is None else linked
        features = [f"feature{i}" for i in range(len(FEATURES))]
        return ctr_rows.join(linked, "ad_name").select("banner_name", *features, *dims, "ctr")


# ---------------------------------------------------------------------------
# Matching.


def match_ads_to_banners(spark, root):
    return Inputs(spark, root).matches()


def unmatched_ads(spark, root):
    inputs = Inputs(spark, root)
    return matching.unmatched_ads(inputs.exposures, inputs.matches())


def suggest_banner_links(spark: SparkSession, root: str, accepts=None) -> DataFrame:
    """The three most similarly named banners, of any campaign, for every ad without one.

    ``accepts(ad_name, banner_name)`` may narrow them down by a rule of the caller's.
    """
    t = Tables(spark, root)
    banners = images.frame_keys(t.banner_frames, t.campaigns).select("monthly_campaign_id", "banner_name").distinct()
    return similar_names.suggest_links(unmatched_ads(spark, root), banners, accepts=accepts)


def ads_per_banner(spark, root):
    return matching.ads_per_banner(Inputs(spark, root).matches())


def banner_match_coverage(spark, root):
    inputs = Inputs(spark, root)
    return matching.match_coverage(inputs.exposures, inputs.matches())


def design_rule() -> matching.MatchRule:
    """An example caller rule: same model, color and slot size, whatever the date."""

    def keys(name):
        attrs = attribute_columns(name)
        return [attrs["model"], attrs["color"], attrs["size"]]

    return matching.MatchRule(keys, keys)


def custom_match_rule(spark, root):
    """CTR rows linked to banners by a caller-supplied rule, first accepted banner wins."""
    inputs = Inputs(spark, root, rule=design_rule())
    ctr_rows = ctr.aggregate_ctr(inputs.exposures, TRAINING_DIMENSIONS, MIN_IMPRESSIONS)
    return ctr_rows.join(inputs.matches(), "ad_name").select(
        "ad_name", "banner_name", "monthly_campaign_id", *TRAINING_DIMENSIONS, "ctr"
    )


# ---------------------------------------------------------------------------
# Training set and encodings.


def ctr_training_set(spark, root):
    return Inputs(spark, root).training_set(TRAINING_DIMENSIONS)


def _persisted_training(spark, root, dims=TRAINING_DIMENSIONS) -> DataFrame:
    return Inputs(spark, root).training_set(dims).persist(StorageLevel.MEMORY_AND_DISK)


def grouped_folds(spark, root):
    return training.grouped_folds(ctr_training_set(spark, root), N_SPLITS)


def dimension_values(spark, root):
    return _dimension_values(spark, root).to_frame(spark)


def _dimension_values(spark, root) -> training.DimensionValues:
    return training.DimensionValues.from_training(ctr_training_set(spark, root), TRAINING_DIMENSIONS)


def one_hot_design_matrix(spark, root):
    values = _dimension_values(spark, root)
    return modeling.design_matrix(ctr_training_set(spark, root), values, len(FEATURES))


def decode_one_hot(spark, root):
    values = _dimension_values(spark, root)
    matrix = modeling.design_matrix(ctr_training_set(spark, root), values, len(FEATURES))
    return modeling.decode_design(matrix, values, len(FEATURES))


def scenario_grid(spark, root):
    values = _dimension_values(spark, root)
    return training.scenario_grid(spark.range(1).drop("id"), values)


# ---------------------------------------------------------------------------
# Cross-validation and fitting.


def _cross_validation(spark, data: DataFrame, make_regressor=modeling.random_forest) -> DataFrame:
    """Fold scores of ``make_regressor`` on a persisted training set, as a small frame."""
    values = training.DimensionValues.from_training(data, TRAINING_DIMENSIONS)
    folds = training.grouped_folds(data, N_SPLITS)
    rows = modeling.cross_validate(
        data, folds, values, len(FEATURES), N_SPLITS, N_REPEATS, make_regressor
    )
    return spark.createDataFrame(
        rows, "repeat int, fold int, n_train bigint, n_test bigint, r2 double"
    )


def _evaluate(spark, root, make_regressor=modeling.random_forest) -> DataFrame:
    data = _persisted_training(spark, root)
    try:
        return _cross_validation(spark, data, make_regressor)
    finally:
        data.unpersist()


def evaluate_ctr_model(spark, root):
    return _evaluate(spark, root)


def cv_summary(evaluation: DataFrame) -> DataFrame:
    scored = evaluation.filter(F.col("r2").isNotNull())
    return scored.agg(
        F.count(F.lit(1)).alias("fits"),
        F.avg("r2").alias("mean_r2"),
        F.stddev_pop("r2").alias("std_r2"),
    )


def cv_score_summary(spark, root):
    return cv_summary(_evaluate(spark, root))


def gradient_boosting(seed: int = 0):
    """An example caller-chosen regressor: gradient-boosted trees."""
    return GBTRegressor(
        featuresCol=modeling.FEATURE_VECTOR, labelCol="ctr", maxIter=50, maxDepth=5, seed=seed
    )


GRADIENT_BOOSTING = "gbtregressor"


def custom_estimator(spark, root, model_root: str | None = None):
    """Cross-validate, then fit and save, the CTR model with a caller-chosen regressor.

    The example regressor is gradient-boosted trees.  One row: the saved
    model's name, the cross-validation summary, the training rows and the
    final model's in-sample R-squared.
    """
    model_root = model_root or new_run_folder(spark, "models")
    data = _persisted_training(spark, root)
    try:
        summary = cv_summary(_cross_validation(spark, data, gradient_boosting)).first()
        _, n, r2 = train_model(
            spark, root, TRAINING_DIMENSIONS, model_root, data, gradient_boosting, GRADIENT_BOOSTING
        )
    finally:
        data.unpersist()
    return spark.createDataFrame(
        [
            (
                model_name(TRAINING_DIMENSIONS, GRADIENT_BOOSTING),
                summary["fits"],
                summary["mean_r2"],
                summary["std_r2"],
                n,
                r2,
            )
        ],
        "model_name string, fits bigint, mean_r2 double, std_r2 double, "
        "training_rows bigint, train_r2 double",
    )


def train_model(
    spark: SparkSession,
    root: str,
    dims: Sequence[str],
    model_root: str,
    data: DataFrame | None = None,
    make_regressor=None,
    estimator: str = MODEL_SUFFIX,
) -> tuple[CtrModel | None, int, float | None]:
    """Fit and save the model for ``dims``; (model, training rows, in-sample R2).

    ``make_regressor`` maps a seed to an MLlib regressor (default: the
    random forest of ``TREES`` trees); ``estimator`` ends the model's name.
    """
    dims = validate_dimensions(dims)
    pixels.validate_codes(FEATURES)
    data = Inputs(spark, root).training_set(dims) if data is None else data
    base = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = base.count()
        if n == 0:
            return None, 0, None
        data = modeling.ready_for_fitting(base, n)
        try:
            values = training.DimensionValues.from_training(data, dims)
            regressor = make_regressor(0) if make_regressor else modeling.random_forest(0, TREES)
            pipeline = modeling.fit(data, values, len(FEATURES), regressor)
            r2 = modeling.r2_score(pipeline.transform(data))
        finally:
            data.unpersist()
    finally:
        base.unpersist()
    model = CtrModel(model_name(dims, estimator), pipeline, list(FEATURES), POOLING, values)
    save_model(spark, model, model_root)
    return model, n, r2


def train_ctr_model(spark, root, model_root: str | None = None):
    model_root = model_root or new_run_folder(spark, "models")
    model, n, r2 = train_model(spark, root, TRAINING_DIMENSIONS, model_root)
    return spark.createDataFrame(
        [(model_name(TRAINING_DIMENSIONS), list(TRAINING_DIMENSIONS), list(FEATURES), TREES, n, r2)],
        "model_name string, dims array<string>, features array<string>, trees int, "
        "training_rows bigint, train_r2 double",
    )


def train_routed(
    spark, root, model_root: str, dimension_sets=ROUTED_DIMENSION_SETS
) -> list[tuple[str, list[str], int, bool]]:
    """Train and save one model per dimension set, sharing the banner features."""
    inputs = Inputs(spark, root)
    linked = inputs.linked_features().persist(StorageLevel.MEMORY_AND_DISK)

    def train(dims):
        data = inputs.training_set(dims, linked=linked)
        model, n, _ = train_model(spark, root, dims, model_root, data)
        return (model_name(dims), list(dims), n, model is not None)

    try:
        return modeling.run_concurrently(
            [(lambda d=dims: train(d)) for dims in dimension_sets]
        )
    finally:
        linked.unpersist()


def train_routed_models(spark, root, model_root: str | None = None):
    model_root = model_root or new_run_folder(spark, "models")
    rows = train_routed(spark, root, model_root)
    return spark.createDataFrame(
        rows, "model_name string, dims array<string>, training_rows bigint, trained boolean"
    )


def score_images(model: CtrModel, creative_vectors: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Every scenario of ``model`` for every row of ``creative_vectors`` (with ``features``)."""
    spark = creative_vectors.sparkSession
    columns = [*keep, *model.dims, "scenario_rank"]
    regressor = model.pipeline.stages[-1]
    if isinstance(regressor, RandomForestRegressionModel):
        # One share for each core: a forest predicts many images together.
        shares = creative_vectors.repartition(max(1, spark.sparkContext.defaultParallelism), *keep)
        return forests.score_scenarios(regressor, shares, model.values, keep).select(*columns, "ctr")
    # Each row fans out into every scenario (thousands of rows), so rows are
    # spread over the shuffle partitions before the fan-out; otherwise the
    # few tasks that extracted the features would score every scenario.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = creative_vectors.repartition(parts, *keep).select(
        *keep, *[F.get("features", i).alias(f"feature{i}") for i in range(len(model.features))]
    )
    return modeling.score(model.pipeline, training.scenario_grid(spread, model.values), columns)


def score_creatives(spark, root, model_root: str | None = None):
    """Predictions by the model saved under ``model_root``, which is trained first if absent."""
    model_root = model_root or new_run_folder(spark, "models")
    if not is_saved(spark, model_root, model_name(TRAINING_DIMENSIONS)):
        train_model(spark, root, TRAINING_DIMENSIONS, model_root)
    model = load_model(spark, f"{model_root}/{model_name(TRAINING_DIMENSIONS)}")
    extractor = visual.feature_extractor(model.features)
    feats = visual.creative_features(Tables(spark, root).creatives, extractor)
    ok = feats.filter(F.col("status") == "ok")
    return score_images(model, ok, ["image_id"]).select(
        "image_id", *model.dims, "ctr"
    )
