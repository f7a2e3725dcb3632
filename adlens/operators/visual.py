"""Visual features of image tables, computed in one Arrow pass per partition.

Images are never exploded into pixel rows: each task receives Arrow batches
of whole images (bounded in bytes by ``spark.sql.execution.arrow.maxBytesPerBatch``)
and computes every requested feature with NumPy, sharing intermediate planes
(gray, color cube) between features.  Only key columns and the resulting
vectors leave the task, so later shuffles move feature vectors, not pixels.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions import pixels
from adlens.sources.images import IMAGE_COLUMNS, decodable

# Encoder inputs are larger than most images, so they leave a task in steps of so many.
INPUTS_PER_STEP = 64


@dataclass(frozen=True)
class FrameExtractor:
    """A function from one image to a fixed-length vector (a custom extractor).

    ``extract`` receives an ``pixels.Image`` and returns ``dim`` numbers.
    """

    extract: Callable[[pixels.Image], Sequence[float]]
    dim: int


def feature_extractor(
    codes: Sequence[str] = pixels.FIVE_FEATURES,
    ocr: Callable[[np.ndarray], str] | None = None,
) -> FrameExtractor:
    """The built-in extractor for a list of feature codes, in the order given."""
    codes = pixels.validate_codes(codes)
    if pixels.OCR_FEATURE in codes and ocr is None:
        raise ValueError("feature NCH needs an OCR function")
    functions = [
        (lambda image, f=pixels.FEATURES[c]: f(image))
        if c != pixels.OCR_FEATURE
        else (lambda image: pixels.character_count(image, ocr))
        for c in codes
    ]

    def extract(image: pixels.Image):
        return [fn(image) for fn in functions]

    return FrameExtractor(extract=extract, dim=len(codes))


def _vectors(rows: pd.DataFrame, extractor: FrameExtractor):
    out = []
    for h, w, c, data in zip(rows["height"], rows["width"], rows["n_channels"], rows["data"]):
        vector = [float(v) for v in extractor.extract(pixels.Image(int(h), int(w), int(c), data))]
        if len(vector) != extractor.dim:
            raise ValueError(f"extractor returned {len(vector)} values, expected {extractor.dim}")
        out.append(vector)
    return out


def extract_features(
    images: DataFrame,
    keys: Sequence[str],
    extractor: FrameExtractor | None = None,
    output: str = "features",
) -> DataFrame:
    """One row per decodable image: ``keys`` and an ``array<double>`` of features.

    An extractor that fails on a frame fails the job.
    """
    extractor = extractor or feature_extractor()
    keys = list(keys)
    source = images.filter(decodable()).select(*keys, *IMAGE_COLUMNS)
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields if f.name in keys)
    schema = f"{key_schema}, `{output}` array<double>"

    def run(batches):
        for batch in batches:
            result = batch[keys].copy()
            result[output] = _vectors(batch, extractor)
            yield result

    return source.mapInPandas(run, schema)


def creative_features(creatives: DataFrame, extractor: FrameExtractor | None = None) -> DataFrame:
    """Features of every creative: status 'ok' with a vector, or 'undecodable' with null."""
    ok = extract_features(creatives, ["image_id"], extractor)
    bad = creatives.filter(~decodable() | decodable().isNull()).select(
        "image_id", F.lit("undecodable").alias("status"), F.lit(None).cast("array<double>").alias("features")
    )
    return ok.select(
        "image_id",
        F.when(F.col("features").isNotNull(), "ok").otherwise("undecodable").alias("status"),
        "features",
    ).unionByName(bad)


def _input_steps(batch: pd.DataFrame, keys: list[str], size: int):
    """The encoder inputs of a batch of images, a few at a time."""
    for start in range(0, len(batch), INPUTS_PER_STEP):
        step = batch.iloc[start : start + INPUTS_PER_STEP]
        result = step[keys].copy()
        result["pixels"] = [
            pixels.encoder_input(pixels.Image(int(h), int(w), int(c), d), size).ravel().astype(np.float32)
            for h, w, c, d in zip(step["height"], step["width"], step["n_channels"], step["data"])
        ]
        yield result


def encoder_inputs(images: DataFrame, keys: Sequence[str], size: int = 64) -> DataFrame:
    """Each decodable image resized to ``size`` x ``size`` x 3, floats in [0, 1], flattened."""
    keys = list(keys)
    source = images.filter(decodable()).select(*keys, *IMAGE_COLUMNS)
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields if f.name in keys)

    def run(batches):
        for batch in batches:
            yield from _input_steps(batch, keys, size)

    return source.mapInPandas(run, f"{key_schema}, pixels array<float>")


def embed(
    inputs: DataFrame,
    make_model: Callable[[], Callable[[np.ndarray], np.ndarray]],
    output_size: int,
    input_size: int = 64,
    batch_size: int = 64,
) -> DataFrame:
    """Run a caller-supplied encoder over ``encoder_inputs`` rows.

    ``make_model`` is called once per Python worker and returns a function from
    a batch ``(n, input_size, input_size, 3)`` to ``(n, ...)`` outputs, which
    are flattened and checked to have ``output_size`` values.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import ArrayType, DoubleType

    def load():
        model = make_model()

        def predict(batch: np.ndarray) -> np.ndarray:
            shaped = batch.reshape(-1, input_size, input_size, 3)
            out = np.asarray(model(shaped), dtype=np.float64).reshape(len(shaped), -1)
            if out.shape[1] != output_size:
                raise ValueError(f"encoder gave {out.shape[1]} values, expected {output_size}")
            return out

        return predict

    udf = predict_batch_udf(
        load,
        return_type=ArrayType(DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[[input_size * input_size * 3]],
    )
    return inputs.withColumn("embedding", udf(F.col("pixels"))).drop("pixels")
