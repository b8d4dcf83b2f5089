"""Quality classification using an additive model of text features with pairwise interactions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.additive_model import AdditiveModel, fit_additive_model
from tillmark.llm.arrays import struct_array
from tillmark.llm.columns import text_or_empty, with_struct_fields
from tillmark.llm.labels import MAX_TRAINING_ROWS, training_sample
from tillmark.llm.text_features import FEATURES, extract_text_features


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> AdditiveModel:
    """Fit a model to predict `label` (1 is good) on at most `max_rows` labelled documents.

    Features are computed on the executors, so the texts are never collected to the driver. Pass
    training labels only. Null labels are ignored, and with no labels the model scores every
    text 0.8.
    """
    features_udf = F.arrow_udf(
        _feature_columns, ", ".join(f"{name} double" for name in FEATURES)
    )
    features_df = with_struct_fields(
        training_sample(docs, labels, label, max_rows), features_udf("text")
    )
    sample = features_df.drop("text").toArrow().sort_by("doc_id")
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return fit_additive_model(features, sample["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.7
) -> DataFrame:
    """Add a quality `score` from 0 to 1 and `predicted` (1 if `score >= threshold`, else 0).

    Runs in a single pass with no shuffle. Null text is treated as empty, and long texts are not
    truncated. The score depends only on the text, so duplicate rows and nulls in other columns
    do not affect it.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(extract_text_features(texts)))

    scored_df = with_struct_fields(
        docs, F.struct(score(text_or_empty()).alias("score"))
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _feature_columns(texts: pa.Array) -> pa.Array:
    return struct_array(**dict(zip(FEATURES, extract_text_features(texts).T.copy())))
