"""Regularised linear models over named feature columns, built as Spark ML pipelines that can be saved and loaded.

String and boolean columns are treated as categorical and feature-hashed, so no vocabulary is collected and unseen or
null values need no special handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.sources.scratch import ScratchSpace

_PROBABILITY_EPSILON = 1e-6
_CLASSIFIER_NUM_FEATURES = 4096
_REGRESSOR_NUM_FEATURES = 512


def fit_classifier(
    train_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    reg_param: float = 0.01,
) -> PipelineModel:
    """Fit logistic regression on a 0/1 label with L2 penalty ``reg_param``, which also speeds up convergence.

    Duplicate examples are collapsed into weighted rows. One example with null features is added per class (Laplace
    smoothing), so the fit is defined even if one or both classes are missing.
    """
    spark = train_df.sparkSession
    prior_df = spark.range(0, 2, numPartitions=1).selectExpr("double(id) AS label")
    labelled_df = train_df.select(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    )
    with ScratchSpace(spark) as scratch:
        weighted_df = scratch.keep(
            labelled_df.unionByName(prior_df, allowMissingColumns=True)
            .groupBy(labelled_df.columns)
            .count()
        )
        return _fit(
            weighted_df,
            feature_cols,
            _CLASSIFIER_NUM_FEATURES,
            LogisticRegression(weightCol="count", regParam=reg_param),
        )


def fit_regressor(
    train_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    reg_param: float = 0.01,
) -> PipelineModel:
    """Fit ridge regression in a single pass. The model predicts 0 if the training data is empty."""
    prior_df = train_df.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "0d AS label"
    )
    labelled_df = train_df.select(
        *feature_cols, F.col(label_col).alias("label")
    ).unionByName(prior_df, allowMissingColumns=True)
    estimator = LinearRegression(regParam=reg_param, solver="normal")
    return _fit(labelled_df, feature_cols, _REGRESSOR_NUM_FEATURES, estimator)


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the predicted probability of label 1 as ``output_col``, clipped to lie strictly between 0 and 1."""
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return model.transform(df).select(*df.columns, clipped.alias(output_col))


def _fit(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    num_features: int,
    estimator: LogisticRegression | LinearRegression,
) -> PipelineModel:
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=num_features
    )
    return Pipeline(stages=[hasher, estimator]).fit(train_df)
