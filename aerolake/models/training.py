"""Training and prediction with a time-based holdout, shared by all supervised models.

The models are linear in hand-engineered features. Fitting only requires sums over the examples, so
it takes few passes at any scale and produces the same model regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, unix_seconds, when

from aerolake.functions.clock import HOUR
from aerolake.scratch import checkpoint

HELD_OUT_HOURS = 24


def held_out(df: DataFrame, hours: int = HELD_OUT_HOURS) -> Column:
    """Return a predicate for rows whose ``run_at`` falls in the last ``hours`` of ``df``."""
    latest_run = df.agg(unix_seconds(F.max("run_at"))).first()[0] or 0
    return unix_seconds("run_at") > latest_run - hours * HOUR


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def piecewise_linear_features(value: Column, knots: Sequence[float]) -> list[Column]:
    """Build piecewise linear basis features with breakpoints at ``knots``.

    The features are constant beyond the outer knots, so extreme outliers cannot distort the fit.
    """
    return [
        (clamp(value, low, high) - low) / (high - low) for low, high in pairwise(knots)
    ]


def predict_held_out(
    examples: DataFrame,
    output_cols: Sequence[str],
    features: Sequence[Column],
    label: Column,
    is_held_out: Column,
    family: str = "gaussian",
) -> DataFrame:
    """Fit a GLM on the training split and return a ``prediction`` for each held-out example.

    ``family`` is ``gaussian`` for regression, or ``binomial`` for the probability of a true label.
    The result also includes ``output_cols``. Null features are imputed as 0, so no example is
    dropped. Without training data the prediction is null, and the caller supplies a fallback.
    """
    imputed_features = [
        coalesce(feature.cast("double"), lit(0.0)) for feature in features
    ]
    features_df = checkpoint(
        examples.select(
            *output_cols,
            array(*imputed_features).alias("features"),
            label.cast("double").alias("label"),
            is_held_out.alias("held_out"),
        )
    ).withColumn("features", array_to_vector(col("features")))
    train_df = features_df.filter("NOT held_out")
    held_out_df = features_df.filter("held_out")
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return held_out_df.select(
            *output_cols, lit(min_label).cast("double").alias("prediction")
        )
    model = GeneralizedLinearRegression(family=family, regParam=1e-3, tol=1e-2).fit(
        train_df
    )
    return model.transform(held_out_df).select(*output_cols, "prediction")
