"""Binary classification helpers that train on historical rows and score later ones."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeline.models.solver import NotConvergedError
from pledgeline.operators.joins import enrich_left
from pledgeline.operators.placement import materialize_lookup
from pledgeline.scratch import materialize
from pledgeline.settings import RunSettings

_NUM_FOLDS = 5
# Rows to be scored get a separate fold, whose labels are never used for encoding or training.
_SCORING_FOLD = _NUM_FOLDS
# Prior weight, in rows, that smooths each group's rate towards the overall rate.
_PRIOR_ROWS = 20
# Feature hashing fixes the number of coefficients regardless of cardinality.
_NUM_FEATURES = 1 << 13


def scoring_start_date(settings: RunSettings) -> date:
    """Return the first day of the run's window. Models train before it and score from it onward."""
    if settings.first_window_day is None:
        raise ValueError(
            "A model needs a limited window, to have earlier days to learn from"
        )
    return settings.first_window_day


def fit_until_converged(
    estimator: LogisticRegression, train_df: DataFrame, max_steps: int = 2_000
) -> LogisticRegressionModel:
    """Fit to the estimator's tolerance, raising ``NotConvergedError`` on reaching ``max_steps``."""
    model = estimator.setMaxIter(max_steps).fit(train_df)
    if model.summary.totalIterations >= max_steps:
        raise NotConvergedError(f"The loss is still falling after {max_steps} steps")
    return model


def log_bucket(value: Column, steps_per_doubling: int = 1) -> Column:
    """Bucket a number on a signed log scale, giving a categorical feature robust to outliers."""
    return F.signum(value) * F.floor(
        F.log2(F.abs(value.cast("double")) + 1) * steps_per_doubling
    )


def _target_encode(
    df: DataFrame, materialized_df: DataFrame, group_col: str, prior: float
) -> DataFrame:
    """Target-encode a high-cardinality column, such as the recruiter, as its log odds ratio.

    Encodings are computed out of fold. Otherwise a row's own label would leak into the feature and
    the model would overfit. The lookup table has one row per group, with an encoding for each fold.
    """

    def out_of_fold_log_odds(fold: int) -> Column:
        label = F.when(F.col("fold") != fold, F.col("label"))
        rate = (F.sum(label) + prior * _PRIOR_ROWS) / (F.count(label) + _PRIOR_ROWS)
        return F.log(rate / (1 - rate)) - math.log(prior / (1 - prior))

    encodings = (
        materialized_df.filter(F.col("fold") != _SCORING_FOLD)
        .groupBy(group_col)
        .agg(
            F.array(*map(out_of_fold_log_odds, range(_SCORING_FOLD + 1))).alias("odds")
        )
    )
    return (
        enrich_left(
            df,
            materialize_lookup(encodings, "odds"),
            [group_col],
            salt_from=materialized_df,
        )
        .withColumn(group_col, F.coalesce(F.get("odds", "fold"), F.lit(0.0)))
        .drop("odds")
    )


def predict_probability(
    df: DataFrame,
    key: str,
    is_scored: Column,
    groups: Sequence[str],
    categories: dict[str, Column],
    name: str,
) -> DataFrame:
    """Return ``key``, ``label`` and the predicted probability of label 1 for ``is_scored`` rows.

    Trains a logistic regression on the remaining labelled rows. ``groups`` are high-cardinality
    columns, which get smoothed target encoding; ``categories`` are low-cardinality features.
    If the training set lacks either class, every row gets the smoothed overall rate.
    """
    fold = F.when(is_scored, _SCORING_FOLD).otherwise(F.pmod(F.hash(key), _NUM_FOLDS))
    features_df = materialize(
        df.filter(is_scored | F.col("label").isNotNull()).select(
            key,
            "label",
            fold.alias("fold"),
            *groups,
            *(expr.alias(feature) for feature, expr in categories.items()),
        ),
        "features",
    )
    is_train = F.col("fold") != _SCORING_FOLD
    train_df = features_df.filter(is_train)
    train_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    prior = (positive_count + 1) / (train_count + 2)
    if positive_count in (0, train_count):
        return features_df.filter(~is_train).select(
            key, "label", F.lit(prior).alias(name)
        )

    encoded_df = features_df
    for group_col in groups:
        encoded_df = _target_encode(encoded_df, features_df, group_col, prior)
    # Cast categories to strings only after the joins, since numeric values are smaller to shuffle.
    encoded_df = materialize(encoded_df, "encoded-features").withColumns(
        {
            feature: F.coalesce(F.col(feature).cast("string"), F.lit("unknown"))
            for feature in categories
        }
    )
    hasher = FeatureHasher(
        inputCols=[*groups, *categories],
        outputCol="features",
        numFeatures=_NUM_FEATURES,
    )
    # Regularisation acts as a fixed prior on each coefficient, so it weakens as the data grows.
    estimator = LogisticRegression(
        regParam=5 / train_count, standardization=False, tol=1e-5
    )
    model = fit_until_converged(
        estimator, hasher.transform(encoded_df.filter(is_train))
    )
    scored_df = model.transform(hasher.transform(encoded_df.filter(~is_train)))
    return scored_df.select(key, "label", vector_to_array("probability")[1].alias(name))
