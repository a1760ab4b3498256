"""K-means segmentation of recruiters for coaching."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions.outcomes import decode_codes
from pledgeline.models.solver import NotConvergedError
from pledgeline.plans.recruitment import aggregate_by_recruiter
from pledgeline.scratch import materialize
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sources.tables import Source, open_tables

PROFILE_FEATURES = ("reached_share", "dropped_share", "median_amount")

logger = logging.getLogger(__name__)

_MAX_STARTS = 10
_MAX_ITERATIONS = 2_000
# Restart k-means if the within-cluster sum of squares exceeds this share of the total.
_MAX_COST_RATIO = 0.55


def _fit_kmeans_with_restarts(
    features_df: DataFrame, segments: int, total_spread: float
) -> KMeansModel:
    """Fit k-means with new seeds until the cost is acceptable, to avoid poor local minima.

    Some data does not cluster well. In that case, log a warning and return the lowest-cost model.
    """
    models = []
    for seed in range(_MAX_STARTS):
        model = KMeans(k=segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-3).fit(
            features_df
        )
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise NotConvergedError(
                f"The segments are still moving after {_MAX_ITERATIONS} steps"
            )
        if model.summary.trainingCost <= _MAX_COST_RATIO * total_spread:
            return model
        models.append(model)
    best_model = min(models, key=lambda candidate: candidate.summary.trainingCost)
    cost_ratio = best_model.summary.trainingCost / total_spread
    logger.warning(
        "The best %d segments leave %.0f%% of the spread", segments, 100 * cost_ratio
    )
    return best_model


def assign_segments(profiles: DataFrame, segments: int) -> DataFrame:
    """Cluster standardised profiles and number the clusters from 1 by ascending dropout rate."""
    row_count, *feature_stats = profiles.agg(
        F.count("*"),
        *(
            F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c))
            for c in PROFILE_FEATURES
        ),
    ).first()
    z_scores = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(PROFILE_FEATURES, feature_stats)
        if has_variance
    ]
    if not z_scores:
        return profiles.withColumn("segment", F.lit(1))
    features_df = profiles.withColumn("features", array_to_vector(F.array(*z_scores)))
    clustered = _fit_kmeans_with_restarts(
        features_df, segments, total_spread=row_count * len(z_scores)
    ).transform(features_df)
    clusters = clustered.groupBy("prediction").agg(
        F.avg("dropped_share").alias("dropout")
    )
    sorted_clusters = sorted(
        (row.dropout, row.prediction) for row in clusters.collect()
    )
    segment_by_cluster = {
        cluster: rank for rank, (_, cluster) in enumerate(sorted_clusters, start=1)
    }
    return clustered.select(
        *profiles.columns,
        decode_codes("prediction", segment_by_cluster).alias("segment"),
    )


def recruiter_segments(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    segments: int = 4,
    min_leads: int = 20,
) -> DataFrame:
    """Cluster recruiters with at least ``min_leads`` leads by reach, dropout and median pledge."""
    counts, medians = aggregate_by_recruiter(
        open_tables(spark, source)["leads"], settings.rules
    )
    profiles = (
        counts.filter(F.col("lead_count") >= min_leads)
        .join(medians, "recruiter", "left")
        .select(
            "recruiter",
            (F.col("reached_count") / F.col("lead_count")).alias("reached_share"),
            (F.col("dropped_count") / F.col("lead_count")).alias("dropped_share"),
            F.coalesce("median_amount", F.lit(0.0)).alias("median_amount"),
        )
    )
    return assign_segments(materialize(profiles, "profiles"), segments)
