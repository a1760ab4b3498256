"""Find the core of a large near-duplicate group: sets provably linked without pairwise comparison.

Two sets that contain a and b of a centroid's c shingles share at least a + b - c shingles. Their
Jaccard index reaches t once the intersection is t / (1 + t) of their summed sizes. That condition
can be split into one bound per set, so all sets with

    (1 + t) (2a - c) >= 2t size

are linked to each other. This holds for any centroid, so the choice never affects the result.
The shingles found in a majority of a group's sets work well, since they exclude per-copy edits.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgeline.llm.shingles import shingle_sets
from pledgeline.llm.tasks import map_texts
from pledgeline.operators.joins import join_aggregate, skew_join
from pledgeline.scratch import materialize_narrow

# Approximate number of sets sampled per group to compute its centroid.
_CENTROID_SAMPLE_SIZE = 64
# Sets within rounding error of the bound fall back to the exact comparison.
_ROUNDING_TOLERANCE = 1e-6


def _with_shingles(grouped_sets: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_chunks(chunks):
        for texts in chunks:
            yield pa.array(
                [
                    shingles.view("int64")
                    for shingles in shingle_sets(texts, shingle_words)
                ]
            )

    shingles = map_texts(shingle_chunks, "text", "array<bigint>")
    return grouped_sets.withColumn("shingles", shingles).drop("text")


def _compute_centroids(grouped_sets: DataFrame, shingle_words: int) -> DataFrame:
    """Return, per ``group``, the shingles that occur in a majority of its sampled sets."""
    sampled_sets = grouped_sets.filter(
        F.pmod(F.xxhash64("set_id"), "sets") < _CENTROID_SAMPLE_SIZE
    )
    return (
        _with_shingles(sampled_sets, shingle_words)
        .select("group", "sets", F.explode("shingles").alias("shingle"))
        .groupBy("group", "sets", "shingle")
        .count()
        .filter(2 * F.col("count") > F.least("sets", F.lit(_CENTROID_SAMPLE_SIZE)))
        .groupBy("group")
        .agg(F.collect_list("shingle").alias("centre"))
    )


def find_core_links(
    grouped_sets: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each core ``set_id`` with its core's smallest id (``root``) and its ``links`` count.

    ``grouped_sets`` is a materialized DataFrame of ``set_id``, ``text``, ``copies``, ``group`` and
    the group's number of ``sets``; it may contain duplicate rows. ``links`` is the sum of
    ``copies`` over all other sets in the core.
    """
    centroids = materialize_narrow(
        _compute_centroids(grouped_sets, shingle_words), "centres"
    )
    shingled = _with_shingles(grouped_sets, shingle_words)
    overlap = F.size(F.array_intersect("shingles", "centre"))
    slack = (1 + threshold) * (
        2.0 * overlap - F.size("centre")
    ) - 2 * threshold * F.size("shingles")
    core_sets = skew_join(
        shingled, centroids, ["group"], salt_from=grouped_sets
    ).filter(slack > _ROUNDING_TOLERANCE)
    cores = materialize_narrow(
        core_sets.select("set_id", "group", "copies").distinct(), "cores"
    )
    aggregates = [F.min("set_id").alias("root"), F.sum("copies").alias("total")]
    return join_aggregate(cores, cores, ["group"], aggregates, salt_from=cores).select(
        "set_id", "root", (F.col("total") - F.col("copies")).alias("links")
    )
