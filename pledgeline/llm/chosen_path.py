"""Candidate generation for set similarity joins using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE 2018). Each
set is embedded as a sketch of MinHash tokens. A bucket samples 1 / threshold sketch positions and
assigns each of its sets to one child bucket per sampled token. Similar sets share most tokens, so
they are expected to collide again in a child bucket. Each bucket is handled in one of three ways:

* small: all its sketches are compared in one task;
* large with high average similarity: splitting would not shrink it, so the whole bucket is passed
  to exact verification;
* otherwise: it is split again.

Runs are repeated with new samples until a pair exactly at the threshold is found with the target
recall, even at the maximum depth reached. Buckets emit only spanning edges rather than all pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgeline.functions.columns import null_to_zero
from pledgeline.llm.frames import join_hot_keys
from pledgeline.llm.shingles import NUM_MINHASHES, cluster_signatures
from pledgeline.llm.tasks import bounded_slices
from pledgeline.scratch import materialize

# Path depth assumed for the initial number of runs; deeper paths trigger additional runs.
_TYPICAL_DEPTH = 3
_COMPARISON_BATCH_SIZE = 8_192
_SIMILARITY_SAMPLE_SIZE = 64


@dataclass(frozen=True)
class RecallPlan:
    """Search parameters for finding a pair of similarity ``threshold`` with the target ``recall``."""

    threshold: float
    recall: float

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1) or self.agreeing == 0:
            raise ValueError("No number of runs reaches this recall at this threshold")

    @property
    def _agreement_chances(self) -> np.ndarray:
        """Binomial probabilities that the pair's sketches match in 0, 1, 2, ... tokens."""
        n, p = NUM_MINHASHES, self.threshold
        terms = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return np.fromiter(terms, float)

    @property
    def agreeing(self) -> int:
        """Minimum number of matching tokens for a pair to reach exact verification.

        This cutoff may use up to half of the false-negative budget.
        """
        return int(
            np.searchsorted(np.cumsum(self._agreement_chances), (1 - self.recall) / 2)
        )

    def runs(self, depth: int) -> int:
        """Return the number of runs required for paths of up to ``depth`` steps."""
        match_ratio = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
        extra_sample_prob, num_samples = math.modf(1 / self.threshold)
        collision_prob = np.ones_like(match_ratio)
        for _ in range(depth):
            collision_prob = 1 - (1 - match_ratio * collision_prob) ** num_samples * (
                1 - extra_sample_prob * match_ratio * collision_prob
            )
        match_pmf = self._agreement_chances[self.agreeing :]
        miss_prob = 1 - collision_prob[self.agreeing :]
        return next(
            num_runs
            for num_runs in count(1)
            if match_pmf @ (1 - miss_prob**num_runs) >= self.recall
        )


def _assign_child_buckets(members_df: DataFrame, threshold: float) -> DataFrame:
    """Explode each (``path``, ``set_id``, ``sketch``) row into one child bucket per sampled token."""
    uniform_draw = F.pmod(F.xxhash64("path"), F.lit(1 << 20)) / (1 << 20)
    sample_ids = F.sequence(F.lit(1), F.floor(uniform_draw + 1 / threshold))

    def hash_child_path(sample_id):
        position = F.pmod(F.xxhash64("path", sample_id), F.lit(NUM_MINHASHES)).cast(
            "int"
        )
        return F.xxhash64("path", sample_id, F.get("sketch", position))

    return members_df.withColumn(
        "path", F.explode(F.transform(sample_ids, hash_child_path))
    )


def _summarize_large_buckets(members_df: DataFrame) -> DataFrame:
    """Compute each bucket's minimum set id (``hub``) and average similarity (``likeness``).

    Similarity is the mean number of matching tokens per pair, estimated from a small sample of
    pairs. It is only used to decide whether to split a bucket or verify it as a whole.
    """
    sample_hash = F.xxhash64("path", "set_id")
    sampled_sketch = F.when(
        F.pmod(sample_hash, "count") < _SIMILARITY_SAMPLE_SIZE,
        F.struct(sample_hash, "sketch"),
    )
    sketches = F.col("probes.sketch")

    def count_matches(left: Column, right: Column) -> Column:
        return F.array_size(
            F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
        )

    match_counts = F.array_compact(
        F.zip_with(sketches, F.slice(sketches, 2, F.size(sketches)), count_matches)
    )
    mean_matches = F.try_divide(
        F.aggregate(match_counts, F.lit(0), lambda acc, x: acc + x),
        F.size(match_counts),
    )
    return (
        members_df.groupBy("path")
        .agg(
            F.min("set_id").alias("hub"),
            F.sort_array(F.collect_list(sampled_sketch)).alias("probes"),
        )
        .select("path", "hub", null_to_zero(mean_matches).alias("likeness"))
    )


def _link_small_buckets(
    members_df: DataFrame, sketches_df: DataFrame, min_matches: int
) -> DataFrame:
    """Return spanning edges between sets with similar sketches within each bucket.

    Most sets are in singleton buckets, which are filtered out before joining the sketches.
    """

    def compare_sketches(batches):
        for batch in batches:
            bucket_sizes = batch["members"].value_lengths().to_numpy()
            for chunk in bounded_slices(bucket_sizes, _COMPARISON_BATCH_SIZE):
                ids, sketches = batch["members"][chunk].flatten().flatten()
                tokens = sketches.flatten().to_numpy().reshape(-1, NUM_MINHASHES)
                roots = cluster_signatures(tokens, bucket_sizes[chunk], min_matches)
                non_roots = np.flatnonzero(roots != np.arange(len(roots)))
                yield pa.record_batch(
                    {"set_id": ids.take(non_roots), "hub": ids.take(roots[non_roots])}
                )

    return (
        members_df.withColumn("company", F.count("*").over(Window.partitionBy("path")))
        .filter(F.col("company") > 1)
        .join(sketches_df, "set_id")
        .groupBy("path")
        .agg(F.collect_list(F.struct("set_id", "sketch")).alias("members"))
        .mapInArrow(compare_sketches, "set_id bigint, hub bigint")
    )


def find_candidate_links(
    sets_df: DataFrame, plan: RecallPlan, max_bucket_size: int
) -> DataFrame:
    """Return candidate edges (``set_id``, ``hub``) that connect similar sets.

    ``sets_df`` must be a materialized table with ``set_id`` and ``sketch`` columns. No task
    processes more than ``max_bucket_size`` sets from one bucket at a time.
    """
    sketches_df = sets_df.select("set_id", "sketch")
    is_similar = F.col("likeness") >= plan.agreeing
    small_bucket_dfs = []
    link_dfs = []
    completed_runs = 0
    max_depth = _TYPICAL_DEPTH
    while completed_runs < (required_runs := plan.runs(max_depth)):
        run_ids = F.sequence(
            F.lit(completed_runs + 1).cast("bigint"), F.lit(required_runs)
        )
        to_split_df = sketches_df.withColumn("path", F.explode(run_ids))
        completed_runs = required_runs
        for depth in count(1):
            max_depth = max(max_depth, depth)
            members_df = _assign_child_buckets(
                to_split_df.select("path", *sketches_df.columns), plan.threshold
            )
            bucket_sizes_df = members_df.groupBy("path").count()
            large_buckets_df = materialize(
                bucket_sizes_df.filter(F.col("count") > max_bucket_size),
                "large-buckets",
            )
            num_large_buckets = large_buckets_df.count()
            small_bucket_dfs.append(
                join_hot_keys(
                    members_df.drop("sketch"),
                    large_buckets_df,
                    "path",
                    num_large_buckets,
                    "anti",
                )
            )
            if not num_large_buckets:
                break
            large_members_df = materialize(
                join_hot_keys(members_df, large_buckets_df, "path", num_large_buckets),
                "crowd",
            )
            bucket_stats_df = materialize(
                _summarize_large_buckets(large_members_df), "likeness"
            )
            scored_df = join_hot_keys(
                large_members_df, bucket_stats_df, "path", num_large_buckets
            )
            link_dfs.append(scored_df.filter(is_similar).select("set_id", "hub"))
            to_split_df = scored_df.filter(~is_similar)
    small_bucket_links_df = _link_small_buckets(
        reduce(DataFrame.unionByName, small_bucket_dfs), sketches_df, plan.agreeing
    )
    return reduce(DataFrame.union, link_dfs, small_bucket_links_df)
