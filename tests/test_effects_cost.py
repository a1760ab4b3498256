"""Test that solver iterations transfer per-person values without reshuffling recruiter-agent pairs."""

from __future__ import annotations

from pyspark.sql import functions as F

from pledgeline.models.effects import fit_two_way_effects
from pledgeline.operators.skew import HOT_KEY_ROWS_SETTING
from tests.support import LARGE_DATA_CONFIG, configured, counted_work


def test_pairs_are_not_shuffled_on_every_iteration(spark):
    outcomes_df = spark.range(30_000, numPartitions=2).select(
        F.pmod(F.hash("id", F.lit(1)), 150).cast("string").alias("recruiter"),
        F.pmod(F.xxhash64("id"), 150).alias("agent_pk"),
        (F.col("id") % 2).alias("y"),
    )
    num_pairs = outcomes_df.select("recruiter", "agent_pk").distinct().count()
    with configured(
        spark, LARGE_DATA_CONFIG | {HOT_KEY_ROWS_SETTING: 900}
    ), counted_work(spark) as metrics:
        assert len(fit_two_way_effects(outcomes_df, 20.0).collect()) == 300
    assert metrics["shuffled"] < 7 * num_pairs
