"""Fuzzy matching of strings within edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pledgeline.operators.joins import skew_join
from pledgeline.scratch import materialize

_SLOTS_PER_PART = 512


def _filter_match_candidates(df: DataFrame, text_col: str, rank_col: str) -> DataFrame:
    """Keep rows whose string shares its first or last half with another string of similar length.

    A single edit leaves either the first or the last half of the shorter string unchanged, so no
    match is missed. Each string gets blocking keys as both the shorter and the longer of a pair.
    """
    text = F.col(text_col)
    blocking_keys = (
        F.xxhash64(
            F.lit(side), shorter_len, substr_fn(text, F.shiftright(shorter_len, 1))
        )
        for shorter_len in (F.length(text), F.length(text) - 1)
        for side, substr_fn in enumerate((F.left, F.right))
    )
    keys_df = materialize(
        df.select(rank_col, F.explode(F.array(*blocking_keys)).alias("_half")), "halves"
    )
    shared_keys_df = keys_df.groupBy("_half").count().filter(F.col("count") > 1)
    return df.join(
        skew_join(keys_df, shared_keys_df, ["_half"], "semi", keys_df), rank_col, "semi"
    )


def best_within_one_edit(df: DataFrame, text_col: str, rank_col: str) -> DataFrame:
    """Return each string's rank and the ``best_rank`` within edit distance 1.

    Strings must be distinct and ranks unique. The best rank is the minimum over the string itself
    and all strings that differ from it by one inserted, deleted or substituted code point.

    Each string is expanded into patterns, each with a wildcard that replaces one character or sits
    between two. Two strings share a pattern if and only if they are at most one edit apart, so the
    result is the minimum per pattern and then per string. A pattern matches at most one string per
    possible character, and is shuffled as a hash. Patterns are generated only for match
    candidates, and the work for a long string is spread across tasks.
    """
    text = F.col(text_col)
    slot = F.col("_slot")
    first_slot = F.col("_first")
    # Even slots are the gaps between characters; odd slots are the characters themselves.
    last_slot = F.length(text) * 2
    prefix_len = F.shiftright(slot, 1)
    slots = F.sequence(first_slot, F.least(first_slot + _SLOTS_PER_PART - 1, last_slot))
    suffix = F.substr(text, prefix_len + slot % 2 + 1)
    pattern = F.concat(
        prefix_len.cast("string"), F.lit(":"), F.left(text, prefix_len), suffix
    )
    return (
        _filter_match_candidates(df, text_col, rank_col)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(0), last_slot, F.lit(_SLOTS_PER_PART)))
        )
        .repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            rank_col,
            first_slot,
        )
        .withColumn("_slot", F.explode(slots))
        .select(rank_col, F.unhex(F.sha2(pattern, 256)).alias("_pattern"))
        .select(
            rank_col,
            F.min(rank_col).over(Window.partitionBy("_pattern")).alias("best_rank"),
        )
        .union(df.select(rank_col, rank_col))
        .groupBy(rank_col)
        .agg(F.min("best_rank").alias("best_rank"))
    )
