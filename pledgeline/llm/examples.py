"""Sampling of labelled texts for classifier training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeline.functions.columns import column, or_blank
from pledgeline.scratch import materialize


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: int,
    balanced: bool = False,
) -> DataFrame:
    """Return a materialized sample of at most ``limit`` rows of ``doc_id``, ``label`` and ``text``.

    Rows are sampled by a hash of the id, either uniformly from all labelled documents or, if
    ``balanced``, up to half of ``limit`` from each label. Labels other than 0 and 1, null ids and
    ids without a document are skipped. Duplicate ids are reduced to one row with the maximum label
    and the lexicographically smallest text.
    """
    valid_labels = (
        labels.select("doc_id", column(label_col).cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    strata = (
        [valid_labels.filter(F.col("label") == value) for value in (0, 1)]
        if balanced
        else [valid_labels]
    )
    samples = (
        s.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit // len(strata))
        for s in strata
    )
    sampled_labels = materialize(reduce(DataFrame.union, samples), "chosen")
    examples = (
        docs.select("doc_id", or_blank("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    return materialize(examples, "examples")
