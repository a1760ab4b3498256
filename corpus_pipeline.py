"""Build training batches from raw documents: filter, deduplicate, decontaminate, redact and pack.

Every stage takes a session, the previous stage's output, and the corpus directory, which contains
the ``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.llm.contamination import find_contamination
from pledgeline.llm.credentials import redact_credentials
from pledgeline.llm.frames import unused_column_name
from pledgeline.llm.near_duplicates import drop_near_duplicates
from pledgeline.llm.packing import pack_into_batches
from pledgeline.llm.quality import fit_quality, score_quality
from pledgeline.llm.queries import DECISION_THRESHOLD, read_table
from pledgeline.llm.tokens import token_count
from pledgeline.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or empty text.

    If no document has a label, there is no training data and all documents are kept.
    """
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    score_col = unused_column_name(docs, "score")
    return (
        score_quality(docs, model, name=score_col)
        .filter(F.col(score_col) >= DECISION_THRESHOLD)
        .drop(score_col)
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a verbatim or paraphrased benchmark item. Null texts are kept."""
    leaks_col = unused_column_name(docs, "leaks")
    annotated_df = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), name=leaks_col
    )
    return annotated_df.filter(F.size(leaks_col) == 0).drop(leaks_col)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` if present. No documents are dropped."""
    redacted_df = redact_credentials(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each training sequence a bucket, batch and slot. Null text has no tokens."""
    return pack_into_batches(docs, token_count("text"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("secrets", mask_credentials),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
