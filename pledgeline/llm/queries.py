"""Queries that run the corpus operators with production settings on full tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.llm.contamination import find_contamination
from pledgeline.llm.credentials import DETECTORS, scan_credentials
from pledgeline.llm.examples import in_fold
from pledgeline.llm.near_duplicates import jaccard_classes
from pledgeline.llm.packing import pack_into_batches
from pledgeline.llm.quality import fit_quality, score_quality
from pledgeline.llm.search import quantize, top_k_search
from pledgeline.llm.sharding import assign_shards
from pledgeline.llm.tokens import token_count
from pledgeline.llm.toxicity import fit_toxicity, score_toxicity
from pledgeline.llm.urls import ALLOW, BLOCK, classify_urls, looks_like_junk
from pledgeline.llm.warc import describe_payloads, read_archive, write_archive
from pledgeline.scratch import new_scratch_path

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def warc_round_trip(
    spark: SparkSession, folder: str, archive_path: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back and describe each record's payload."""
    archive_path = archive_path or new_scratch_path(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), archive_path)
    return describe_payloads(read_archive(spark, archive_path)).drop("record_id")


def length_bucket_batches(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Assign each document's training sequences to a length bucket, batch and slot."""
    docs = read_table(spark, folder, "documents")
    return pack_into_batches(docs, token_count("text", vocabulary))


def credential_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's strong finding counts and digest, and the spans of all its findings.

    A strong finding's span covers the full match, so an assignment's span starts at the name.
    """
    strong_kinds = [detector.kind for detector in DETECTORS if detector.strong]

    def expand_span(finding: Column) -> Column:
        start = F.when(finding.kind.isin(*strong_kinds), finding.match_start).otherwise(
            finding.start
        )
        return finding.withField("start", start)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    scanned = scan_credentials(read_table(spark, folder, "documents"))
    return scanned.withColumn(
        "findings", F.sort_array(F.transform("findings", expand_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def _prediction_columns(score_col: str, held_out: Column) -> list[Column]:
    predicted = (F.col(score_col) >= DECISION_THRESHOLD).cast("int")
    return [
        F.col("doc_id"),
        held_out.alias("held_out"),
        F.col(score_col),
        predicted.alias("predicted"),
    ]


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    model = fit_quality(docs, read_table(spark, folder, "labels").filter(~held_out))
    return score_quality(docs, model).select(*_prediction_columns("score", held_out))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum overlap."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0)).alias("overlap"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL, by rule or by the junk pages sharing its path template."""
    return classify_urls(
        read_table(spark, folder, "pages"), looks_like_junk("html"), URL_RULES
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return jaccard_classes(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 other vectors by fixed-point inner product for every 100th vector."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", 1_024).alias("embedding")
    )
    return top_k_search(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        *_prediction_columns("toxicity.score", held_out)
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, keeping identical texts together."""
    return assign_shards(read_table(spark, folder, "documents"), shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
