"""Near-duplicate detection and removal using a Jaccard similarity self-join on word shingles.

Documents with identical shingles are first deduplicated into one set, so any number of copies costs
one row. The Chosen Path algorithm then assigns the sets to candidate groups, within which exact
similarities are computed. In a large group of near duplicates, links within the core are counted in
linear time, and only the remaining sets are compared with the whole group. Deduplication needs only
the classes, so it skips pairs already known to be in the same class.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeline.functions.columns import column, or_blank, null_to_zero
from pledgeline.llm.chosen_path import RecallPlan, find_candidate_links
from pledgeline.llm.frames import broadcast_if_small
from pledgeline.llm.shingles import minhash_signature, shingle_sets
from pledgeline.llm.tasks import map_texts
from pledgeline.llm.tiles import Tiling
from pledgeline.operators.components import connected_components
from pledgeline.operators.joins import skew_join
from pledgeline.scratch import materialize, materialize_narrow


def _text_hash() -> Column:
    return F.xxhash64(or_blank("text")).alias("text_hash")


def _sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each id's ``text_hash`` and its shingle set's ``digest``, ``size`` and ``sketch``."""

    def sketch_chunks(chunks):
        for texts in chunks:
            sets = list(shingle_sets(texts, shingle_words))
            fields = {
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "size": [len(shingles) for shingles in sets],
                "sketch": [minhash_signature(shingles) for shingles in sets],
            }
            yield pa.record_batch(fields).to_struct_array()

    return_type = "struct<digest: binary, size: bigint, sketch: array<int>>"
    return (
        docs.select(
            "doc_id",
            _text_hash(),
            map_texts(sketch_chunks, "text", return_type).alias("set"),
        )
        .groupBy("doc_id")
        .agg(
            F.min(F.struct("text_hash", "set.digest", "set.size", "set.sketch")).alias(
                "chosen"
            )
        )
        .select("doc_id", "chosen.*")
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct set, keyed by its smallest ``doc_id``, with a ``copies`` count."""
    representative = F.min(
        F.struct(F.col("doc_id").alias("set_id"), "text_hash", "size", "sketch")
    )
    sets = sketches.groupBy("digest").agg(
        representative.alias("first"), F.count("*").alias("copies")
    )
    return sets.select("digest", "copies", "first.*")


def _group_candidates(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the linked sets, each with its connected component as ``group``."""
    components = connected_components(links, "set_id", "hub")
    roots = components.select("component", "component").distinct()
    members = components.union(roots).toDF("set_id", "group")
    return materialize_narrow(
        members.join(sets.drop("digest", "sketch"), "set_id"), "candidates"
    )


def jaccard_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    bucket_size: int = 1_024,
    block_shingles: int = 250_000,
    count_links: bool = True,
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` and, if ``count_links``, its ``n_links``.

    Two documents are linked if the Jaccard index of their word shingles is at least ``threshold``.
    Every link is verified exactly, and a pair right at the threshold is found with probability at
    least ``recall``. A class is a connected component of documents, identified by its smallest id.
    Case, punctuation and whitespace are ignored.

    A text shorter than one shingle links only to texts with the same words, and a text without
    words only to texts with the same characters; null is treated as empty. Rows with a null id are
    excluded. Rows that share an id count as one document, whose text is selected by hash. Other
    columns are ignored, and empty input produces empty output. ``bucket_size`` and
    ``block_shingles`` limit how much data a task compares at once.
    """
    plan = RecallPlan(threshold, recall)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        F.col("doc_id").isNotNull()
    )
    sketches = materialize(_sketch_documents(docs, shingle_words), "sketches")
    sets = materialize(_deduplicate_sets(sketches), "sets")
    candidates = _group_candidates(sets, find_candidate_links(sets, plan, bucket_size))

    tiling = Tiling(shingle_words, threshold, block_shingles)
    texts = docs.select(F.col("doc_id").alias("set_id"), _text_hash(), "text")
    output_columns = [F.coalesce("component", "set_id").alias("class_id")]
    if count_links:
        links = tiling.count_links(texts, candidates)
        link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
        sets = sets.join(link_counts, "set_id", "left")
        output_columns.append(
            (null_to_zero("links") + F.col("copies") - 1).alias("n_links")
        )
    else:
        links = tiling.span_classes(texts, candidates)
    classes = connected_components(links, "set_id", "root").withColumnRenamed(
        "node", "set_id"
    )
    set_classes = sets.join(classes, "set_id", "left").select("digest", *output_columns)
    doc_digests = sketches.select("doc_id", "digest")
    return skew_join(doc_digests, set_classes, ["digest"], salt_from=sketches).drop(
        "digest"
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one row per class from ``jaccard_classes``: the document with the smallest id.

    All columns pass through. Rows with a null id belong to no class and are always kept.
    """
    rows_per_id = docs.groupBy("doc_id").count()
    classes = jaccard_classes(docs, count_links=False, **options).join(
        rows_per_id, "doc_id"
    )
    is_canonical = F.col("doc_id") == F.col("class_id")
    duplicates = classes.filter(~is_canonical | (F.col("count") > 1)).select(
        "doc_id", is_canonical.alias("stays")
    )
    duplicates = materialize_narrow(duplicates, "duplicates")
    num_duplicates, num_canonical = duplicates.agg(
        F.count("*"), F.count_if("stays")
    ).first()
    result = docs.join(
        broadcast_if_small(duplicates.select("doc_id"), num_duplicates),
        "doc_id",
        "anti",
    )
    if num_canonical:
        canonical_ids = broadcast_if_small(
            duplicates.filter("stays").select("doc_id"), num_canonical
        )
        grouped = docs.join(canonical_ids, "doc_id", "semi").groupBy("doc_id")
        deduplicated = grouped.agg(
            F.min_by(F.struct(*map(column, docs.columns)), _text_hash()).alias("row")
        )
        result = result.unionByName(deduplicated.select("row.*"))
    return result.select(*map(column, docs.columns))
