"""Entity resolution for donors and recruiters that appear under different keys and spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions.text import normalize_id, normalize_name
from pledgeline.operators.aggregates import count_having
from pledgeline.operators.components import connected_components
from pledgeline.operators.filters import filter_not_null
from pledgeline.operators.joins import join_aggregate, skew_join
from pledgeline.operators.neighbours import best_within_one_edit
from pledgeline.operators.ordering import assign_row_positions
from pledgeline.operators.projection import project_rename
from pledgeline.plans.dialer import join_last_call
from pledgeline.scratch import materialize
from pledgeline.sources.tables import Source, open_tables


def duplicate_lead_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster leads that belong to the same donor, using shared ids and merged call histories.

    Leads with the same normalized id are first collapsed into one node, their smallest ``lead_pk``.
    The iterative connected components search then only needs the edges between these nodes, each
    linking a lead to the lead that its last call belongs to.
    """
    tables = open_tables(spark, source)
    leads_df = tables["leads"].select(
        "lead_pk", "last_call_pk", normalize_id("result_id").alias("plain")
    )
    min_lead_pk = F.min("lead_pk").alias("first_pk")
    lead_nodes_df = materialize(
        join_aggregate(
            leads_df, leads_df, ["plain"], [min_lead_pk], salt_from=leads_df
        ).select(
            "lead_pk", "last_call_pk", F.coalesce("first_pk", "lead_pk").alias("node")
        ),
        "id-groups",
    )
    last_calls_df = join_last_call(
        lead_nodes_df, tables["calls"], salt_from=lead_nodes_df
    )
    is_other_lead = F.col("called_lead_pk") != F.col("lead_pk")
    cross_refs_df = materialize(
        last_calls_df.filter(is_other_lead).select("node", "called_lead_pk"), "pointers"
    )
    called_nodes_df = project_rename(
        lead_nodes_df, {"lead_pk": "called_lead_pk", "node": "called_node"}
    )
    edges_df = skew_join(
        cross_refs_df, called_nodes_df, ["called_lead_pk"], salt_from=cross_refs_df
    )
    components_df = connected_components(edges_df, "node", "called_node")
    node_clusters_df = (
        count_having(lead_nodes_df, ["node"], name="leads")
        .join(components_df, "node", "left")
        .withColumn("cluster_pk", F.coalesce("component", "node"))
    )
    cluster_sizes_df = join_aggregate(
        node_clusters_df,
        node_clusters_df,
        ["cluster_pk"],
        [F.sum("leads").alias("cluster_size")],
    )
    return skew_join(
        lead_nodes_df, cluster_sizes_df, ["node"], salt_from=lead_nodes_df
    ).select("lead_pk", "cluster_pk", "cluster_size")


def recruiter_spelling_matches(spark: SparkSession, source: Source) -> DataFrame:
    """For each recruiter spelling, suggest the most frequent spelling within edit distance 1."""
    spellings_df = open_tables(spark, source)["leads"].select(
        normalize_name("recruiter").alias("spelling")
    )
    counts_df = count_having(
        filter_not_null(spellings_df, ["spelling"]), ["spelling"], name="lead_count"
    )
    ranked_df = assign_row_positions(
        counts_df, [F.desc("lead_count"), "spelling"], 1, "rank"
    )
    suggestions_df = project_rename(
        ranked_df,
        {"rank": "best_rank", "spelling": "suggested", "lead_count": "suggested_leads"},
    )
    matched_df = ranked_df.join(
        best_within_one_edit(ranked_df, "spelling", "rank"), "rank"
    )
    return skew_join(matched_df, suggestions_df, ["best_rank"]).drop(
        "rank", "best_rank"
    )
