"""Exact Jaccard similarity links within candidate groups of any size.

Each group is partitioned into blocks, and each pair of blocks (a tile) is compared in one task.
Tiles emit link counts and spanning edges, never the full list of pairs. In a group with many
blocks, comparisons between the sets of its core (see ``cores``) are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeline.llm.cores import find_core_links
from pledgeline.llm.frames import broadcast_if_small, join_hot_keys
from pledgeline.llm.shingles import jaccard_block, merge_roots, shingle_sets
from pledgeline.llm.tasks import map_texts
from pledgeline.operators.components import connected_components
from pledgeline.operators.joins import join_aggregate
from pledgeline.scratch import materialize, materialize_narrow

# Fixed per-set overhead, in shingles, so that the number of sets per block is also bounded.
_SET_SHINGLES = 256
# Up to this many blocks, an all-pairs comparison is cheaper than finding the group's core.
_SMALL_GROUP_BLOCKS = 8
_TEXT_KEY = ["set_id", "text_hash"]


def _count_tile_links(
    members: list[dict], low_block: int, high_block: int, threshold: float
) -> np.ndarray:
    """Compare two blocks and return rows of (set ID, smallest connected ID, linked document count)."""
    members.sort(key=lambda member: member["set_id"])
    ids, copies, blocks = (
        np.array([m[key] for m in members]) for key in ("set_id", "copies", "block")
    )
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    sets = [np.frombuffer(member["shingles"], np.uint64) for member in members]
    adjacency = (jaccard_block(sets, left, right) >= threshold) & (
        left[:, None] != right
    )
    link_counts = np.zeros_like(ids)
    link_counts[left], link_counts[right] = (
        adjacency @ copies[right],
        copies[left] @ adjacency,
    )
    rows, columns = np.nonzero(adjacency)
    roots = merge_roots(np.arange(len(ids)), left[rows], right[columns])
    return np.column_stack([ids, ids[roots], link_counts])[link_counts > 0]


def _materialize_member_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Materialize only the members' texts so that later steps avoid scanning the whole corpus."""
    keys = broadcast_if_small(members.select(*_TEXT_KEY), members.count())
    return materialize(texts.join(keys, _TEXT_KEY, "semi"), "candidate-texts")


@dataclass(frozen=True)
class Tiling:
    """Blockwise comparison with a shingle width, Jaccard threshold and target shingles per block.

    The methods take ``texts`` (``set_id``, ``text_hash``, ``text``) and a materialized table of
    candidate ``members`` (``set_id``, ``text_hash``, ``group``, ``size``, ``copies``).
    """

    shingle_words: int
    threshold: float
    block_shingles: int

    def _blocks_for(self, condition: Column) -> Column:
        total_size = F.sum(
            F.when(condition, F.col("size") + _SET_SHINGLES).otherwise(0)
        )
        return F.least(F.ceil(total_size / self.block_shingles), F.count_if(condition))

    def _deal(self, members: DataFrame, is_open: Column) -> DataFrame:
        """Hash-partition sets into blocks, with ``is_open`` sets in the lowest-numbered blocks.

        Each set gets its ``block`` and ``meets``, the number of blocks to compare it against.
        """
        block_aggs = [
            self._blocks_for(is_open).alias("open"),
            self._blocks_for(~is_open).alias("rest"),
        ]
        set_hash = F.xxhash64("set_id")
        open_blocks = F.col("open")
        block = F.when(is_open, F.pmod(set_hash, "open")).otherwise(
            open_blocks + F.pmod(set_hash, "rest")
        )
        num_tiles = open_blocks + F.when(is_open, F.col("rest")).otherwise(0)
        return (
            join_aggregate(members, members, ["group"], block_aggs, salt_from=members)
            .filter(open_blocks > 0)
            .select(
                *_TEXT_KEY,
                "group",
                "copies",
                block.alias("block"),
                num_tiles.alias("meets"),
            )
        )

    def _compare(
        self, texts: DataFrame, members: DataFrame, is_open: Column
    ) -> DataFrame:
        """Compare the pairs in each group where at least one set satisfies ``is_open``.

        Returns one row per tile and linked ``set_id``, with a connected ``root`` and a ``links`` count.
        """
        width = self.shingle_words
        threshold = self.threshold

        def shingle_chunks(chunks):
            for chunk in chunks:
                yield pa.array(
                    [shingles.tobytes() for shingles in shingle_sets(chunk, width)]
                )

        def compare_tiles(batches):
            for batch in filter(len, batches):
                tiles = zip(
                    batch["members"],
                    batch["low"].to_pylist(),
                    batch["high"].to_pylist(),
                )
                rows = [
                    _count_tile_links(tile.as_py(), *block_ids, threshold)
                    for tile, *block_ids in tiles
                ]
                yield pa.record_batch(
                    list(np.concatenate(rows).T), ["set_id", "root", "links"]
                )

        assignments = materialize_narrow(self._deal(members, is_open), "blocks")
        links = (
            texts.join(broadcast_if_small(assignments, assignments.count()), _TEXT_KEY)
            .withColumn("shingles", map_texts(shingle_chunks, "text", "binary"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
            .groupBy("group", "low", "high")
            .agg(
                F.collect_set(F.struct("set_id", "copies", "block", "shingles")).alias(
                    "members"
                )
            )
            .mapInArrow(compare_tiles, "set_id bigint, root bigint, links bigint")
        )
        return materialize(links, "links")

    def count_links(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        """Return rows of ``set_id``, a connected ``root`` and a partial ``links`` count.

        A set's partial counts sum to the number of documents in other sets that it is linked to.
        """
        num_blocks = self._blocks_for(F.lit(True)).alias("blocks")
        groups = members.groupBy("group").agg(F.count("*").alias("sets"), num_blocks)
        large_groups = materialize_narrow(
            groups.filter(F.col("blocks") > _SMALL_GROUP_BLOCKS), "large-groups"
        )
        if not (num_large := large_groups.count()):
            return self._compare(texts, members, is_open=F.lit(True))

        texts = _materialize_member_texts(texts, members)
        hot_members = materialize_narrow(
            join_hot_keys(members, large_groups, "group", num_large), "crowd"
        )
        hot_texts = texts.join(
            broadcast_if_small(hot_members, hot_members.count()), _TEXT_KEY
        )
        core_links = find_core_links(
            materialize(hot_texts, "masses"), self.shingle_words, self.threshold
        )
        with_core_links = materialize_narrow(
            members.join(core_links, "set_id", "left"), "judged"
        )
        is_outside_core = F.col("root").isNull()
        tile_links = self._compare(texts, with_core_links, is_outside_core)
        return tile_links.union(
            with_core_links.filter(~is_outside_core).select(*tile_links.columns)
        )

    def span_classes(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        """Return edges (``set_id``, ``root``) with the same connected components as the full graph.

        The first pass compares one block of each group with the whole group, which connects most of
        a large near-duplicate cluster. Sets in the largest component need no further comparison with
        each other, so the second pass only covers pairs with at least one set outside it.
        """
        texts = _materialize_member_texts(texts, members)
        block_aggs = [self._blocks_for(F.lit(True)).alias("blocks")]
        with_block_counts = join_aggregate(
            members, members, ["group"], block_aggs, salt_from=members
        )
        with_block_counts = materialize_narrow(with_block_counts, "sized-groups")
        in_first_block = F.pmod(F.xxhash64("set_id"), "blocks") == 0
        first_pass = self._compare(texts, with_block_counts, in_first_block).drop(
            "links"
        )
        if (remaining := with_block_counts.filter(~in_first_block)).isEmpty():
            return first_pass

        roots = connected_components(first_pass, "set_id", "root").toDF(
            "set_id", "root"
        )
        with_roots = materialize_narrow(
            remaining.join(roots, "set_id", "left"), "rooted"
        )
        component_sizes = (
            with_roots.dropna(subset="root").groupBy("group", "root").count()
        )
        largest_aggs = [F.max(F.struct("count", "root"))["root"].alias("largest")]
        with_largest = join_aggregate(
            with_roots, component_sizes, ["group"], largest_aggs, salt_from=with_roots
        )
        is_outside_largest = ~F.coalesce("root", "set_id").eqNullSafe(F.col("largest"))
        second_pass = self._compare(
            texts, materialize_narrow(with_largest, "strays"), is_outside_largest
        )
        return roots.union(second_pass.drop("links"))
