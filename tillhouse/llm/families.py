"""Split candidate families into verified connected components by comparing full shingle sets.

A family that fits in one block is compared in one pass. A larger one is first pruned in linear time:

1. Members with too many unique shingles to reach the similarity threshold are filtered out.
2. The rest are compared within blocks, with a few anchors replicated to all blocks. This merges most
   near-duplicates into one core component, within which further links would be redundant.

Members outside the core are then compared in tiles (pairs of blocks). A text is sent only to tiles
that contain a member of one of its tree nodes. The cost of a long chain of versions therefore scales
with the neighbours per version, rather than quadratically with its length. Families with a dense
node, which random tokens could not split, use prefix filtering on their rarest shingles instead.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.batches import Batches, map_batches, slice_by_text_bytes
from tillhouse.llm.links import LINK, build_component_links, find_component_roots
from tillhouse.llm.shingles import compute_shingle_sets, find_similar_pairs
from tillhouse.operators.joins import null_safe_join, keep_keys, lookup
from tillhouse.session import materialize, release, replace_materialized


@dataclass(frozen=True)
class SimilarityVerifier:
    """Links shingle sets with a Jaccard similarity of at least ``min_percent``, in bounded blocks.

    A block holds about ``block_size`` documents, or fewer if they exceed ``block_shingles``.
    """

    shingle_words: int
    min_percent: int
    block_size: int
    block_shingles: int = 500_000
    anchors: int = 16

    def roots(self, members: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the component roots of documents with ``text``, ``n_shingles`` and ``family``.

        Any two that meet the threshold and share a node from ``chosen_path.assign_final_nodes`` get
        the same root. See ``links.find_component_roots`` for the output format.
        """
        large_families = materialize(
            self._sizes(members).filter("blocks > 1").select("family")
        )
        small_tiles = _blocks_to_tiles(
            members.join(large_families, "family", "left_anti"), array(lit(0))
        )
        if large_families.isEmpty():
            return find_component_roots(self._compare(small_tiles))

        candidates = self._without_loners(members.join(large_families, "family"))
        with_sizes = lookup(
            candidates, materialize(self._sizes(candidates)), ["family"]
        )
        roots = find_component_roots(
            self._compare(small_tiles.unionByName(self._anchored_blocks(with_sizes)))
        )
        with_roots = materialize(
            with_sizes.join(roots, "set_id", "left").withColumn(
                "root", coalesce("root", "set_id")
            )
        )
        assignments = materialize(self._seats(with_roots))
        if not assignments.isEmpty():
            in_dense_nodes = keep_keys(
                assignments, nodes.filter("is_dense"), ["set_id"]
            )
            dense_families = materialize(in_dense_nodes.select("family").distinct())
            leaves = null_safe_join(
                assignments, dense_families, ["family"], "left_anti"
            ).join(nodes, "set_id")
            leaves = leaves.selectExpr(*assignments.columns, "node", "0 AS slack")
            dense_members = null_safe_join(
                assignments, dense_families, ["family"], "left_semi"
            ).drop("family")
            prefix_nodes = self._split_by_rarity(
                with_roots.join(dense_members, "set_id")
            )
            tile_assignments = _assign_block_pair_tiles(
                leaves.unionByName(prefix_nodes)
            )
            tiles = with_roots.select("family", "set_id", "text").join(
                tile_assignments, "set_id"
            )
            roots = find_component_roots(roots.unionByName(self._compare(tiles)))
            release(dense_families, prefix_nodes)
        release(candidates, with_roots, assignments)
        return roots

    def _blocks(self) -> Column:
        size = count("*")
        blocks_by_shingles = F.sum("n_shingles") / self.block_shingles
        return greatest(size / self.block_size, least(blocks_by_shingles, size))

    def _sizes(self, members: DataFrame) -> DataFrame:
        size = count("*").alias("size")
        return members.groupBy("family").agg(size, self._blocks().alias("blocks"))

    def _shingles(self, members: DataFrame) -> DataFrame:
        """Explode each member's ``text`` into one row per ``shingle``."""

        def extract_shingles(batches: Batches) -> Batches:
            for batch in slice_by_text_bytes(batches):
                sets = compute_shingle_sets(batch["text"], self.shingle_words)
                signed_hashes = pa.array([shingles.view(np.int64) for shingles in sets])
                yield batch.drop_columns("text").append_column("shingle", signed_hashes)

        schema = f"{members.drop('text').schema.toDDL()}, shingle array<long>"
        return map_batches(members, extract_shingles, schema).withColumn(
            "shingle", explode("shingle")
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Drop members that cannot match any other, and flag one per family as ``is_central``.

        A shingle unique to one member adds to every union but to no intersection. The central
        member has the fewest unique shingles, which is a lower bound on what a match adds to a union.
        """
        unique_counts = (
            self._shingles(members.select("family", "set_id", "text"))
            .groupBy("family", "shingle")
            .agg(count("*").alias("holders"), F.min("set_id").alias("set_id"))
            .filter("holders = 1")
            .groupBy("set_id")
            .agg(count("*").alias("own"))
        )
        with_counts = materialize(
            members.join(unique_counts, "set_id", "left").fillna({"own": 0})
        )
        central = with_counts.groupBy("family").agg(
            F.min(struct("own", "set_id")).alias("central")
        )
        candidates = (
            lookup(with_counts, central, ["family"])
            .filter(
                f"100 * (n_shingles - own) >= {self.min_percent} * (n_shingles + central.own)"
            )
            .selectExpr(*members.columns, "set_id = central.set_id AS is_central")
        )
        return replace_materialized(with_counts, candidates)

    def _anchored_blocks(self, members: DataFrame) -> DataFrame:
        """Hash members into blocks, replicating the central member and a small sample to all blocks."""
        is_sampled = f"pmod(xxhash64(set_id, family), size) < least({self.anchors}, size / blocks)"
        is_anchor = expr(f"is_central OR {is_sampled}")
        block_ids = when(is_anchor, _all_block_ids("blocks")).otherwise(
            array(_hash_block_id("blocks"))
        )
        return _blocks_to_tiles(members, block_ids)

    def _seats(self, members: DataFrame) -> DataFrame:
        """Assign members of unresolved families to blocks. Core members get a negative ``block``."""
        components = members.groupBy("family", "root").agg(
            self._blocks().alias("share")
        )
        cores = components.groupBy("family").agg(
            max_by("root", struct("share", "root")).alias("core"),
            F.max("share").alias("inside"),
            (F.sum("share") - F.max("share")).alias("outside"),
        )
        unresolved = lookup(members, materialize(cores), ["family"]).filter(
            "outside > 0"
        )
        in_core = col("root") == col("core")
        block = when(in_core, -1 - _hash_block_id("inside")).otherwise(
            _hash_block_id("outside")
        )
        return unresolved.filter("blocks > 1").select(
            "family", "set_id", block.alias("block")
        )

    def _split_by_rarity(self, members: DataFrame) -> DataFrame:
        """Assign each member to every ``node`` that could be the first it shares with a match.

        This is prefix filtering. Shingles that occur in the same members form a node. Nodes are
        ordered by ascending frequency, with all shingles found in most of the family in the last.
        Two members differ in all shingles before their first common node. ``slack`` is a member's
        remaining share of the allowed difference, so a link requires a non-negative sum of both
        slacks. See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
        """
        member_cols = ["family", "set_id", "block", "n_shingles"]
        node_keys = ["family", "node"]
        shingles = self._shingles(members.select(*member_cols, "size", "text"))
        rare_shingles = materialize(
            shingles.groupBy("family", "size", "shingle")
            .agg(count("*").alias("holders"), bit_xor(xxhash64("set_id")).alias("node"))
            .filter("2 * holders <= size")
        )
        rare_nodes = null_safe_join(
            shingles, rare_shingles, ["family", "size", "shingle"], "inner"
        )
        rare_nodes = rare_nodes.groupBy(*member_cols, "holders", "node").count()
        last_nodes = members.selectExpr(
            *member_cols, "size AS holders", "0 AS node", "0 AS count"
        )
        running_total = F.sum("count").over(
            Window.partitionBy("set_id").orderBy("holders", "node")
        )
        diff_budget = (100 - self.min_percent) * col("n_shingles")
        preceding = col("ahead")
        slack = (diff_budget - (100 + self.min_percent) * preceding).alias("slack")
        prefixes = replace_materialized(
            rare_shingles,
            rare_nodes.unionByName(last_nodes)
            .withColumn("ahead", running_total - col("count"))
            .filter((col("holders") > 1) & (100 * preceding <= diff_budget))
            .select(*node_keys, "set_id", "block", slack),
        )
        max_slack = prefixes.groupBy(*node_keys).agg(F.max("slack").alias("most"))
        return replace_materialized(
            prefixes,
            lookup(prefixes, max_slack, node_keys)
            .filter("slack + most >= 0")
            .drop("most"),
        )

    def _compare(self, tiles: DataFrame) -> DataFrame:
        """Compare each tile's probe rows (where ``asks`` is true) with all of its rows."""

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("asks", "descending")])
            slices = (batch["text"] for batch in slice_by_text_bytes(tile.to_batches()))
            sets = [
                shingles
                for texts in slices
                for shingles in compute_shingle_sets(texts, self.shingle_words)
            ]
            pairs = find_similar_pairs(
                sets, np.count_nonzero(tile["asks"]), self.min_percent
            )
            return pa.table(build_component_links(tile["set_id"].to_numpy(), *pairs))

        return tiles.groupBy("family", "row", "column").applyInArrow(compare_tile, LINK)


def _blocks_to_tiles(members: DataFrame, block_ids: Column) -> DataFrame:
    """Create one tile per block in ``block_ids``, with every member as a probe row."""
    exploded = members.select(
        "family", "set_id", "text", explode(block_ids).alias("column")
    )
    return exploded.withColumns({"row": lit(0), "asks": lit(True)})


def _assign_block_pair_tiles(assignments: DataFrame) -> DataFrame:
    """Assign each member to one tile for every block it shares a node with.

    Nodes are first aggregated by block to avoid generating member pairs. Each block pair is compared
    only once, and pairs of core blocks are skipped. A member also skips blocks where no candidate
    has enough ``slack`` to offset its own.
    """
    node_keys = ["family", "node"]
    node_blocks = assignments.groupBy(*node_keys, col("block").alias("mate")).agg(
        F.max("slack").alias("most")
    )
    non_core_pairs = null_safe_join(
        assignments.filter("block >= 0"), node_blocks, node_keys, "inner"
    )
    core_pairs = null_safe_join(
        assignments.filter("block < 0"),
        node_blocks.filter("mate >= 0"),
        node_keys,
        "inner",
    )
    tile_exprs = [
        "greatest(block, mate) AS row",
        "least(block, mate) AS column",
        "block >= mate AS asks",
    ]
    candidates = non_core_pairs.union(core_pairs).filter("slack + most >= 0")
    return candidates.selectExpr("set_id", *tile_exprs).distinct()


def _hash_block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("set_id"), ceil(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return sequence(lit(0), ceil(block_count_col) - 1)
