"""Find near-duplicate candidates using chosen-path trees.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each tree node
samples a few MinHash tokens at random and partitions its documents into children by those tokens'
values. Similar documents tend to follow the same path, while others diverge quickly. A node stops
splitting when it is small, and its documents' sketches are then compared pairwise. It also stops
when splitting no longer shrinks it enough, which indicates that its documents are all similar.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import (
    Batches,
    map_batches,
    get_bytes_and_offsets,
    slice_by_weight,
)
from tillhouse.llm.links import LINK, build_component_links
from tillhouse.llm.shingles import (
    SKETCH_BYTES,
    TOKEN_BYTES,
    SIGNATURE_TOKENS,
    count_sketch_matches,
)
from tillhouse.operators.joins import null_safe_join
from tillhouse.session import materialize

_TOKENS_PER_BRANCH = 4
_MEMBERS_PER_CHUNK = 8192


@dataclass(frozen=True)
class ForestConfig:
    """Forest parameters for finding pairs of the given ``similarity`` with the target ``recall``.

    The fan-out is high enough that a pair's shared paths multiply, so recall holds at any depth.
    Pairs that are more similar, or that reach a leaf early, are missed far less often.
    """

    similarity: float
    recall: float
    leaf_size: int

    @property
    def survival(self) -> float:
        """The probability that one split assigns a pair to the same child."""
        return self.similarity**_TOKENS_PER_BRANCH

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching tokens, set to use half of the false-negative budget."""
        return max(
            int(np.searchsorted(self._agreements().cumsum(), (1 - self.recall) / 2)), 1
        )

    @property
    def fan_out(self) -> int:
        """The number of splits per node, sized for a pair with the minimum number of matches."""
        return math.ceil(
            1.05 / (self.least_agreement / SIGNATURE_TOKENS) ** _TOKENS_PER_BRANCH
        )

    @property
    def trees(self) -> int:
        """The number of independent trees needed to meet the remaining false-negative budget."""
        counts = np.arange(self.least_agreement, SIGNATURE_TOKENS + 1)
        count_probs = self._agreements()[counts]
        survival_probs = (counts / SIGNATURE_TOKENS) ** _TOKENS_PER_BRANCH
        # This recurrence converges to the probability that a pair has no shared path left in a tree.
        miss_probs = np.zeros(len(counts))
        for _ in range(1000):
            miss_probs = (
                1 - survival_probs + survival_probs * miss_probs
            ) ** self.fan_out
        num_trees = 1
        while np.dot(count_probs, miss_probs**num_trees) > (1 - self.recall) / 2:
            num_trees += 1
        return num_trees

    def _agreements(self) -> np.ndarray:
        """Return the binomial distribution of the matching token count in a pair's signatures."""
        return reduce(
            np.convolve, [[1 - self.similarity, self.similarity]] * SIGNATURE_TOKENS
        )


def find_candidate_links(
    assignments: DataFrame, signatures: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Return ``LINK`` rows that connect all candidate pairs, without listing every pair.

    ``assignments`` comes from ``assign_final_nodes``; ``signatures`` has a ``sketch`` per ``set_id``.
    """
    leaf_rows = assignments.filter(col("size") <= forest.leaf_size)
    # Most leaves occur in many trees, so deduplicate them to compare each only once.
    leaves = leaf_rows.groupBy("node").agg(
        array_sort(collect_set("set_id")).alias("members")
    )
    members = (
        leaves.select("members")
        .distinct()
        .withColumn("leaf", xxhash64("members"))
        .select("leaf", explode("members").alias("set_id"))
    )
    member_sketches = members.join(signatures.select("set_id", "sketch"), "set_id")
    leaf_sketches = member_sketches.groupBy("leaf").agg(
        collect_list(struct("set_id", "sketch"))
    )
    leaf_links = map_batches(
        leaf_sketches, partial(_compare_leaves, forest.least_agreement), LINK
    )
    return leaf_links.unionByName(
        assignments.filter("is_dense").select("set_id", "root")
    )


def assign_final_nodes(signatures: DataFrame, forest: ForestConfig) -> DataFrame:
    """Split on MinHash ``tokens``; return a row per ``set_id`` and non-singleton final ``node``."""
    tokens = signatures.select("set_id", "tokens")
    roots = explode(sequence(lit(1).cast("long"), lit(forest.trees)))
    active = tokens.select("*", roots.alias("node"), lit(math.inf).alias("size"))
    final_assignments = []
    while True:
        children = _assign_child_nodes(active, forest.fan_out)
        node_stats = children.groupBy("node").agg(
            count("*").alias("size"), F.min("set_id").alias("root")
        )
        is_large = col("size") > forest.leaf_size
        is_dense = is_large & (col("size") >= forest.survival * col("parent_size"))
        level = materialize(
            null_safe_join(
                children, node_stats.filter("size > 1"), ["node"], "inner"
            ).select("set_id", "node", "size", "root", is_dense.alias("is_dense"))
        )
        needs_split = is_large & ~col("is_dense")
        final_assignments.append(level.filter(~needs_split))
        # The loop terminates because a node only splits if it has shrunk by a fixed factor.
        if level.filter(needs_split).isEmpty():
            return reduce(DataFrame.union, final_assignments)
        # Each split is evaluated twice, to count and to assign, so materialize the token join first.
        paths = collect_list(struct("node", "size")).alias("paths")
        paths_with_tokens = (
            level.filter(needs_split)
            .groupBy("set_id")
            .agg(paths)
            .join(tokens, "set_id")
        )
        frontier = materialize(paths_with_tokens)
        tokens = frontier.select("set_id", "tokens")
        active = frontier.select("set_id", "tokens", inline("paths"))


def _assign_child_nodes(members: DataFrame, fan_out: int) -> DataFrame:
    """Assign each member to one child for each of its node's ``fan_out`` token samples."""
    positions = (
        f"pmod(hash(node, branch, {draw}), {SIGNATURE_TOKENS})"
        for draw in range(_TOKENS_PER_BRANCH)
    )
    sampled_tokens = ", ".join(
        f"substr(tokens, {pos} * {TOKEN_BYTES} + 1, {TOKEN_BYTES})" for pos in positions
    )
    branched = members.withColumn("branch", explode(sequence(lit(1), lit(fan_out))))
    return branched.selectExpr(
        "set_id",
        f"xxhash64(node, branch, {sampled_tokens}) AS node",
        "size AS parent_size",
    )


def _compare_leaves(least_agreement: int, batches: Batches) -> Batches:
    """Compare all sketch pairs within each leaf, one index offset at a time, and yield links."""
    for batch in batches:
        for chunk in slice_by_weight(
            batch, batch[1].value_lengths().to_numpy(), _MEMBERS_PER_CHUNK
        ):
            ids, sketches = chunk[1].flatten().flatten()
            bits = (
                get_bytes_and_offsets(sketches)[0]
                .reshape(-1, SKETCH_BYTES)
                .view(np.uint64)
            )
            leaf_ids = np.append(pc.list_parent_indices(chunk[1]).to_numpy(), -1)
            left, offset, pairs = np.arange(len(ids)), 0, []
            while len(left):
                offset += 1
                left = left[leaf_ids[left] == leaf_ids[left + offset]]
                matched = left[
                    count_sketch_matches(bits[left], bits[left + offset])
                    >= least_agreement
                ]
                pairs.append([matched, matched + offset])
            yield build_component_links(ids.to_numpy(), *np.concatenate(pairs, axis=1))
