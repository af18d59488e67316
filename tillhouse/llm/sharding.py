"""Assign documents to balanced shards, co-locating linked ones, using only DataFrame functions.

See Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013).
Linked documents start in random shards. In each pass a document requests a move to the shard with
the most of its neighbours, and quotas allow as many moves as the capacities permit. Unlinked
documents skip label propagation and fill the remaining capacity, so the row counts are exact.
So do documents left with no neighbour in their shard, as moving them cuts no additional edges.
"""

import json
from collections import Counter
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    crc32,
    from_json,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.columns import DOCUMENT_KEY, select_key_and_text, join_annotations
from tillhouse.operators.joins import null_safe_join, lookup
from tillhouse.operators.running import with_running_aggregates
from tillhouse.session import materialize, release, replace_materialized

DEFAULT_NUM_SHARDS = 24

# A record consists of the text and its 64-bit id.
_ID_BYTES = 8
# Propagation has converged once at most this fraction of the linked documents can move.
_TOLERANCE = 0.001
# With at least this many neighbours in a shard, they are unlikely to all leave in the same pass.
_CROWD = 3
# Cap on a move's gain (reduction in cut edges), which bounds the histogram collected per pass.
_MAX_GAIN = 8


def assign_shards(
    docs: DataFrame,
    links: DataFrame | None = None,
    shards: int = DEFAULT_NUM_SHARDS,
    max_passes: int = 20,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous ``slot``. Shard sizes differ by at most one row.

    Null text is treated as empty. Duplicate rows each get a slot, and a row with a null id has no
    links. Identical texts that overflow a shard spill into adjacent shards rather than across all
    of them. Other columns are dropped.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        links: Two columns of ids. Links to unknown ids are ignored, and duplicate links add
            weight. By default each document is linked to the smallest id with the same text.
        shards: The number of shards. Quotas are tracked per pair of shards.
        max_passes: The maximum number of passes, even if more would reduce the edge cut.

    Returns:
        A manifest: ``doc_id``, the record's ``size`` in bytes, ``text_crc32``, ``shard``, ``slot``
        and ``text_hash``. Texts are read once and never shuffled.
    """
    records = materialize(
        select_key_and_text(docs).select(
            *DOCUMENT_KEY,
            (octet_length("text").cast("long") + _ID_BYTES).alias("size"),
            crc32(col("text").cast("binary")).alias("text_crc32"),
        )
    )
    rows_per_shard, remainder = divmod(records.count(), shards)
    capacities = [rows_per_shard + (shard < remainder) for shard in range(shards)]
    links = (
        _link_exact_duplicates(records)
        if links is None
        else _filter_known_links(links, records)
    )
    edges = materialize(
        links.filter("one <> other").selectExpr(
            "stack(2, one, other, other, one) AS (doc_id, peer)"
        )
    )
    labels = _propagate_labels(edges, capacities, max_passes)
    assignments = _assign_slots(lookup(records, labels, ["doc_id"]), capacities)
    release(edges, records)
    return assignments.select(
        "doc_id", "size", "text_crc32", "shard", "slot", "text_hash"
    )


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write the documents as Parquet to a new directory, partitioned by their manifest shard.

    A shard may have several files, each sorted by slot. A duplicate row is written once for each of
    its slots.
    """
    deduplicated = docs.dropDuplicates(["doc_id", "text"])
    annotated = join_annotations(
        deduplicated, manifest, lambda entry: {"shard": entry.shard, "slot": entry.slot}
    )
    assigned = annotated.filter("shard IS NOT NULL")
    rebalanced = assigned.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    )
    rebalanced.write.partitionBy("shard").parquet(path)


def _link_exact_duplicates(records: DataFrame) -> DataFrame:
    join_keys = ["text_hash", "text_crc32", "size"]
    groups = records.groupBy(*join_keys).agg(
        F.min("doc_id").alias("other"), F.count("*").alias("rows")
    )
    duplicates = null_safe_join(records, groups.filter("rows > 1"), join_keys, "inner")
    return duplicates.selectExpr("doc_id AS one", "other")


def _filter_known_links(links: DataFrame, records: DataFrame) -> DataFrame:
    links = links.toDF("one", "other")
    for endpoint in ("one", "other"):
        links = null_safe_join(
            links, records.selectExpr(f"doc_id AS {endpoint}"), [endpoint], "left_semi"
        )
    return links


def _propagate_labels(
    edges: DataFrame, capacities: list[int], max_passes: int
) -> DataFrame:
    """Run label propagation; return the ``shard`` of each ``doc_id`` with a co-located neighbour."""
    shards = len(capacities)
    initial_shard = pmod(xxhash64("doc_id"), lit(shards)).cast("int")
    proposals = labels = (
        edges.select("doc_id").distinct().withColumn("shard", initial_shard)
    )
    for pass_index in count():
        # Neighbours that move simultaneously could oscillate forever. Even passes only move towards
        # a lower id, which co-locates a star in one pass, and odd passes pick most moves at random.
        follows_lower_id = col("follows")
        is_sampled = _deterministic_random(pass_index, "turn") < 0.5
        is_eligible = (
            is_sampled | (follows_lower_id & (col("votes") >= _CROWD))
            if pass_index % 2
            else follows_lower_id
        )
        proposals = replace_materialized(
            proposals,
            _find_target_shards(edges, labels).withColumn("has_turn", is_eligible),
        )
        gain_histogram = (
            proposals.groupBy("shard", "target", "gain", "has_turn").count().collect()
        )
        if pass_index >= max_passes or not (
            thresholds := _compute_gain_thresholds(gain_histogram, capacities)
        ):
            return proposals.filter("has_company").select("doc_id", "shard")
        threshold = _array_literal(thresholds, "double")[
            col("shard") * shards + col("target")
        ]
        should_move = col("has_turn") & (
            col("gain") + _deterministic_random(pass_index, "quota") >= threshold
        )
        labels = proposals.select(
            "doc_id",
            when(should_move, col("target")).otherwise(col("shard")).alias("shard"),
        )


def _find_target_shards(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Find each document's ``target``: the shard with most neighbours, preferring its own on ties."""
    neighbour_labels = null_safe_join(
        edges, labels.toDF("peer", "shard"), ["peer"], "inner"
    )
    candidate_labels = neighbour_labels.unionByName(labels, allowMissingColumns=True)
    votes = candidate_labels.groupBy("doc_id", "shard").agg(
        F.count("peer").alias("votes"),
        bool_or(col("peer").isNull()).alias("is_own"),
        (count_if(col("peer") < col("doc_id")) > 0).alias("follows"),
    )
    best_shard = F.max(
        struct("votes", "is_own", xxhash64("doc_id", "shard"), "shard", "follows")
    )
    current_shard = F.max(when(col("is_own"), struct("shard", "votes")))
    targets = votes.groupBy("doc_id").agg(
        current_shard.alias("own"), best_shard.alias("best")
    )
    return targets.selectExpr(
        "doc_id",
        "own.shard",
        "own.votes > 0 AS has_company",
        "best.shard AS target",
        "best.votes",
        "best.follows",
        f"least(best.votes - own.votes, {_MAX_GAIN}) AS gain",
    )


def _compute_gain_thresholds(
    gain_histogram: list[Row], capacities: list[int]
) -> list[float] | None:
    """Return the minimum gain for a move between each pair of shards, or None on convergence.

    Quotas are allocated to the highest gains first. The fractional part of a threshold is the
    fraction of documents with exactly that gain that must stay in their shard.
    """
    shards = len(capacities)
    loads = Counter()
    requested_moves = Counter()
    eligible_moves = Counter()
    for shard, target, gain, is_eligible, num_docs in gain_histogram:
        loads[shard] += num_docs
        if gain:
            requested_moves[shard, target] += num_docs
            eligible_moves[shard, target] += num_docs * is_eligible
    free_capacity = [
        max(capacity - loads[shard], 0) for shard, capacity in enumerate(capacities)
    ]
    if (
        _compute_move_quotas(requested_moves, free_capacity).total()
        <= _TOLERANCE * loads.total()
    ):
        return None
    quotas = _compute_move_quotas(eligible_moves, free_capacity)
    thresholds = [_MAX_GAIN + 1.0] * shards**2
    for shard, target, gain, is_eligible, num_docs in sorted(
        gain_histogram, reverse=True
    ):
        if is_eligible and quotas[shard, target]:
            num_accepted = min(quotas[shard, target], num_docs)
            quotas[shard, target] -= num_accepted
            thresholds[shard * shards + target] = gain + 1 - num_accepted / num_docs
    return thresholds


def _compute_move_quotas(requested_moves: Counter, free_capacity: list[int]) -> Counter:
    """Reduce the requested moves until no shard's net inflow exceeds its free capacity.

    Outgoing moves free up capacity, so full shards can still exchange documents.
    """
    quotas = Counter(dict(sorted((+requested_moves).items())))
    while True:
        inflow, outflow = Counter(), Counter()
        for (shard, target), quota in quotas.items():
            outflow[shard] += quota
            inflow[target] += quota
        excess = inflow - outflow - Counter(dict(enumerate(free_capacity)))
        if not excess:
            return quotas
        for (shard, target), quota in (+quotas).items():
            reduction = round(excess[target] * quota / inflow[target])
            quotas[shard, target] -= reduction
            excess[target] -= reduction
            inflow[target] -= quota


def _assign_slots(records: DataFrame, capacities: list[int]) -> DataFrame:
    """Number each shard's rows, and move overflow and unassigned rows into the free slots."""
    # Sorting by hash gives a random order that keeps identical texts adjacent when reassigned.
    ranked = with_running_aggregates(
        records, ["shard"], ["text_hash", "doc_id"], sums={"rank": lit(1)}
    )
    loads = dict(ranked.groupBy("shard").count().collect())
    surplus = [
        loads.get(shard, 0) - capacity for shard, capacity in enumerate(capacities)
    ]
    overflow_offsets = [0, *accumulate(max(num_rows, 0) for num_rows in surplus)]
    cumulative_free_slots = _array_literal(
        list(accumulate(max(-num_rows, 0) for num_rows in surplus)), "long"
    )
    shard = col("shard")
    rank = col("rank")
    capacity_array = _array_literal(capacities, "long")

    overflow_index = (
        _array_literal(overflow_offsets, "long")[shard] + rank - capacity_array[shard]
    )
    queue_index = when(shard.isNull(), overflow_offsets[-1] + rank).when(
        rank >= capacity_array[shard], overflow_index
    )
    queued = ranked.withColumn("waiting", queue_index)
    target_shard = size(
        F.filter(cumulative_free_slots, lambda num_free: num_free <= col("waiting"))
    )
    reassigned = queued.withColumn(
        "shard", when(col("waiting").isNull(), shard).otherwise(target_shard)
    )
    slot = capacity_array[shard] - (cumulative_free_slots[shard] - col("waiting"))
    return reassigned.withColumn("slot", coalesce(slot, rank))


def _deterministic_random(pass_index: int, salt: str) -> Column:
    """Return a pseudorandom number in [0, 1) that is stable across task retries."""
    return pmod(xxhash64("doc_id", lit(pass_index), lit(salt)), lit(1 << 30)) / (
        1 << 30
    )


def _array_literal(values: list, element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
