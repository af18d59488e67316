"""Exact item co-occurrence counts that avoid generating a row for every pair in a basket.

Both algorithms use the stripes pattern (Lin and Dyer, "Data-Intensive Text Processing with
MapReduce"). A stripe is one occurrence of a prefix (``head``) with an array of the basket's
subsequent items (``partners``). Stripes are grouped by prefix and counted in Arrow, and each task
emits only the counts that can reach the support threshold. Items are ordered by ascending
frequency, so hot items have the shortest stripes, and prefixes with many stripes are salted across
tasks.

The input has the non-null columns ``basket`` and ``item``. Duplicate rows are ignored.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.operators.joins import null_safe_join, lookup
from tillhouse.session import materialize, release

STRIPES_PER_SHARD = 2048
ITEMS_PER_SEGMENT = 512
PARTNERS_PER_TALLY = 65_536


def frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_baskets`` baskets.

    The output columns are ``item_a``, ``item_b``, ``baskets_both``, ``baskets_a``, ``baskets_b``
    and ``baskets_total``, with ``item_a < item_b``.

    Each item defers up to ``min_baskets - 1`` of its large baskets, and a pair is not generated in
    a basket that both items defer. A frequent pair must also occur in another basket, so it is
    still found, and its count is completed by intersecting the two deferred lists. Any number of
    very large baskets therefore has linear cost, unless many items occur in at least
    ``min_baskets`` of them.
    """
    basket_items = materialize(basket_items.distinct())
    basket_sizes = materialize(
        basket_items.groupBy("basket").agg(count("*").alias("size"))
    )
    large_baskets = materialize(basket_sizes.filter(col("size") > ITEMS_PER_SEGMENT))
    num_segments = coalesce(ceil(col("size") / ITEMS_PER_SEGMENT), lit(1))
    segmented = lookup(basket_items, large_baskets, ["basket"]).withColumn(
        "segments", num_segments
    )
    frequent_items = (
        segmented.groupBy("item")
        .agg(count("*").alias("baskets"), F.sum("segments").alias("stripes"))
        .filter(col("baskets") >= min_baskets)
    )
    items = materialize(
        lookup(
            frequent_items,
            _select_deferred_baskets(basket_items, large_baskets, min_baskets - 1),
            ["item"],
        )
        .withColumn("aside", coalesce("aside", array()))
        .orderBy("baskets", "item")
        .withColumn("id", monotonically_increasing_id())
    )

    occurrences = lookup(segmented, items, ["item"]).filter("id IS NOT NULL")
    pair_counts = _count_extensions(
        _build_segment_stripes(
            occurrences.withColumn("needed", min_baskets - size("aside"))
        )
    )

    for side in ("head", "partner"):
        item_stats = items.selectExpr(
            f"id AS {side}", f"struct(item, baskets, aside) AS of_{side}"
        )
        pair_counts = lookup(pair_counts, item_stats, [side])
    return (
        pair_counts.selectExpr(
            "least(of_head, of_partner) AS a",
            "greatest(of_head, of_partner) AS b",
            "baskets + size(array_intersect(of_head.aside, of_partner.aside)) AS baskets_both",
        )
        .filter(col("baskets_both") >= min_baskets)
        .selectExpr(
            "a.item AS item_a",
            "b.item AS item_b",
            "baskets_both",
            "a.baskets AS baskets_a",
            "b.baskets AS baskets_b",
        )
        .withColumn("baskets_total", basket_sizes.select(count("*")).scalar())
    )


def _select_deferred_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, limit: int
) -> DataFrame:
    """Collect each item's top ``limit`` large baskets by size into the ``aside`` column."""
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    return (
        null_safe_join(basket_items, large_baskets, ["basket"], "inner")
        .withColumn("rank", row_number().over(size_window))
        .filter(col("rank") <= limit)
        .groupBy("item")
        .agg(collect_list("basket").alias("aside"))
    )


def _build_segment_stripes(occurrences: DataFrame) -> DataFrame:
    """Build stripes per basket segment, so that array length is bounded by the segment size.

    Only active items (``visiting``), which have not deferred the basket, are replicated to all of
    its segments. In each segment they are the prefixes of stripes over all its items, and the
    partners of the items that deferred the basket (``resting``).
    """
    segment = pmod(xxhash64("id"), "segments").alias("segment")
    item = struct("id", "stripes", "needed")
    is_deferred = array_contains("aside", col("basket"))
    segments = materialize(
        occurrences.groupBy("basket", "segments", segment).agg(
            collect_list(when(~is_deferred, item)).alias("visiting"),
            collect_list(when(is_deferred, item)).alias("resting"),
        )
    )
    replicated_items = segments.filter("size(visiting) > 0").selectExpr(
        "basket",
        "segment AS home",
        "explode(sequence(0, segments - 1)) AS segment",
        "visiting",
    )
    target_segments = segments.selectExpr(
        "basket", "segment", "resting", "concat(visiting.id, resting.id) AS host_ids"
    )
    return (
        replicated_items.join(target_segments, ["basket", "segment"])
        .selectExpr(
            "stack(2, visiting, host_ids, resting, visiting.id) AS (members, ids)",
            "xxhash64(basket, home, segment) AS salt",
        )
        .selectExpr("inline(members)", "ids", "salt")
        .selectExpr(
            "id AS head",
            "filter(ids, it -> it > id) AS partners",
            "salt",
            "stripes",
            "needed",
        )
    )


def frequent_itemsets(
    basket_items: DataFrame, min_share: float, min_baskets: int
) -> DataFrame:
    """Return the itemsets whose support meets both ``min_share`` and ``min_baskets``.

    The output columns are ``items`` (a sorted array) and ``baskets`` (the support count).

    Itemsets grow by one item per pass. Each pass prunes the partners that are not frequent with
    their prefix, so the stripes shrink quickly. Infrequent items are dropped before a basket is
    collected into an array, which bounds its length by the mean basket size divided by
    ``min_share``.
    """
    basket_items = materialize(basket_items.distinct())
    basket_count = basket_items.select("basket").distinct().count()
    min_support = max(min_baskets, math.ceil(Fraction(str(min_share)) * basket_count))
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )
    itemsets = [frequent_items.selectExpr("array(item) AS items", "baskets")]

    stripes = _extend_prefixes(
        lookup(basket_items, frequent_items, ["item"])
        .filter("baskets IS NOT NULL")
        .groupBy("basket")
        .agg(expr("sort_array(collect_list(struct(baskets, item))) AS ranked"))
        .selectExpr(
            "array() AS head",
            "ranked.item AS partners",
            "ranked.baskets AS supports",
            "xxhash64(basket) AS salt",
        )
    )
    while not stripes.isEmpty():
        extensions = materialize(
            _count_extensions(stripes.withColumn("needed", lit(min_support)))
        )
        itemsets.append(
            extensions.selectExpr("array_append(head, partner) AS items", "baskets")
        )
        frequent_partners = extensions.groupBy("head").agg(
            collect_list("partner").alias("allowed"), F.max("baskets").alias("most")
        )
        previous_stripes = stripes
        stripes = _extend_prefixes(
            lookup(
                previous_stripes.filter("size(partners) > 1"),
                frequent_partners,
                ["head"],
            )
            .filter("size(allowed) > 1")
            .withColumn("partners", array_intersect("partners", "allowed"))
            .withColumn("supports", array_repeat("most", size("partners")))
        )
        release(previous_stripes)
    return reduce(DataFrame.unionByName, itemsets).withColumn(
        "items", sort_array("items")
    )


def _extend_prefixes(stripes: DataFrame) -> DataFrame:
    """Extend the prefix with each partner except the last, keeping the subsequent partners.

    For each partner, ``supports`` holds an upper bound on the extended prefix's stripe count.
    """
    exploded = stripes.selectExpr("*", "posexplode(partners) AS (at, pick)")
    return materialize(
        exploded.filter("at + 1 < size(partners)").selectExpr(
            "concat(head, array(pick)) AS head",
            "slice(partners, at + 2, size(partners)) AS partners",
            "salt",
            "supports[at] AS stripes",
        )
    )


def _count_extensions(stripes: DataFrame) -> DataFrame:
    """Count ``baskets`` per ``head`` and ``partner``, keeping counts of at least ``needed``.

    The ``stripes`` column is an upper bound on a prefix's stripe count, and ``salt`` distributes
    those stripes across shards.

    Counting uses several times the memory of the partner arrays, so each Arrow batch is processed
    in slices. Slices end on shard boundaries, so every per-shard count is complete.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            slice_ids = batch["partners"].offsets.to_numpy()[:-1] // PARTNERS_PER_TALLY
            starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
            for start, end in pairwise([*starts, len(batch)]):
                yield batch.slice(start, end - start)

    def count_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            partners = batch["partners"]
            exploded = pa.table(
                {"row": pc.list_parent_indices(partners), "partner": partners.flatten()}
            )
            counts = exploded.group_by(["row", "partner"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            thresholds = batch["floor"].take(counts["row"])
            candidates = counts.filter(
                pc.greater_equal(counts["count_all"], thresholds)
            )
            prefixes = (
                pa.table(batch).select(["head", "needed"]).take(candidates["row"])
            )
            extensions = prefixes.append_column("partner", candidates["partner"])
            yield from extensions.append_column(
                "baskets", candidates["count_all"]
            ).to_batches()

    num_shards = ceil(col("stripes") / STRIPES_PER_SHARD)
    # A prefix with multiple shards must emit all partial counts: the threshold applies to their sum.
    shard_threshold = when(num_shards == 1, col("needed")).otherwise(1)
    shards = stripes.groupBy(
        "head", "needed", shard_threshold.alias("floor"), pmod("salt", num_shards)
    ).agg(flatten(collect_list("partners")).alias("partners"))
    input_schema = shards.schema
    output_schema = (
        StructType([input_schema["head"], input_schema["needed"]])
        .add("partner", input_schema["partners"].dataType.elementType)
        .add("baskets", "long")
    )
    return (
        shards.mapInArrow(count_partners, output_schema)
        .groupBy("head", "partner", "needed")
        .agg(F.sum("baskets").alias("baskets"))
        .filter("baskets >= needed")
        .drop("needed")
    )
