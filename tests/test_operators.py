"""Test the generic operators against plain Python, using skewed data in multiple partitions."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.rows import count_rows_by, make_df
from tillhouse.operators import cooccurrence
from tillhouse.operators.as_of import with_latest_event
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import drop_keys, keep_keys, lookup
from tillhouse.operators.latest import latest
from tillhouse.operators.novelty import build_range_filter, only_new
from tillhouse.operators.ranks import middle_values
from tillhouse.operators.running import with_running_aggregates

pytestmark = pytest.mark.usefixtures("many_partitions")

KEYS = ["hot"] * 8 + ["a", "z", None]


def test_joins_are_null_safe_and_preserve_duplicates(spark):
    left_df = make_df(
        spark,
        "a string, b int",
        [("x", 1), ("x", 1), ("", 0), (None, None), ("x", None)],
    )
    right_df = make_df(
        spark, "a string, b int, c int", [(None, None, 7), ("x", None, 8)]
    )
    join_keys = ["a", "b"]
    duplicated_df = right_df.union(right_df)
    assert count_rows_by(lookup(left_df, right_df, join_keys), "c") == {
        None: 3,
        7: 1,
        8: 1,
    }
    assert count_rows_by(keep_keys(left_df, duplicated_df, join_keys)) == {
        (None, None): 1,
        ("x", None): 1,
    }
    assert count_rows_by(drop_keys(left_df, duplicated_df, join_keys)) == {
        ("x", 1): 2,
        ("", 0): 1,
    }
    assert count_rows_by(only_new(left_df, duplicated_df, join_keys)) == {
        ("x", 1): 2,
        ("", 0): 1,
    }


def test_range_filter_covers_each_series_and_excludes_gaps_between_series(spark):
    def make_numbers_df(*values):
        return make_df(spark, "number string", [(value,) for value in values])

    range_filter = build_range_filter(
        make_numbers_df("900", "905", "C'é", "", None), ["number"]
    )
    probe_df = make_numbers_df("899", "900", "903", "905", "A", "C'é", "", None)
    assert set(count_rows_by(probe_df.filter(range_filter))) == {
        "900",
        "903",
        "905",
        "C'é",
        "",
        None,
    }
    assert probe_df.filter(build_range_filter(make_numbers_df(), ["number"])).isEmpty()


def test_latest_ranks_nulls_lowest_but_preserves_nulls_in_selected_row(spark):
    rows = [
        (1, 1, "z"),
        (1, 2, None),
        (2, None, "z"),
        (2, 1, "a"),
        (None, 1, "a"),
        (None, 1, "b"),
    ]
    latest_df = latest(
        make_df(spark, "key int, at int, text string", rows), ["key"], ["at", "text"]
    )
    assert count_rows_by(latest_df) == {
        (1, 2, None): 1,
        (2, 1, "a"): 1,
        (None, 1, "b"): 1,
    }


@pytest.mark.parametrize(
    ("keys", "descending"), [(["key"], False), (["key"], True), ([], False)]
)
def test_running_aggregates_carry_across_partitions(spark, keys, descending):
    rng = random.Random(3)
    rows = [(rng.choice(KEYS), ts, ts if ts % 150 < 4 else None) for ts in range(400)]
    groups, expected = defaultdict(list), Counter()
    for row in sorted(rows, key=lambda row: row[1], reverse=descending):
        groups[row[0] if keys else "all"].append(row)
    for group in groups.values():
        for i, row in enumerate(group):
            preceding = [value for *_, value in group[:i] if value is not None]
            total = sum(value for *_, value in group if value is not None)
            has_values = any(value is not None for *_, value in group)
            last_value = preceding[-1] if preceding else None
            expected[
                *row, sum(preceding), last_value, total if has_values else None
            ] += 1

    value = col("value")
    result = with_running_aggregates(
        make_df(spark, "key string, at int, value int", rows),
        keys,
        ["at"],
        sums={"before": value},
        lasts={"last": value},
        totals={"total": value},
        descending=descending,
    )
    assert (
        count_rows_by(result, "key", "at", "value", "before", "last", "total")
        == expected
    )


def test_middle_values_match_exact_low_and_high_medians(spark):
    rng = random.Random(4)
    rows = [(rng.choice(KEYS), rng.randrange(90)) for _ in range(300)] + [("one", 5)]
    values_by_key = {
        key: [value for row_key, value in rows if row_key == key] for key, _ in rows
    }
    assert count_rows_by(
        middle_values(make_df(spark, "key string, value int", rows), ["key"], "value")
    ) == {
        (key, statistics.median_low(group), statistics.median_high(group)): 1
        for key, group in values_by_key.items()
    }


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(5)
    timestamps = [None, *range(60)]
    rows = [(rng.choice(KEYS), rng.choice(timestamps)) for _ in range(150)]
    events = [
        (rng.choice(KEYS), rng.choice(timestamps), rng.randrange(9)) for _ in range(40)
    ]

    def find_latest_event(key, ts):
        candidates = [
            event
            for event in events
            if None not in (key, ts, event[1]) and event[0] == key
        ]
        return max((event[1:] for event in candidates if event[1] <= ts), default=None)

    result = with_latest_event(
        make_df(spark, "key string, at int", rows),
        make_df(spark, "key string, at int, price int", events),
        ["key"],
        "at",
        ["price"],
    )
    assert count_rows_by(result) == Counter(
        (*row, find_latest_event(*row)) for row in rows
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain_nodes = random.Random(6).sample(range(40), 40)
    star_edges = [(199, leaf) for leaf in range(100, 199)]
    cycle_edges = [(201, 202), (202, 203), (203, 201), (201, 202), (300, 300)]
    edges_df = make_df(
        spark, "a int, b int", [*pairwise(chain_nodes), *star_edges, *cycle_edges]
    )
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert count_rows_by(connected_components(edges_df, "a", "b")) == Counter(
        [*expected, (202, 201), (203, 201)]
    )


@pytest.fixture
def baskets(monkeypatch) -> list[list[int]]:
    """Return baskets that include a hot item, a frequent itemset and several oversized baskets.

    The shard and segment limits are lowered so that this data exceeds them.
    """
    monkeypatch.setattr(cooccurrence, "STRIPES_PER_SHARD", 40)
    monkeypatch.setattr(cooccurrence, "ITEMS_PER_SEGMENT", 6)
    rng = random.Random(7)
    items = [0] * 9 + list(range(14))
    small_baskets = [rng.choices(items, k=rng.randrange(1, 9)) for _ in range(150)]
    return (
        small_baskets
        + [[40, 41, 42, 43]] * 8
        + [rng.sample(range(30), 20) for _ in range(6)]
    )


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return make_df(spark, "basket int, item int", rows)


def count_itemsets(baskets, size: int) -> Counter:
    return Counter(
        itemset
        for basket in baskets
        for itemset in combinations(sorted(set(basket)), size)
    )


@pytest.mark.parametrize("min_baskets", [1, 5])
def test_frequent_pairs_match_brute_force_counts(spark, baskets, min_baskets):
    item_counts = count_itemsets(baskets, 1)
    assert count_rows_by(
        cooccurrence.frequent_pairs(make_basket_items_df(spark, baskets), min_baskets)
    ) == {
        (a, b, pair_count, item_counts[(a,)], item_counts[(b,)], len(baskets)): 1
        for (a, b), pair_count in count_itemsets(baskets, 2).items()
        if pair_count >= min_baskets
    }


def test_large_basket_avoids_pair_explosion(spark):
    large_df = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    small_df = spark.range(8).selectExpr("1 + id DIV 2 AS basket", "id & 1 AS item")
    assert count_rows_by(cooccurrence.frequent_pairs(large_df.union(small_df), 5)) == {
        (0, 1, 5, 5, 5, 5): 1
    }


def test_multiple_large_baskets_avoid_pair_explosion(spark):
    # Each item appears in three large baskets and two single-item baskets, so all are frequent.
    items_df = spark.range(100_000).selectExpr(
        "id AS item", "explode(sequence(0, 4)) AS n"
    )
    basket_items_df = items_df.selectExpr(
        "IF(n < 3, (item + n) % 20, 20 + 5 * item + n) AS basket", "item"
    )
    hot_items_df = spark.range(20).selectExpr(
        "id AS basket", "explode(array(-2L, -1L)) AS item"
    )
    pairs_df = cooccurrence.frequent_pairs(basket_items_df.union(hot_items_df), 5)
    assert count_rows_by(pairs_df) == {(-2, -1, 20, 20, 20, 200_020): 1}


def test_large_batch_is_counted_with_bounded_memory(spark, monkeypatch):
    # Each head has two stripes, which share only partner 0.
    stripes_df = spark.range(10_000).selectExpr(
        "id DIV 2 AS head",
        "array_append(sequence(500 * id + 1, 500 * id + 500), 0L) AS partners",
        "id AS salt",
        "2 AS stripes",
        "2 AS needed",
    )
    over_limit_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(stripes_df).mapInArrow

    def map_with_memory_tracking(df, func, schema):
        def process_batches(batches):
            for batch in batches:
                bytes_before = pa.total_allocated_bytes()
                for counts in func([batch]):
                    over_limit_count.add(
                        pa.total_allocated_bytes() - bytes_before > 8_000_000
                    )
                    yield counts

        return original_map_in_arrow(df, process_batches, schema)

    monkeypatch.setattr(type(stripes_df), "mapInArrow", map_with_memory_tracking)
    assert count_rows_by(cooccurrence._count_extensions(stripes_df)) == {
        (head, 0, 2): 1 for head in range(5000)
    }
    assert over_limit_count.value == 0


@pytest.mark.parametrize("partners", [1, 50])
def test_chunked_aggregation_preserves_pair_counts(
    spark, baskets, monkeypatch, partners
):
    monkeypatch.setattr(cooccurrence, "PARTNERS_PER_TALLY", partners)
    pairs_df = cooccurrence.frequent_pairs(make_basket_items_df(spark, baskets), 5)
    assert count_rows_by(pairs_df, "item_a", "item_b", "baskets_both") == {
        (a, b, pair_count): 1
        for (a, b), pair_count in count_itemsets(baskets, 2).items()
        if pair_count >= 5
    }


def test_frequent_itemsets_match_brute_force_counts(spark, baskets):
    expected = {
        items: count
        for size in range(1, 6)
        for items, count in count_itemsets(baskets, size).items()
        if count >= 0.04 * len(baskets)
    }
    assert max(map(len, expected)) == 4
    itemsets_df = cooccurrence.frequent_itemsets(
        make_basket_items_df(spark, baskets), min_share=0.04, min_baskets=2
    )
    actual = sorted((tuple(items), count) for items, count in itemsets_df.collect())
    assert actual == sorted(expected.items())
