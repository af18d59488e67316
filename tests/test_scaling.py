"""Test the query plan properties that let jobs scale to large, skewed data."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tests.rows import count_rows_by, make_df, get_physical_plan
from tillhouse.operators import running
from tillhouse.operators.joins import drop_keys, keep_keys, lookup
from tillhouse.operators.novelty import only_new
from tillhouse.plans.features import compute_rfm
from tillhouse.queries import products, streams, warehouse
from tillhouse.sources.dataset import read_extract


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id", "sha2(string(id), 256) AS payload"
    )


def only_new_by_keys(batch, history, keys):
    """Call ``only_new`` with explicit batch keys and with the hot key removed from the history."""
    return only_new(
        batch, history.filter("key > 0"), keys, batch_keys=batch.select(keys).distinct()
    )


@pytest.mark.parametrize(
    "join", [lookup, keep_keys, drop_keys, only_new, only_new_by_keys]
)
def test_skew_join_is_used_when_broadcast_is_disabled(configure, skewed, join):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    joined_df = join(skewed, skewed.filter("key < 99").groupBy("key").count(), ["key"])
    joined_df.toArrow()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.usefixtures("many_partitions")
def test_hot_key_is_split_across_window_partitions(skewed):
    ranked_df = running.with_running_aggregates(
        skewed, ["key"], ["id"], sums={"before": lit(1)}
    )
    partition_sizes = count_rows_by(
        skewed.sparkSession.read.parquet(*ranked_df.inputFiles()).filter("key = 0"),
        "_slice",
    )
    assert max(partition_sizes.values()) < 0.75 * sum(partition_sizes.values())


def test_small_batch_filters_history_before_shuffle(spark, configure, medium_dir):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    schema = "invoice_no string, invoice_date timestamp_ntz"
    batch = make_df(spark, schema, [("9", datetime(2011, 2, 1))])
    plan = get_physical_plan(
        only_new(batch, read_extract(spark, medium_dir, "staged_lines"), batch.columns)
    )
    semi_join_subplan = plan[
        plan.index("LeftSemi, BuildRight") : plan.index("staged_lines")
    ]
    assert "Exchange" not in semi_join_subplan
    assert "GreaterThanOrEqual(invoice_no,9)" in plan
    assert "LessThanOrEqual(invoice_date,2011-02-01T00:00)" in plan


def test_stream_after_backfill_report_scans_each_file_once(spark, small_dir):
    report_df = streams.stream_after_backfill(spark, small_dir)
    scans = report_df._jdf.queryExecution().optimizedPlan().collectLeaves()
    files = [
        file
        for n in range(scans.size())
        for file in scans.apply(n).relation().inputFiles()
    ]
    assert files and len(files) == len(set(files))


def test_date_range_prunes_month_partitions(spark, small_dir):
    plan = get_physical_plan(warehouse.fact_date_range_read(spark, small_dir))
    assert "IN (201011,201012,201101)" in plan.split("PartitionFilters")[1]


def test_rfm_scan_is_pruned_to_four_columns(spark, small_dir):
    plan = get_physical_plan(
        compute_rfm(read_extract(spark, small_dir, "stored_facts"), date(2011, 2, 1))
    )
    assert plan.split("ReadSchema")[1].count(",") == 3


def test_top_ten_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_physical_plan(products.top_products_by_month(spark, small_dir))
    assert "row_number(), 10, Partial" in plan
