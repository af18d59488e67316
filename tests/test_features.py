"""Tests for exporting and refreshing recency, frequency and monetary (RFM) features."""

from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import raise_error

from tests.rows import count_rows_by, make_line, make_staged_df
from tillhouse.functions.dates import utc_now
from tillhouse.plans.facts import FACT_LAYOUT, append_new_sales, to_sales
from tillhouse.plans.features import (
    export_rfm,
    monthly_snapshots,
    refresh_rfm,
    compute_rfm,
)
from tillhouse.sources.parquet import ParquetTable

AS_OF = date(2012, 1, 10)


def test_rfm_uses_calendar_day_recency_and_does_not_filter_rows(spark):
    lines = make_staged_df(
        spark,
        *[make_line("1", "2012-01-09 23:59")] * 2,
        make_line("1 ", "2011-01-01"),
        make_line("2", "2012-01-12", customer_id=None),
        make_line(None, None, customer_id=2),
    )
    assert count_rows_by(compute_rfm(to_sales(lines), AS_OF)) == {
        (1, 1, 2, 3.0): 1,
        (None, -2, 1, 1.0): 1,
        (2, None, 0, 1.0): 1,
    }


def test_export_overwrites_previous_output_and_defaults_to_today(spark, tmp_path):
    output_dir = str(tmp_path / "rfm")
    spark.range(3).write.parquet(output_dir)
    export_rfm(
        to_sales(make_staged_df(spark, make_line("1", "2012-01-01"))), output_dir, AS_OF
    )
    min_recency_days = (utc_now().date() - AS_OF).days
    export_rfm(
        to_sales(make_staged_df(spark, make_line("2", str(AS_OF), customer_id=2))),
        output_dir,
    )

    (row,) = spark.read.parquet(output_dir).collect()
    assert pd.read_parquet(output_dir).customer_id.tolist() == [row.customer_id] == [2]
    assert min_recency_days <= row.recency_days <= (utc_now().date() - AS_OF).days
    assert len(list((tmp_path / "_rfm.superseded").iterdir())) == 2


def test_failed_export_preserves_previous_output(spark, tmp_path):
    output_dir = str(tmp_path / "rfm")
    sales = to_sales(make_staged_df(spark, make_line("1", "2012-01-01")))
    export_rfm(sales, output_dir, AS_OF)
    with pytest.raises(Exception, match="broken"):
        export_rfm(
            sales.repartition(2).withColumn("amount", raise_error("broken")), output_dir
        )
    assert pd.read_parquet(output_dir).values.tolist() == [[1, 9, 1, 1.0]]
    with pytest.raises(ValueError, match="other than an export"):
        export_rfm(sales, str(tmp_path))


def test_incremental_refresh_matches_full_recompute(spark, tmp_path):
    fact = ParquetTable(spark, str(tmp_path / "fact"), FACT_LAYOUT)
    output_dir = str(tmp_path / "rfm")

    def refresh_and_verify(as_of: date) -> None:
        refresh_rfm(fact, output_dir, as_of)
        expected = compute_rfm(fact.read(), as_of)
        assert count_rows_by(
            spark.read.parquet(output_dir), *expected.columns
        ) == count_rows_by(expected)
        assert len(pd.read_parquet(output_dir)) == expected.count()

    first_batch = make_staged_df(
        spark, make_line("1", "2012-01-01"), make_line("2", None, customer_id=None)
    )
    append_new_sales(fact, first_batch)
    refresh_and_verify(AS_OF)
    second_batch = make_staged_df(
        spark,
        make_line("1", "2012-01-02"),
        make_line("2", "2012-01-02"),
        make_line(None, None, customer_id=3),
    )
    for expected_appended, as_of in [(3, AS_OF), (0, date(2012, 2, 1))]:
        assert append_new_sales(fact, second_batch) == expected_appended
        refresh_and_verify(as_of)
    refresh_and_verify(date(2012, 3, 1))
    fact.replace(fact.read().where("invoice_no = '1'"))
    refresh_and_verify(AS_OF)
    append_new_sales(fact, second_batch)
    export_rfm(fact.read(), output_dir, AS_OF)
    refresh_and_verify(AS_OF)


def test_snapshots_exclude_future_sales_and_count_distinct_invoices(spark):
    lines = make_staged_df(
        spark,
        make_line("1", "2010-06-30 23:59"),
        make_line("1", "2011-02-01"),
        make_line("2", None),
    )
    snapshots = monthly_snapshots(to_sales(lines), date(2011, 1, 1), date(2011, 3, 1))
    assert count_rows_by(snapshots) == {
        (date(2011, 1, 1), 1, 185, 1, 1.0): 1,
        (date(2011, 2, 1), 1, 216, 1, 1.0): 1,
        (date(2011, 3, 1), 1, 28, 1, 2.0): 1,
    }
    with pytest.raises(ValueError, match="first day"):
        monthly_snapshots(to_sales(lines), date(2011, 1, 1), AS_OF)
