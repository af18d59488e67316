"""Test declarative data quality rules and rule suites."""

import json

import pytest

from tests.rows import (
    count_rows_by,
    make_df,
    make_line,
    get_physical_plan,
    make_staged_df,
)
from tillhouse.quality.rules import Rule, SuiteValidationError, evaluate, validate
from tillhouse.quality.suites import rules_from_table, standard_suite, suite_from_json
from tillhouse.sources.dataset import read_extract


def collect_rule_results(report_df) -> dict[int, tuple]:
    return {
        row.rule_id: (row.evaluated, row.unexpected, row.success)
        for row in report_df.collect()
    }


def test_every_rule_is_reported_when_some_fail(spark):
    lines_df = make_staged_df(
        spark,
        make_line("", None, unit_price=float("nan")),
        make_line("2", None, customer_id=None, unit_price=None),
        make_line("3", None, quantity=-1),
    )
    with pytest.raises(SuiteValidationError) as exc_info:
        validate(lines_df, standard_suite())
    assert exc_info.value.rule_ids == [2, 5]
    assert collect_rule_results(exc_info.value.report) == {
        1: (3, 0, True),
        2: (3, 1, False),
        3: (3, 0, True),
        4: (2, 0, True),
        5: (3, 1, False),
        6: (3, 0, True),
    }


def test_empty_table_fails_only_row_count_rule(spark):
    report_df = evaluate(make_staged_df(spark), standard_suite())
    assert count_rows_by(report_df.filter("NOT success"), "rule_type") == {
        "row_count_above": 1
    }


def test_mostly_threshold_is_inclusive(spark):
    rows = (
        [("at", 1)] * 99
        + [("under", 1)] * 98
        + [("at", -1), ("under", -1), ("none", None)]
    )
    rule = Rule(1, "prices", "between", "price", min_value=0, mostly=0.99)
    report_df = evaluate(
        make_df(spark, "shop string, price int", rows), [rule], by=["shop"]
    )
    assert set(count_rows_by(report_df, "shop", "success")) == {
        ("at", True),
        ("under", False),
        ("none", True),
    }


def test_invalid_rules_fail_only_their_own_suite(spark):
    rules = [
        Rule(1, "sound", "of_type", "odd `name`", type_name="int"),
        Rule(2, "draft", "not_null", "text"),
        Rule(3, "draft", "looks_right", "text"),
        Rule(4, "draft", "not_null", "TEXT"),
        Rule(5, "draft", "between", "text", min_value=0),
        Rule(6, "draft", "between", "odd `name`"),
        Rule(7, "draft", "row_count_above"),
        Rule(8, "sound", "between", "odd `name`", 1, 1),
    ]
    df = make_df(spark, "a int, text string", [(1, "x")]).withColumnRenamed(
        "a", "odd `name`"
    )
    report_df = evaluate(df, rules)
    assert sorted(count_rows_by(report_df.filter("success IS NULL"), "rule_id")) == [
        3,
        4,
        5,
        6,
        7,
    ]
    assert count_rows_by(report_df, "suite_name", "suite_success") == {
        ("sound", True): 2,
        ("draft", False): 6,
    }


def test_rules_without_metrics_are_reported_once(spark):
    assert collect_rule_results(evaluate(spark.range(9), [])) == {}
    report_df = evaluate(spark.range(9), [Rule(1, "draft", "looks_right")])
    assert count_rows_by(report_df, "rule_id", "success", "suite_success") == {
        (1, None, False): 1
    }


def test_suite_scans_table_once(spark, small_dir):
    rules = rules_from_table(read_extract(spark, small_dir, "quality_rules"))
    report_df = evaluate(read_extract(spark, small_dir, "staged_lines"), rules)
    assert get_physical_plan(report_df).count("FileScan") == 1


def test_multi_pass_evaluation_matches_single_pass(spark, small_dir, monkeypatch):
    rules_df = read_extract(spark, small_dir, "quality_rules")
    lines_df = read_extract(spark, small_dir, "staged_lines")
    single_pass_df = evaluate(lines_df, rules_from_table(rules_df))
    monkeypatch.setattr("tillhouse.quality.rules.RULES_PER_PASS", 5)
    assert count_rows_by(
        evaluate(lines_df, rules_from_table(rules_df))
    ) == count_rows_by(single_pass_df)
    assert count_rows_by(single_pass_df, "rule_id") == count_rows_by(
        rules_df, "rule_id"
    )


def test_great_expectations_suite_is_converted_to_rules():
    expectations = {
        "expect_column_values_to_not_be_null": {"column": "CustomerID", "mostly": 0.5},
        "expect_column_values_to_be_of_type": {
            "column": "StockCode",
            "type_": "StringType",
        },
        "expect_table_row_count_to_be_greater_than": {"value": 7},
    }
    entries = [
        {"expectation_type": name, "kwargs": kwargs}
        for name, kwargs in expectations.items()
    ]
    suite_json = json.dumps({"expectation_suite_name": "shop", "expectations": entries})
    assert suite_from_json(suite_json) == [
        Rule(1, "shop", "not_null", "customer_id", mostly=0.5),
        Rule(2, "shop", "of_type", "stock_code", type_name="string"),
        Rule(3, "shop", "row_count_above", min_value=7),
    ]


def test_suite_with_unknown_rule_type_is_rejected():
    with pytest.raises(ValueError, match="looks_right"):
        suite_from_json(
            '{"suite_name": "shop", "rules": [{"rule_type": "looks_right"}]}'
        )
