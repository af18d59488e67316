"""Declarative quality rules. Hundreds of them are evaluated in a single pass over a table."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_and, expr, lit, struct
from pyspark.sql.types import DataType, NumericType

from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

RULE_TYPES = ("not_null", "between", "of_type", "row_count_above")
# Each rule adds to the query plan, so longer lists are evaluated in batches of this size.
RULES_PER_PASS = 500


@dataclass(frozen=True)
class Rule:
    """A single data quality check on a table.

    Attributes:
        rule_id: The rule's identifier in reports.
        rule_type: ``not_null``: ``checked_column`` is not null. ``between``: its non-null values
            are within the bounds, with NaN greater than any number. ``of_type``: its SQL type is
            ``type_name``. ``row_count_above``: the table has more than ``min_value`` rows.
        mostly: The fraction of values that must pass ``not_null`` or ``between``; all if unset.
    """

    rule_id: int
    suite_name: str
    rule_type: str
    checked_column: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    mostly: float | None = None
    type_name: str | None = None


class SuiteValidationError(Exception):
    """Raised when any rule does not pass. ``report`` holds the results of all rules."""

    def __init__(self, report: DataFrame, rule_ids: Sequence[int]):
        super().__init__(f"quality rules not passed: {', '.join(map(str, rule_ids))}")
        self.report = report
        self.rule_ids = rule_ids


class _RuleMetrics(NamedTuple):
    """The SQL aggregate expressions that evaluate a rule. All are null for an inapplicable rule."""

    evaluated: str = "NULL"
    unexpected: str = "NULL"
    success: str = "NULL"


def evaluate(df: DataFrame, rules: Iterable[Rule], by: Sequence[str] = ()) -> DataFrame:
    """Evaluate ``rules`` against ``df``, optionally grouped by the ``by`` columns.

    Returns one row per rule and group: ``rule_id``, ``suite_name``, ``rule_type``,
    ``checked_column``, the counts ``evaluated`` and ``unexpected``, ``success``, and
    ``suite_success``, which is true if every rule in the same suite passed. A rule that cannot be
    applied to this table has null counts and null ``success``, and fails its suite.
    """
    rule_iter = iter(rules)
    first_report = _evaluate_rule_batch(df, list(islice(rule_iter, RULES_PER_PASS)), by)
    remaining_reports = [
        materialize(_evaluate_rule_batch(df, rule_batch, by))
        for rule_batch in iter(lambda: list(islice(rule_iter, RULES_PER_PASS)), [])
    ]
    if not remaining_reports:
        return first_report
    report = reduce(DataFrame.union, remaining_reports, materialize(first_report))
    suite_keys = [*by, "suite_name"]
    suite_results = report.groupBy(*suite_keys).agg(
        bool_and("suite_success").alias("suite_success")
    )
    return lookup(report.drop("suite_success"), suite_results, suite_keys)


def _evaluate_rule_batch(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str]
) -> DataFrame:
    column_types = {field.name: field.dataType for field in df.schema}
    rule_results = array(
        *(
            _build_rule_result(rule, column_types.get(rule.checked_column))
            for rule in rules
        )
    ).cast(
        "array<struct<rule_id bigint, suite_name string, rule_type string, checked_column string, "
        "evaluated bigint, unexpected bigint, success boolean>>"
    )
    return (
        df.groupBy(*by)
        .agg(rule_results.alias("outcomes"))
        .selectExpr(
            *by,
            "inline(outcomes)",
            "filter(outcomes, rule -> rule.success IS NOT TRUE).suite_name AS failed_suites",
        )
        .withColumn(
            "suite_success", expr("NOT array_contains(failed_suites, suite_name)")
        )
        .drop("failed_suites")
    )


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the ``evaluate`` report if all rules pass, or raise ``SuiteValidationError``."""
    report = materialize(evaluate(df, rules))
    failed_rule_ids = [
        row.rule_id for row in report.filter("success IS NOT TRUE").collect()
    ]
    if failed_rule_ids:
        raise SuiteValidationError(report, failed_rule_ids)
    return report


def _build_rule_result(rule: Rule, column_type: DataType | None) -> Column:
    rule_metadata = (rule.rule_id, rule.suite_name, rule.rule_type, rule.checked_column)
    return struct(
        *map(lit, rule_metadata), *map(expr, _build_rule_metrics(rule, column_type))
    )


def _build_rule_metrics(rule: Rule, column_type: DataType | None) -> _RuleMetrics:
    if rule.rule_type == "row_count_above" and rule.min_value is not None:
        return _RuleMetrics(
            "count(*)", "0", f"count(*) > {_double_literal(rule.min_value)}"
        )
    if column_type is None:
        return _RuleMetrics()

    column = "`" + rule.checked_column.replace("`", "``") + "`"
    if rule.rule_type == "of_type":
        return _RuleMetrics(
            "count(*)", "0", str(column_type.simpleString() == rule.type_name)
        )
    if rule.rule_type == "not_null":
        return _build_pass_rate_metrics(rule, "count(*)", f"count_if({column} IS NULL)")

    bounds = {"<": rule.min_value, ">": rule.max_value}
    out_of_range_conditions = [
        f"{column} {op} {_double_literal(bound)}"
        for op, bound in bounds.items()
        if bound is not None
    ]
    if (
        rule.rule_type == "between"
        and out_of_range_conditions
        and isinstance(column_type, NumericType)
    ):
        return _build_pass_rate_metrics(
            rule,
            f"count({column})",
            f"count_if({' OR '.join(out_of_range_conditions)})",
        )
    return _RuleMetrics()


def _build_pass_rate_metrics(
    rule: Rule, evaluated: str, unexpected: str
) -> _RuleMetrics:
    min_pass_rate = _double_literal(1 if rule.mostly is None else rule.mostly)
    pass_rate = f"try_divide({evaluated} - {unexpected}, {evaluated})"
    return _RuleMetrics(
        evaluated, unexpected, f"coalesce({pass_rate} >= {min_pass_rate}, true)"
    )


def _double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"
