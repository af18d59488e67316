"""Load rule suites from JSON files and from tables."""

import json
import re
from collections.abc import Iterator
from importlib import resources
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.quality.rules import RULE_TYPES, Rule
from tillhouse.schemas import QUALITY_RULE

# Map the rule, argument and type names in expectation-suite files to their internal equivalents.
_EXPECTATION_RULES = {
    "expect_column_to_not_be_null": "not_null",
    "expect_column_values_to_not_be_null": "not_null",
    "expect_column_values_to_be_of_type": "of_type",
    "expect_column_values_to_be_between": "between",
    "expect_table_row_count_to_be_greater_than": "row_count_above",
}
_EXPECTATION_ARGUMENTS = {
    "column": "checked_column",
    "type_": "type_name",
    "value": "min_value",
}
_EXPECTATION_TYPES = {
    "StringType": "string",
    "IntegerType": "int",
    "LongType": "bigint",
    "DoubleType": "double",
    "DateType": "date",
    "TimestampType": "timestamp_ntz",
}


def standard_suite() -> list[Rule]:
    """Return the six rules that staging is checked against after every ingest."""
    return suite_from_json(
        resources.files(__package__).joinpath("staging_suite.json").read_text()
    )


def suite_from_json(json_text: str) -> list[Rule]:
    """Parse a suite, numbering its rules from 1. Raise ``ValueError`` for an unknown rule type.

    Accepts the ``staging_suite.json`` format or an expectation suite, whose column names are
    converted to snake case (``InvoiceNo`` becomes ``invoice_no``).
    """
    suite = json.loads(json_text)
    if "expectations" in suite:
        name, rule_configs = suite["expectation_suite_name"], map(
            _expectation_to_rule_config, suite["expectations"]
        )
    else:
        name, rule_configs = suite["suite_name"], suite["rules"]
    rules = [
        Rule(rule_id, name, **config)
        for rule_id, config in enumerate(rule_configs, start=1)
    ]
    if unknown_types := sorted({rule.rule_type for rule in rules} - set(RULE_TYPES)):
        raise ValueError(
            f"unknown rule types in suite {name!r}: {', '.join(unknown_types)}"
        )
    return rules


def rules_from_table(rules_df: DataFrame) -> Iterator[Rule]:
    """Read rules from a table with schema ``schemas.QUALITY_RULE``, one partition at a time."""
    return (
        Rule(**row.asDict())
        for row in rules_df.select(QUALITY_RULE.names).toLocalIterator()
    )


def _expectation_to_rule_config(expectation: dict[str, Any]) -> dict[str, Any]:
    expectation_type = expectation["expectation_type"]
    arguments = expectation["kwargs"]
    config = {
        _EXPECTATION_ARGUMENTS.get(name, name): value
        for name, value in arguments.items()
    }
    if column := config.get("checked_column"):
        config["checked_column"] = re.sub("(?<=[a-z])(?=[A-Z])", "_", column).lower()
    if type_name := config.get("type_name"):
        config["type_name"] = _EXPECTATION_TYPES.get(type_name, type_name)
    return {
        "rule_type": _EXPECTATION_RULES.get(expectation_type, expectation_type),
        **config,
    }
