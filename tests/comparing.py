"""Compare Spark and DuckDB results as multisets of rows, ignoring order."""

import duckdb
import numpy as np
import pyarrow as pa

from tillhouse.sources.dataset import EXTRACTS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the extracts in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in EXTRACTS:
            # Load the full table, because DuckDB prunes files using statistics that exclude NaN.
            if name in sql:
                connection.execute(
                    f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding errors do not change the row order."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    with duckdb.connect() as connection:
        return pa.table(
            connection.from_arrow(table).order(
                ", ".join(f'"{field.name}"' for field in sort_fields)
            )
        )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, with a float tolerance for summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
