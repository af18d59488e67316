"""Relational database tables accessed through JDBC. The SQL supports PostgreSQL and Derby."""

import uuid
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from contextlib import closing
from datetime import datetime, timedelta
from functools import reduce
from itertools import accumulate, pairwise
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    left,
    lit,
    regexp_replace,
    sequence,
    when,
)
from pyspark.sql.types import DoubleType, StructType

from tillhouse.functions.dates import to_utc
from tillhouse.functions.numbers import is_finite
from tillhouse.session import is_local, materialize, create_scratch_folder
from tillhouse.sources.table import Months, Table, cast_to_schema

DATABASE_SETTING = "spark.tillhouse.jdbc.url"

_WRITE_ATTEMPTS = 3
# Approximate number of evenly spaced rows sampled to choose key range boundaries.
_KEY_SAMPLE_SIZE = 1024
# Maximum number and length of the prefixes used to push a batch's keys down to the database.
_MAX_PATTERNS = 64
_MAX_PATTERN_CHARS = 24
# SQLSTATE codes for a missing table: PostgreSQL, the X/Open standard, and two for Derby.
_TABLE_NOT_FOUND_SQLSTATES = {"42P01", "42S02", "42X05", "42Y07"}
# A scratch database need not survive a crash, so disable syncs and checkpoint less often.
_SCRATCH_DERBY_PROPERTIES = {
    "derby.system.durability": "test",
    "derby.storage.logBufferSize": "1048576",
    "derby.storage.logSwitchInterval": "100000000",
    "derby.storage.checkpointInterval": "100000000",
}


def working_database(spark: SparkSession) -> str:
    """Return the URL in ``spark.tillhouse.jdbc.url``, or that of a new embedded database.

    An embedded database has no server and is visible only to this process, so it requires a local
    session.
    """
    if url := spark.conf.get(DATABASE_SETTING, None):
        return url
    if not is_local(spark):
        raise RuntimeError(
            f"set {DATABASE_SETTING} to a database that all executors can reach"
        )
    folder = urlparse(create_scratch_folder(spark, "database")).path
    url = f"jdbc:derby:{folder}/data"
    # Derby reads these when a database opens. Unset them afterwards to avoid affecting others.
    jvm_props = spark._jvm.System.getProperties()
    settings = {
        **_SCRATCH_DERBY_PROPERTIES,
        "derby.stream.error.file": f"{folder}/derby.log",
    }
    added = [
        name
        for name, value in settings.items()
        if jvm_props.putIfAbsent(name, value) is None
    ]
    try:
        spark.read.jdbc(f"{url};create=true", "SYS.SYSTABLES")
    finally:
        for name in added:
            jvm_props.remove(name)
    return url


class JdbcTable(Table):
    """A database table with parallel reads and single-transaction appends.

    Args:
        url: The JDBC URL.
        name: The table name, as written in SQL.
        schema: The table schema.
        scan_by: The timestamp column used to range-partition reads.
        connections: The maximum number of connections per read or write.
        columns: Maps schema column names to case-sensitive database names, where they differ.
        properties: ``user``, ``password`` and any other options of Spark's JDBC source.
    """

    reads_are_stable = False

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: StructType,
        scan_by: str | None = None,
        connections: int = 8,
        columns: Mapping[str, str] | None = None,
        **properties: str,
    ):
        self.spark = spark
        self.url = url
        self.name = name
        self.schema = schema
        self.scan_by = scan_by
        self.connections = connections
        self.columns = {name: (columns or {}).get(name, name) for name in schema.names}
        self.properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **properties,
        }
        self._is_derby = url.startswith("jdbc:derby:")

    def query(self, *statements: str) -> DataFrame:
        """Run the statements in the database, one task each, and union the results.

        Predicate pushdown is disabled because the database may compare strings differently.
        """
        properties = {**self.properties, "pushDownPredicate": "false"}
        result_dfs = (
            self.spark.read.jdbc(self.url, f"({sql}) answer", properties=properties)
            for sql in statements
        )
        return reduce(DataFrame.union, result_dfs)

    def exists(self) -> bool:
        try:
            self.spark.read.jdbc(self.url, self.name, properties=self.properties)
        except Py4JJavaError as error:
            if self._sql_state(error) in _TABLE_NOT_FOUND_SQLSTATES:
                return False
            raise
        return True

    def read(self, months: Months | None = None) -> DataFrame:
        return self._scan("1 = 1")

    def read_around(self, column: str, start: datetime, end: datetime) -> DataFrame:
        """Read only the rows in this time range. No query reads or counts rows outside it."""
        return self._scan(
            f"{self._quoted(column)} BETWEEN {_timestamp_literal(start)} AND {_timestamp_literal(end)}"
        )

    def values_of(self, column: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Fetch the distinct non-null values of a string column using parallel queries.

        If ``keys_df`` is given, only values that share a prefix with one of its keys are fetched.
        SQL lets a database ignore trailing spaces in comparisons, so lengths are compared too.
        """
        quoted = self._quoted(column)
        key_expr = f"CAST({quoted} AS VARCHAR(32672))" if self._is_derby else quoted
        if keys_df is None:
            predicates = _build_range_predicates(key_expr, self._key_cuts(key_expr))
        else:
            like_clauses = [
                f"{key_expr} LIKE '{pattern}'"
                for pattern in _build_prefix_patterns(keys_df, column)
            ]
            partition_ids = range(min(len(like_clauses), self.connections))
            predicates = [
                " OR ".join(like_clauses[i :: self.connections]) for i in partition_ids
            ] or ["1 = 0"]
        select_sql = (
            f'SELECT DISTINCT {key_expr} AS "{column}", LENGTH({quoted}) AS text_length'
        )
        from_sql = f"FROM {self.name} WHERE {quoted} IS NOT NULL"
        return self.query(
            *(f"{select_sql} {from_sql} AND ({predicate})" for predicate in predicates)
        ).select(column)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` atomically and exactly once, creating the table if it does not exist.

        Spark commits each task separately, and retries a task whose executor is lost just after
        its commit. The tasks therefore write to a temporary table, which is copied to the target in
        one transaction that commits only if the row count matches the count Spark observed.
        """
        df = self._storable(cast_to_schema(df, self.schema))
        self.write_rows(df.limit(0), self.name)
        columns = ", ".join(map(self._quoted, self.schema.names))
        for _ in range(_WRITE_ATTEMPTS):
            temp_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
            self._execute(
                f"CREATE TABLE {temp_table} AS SELECT {columns} FROM {self.name} WITH NO DATA"
            )
            try:
                row_count = self.write_rows(df, temp_table)
                insert_sql = (
                    f"INSERT INTO {self.name} ({columns}) SELECT * FROM {temp_table}"
                )
                if self._execute(insert_sql, expected_rows=row_count):
                    return row_count
            finally:
                self._execute(f"DROP TABLE {temp_table}")
        raise RuntimeError(
            f"tasks kept being repeated; nothing was appended to {self.name}"
        )

    def write_rows(self, df: DataFrame, table: str) -> int:
        """Insert ``df`` with one transaction per task and return the row count."""
        observation = Observation()
        repartitioned_df = df.withColumnsRenamed(self.columns).repartition(
            self.connections
        )
        observed_df = repartitioned_df.observe(observation, F.expr("count(*) AS rows"))
        observed_df.write.jdbc(self.url, table, "append", self.properties)
        return observation.get["rows"]

    def _storable(self, df: DataFrame) -> DataFrame:
        """Replace NaN and infinite values with null for Derby, which does not support them."""
        if not self._is_derby:
            return df
        double_cols = [
            field.name for field in self.schema if field.dataType == DoubleType()
        ]
        return df.withColumns(
            {name: when(is_finite(name), col(name)) for name in double_cols}
        )

    def _quoted(self, column: str) -> str:
        return '"' + self.columns[column].replace('"', '""') + '"'

    def _scan(self, condition: str) -> DataFrame:
        """Read the rows matching a SQL condition, with one partition per ``scan_by`` range."""
        predicates = [condition]
        if self.scan_by:
            time_col = self._quoted(self.scan_by)
            range_predicates = _build_range_predicates(
                time_col, self._time_cuts(time_col, condition)
            )
            predicates = [
                f"{condition} AND ({predicate})" for predicate in range_predicates
            ]
        df = self.spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=self.properties
        )
        rename_map = {
            db_name: schema_name for schema_name, db_name in self.columns.items()
        }
        return cast_to_schema(df.withColumnsRenamed(rename_map), self.schema)

    def _time_cuts(self, time_col: str, condition: str) -> list[str]:
        """Compute balanced partition boundaries from the daily counts of matching rows."""
        daily_counts = sorted(
            self.query(
                f"SELECT CAST({time_col} AS DATE) AS scan_day, COUNT(*) AS day_rows FROM {self.name} "
                f"WHERE {condition} AND {time_col} IS NOT NULL GROUP BY CAST({time_col} AS DATE)"
            ).collect()
        )
        running_totals = list(accumulate(count for _, count in daily_counts))
        boundaries = []
        for partition_id in range(1, self.connections if daily_counts else 0):
            row_offset = running_totals[-1] * partition_id / self.connections
            index = bisect_right(running_totals, row_offset)
            day, count = daily_counts[index]
            boundaries.append(
                _timestamp_literal(
                    to_utc(day)
                    + timedelta(1 - (running_totals[index] - row_offset) / count)
                )
            )
        return boundaries

    def _key_cuts(self, key_expr: str) -> list[str]:
        """Compute balanced key range boundaries in the database's collation order.

        Only an evenly spaced sample of keys is sorted. The boundaries do not affect query results.
        """
        (row_count,) = self.query(
            f"SELECT COUNT(*) AS table_rows FROM {self.name}"
        ).first()
        numbered_sql = f"SELECT ROW_NUMBER() OVER () AS row_no, {key_expr} AS mark FROM {self.name}"
        sample_sql = (
            f"SELECT DISTINCT mark FROM ({numbered_sql}) numbered_rows WHERE mark IS NOT NULL "
            f"AND MOD(row_no, {row_count // _KEY_SAMPLE_SIZE + 1}) = 0 ORDER BY mark"
        )
        ranked_sql = f"SELECT ROW_NUMBER() OVER () AS place, mark FROM ({sample_sql}) ordered_keys"
        sampled_keys = sorted(self.query(ranked_sql).collect())
        step = len(sampled_keys) // self.connections + 1
        return [
            "'" + key.replace("'", "''") + "'" for _, key in sampled_keys[step::step]
        ]

    def _execute(self, statement: str, expected_rows: int | None = None) -> bool:
        """Run a statement, and commit it unless it affects an unexpected number of rows."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                affected_rows = connection.createStatement().executeLargeUpdate(
                    statement
                )
                if count_matches := expected_rows in (None, affected_rows):
                    connection.commit()
                return count_matches
            finally:
                connection.rollback()

    def _sql_state(self, error: Py4JJavaError) -> str | None:
        sql_exception = self.spark._jvm.Class.forName("java.sql.SQLException")
        cause = error.java_exception
        while cause is not None and not sql_exception.isInstance(cause):
            cause = cause.getCause()
        return None if cause is None else cause.getSQLState()


def _timestamp_literal(timestamp: datetime) -> str:
    return f"CAST('{timestamp.isoformat(' ')}' AS TIMESTAMP)"


def _build_range_predicates(expr: str, boundaries: Sequence[str]) -> list[str]:
    """Build non-overlapping predicates that cover all rows, given ascending SQL literals."""
    if not boundaries:
        return ["1 = 1"]
    return [
        f"{expr} < {boundaries[0]} OR {expr} IS NULL",
        *(
            f"{expr} >= {start} AND {expr} < {end}"
            for start, end in pairwise(boundaries)
        ),
        f"{expr} >= {boundaries[-1]}",
    ]


def _build_prefix_patterns(keys_df: DataFrame, column: str) -> list[str]:
    """Return a bounded set of ``LIKE`` patterns, as selective as possible, covering all keys.

    Unlike ranges, these are independent of collation. Only letters and digits are kept as literals.
    """
    lengths_df = keys_df.withColumn(
        "chars", explode(sequence(lit(0), lit(_MAX_PATTERN_CHARS)))
    )
    pattern = regexp_replace(
        concat(left(column, "chars"), lit("%")), "[^A-Za-z0-9]+", "%"
    )
    patterns_df = materialize(
        lengths_df.select("chars", pattern.alias("pattern")).distinct()
    )
    within_limit_df = (
        patterns_df.groupBy("chars").count().filter(col("count") <= _MAX_PATTERNS)
    )
    longest_df = patterns_df.filter(
        col("chars") == within_limit_df.agg(F.max("chars")).first()[0]
    )
    return sorted(row.pattern for row in longest_df.collect())
