"""Data quality queries: rule validation, quarantine, audits and profiling."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.ingest import run_intake
from tillhouse.quality import audits, profile, quarantine
from tillhouse.quality.rules import SuiteValidationError, evaluate, validate
from tillhouse.quality.suites import rules_from_table, standard_suite
from tillhouse.queries.intake import LOAD_TIME
from tillhouse.queries.sql_parts import (
    RAW_COLUMNS,
    RECORDS,
    STAGED_SALES,
    STAGING_AFTER_INGEST,
)
from tillhouse.queries.workspace import (
    write_csv_folder,
    read_daily_feed,
    create_seeded_staging,
    write_and_read_back,
)
from tillhouse.sources.csv import parse_lines
from tillhouse.sources.dataset import read_extract

_OUTCOME = ("evaluated", "unexpected", "success")


def _standard_suite_sql(source: str, by: str = "NULL") -> str:
    return f"""(
        WITH counts AS (
            SELECT {by} AS part, unnest([
                (1, 'not_null', 'invoice_no', count(*), count(*) - count(invoice_no), 100),
                (2, 'not_null', 'customer_id', count(*), count(*) - count(customer_id), 100),
                (3, 'of_type', 'quantity', count(*), 0, 100),
                (4, 'between', 'unit_price', count(unit_price),
                    count(*) FILTER (unit_price < 0), 99),
                (5, 'between', 'quantity', count(quantity), count(*) FILTER (quantity < 0), 95),
                (6, 'row_count_above', NULL, count(*), 0, 100)
            ]) AS rule
            FROM {source} {"" if by == "NULL" else "GROUP BY part"}
        )
        SELECT *, bool_and(success) OVER (PARTITION BY part) AS suite_success FROM (
            SELECT part, rule[1] AS rule_no, rule[2] AS rule_type, rule[3] AS checked_column,
                rule[4] AS evaluated, rule[5] AS unexpected,
                100 * (evaluated - unexpected) >= rule[6] * evaluated
                    AND (rule_no <> 6 OR evaluated > 0) AS success
            FROM counts
        )
    )"""


def validate_staging_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all of staging against the standard suite and return the report, even on failure."""
    try:
        report_df = validate(
            read_extract(spark, data_dir, "staged_lines"), standard_suite()
        )
    except SuiteValidationError as exc:
        report_df = exc.report
    return report_df.selectExpr(
        "int(rule_id) AS rule_no",
        "rule_type",
        "checked_column",
        *_OUTCOME,
        "suite_success",
    )


VALIDATE_STAGING_SUITE_SQL = (
    f"SELECT * EXCLUDE (part) FROM {_standard_suite_sql('staged_lines')}"
)


def ingest_then_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the daily feed, then return the standard suite's validation report for staging."""
    landing_folder = write_csv_folder(read_daily_feed(spark, data_dir))
    intake_result = run_intake(
        landing_folder,
        create_seeded_staging(spark, data_dir),
        standard_suite(),
        LOAD_TIME,
    )
    return intake_result.report.selectExpr(
        "int(rule_id) AS rule_no", *_OUTCOME, "suite_success"
    )


INGEST_THEN_VALIDATE_SQL = f"""
SELECT rule_no, evaluated, unexpected, success, suite_success
FROM {_standard_suite_sql(STAGING_AFTER_INGEST)}
"""


def quality_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the standard suite's null and range rules per load day to identify bad loads."""
    staged_df = read_extract(spark, data_dir, "staged_lines")
    rules = [
        rule for rule in standard_suite() if rule.rule_type in ("not_null", "between")
    ]
    report_df = evaluate(
        staged_df.selectExpr("*", "date(ingested_at) AS load_day"), rules, ["load_day"]
    )
    return report_df.selectExpr("load_day", "int(rule_id) AS rule_no", *_OUTCOME)


QUALITY_BY_LOAD_DAY_SQL = f"""
SELECT part AS load_day, rule_no, evaluated, unexpected, success
FROM {_standard_suite_sql("staged_lines", by="ingested_at::DATE")} WHERE rule_no IN (1, 2, 4, 5)
"""


def validate_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staging against the rule table's suites, marking rules passed, failed or invalid."""
    rules = rules_from_table(read_extract(spark, data_dir, "quality_rules"))
    return evaluate(read_extract(spark, data_dir, "staged_lines"), rules).selectExpr(
        "rule_id",
        "suite_name",
        "evaluated",
        "unexpected",
        "nvl2(success, IF(success, 'passed', 'failed'), 'invalid') AS status",
        "suite_success",
    )


VALIDATE_RULE_TABLE_SQL = """
WITH types(checked_column, actual_type) AS (
    VALUES ('invoice_no', 'string'), ('stock_code', 'string'), ('description', 'string'),
        ('quantity', 'int'), ('invoice_date', 'timestamp_ntz'), ('unit_price', 'double'),
        ('customer_id', 'bigint'), ('country', 'string'), ('ingested_at', 'timestamp_ntz')
), cells AS (
    SELECT name, TRY_CAST(cell AS DOUBLE) AS number
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM staged_lines) ON * INTO NAME name VALUE cell)
), measured AS (
    SELECT *, (SELECT count(*) FROM staged_lines) AS total,
        (SELECT count(*) FROM cells WHERE name = checked_column) AS filled,
        (SELECT count(*) FROM cells
            WHERE name = checked_column AND (number < min_value OR number > max_value)) AS outside,
        CASE rule_type
            WHEN 'row_count_above' THEN min_value IS NOT NULL
            WHEN 'between' THEN actual_type IN ('int', 'bigint', 'double')
                AND coalesce(min_value, max_value) IS NOT NULL
            ELSE rule_type IN ('not_null', 'of_type') AND actual_type IS NOT NULL
        END AS valid
    FROM quality_rules LEFT JOIN types USING (checked_column)
), judged AS (
    SELECT rule_id, suite_name,
        CASE WHEN valid THEN if(rule_type = 'between', filled, total) END AS evaluated,
        CASE WHEN valid THEN CASE rule_type
            WHEN 'between' THEN outside WHEN 'not_null' THEN total - filled ELSE 0
        END END AS unexpected,
        CASE WHEN valid IS NOT TRUE THEN 'invalid'
            WHEN CASE rule_type
                WHEN 'of_type' THEN type_name = actual_type
                WHEN 'row_count_above' THEN total > min_value
                ELSE evaluated = 0 OR (evaluated - unexpected) / evaluated >= coalesce(mostly, 1)
            END THEN 'passed'
            ELSE 'failed'
        END AS status
    FROM measured
)
SELECT *, bool_and(status = 'passed') OVER (PARTITION BY suite_name) AS suite_success FROM judged
"""


def csv_bad_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw lines that ingestion would drop or parse to nulls, recording the reason."""
    malformed_df = quarantine.find_malformed_records(
        read_extract(spark, data_dir, "landing_lines")
    )
    return write_and_read_back(
        malformed_df, "flawed_records", quarantine.MALFORMED_RECORDS_LAYOUT
    )


CSV_BAD_RECORD_QUARANTINE_SQL = f"""
SELECT file_path, line_no, line_text, CASE
    WHEN len(cells) <> 8 THEN 'field_count'
    WHEN invoice_no IS NULL THEN 'no_invoice'
    WHEN cells[4] IS NOT NULL AND quantity IS NULL THEN 'bad_quantity'
    WHEN cells[5] IS NOT NULL AND invoice_date IS NULL THEN 'bad_invoice_date'
    WHEN cells[6] IS NOT NULL AND unit_price IS NULL THEN 'bad_unit_price'
    WHEN cells[7] IS NOT NULL AND customer_id IS NULL THEN 'bad_customer_id'
END AS reason
FROM {RECORDS} WHERE reason IS NOT NULL
"""


def fact_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged lines rejected by the fact load, so that every line is accounted for."""
    rejected_df = quarantine.find_rejected_lines(
        read_extract(spark, data_dir, "staged_lines")
    )
    return write_and_read_back(
        rejected_df, "rejected_lines", quarantine.REJECTED_LINES_LAYOUT
    )


FACT_REJECT_QUARANTINE_SQL = """
SELECT *, CASE
    WHEN quantity IS NULL THEN 'null_quantity' WHEN quantity < 0 THEN 'negative_quantity'
    WHEN unit_price IS NULL THEN 'null_price' WHEN unit_price < 0 THEN 'negative_price'
END AS reason
FROM staged_lines WHERE reason IS NOT NULL
"""


def skipped_corrections_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new or changed lines that ingestion skips because their invoice is already staged."""
    parsed_df = parse_lines(read_extract(spark, data_dir, "landing_lines"))
    return audits.find_skipped_corrections(
        parsed_df, read_extract(spark, data_dir, "staged_lines")
    )


SKIPPED_CORRECTIONS_AUDIT_SQL = f"""
SELECT {RAW_COLUMNS}, count(*) AS deliveries, min(arrived_at) AS first_arrived_at
FROM (FROM {RECORDS} UNION ALL BY NAME FROM staged_lines)
WHERE invoice_no IN (SELECT invoice_no FROM staged_lines)
GROUP BY ALL HAVING count(ingested_at) = 0
"""


def resent_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw files that mostly duplicate an earlier file's records under a new name."""
    return audits.find_resent_files(read_extract(spark, data_dir, "landing_lines"))


RESENT_FILES_AUDIT_SQL = """
SELECT file_path, original_path, count(*) AS repeated_records, record_count
FROM (
    SELECT file_path, count(*) OVER (PARTITION BY file_path) AS record_count,
        first(file_path) OVER (PARTITION BY line_text ORDER BY landed, file_path) AS original_path
    FROM (SELECT *, min(arrived_at) OVER (PARTITION BY file_path) AS landed FROM landing_lines)
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
WHERE file_path <> original_path GROUP BY ALL HAVING 2 * count(*) > record_count
"""


def fact_invoice_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invoice number gaps in the stored fact table, with a backfill window for each."""
    return audits.find_invoice_number_gaps(
        read_extract(spark, data_dir, "stored_facts")
    )


FACT_INVOICE_GAPS_SQL = """
WITH invoices AS (
    SELECT TRY_CAST(regexp_extract(invoice_no, '^[+-]?[0-9]+$') AS BIGINT) AS number,
        list(invoice_date::DATE) FILTER (invoice_date IS NOT NULL) AS days
    FROM stored_facts WHERE number >= 0 GROUP BY number
), neighbours AS (
    SELECT number, lag(number) OVER rising AS previous, count(*) OVER () AS invoices,
        list_concat(lag(days IGNORE NULLS) OVER rising,
                    coalesce(days, lead(days IGNORE NULLS) OVER rising)) AS around
    FROM invoices WINDOW rising AS (ORDER BY number)
)
SELECT previous + 1 AS first_missing, number - 1 AS last_missing,
    list_min(around)::TIMESTAMP AS backfill_start,
    list_max(around) + TIME '23:59:59.999999' AS backfill_end,
    number - previous > greatest(invoices, 10000) AS new_series
FROM neighbours WHERE number - previous > 1
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag and the number of invoice months affected for each load day."""
    return audits.compute_arrival_lags(read_extract(spark, data_dir, "staged_lines"))


LATE_ARRIVAL_REPORT_SQL = """
SELECT load_day, count(*) AS line_count, count(*) - count(lag) AS undated,
    count(*) FILTER (lag < 0) AS future_dated, count(*) FILTER (lag > 1) AS late,
    max(lag) AS max_lag_days,
    list(lag ORDER BY lag NULLS LAST)[(95 * count(lag) + 99) // 100] AS p95_lag_days,
    count(DISTINCT date_trunc('month', invoice_date)) AS months_touched
FROM (
    SELECT *, ingested_at::DATE AS load_day, (load_day - invoice_date::DATE)::INTEGER AS lag
    FROM staged_lines
)
GROUP BY load_day
"""


def staging_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staging with the fact table, counting matched, missing and extra lines per day."""
    return audits.reconcile(
        read_extract(spark, data_dir, "staged_lines"),
        read_extract(spark, data_dir, "stored_facts"),
    )


STAGING_FACT_RECONCILIATION_SQL = f"""
WITH staged AS (SELECT * EXCLUDE (sale_date, amount) FROM {STAGED_SALES}),
stored AS (SELECT * EXCLUDE (sale_date, amount) FROM stored_facts)
SELECT invoice_date::DATE AS invoice_day, count(*) FILTER (side = 'both') AS matched,
    count(*) FILTER (side = 'staged') AS only_staged,
    count(*) FILTER (side = 'stored') AS only_stored
FROM (
    SELECT *, 'both' AS side FROM (FROM staged INTERSECT ALL FROM stored)
    UNION ALL SELECT *, 'staged' FROM (FROM staged EXCEPT ALL FROM stored)
    UNION ALL SELECT *, 'stored' FROM (FROM stored EXCEPT ALL FROM staged)
)
GROUP BY invoice_day
"""


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fact table foreign keys missing from the customer, product or calendar dimension."""
    table_names = (
        "stored_facts",
        "stored_customers",
        "stored_products",
        "stored_dates",
    )
    return audits.find_orphan_keys(
        *(read_extract(spark, data_dir, name) for name in table_names)
    )


FACT_ORPHAN_KEYS_SQL = """
SELECT dimension_name, key_value, count(*) AS line_count, sum(amount) AS revenue FROM (
    SELECT 'customer' AS dimension_name, customer_id::VARCHAR AS key_value, amount
    FROM stored_facts ANTI JOIN stored_customers USING (customer_id)
    UNION ALL SELECT 'product', stock_code, amount
    FROM stored_facts ANTI JOIN stored_products USING (stock_code)
    UNION ALL SELECT 'calendar', sale_date::VARCHAR, amount
    FROM stored_facts ANTI JOIN stored_dates ON sale_date = cal_date
)
WHERE key_value IS NOT NULL GROUP BY ALL
"""


def invoice_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged invoices with duplicate lines, multiple loads, or conflicting header values."""
    return audits.find_inconsistent_invoices(
        read_extract(spark, data_dir, "staged_lines")
    )


INVOICE_CONSISTENCY_AUDIT_SQL = f"""
SELECT invoice_no, count(*) AS line_count,
    count(*) - count(DISTINCT row({RAW_COLUMNS})) AS repeated_lines,
    count(DISTINCT ingested_at) AS loads, count(DISTINCT [customer_id]) AS customers,
    count(DISTINCT [country]) AS countries, count(DISTINCT [invoice_date]) AS invoice_times
FROM staged_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no
HAVING repeated_lines > 0 OR greatest(loads, customers, countries, invoice_times) > 1
"""


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag staged lines priced above ten times or below a tenth of their product's median."""
    return audits.find_price_outliers(read_extract(spark, data_dir, "staged_lines"))


PRICE_OUTLIER_LINES_SQL = """
SELECT *, if(unit_price > median_price, 'high', 'low') AS direction FROM (
    SELECT invoice_no, stock_code, invoice_date, quantity, unit_price,
        quantile_disc(unit_price, 0.5) OVER (PARTITION BY stock_code) AS median_price
    FROM staged_lines WHERE stock_code IS NOT NULL AND isfinite(unit_price) AND unit_price > 0
)
WHERE unit_price > 10 * median_price OR median_price > 10 * unit_price
"""


def approx_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column: nulls, distinct values, and percentiles of the measures."""
    staged_df = read_extract(spark, data_dir, "staged_lines")
    return profile.profile_columns(staged_df, measures=["quantity", "unit_price"])


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products and countries that account for at least 1% of staged lines."""
    staged_df = read_extract(spark, data_dir, "staged_lines")
    return profile.find_heavy_hitters(
        staged_df, ["customer_id", "stock_code", "country"]
    )
