"""Small test extracts that cover edge cases. All data is synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.dataset import EXTRACTS

NAN, INF = float("nan"), float("inf")

# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "A ",
    " A",
    "é",
    "É",
    "é",
    'x,"y"',
    "'",
    "～",
    "😀",
]
_EDGE_CASE_CUSTOMER_IDS = [None, 0, -1, 2**40]
_EDGE_CASE_QUANTITIES = [None, 0, -1, -3, -(2**31), 90_000]
_EDGE_CASE_PRICES = [None, 0.0, -0.0, -1.5, 0.0625, 512.0]
_EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2010, 1, 1),
    datetime(2010, 11, 1),
    datetime(2011, 2, 1),
    datetime(2011, 12, 31),
    datetime(2011, 12, 31, 0, 0, 0, 1),
    datetime(2011, 1, 31, 23, 59, 59, 999_999),
    datetime(2010, 3, 14, 2, 30, 0, 500),
    datetime(2011, 3, 13, 2, 30, 0, 500),
    datetime(2013, 1, 1),
]
_LOAD_TIMESTAMPS = [
    datetime(2011, 1, 31),
    datetime(2011, 1, 31, 12),
    datetime(2011, 2, 1),
    datetime(2011, 2, 2),
    datetime(2011, 7, 1),
    datetime(2011, 12, 1),
    datetime(2012, 1, 1),
    datetime(2012, 2, 1),
]
# Deliberately malformed CSV lines.
_EDGE_CASE_CSV_LINES = [
    "",
    "   ",
    ",,,,,,,",
    '"",P1,MUG,1,2012-04-01,1.5,1,UK',
    " ,P1, MUG ,+2,2012-04-01 08:26,.5,+1, ",
    "#1,P1",
    "N1",
    'N2,P1,"7"" TIN, RED",12.0,4/3/2012 8:26,"3,49",17.0,UK,extra',
    'N3,P1,"""",2147483648,2012-04-31,5.,9223372036854775808,"A,B"',
    "N4,P1,MUG,2147483647,2012-03-11 02:30:00,1f,17.5,UK",
    "N5,P1,MUG,1,2012-04-01 24:00:00,1,17.00,UK",
    "N6,P1,MUG,1,2/30/2012 8:26,1.2.3,1,UK",
    'N7,P1,MUG,"3","2012-04-01","2.5","4",',
    "N8,P1,MUG,1,2012-04-01,1,guest,UK",
    "N9,P1,MUG,1,2012-04-01,1,1,UK,",
]
_RULES = [
    ("a", "not_null", "ingested_at", None, None, None, None),
    ("a", "between", "quantity", -INF, INF, None, None),
    ("a", "row_count_above", "no such column", 1.0, None, None, None),
    ("a", "of_type", "invoice_date", None, None, None, "timestamp_ntz"),
    ("b", "between", "unit_price", None, 1000.0, 1.0, None),
    ("b", "between", "unit_price", NAN, None, 0.0, None),
    ("b", "of_type", "quantity", None, None, None, None),
    ("b", "not_null", "country", None, None, NAN, None),
    ("it's", "not_null", "Quantity", None, None, None, None),
    ("it's", "between", "invoice_date", 0.0, 1.0, None, None),
    ("it's", "row_count_above", None, None, 5.0, None, None),
    ("it's", "NOT_NULL", "quantity", None, None, None, None),
]


def write_extracts(output_dir: Path, **rows: list[tuple]) -> str:
    """Write all extracts to ``output_dir``; those missing from ``rows`` are written empty."""
    for name, schema in EXTRACTS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_extracts(output_dir: Path, seed: int = 0) -> str:
    """Write extracts with nulls, duplicates, ties, skewed keys, boundary timestamps and NaN/Inf."""
    rng = random.Random(seed)
    staged_lines = [
        (*line, rng.choice(_LOAD_TIMESTAMPS))
        for line in _generate_lines(rng, datetime(2011, 1, 1))
    ]
    clean_batch = [
        (*line[:3], 2, line[4], 1.5, *line[6:8], datetime(2011, 5, 5))
        for line in staged_lines
    ]
    sales_lines = _generate_lines(rng, datetime(2010, 9, 1)) + [
        line[:8] for line in staged_lines[:60]
    ]
    return write_extracts(
        output_dir,
        staged_lines=staged_lines + clean_batch[:20],
        stored_facts=[
            _make_sale_row(rng, line)
            for line in sales_lines
            if None not in (line[3], line[5])
        ],
        landing_lines=_generate_landing_rows(rng, staged_lines),
        stored_customers=[
            (
                rng.randrange(25),
                rng.choice(_EDGE_CASE_TEXTS),
                rng.choice(_LOAD_TIMESTAMPS),
            )
            for _ in range(60)
        ],
        stored_products=[
            (
                _random_stock_code(rng),
                rng.choice(_EDGE_CASE_TEXTS),
                rng.choice(_LOAD_TIMESTAMPS),
            )
            for _ in range(25)
        ],
        stored_dates=[
            (date(2009, 12, 1) + timedelta(rng.randrange(500)),) for _ in range(400)
        ],
        quality_rules=[(rule_id, *rule) for rule_id, rule in enumerate(_RULES)],
    )


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.12
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_stock_code(rng: random.Random) -> str | None:
    return _maybe_edge_case(rng, f"P{max(0, rng.randrange(-6, 12))}", _EDGE_CASE_TEXTS)


def _generate_lines(rng: random.Random, start: datetime) -> list[tuple]:
    lines = []
    for invoice_index in range(120):
        invoice = _maybe_edge_case(
            rng, f"{start.year}{invoice_index:03d}", _EDGE_CASE_TEXTS
        )
        timestamp = _maybe_edge_case(
            rng,
            start + timedelta(hours=12 * rng.randrange(280)),
            _EDGE_CASE_TIMESTAMPS,
            0.25,
        )
        customer_id = _maybe_edge_case(
            rng, max(1, rng.randrange(-15, 30)), _EDGE_CASE_CUSTOMER_IDS
        )
        for _ in range(150 if invoice_index == 50 else rng.randrange(1, 8)):
            stock_code = _random_stock_code(rng)
            line = (
                invoice,
                stock_code,
                _maybe_edge_case(rng, f"item {stock_code}", _EDGE_CASE_TEXTS, 0.05),
                _maybe_edge_case(rng, rng.randrange(1, 9), _EDGE_CASE_QUANTITIES),
                _maybe_edge_case(rng, timestamp, _EDGE_CASE_TIMESTAMPS, 0.03),
                _maybe_edge_case(
                    rng,
                    _maybe_edge_case(rng, rng.randrange(1, 20) / 4, _EDGE_CASE_PRICES),
                    [NAN, INF],
                    0.01,
                ),
                _maybe_edge_case(rng, customer_id, _EDGE_CASE_CUSTOMER_IDS, 0.03),
                _maybe_edge_case(rng, "UK", _EDGE_CASE_TEXTS, 0.3),
            )
            lines += [line] * _maybe_edge_case(rng, 1, [2, 3])
    return lines


def _make_sale_row(rng: random.Random, line: tuple) -> tuple:
    invoice, stock_code, _, quantity, timestamp, price, customer_id, _ = line
    sale_date = _maybe_edge_case(
        rng, timestamp and timestamp.date(), [None, date(2010, 12, 24)], 0.05
    )
    return (
        invoice,
        customer_id,
        stock_code,
        timestamp,
        sale_date,
        quantity,
        price,
        quantity * price,
    )


def _to_csv_line(line: tuple) -> str:
    timestamp = line[4] and line[4].isoformat(" ", "seconds")
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow([*line[:4], timestamp, *line[5:8]])
    return buffer.getvalue()


def _generate_landing_rows(
    rng: random.Random, staged_lines: list[tuple]
) -> list[tuple]:
    incoming_lines = (
        _generate_lines(rng, datetime(2012, 1, 1))[:150] + staged_lines[:40]
    )
    non_negative_lines = [
        line for line in incoming_lines if (line[3] or 0) >= 0 and (line[5] or 0) >= 0
    ]

    def sample_csv_lines(lines: list[tuple]) -> list[str]:
        return [_to_csv_line(line) for line in rng.sample(lines, 50)]

    files = {
        "daily/1/odd.csv": ["header", *_EDGE_CASE_CSV_LINES],
        "daily/1/blank header.csv": ["", *sample_csv_lines(non_negative_lines)],
        "daily/2/_hidden é%20:[1].csv": sample_csv_lines(non_negative_lines),
        "daily/../outside.csv": ["header", *sample_csv_lines(non_negative_lines)],
        "daily": ["header", *sample_csv_lines(non_negative_lines)],
        "returns/1/a.csv": [
            "header",
            "C1,P1,MUG,-1,2012-04-01,1,1,UK",
            *sample_csv_lines(incoming_lines),
        ],
        "only a header/a.csv": ["header"],
    }
    files["daily/3/resent.csv"] = [
        "another header",
        *reversed(_EDGE_CASE_CSV_LINES[1:]),
    ]
    arrival_times = [datetime(2012, 4, 1), datetime(2012, 4, 15), datetime(2012, 5, 20)]
    return [
        (
            path,
            line_no,
            _maybe_edge_case(
                rng, arrival_times[file_index % 3], [datetime(2012, 5, 25)]
            ),
            text,
        )
        for file_index, (path, csv_lines) in enumerate(files.items())
        for line_no, text in enumerate(csv_lines, start=1)
    ]
