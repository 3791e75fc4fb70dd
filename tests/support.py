"""Shared test helpers for locating sample data, building test warehouses and comparing rows."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from clickledger.queries.definitions import expand_sql_includes
from clickledger.rules import Period
from clickledger.schemas import INPUT_SCHEMAS

DEFAULT_DATE = date(2025, 5, 10)

# Disable automatic broadcast joins and partition coalescing so small inputs get the same plans as large ones.
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_sale(**overrides) -> dict:
    defaults = {
        "trans_id": 1,
        "item_id": 1,
        "seller_id": 1,
        "channel_id": 6,
        "device_type_id": 1,
        "igmb": 10,
        "irev": 1,
    }
    return _make_fact_row("trans_dt", defaults | overrides)


def make_earning(**overrides) -> dict:
    return _make_fact_row("trans_dt", {"earning_usd": 1} | overrides)


def make_click(**overrides) -> dict:
    return _make_fact_row("click_dt", {"click_id": 1, "reason_cd": 0} | overrides)


def make_performance_row(**overrides) -> dict:
    return _make_fact_row(
        "trans_dt", {"igmb_desktop": 10, "igmb_mobile": 0} | overrides
    )


def make_seller_segment(**overrides) -> dict:
    defaults = {
        "seller_id": 1,
        "beg_dt": date(2020, 1, 1),
        "end_dt": date(2099, 12, 31),
        "group_cd": 36,
        "segment_cd": 1,
    }
    return defaults | overrides


def make_seller(
    user_id: int, site_id: int | None = 0, designation_id: int | None = 1
) -> dict:
    return {"user_id": user_id, "site_id": site_id, "designation_id": designation_id}


def make_publisher(publisher_id: int, company_name: str | None) -> dict:
    return {"publisher_id": publisher_id, "company_name": company_name}


def label(
    publisher_id: int | None,
    bm: str | None,
    sub_bm: str | None = None,
    load_dt: date = DEFAULT_DATE,
) -> dict:
    return {
        "publisher_id": publisher_id,
        "bm": bm,
        "sub_bm": sub_bm,
        "load_dt": load_dt,
    }


def _make_fact_row(date_column: str, overrides: dict) -> dict:
    """Build a fact row, defaulting to program 1, publisher 7 and a load date equal to the event date."""
    row = {date_column: DEFAULT_DATE, "program_id": 1, "publisher_id": 7} | overrides
    return {"load_dt": row[date_column] or DEFAULT_DATE} | row


def calendar(
    first: date = date(2024, 1, 1), last: date = date(2025, 12, 31)
) -> list[dict]:
    rows = []
    for day in Period(first, last).days():
        quarter = day.year * 4 + (day.month - 1) // 3
        quarter_start, next_quarter_start = (
            date(q // 4, q % 4 * 3 + 1, 1) for q in (quarter, quarter + 1)
        )
        rows.append(
            {
                "cal_dt": day,
                "qtr_id": quarter,
                "qtr_beg_dt": quarter_start,
                "qtr_end_dt": next_quarter_start - timedelta(1),
                "retail_week_beg_dt": day - timedelta(day.isoweekday() % 7),
            }
        )
    return rows


MARKETS = [
    {"market": market, "program_id": program}
    for market, program in [
        ("ES", 1),
        ("FR", 2),
        ("UK", 4),
        ("FRITES", 1),
        ("FRITES", 2),
    ]
]


def write_table(path: Path, table: str, rows: Iterable[dict]) -> None:
    schema = to_arrow_schema(INPUT_SCHEMAS[table])
    decimal_cols = [field.name for field in schema if pa.types.is_decimal(field.type)]
    cast_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_cols
            if row[name] is not None
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(cast_rows, schema), path)


def write_warehouse(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all ten input tables. Omitted tables are empty, except the calendar and markets, which have defaults."""
    tables = {"retail_calendar": calendar(), "markets": MARKETS} | tables
    assert set(tables) <= set(INPUT_SCHEMAS)
    for name in INPUT_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(expand_sql_includes(statement)).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that ``df`` has the same columns and rows as the DuckDB query result, and return the row count."""
    cursor = connect_duckdb(data_dir).execute(expand_sql_includes(statement))
    assert df.columns == [column[0] for column in cursor.description]
    expected = cursor.fetchall()
    assert_same_rows(df.collect(), expected)
    return len(expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
