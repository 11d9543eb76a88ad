"""Helpers for building test inputs and comparing results. All timestamps are naive datetimes in UTC."""

import math
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from eventsieve import schema

SCHEMAS = {
    "event_log": schema.EVENT_LOG,
    "event_lines": schema.EVENT_LINES,
    "uploads": schema.UPLOADS,
    "stored_sessions": schema.SESSIONS,
    "user_reviews": schema.USER_REVIEWS,
    "allowed_event_types": schema.ALLOWED_EVENT_TYPES,
}
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
}

BASE_TIME = datetime(2025, 3, 3)


def time_at(**offset) -> datetime:
    """Return ``BASE_TIME`` plus the given offset."""
    return BASE_TIME + timedelta(**offset)


def make_json_record(
    user="7", time='"2025-03-04T05:06:07Z"', kind='"view"', extra=""
) -> str:
    """Build a record string from JSON-encoded field values."""
    return f'{{"user_id":{user},"event_time":{time},"event_type":{kind}{extra}}}'


def write_parquet(path: Path, schema_ddl: str, data) -> None:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, schema_ddl.split(","))
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row, strict=True)) for row in data],
            arrow_schema,
        ),
        path,
    )


def write_tables(output_dir: Path, **tables) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    for name, schema_ddl in SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", schema_ddl, tables.get(name, []))
    return str(output_dir)


@cache
def read_table(data_dir: str, name: str) -> list[tuple]:
    return _to_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))


def rows(df) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return _to_tuples(df.toArrow())


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match as multisets, with a 1e-9 float tolerance. ``actual`` may be a DataFrame."""
    actual = sorted(actual if isinstance(actual, list) else rows(actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!r} != {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
