"""Test helpers for building raw rows and comparing results."""

import json
import math
from collections.abc import Iterable
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fundlake.definitions import build_definition_sql, definitions, resolve_dependencies
from fundlake.operators.frames import from_rows
from fundlake.sources.raw import RAW_SCHEMA, RAW_TABLES

LOADED_AT = datetime(2024, 1, 1)

# A payload (dict, string or None), optionally paired with its load timestamp.
RawRow = dict | str | None | tuple[dict | str | None, datetime]


def make_raw_rows(rows: Iterable[RawRow]) -> list[tuple[str | None, datetime]]:
    timestamped_rows = (
        row if isinstance(row, tuple) else (row, LOADED_AT) for row in rows
    )
    return [
        (json.dumps(payload) if isinstance(payload, dict) else payload, loaded_at)
        for payload, loaded_at in timestamped_rows
    ]


def make_raw_frame(spark: SparkSession, *rows: RawRow) -> DataFrame:
    return from_rows(spark, make_raw_rows(rows), RAW_SCHEMA)


def make_raw_frames(
    spark: SparkSession, **tables: Iterable[RawRow]
) -> dict[str, DataFrame]:
    """Create a DataFrame for every raw table. Unspecified tables are empty."""
    return {
        table: make_raw_frame(spark, *tables.get(table, ())) for table in RAW_TABLES
    }


def write_raw_file(path: Path, rows: Iterable[RawRow]) -> None:
    schema = pa.schema([("payload", pa.string()), ("loaded_at", pa.timestamp("us"))])
    records = [dict(zip(schema.names, row, strict=True)) for row in make_raw_rows(rows)]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_raw_tables(folder: Path, **tables: Iterable[RawRow]) -> str:
    """Write every raw table to ``folder`` as Parquet. Unspecified tables are empty."""
    for table in RAW_TABLES:
        write_raw_file(folder / f"{table}.parquet", tables.get(table, ()))
    return str(folder)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions (default: all columns) as sorted tuples."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_rows(selected_df)), key=_sort_key
    )


@cache
def _connect_duckdb(folder: str):
    connection = duckdb.connect()
    for table in RAW_TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


def query_raw_tables(folder: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against the raw tables in ``folder`` and return its rows."""
    result = _connect_duckdb(folder).sql(statement)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def query_reference_rows(
    folder: str, name: str, loaded_before: str | None = None
) -> list[dict]:
    """Run a reference SQL definition against the raw tables in ``folder`` and return its rows."""
    if loaded_before:
        return query_raw_tables(folder, build_definition_sql(name, loaded_before))
    for dependency in resolve_dependencies(f"FROM {name}"):
        _connect_duckdb(folder).execute(
            f"CREATE TABLE IF NOT EXISTS {dependency} AS\n{definitions()[dependency]}"
        )
    return query_raw_tables(folder, f"FROM {name}")


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match in any order, with a rounding tolerance for doubles only."""
    actual_rows, expected_rows = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    if not actual_rows:
        return
    assert (
        actual_rows[0].keys() == expected_rows[0].keys()
    ), f"{list(actual_rows[0])} instead of {list(expected_rows[0])}"
    double_columns = {
        name
        for row in actual_rows
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual_rows[0], key=lambda name: name in double_columns)

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: _sort_key(row[name] for name in columns))

    for actual_row, expected_row in zip(
        sort_rows(actual_rows), sort_rows(expected_rows), strict=True
    ):
        mismatched = [
            name
            for name in columns
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ:\n   got {actual_row}\nwanted {expected_row}"


def _sort_key(values: Iterable) -> list:
    return [(False, 0) if value is None else (True, value) for value in values]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-15)
    return actual == expected
