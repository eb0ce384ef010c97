"""Helpers for running reference SQL on Parquet tables and comparing results regardless of row order."""

import math
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from loadcast.sources.tables import SOURCE_TABLES


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, with a float tolerance to allow for summation order."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert left == right or all(
            map(_close, left.values(), right.values())
        ), f"{left} is not {right}"


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns as sorted tuples for comparison with literals, with ISO date strings and rounded floats."""
    rows = [tuple(map(_round_if_float, row)) for row in df.select(*columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def all_values(df: DataFrame) -> list[tuple]:
    """Collect all columns using :func:`values`."""
    return values(df, *df.columns)


def _round_if_float(value: object) -> object:
    if isinstance(value, date):
        return str(value).removesuffix(" 00:00:00")
    return round(value, 6) if isinstance(value, float) else value


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(column.name, str(column.type)) for column in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    return table.sort_by(
        [(column.name, "ascending") for column in sort_columns]
    ).to_pylist()


def _close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
