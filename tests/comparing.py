"""Helpers to compare Spark results with expected rows or with DuckDB results over the same Parquet files."""

import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from forgelake.storage.warehouse import Warehouse


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or selected columns as tuples, sorted with nulls first. Timestamps are in UTC."""
    return sorted(_to_rows(df.select(*columns or "*").toArrow()), key=_key)


def collect_values(df: DataFrame, column: str) -> list:
    """Collect the values of one column, sorted with nulls first."""
    return [value for (value,) in collect_rows(df, column)]


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` over an export in DuckDB and return the rows."""
    return _to_rows(_run_sql(sql, data_dir))


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the SQL result. Doubles are compared with a tolerance."""
    actual = df.toArrow()
    expected = _run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    ordered_rows = (
        rows if ordered else sorted(rows, key=_key)
        for rows in map(_to_rows, (actual, expected))
    )
    for got, wanted in zip(*ordered_rows, strict=True):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


@contextmanager
def counting_written_rows(warehouse: Warehouse) -> Iterator[Counter[str]]:
    """Count rows per table in the files the block adds to a local warehouse. The counter is populated on exit."""
    warehouse_dir = Path(warehouse.folder.path.removeprefix("file:"))
    row_counts = Counter()
    existing_files = set(warehouse_dir.rglob("*.parquet"))
    yield row_counts
    for file in set(warehouse_dir.rglob("*.parquet")) - existing_files:
        row_counts[file.relative_to(warehouse_dir).parts[1]] += pq.read_metadata(
            file
        ).num_rows


@contextmanager
def counting_scratch_bytes(spark: SparkSession) -> Iterator[Counter[str]]:
    """On exit, count the bytes the block left in shuffle files (``shuffles``) and checkpoint tables (``tables``)."""

    def list_scratch_files() -> set[tuple[str, str]]:
        categories = ("shuffles", "spark.local.dir", ".data"), (
            "tables",
            "spark.checkpoint.dir",
            ".parquet",
        )
        return {
            (category, os.path.join(dirpath, filename))
            for category, conf_key, suffix in categories
            for dirpath, _, filenames in os.walk(spark.conf.get(conf_key))
            for filename in filenames
            if filename.endswith(suffix)
        }

    existing_files = list_scratch_files()
    byte_counts = Counter()
    yield byte_counts
    for category, file in list_scratch_files() - existing_files:
        with suppress(FileNotFoundError):
            byte_counts[category] += os.path.getsize(file)


def _run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.sql(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _key(row: tuple) -> list:
    return [
        (value is not None, round(value, 9) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
