"""Table definitions and write-time schema and constraint validation, which Parquet itself does not provide."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, raise_error, when


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and physical layout.

    Attributes:
        layer: The warehouse layer that contains the table.
        name: The table's name within its layer.
        columns: Column names and their SQL types, in read order.
        required: Non-nullable columns.
        partition_by: Partition columns, whose values name the table's subdirectories.
        cluster_by: Column by which each file is sorted, so that a filter on it skips most row groups.
        bucket_by: Column by which rows are hash-bucketed, so that a join on it does not shuffle the table.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: str | None = None
    bucket_by: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, for ``CREATE TABLE`` and Spark's readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())


class WriteRefused(ValueError):
    """A write failed validation, and the table is unchanged."""


class SchemaMismatch(WriteRefused):
    """The DataFrame's column names or types do not match the table schema."""


class NullViolation(WriteRefused):
    """A row has null in a required column."""


class OutOfRange(WriteRefused):
    """A row lies outside the partitions that the write set out to replace."""


_ROW_CONSTRAINT_ERRORS = {
    error_type.__name__: error_type for error_type in (NullViolation, OutOfRange)
}
_VIOLATION_PATTERN = re.compile(
    rf"USER_RAISED_EXCEPTION\] ({'|'.join(_ROW_CONSTRAINT_ERRORS)}) in column (\w+)"
)


def validate_schema(df: DataFrame, expected: Mapping[str, str], table: str) -> None:
    """Raise ``SchemaMismatch`` unless ``df`` has exactly the expected columns and types, in any order."""
    if sorted(df.dtypes) != sorted(expected.items()):
        missing = [column for column in expected.items() if column not in df.dtypes]
        unexpected = [
            (name, dtype) for name, dtype in df.dtypes if expected.get(name) != dtype
        ]
        duplicates = sorted({name for name in df.columns if df.columns.count(name) > 1})
        raise SchemaMismatch(
            f"{table}: missing {missing}, unexpected {unexpected}, repeated {duplicates}"
        )


def enforce_constraint(
    df: DataFrame, column: str, condition: Column, error_type: type[WriteRefused]
) -> DataFrame:
    """Add a check that fails any job over the returned DataFrame if ``condition`` is not true for a row.

    The check is evaluated during the write, so it needs no second pass, and a failed job commits nothing.
    """
    error_expr = raise_error(lit(f"{error_type.__name__} in column {column}"))
    return df.withColumn(column, when(condition, col(column)).otherwise(error_expr))


@contextmanager
def refusing_broken_rows(table: str) -> Iterator[None]:
    """Re-raise a job failure caused by ``enforce_constraint`` as the corresponding ``WriteRefused``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        violation = _VIOLATION_PATTERN.search(str(error))
        if violation is None:
            raise
        error_type = _ROW_CONSTRAINT_ERRORS[violation[1]]
        raise error_type(
            f"{table}, column {violation[2]}: {error_type.__doc__}"
        ) from error
