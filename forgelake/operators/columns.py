"""Add columns to a DataFrame."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import StructType

from forgelake.functions.json import extract_json_fields
from forgelake.functions.numbers import parse_integer


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row, even if later steps filter or join on it.

    Predicate pushdown inlines a projected expression into every pushed filter, which would parse a payload two or
    three times. Spark does not push a filter through the generator that produces the filtered column.
    """
    return df.withColumn(name, explode(array(value)))


def text_column(df: DataFrame, name: str) -> Column:
    """Return a top-level column cast to string, or null if ``df`` has no such column."""
    return (col(name) if name in df.columns else lit(None)).cast("string")


def extract_nested_fields(
    df: DataFrame, parent: str, fields: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Extract fields of ``parent`` into top-level columns. ``parent`` may be a struct, a JSON string or missing.

    ``fields`` maps each output column to a field name and type: ``string``, ``int`` or ``bigint``. Fields that are
    missing or cannot be converted become null. A JSON string is parsed once for all fields.
    """
    parent_type = df.schema[parent].dataType if parent in df.columns else None
    if isinstance(parent_type, StructType):
        source_types = {
            field.name: field.dataType.simpleString() for field in parent_type
        }
        df = df.withColumn("_parent", col(parent))
    elif parent_type is not None:
        source_types = {name: "string" for name, _ in fields.values()}
        df = df.withColumn(
            "_parent", extract_json_fields(text_column(df, parent), *source_types)
        )
    else:
        source_types = {}

    def cast_field(name: str, data_type: str) -> Column:
        if name not in source_types:
            return lit(None).cast(data_type)
        value = col("_parent")[name]
        return (
            value.cast(data_type)
            if data_type in ("string", source_types[name])
            else parse_integer(value.cast("string"), data_type)
        )

    return df.withColumns(
        {column: cast_field(*field) for column, field in fields.items()}
    ).drop("_parent")
