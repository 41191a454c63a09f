"""Profile the columns of any table in a single pass, without knowing its schema in advance."""

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    timestamp_seconds,
    to_json,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from forgelake.functions.time import SECONDS_PER_DAY

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_data_dictionary(tables_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ``profile_columns`` output of each table, tagged with its ``table_name``."""
    profiles = (
        profile_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables_by_name.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column or struct field with its null count, approximate distinct count and value range.

    Reports the min and max of integers, timestamps and dates, and the max length of strings.
    All statistics except the distinct count are exact. Each task emits a single fixed-size row.
    """
    column_stats = (
        _build_column_stats(*leaf) for leaf in _iter_leaf_fields(df.schema, ())
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def _iter_leaf_fields(
    schema: StructType, path: tuple[str, ...]
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, (*path, field.name))
        else:
            yield (*path, field.name), field.dataType


def _build_column_stats(path: tuple[str, ...], data_type: DataType) -> Column:
    column = col(".".join("`" + name.replace("`", "``") + "`" for name in path))
    int_value = (column if isinstance(data_type, IntegralType) else lit(None)).cast(
        "bigint"
    )
    length = (
        F.length(column) if isinstance(data_type, StringType) else lit(None).cast("int")
    )
    hashable = (
        to_json(column)
        if isinstance(data_type, ArrayType | MapType | VariantType)
        else column
    )
    sketch = hll_sketch_agg(
        when(column.isNotNull(), xxhash64(hashable)), _HLL_LG_CONFIG_K
    )
    return struct(
        lit(".".join(path)).alias("column_name"),
        count("*").alias("row_count"),
        count_if(column.isNull()).alias("null_rows"),
        hll_sketch_estimate(sketch).alias("distinct_estimate"),
        F.min(int_value).alias("min_number"),
        F.max(int_value).alias("max_number"),
        F.min(_to_utc_timestamp(column, data_type)).alias("min_time"),
        F.max(_to_utc_timestamp(column, data_type)).alias("max_time"),
        F.max(length).alias("max_length"),
    )


def _to_utc_timestamp(column: Column, data_type: DataType) -> Column:
    """Convert a temporal column to a timestamp, treating values without a time zone as UTC. Other types yield null."""
    if isinstance(data_type, DateType):
        return timestamp_seconds(unix_date(column).cast("bigint") * SECONDS_PER_DAY)
    if isinstance(data_type, TimestampNTZType):
        return concat(column.cast("string"), lit("Z")).cast("timestamp")
    return (
        column if isinstance(data_type, TimestampType) else lit(None).cast("timestamp")
    )
