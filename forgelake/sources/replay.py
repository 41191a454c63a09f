"""Replay stored rows to a streaming job in ingestion order, to rebuild its tables or test it on historical data."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from forgelake.model.tables import RAW_EVENTS
from forgelake.storage.schema import TableSpec
from forgelake.storage.table import Table
from forgelake.storage.warehouse import Warehouse


def split_by_ingest_time(df: DataFrame, parts: int) -> list[DataFrame]:
    """Split ``df`` into up to ``parts`` consecutive ``_ingest_ts`` ranges. Rows with equal timestamps stay together."""
    ingest_ts = col("_ingest_ts")
    ingest_times = df.select(unix_micros(ingest_ts).alias("micros")).distinct()
    quantiles = [(i + 1) / parts for i in range(parts)]
    upper_bounds = (
        ingest_times.agg(percentile_approx("micros", quantiles)).first()[0] or []
    )
    batches, remaining = [], df
    for upper_bound in sorted(set(upper_bounds))[:-1]:
        batches.append(
            remaining.filter(ingest_ts <= timestamp_micros(lit(upper_bound)))
        )
        remaining = df.filter(ingest_ts > timestamp_micros(lit(upper_bound)))
    return [*batches, remaining]


def replay(
    df: DataFrame, source_table: Table, run_stream: Callable[[], None], parts: int
) -> None:
    """Append ``df`` to ``source_table`` in batches, calling ``run_stream`` after each to resume the stream over it."""
    for batch in split_by_ingest_time(df, parts):
        source_table.append(batch, rebalance=False)
        run_stream()


def create_raw_source_table(warehouse: Warehouse, raw_df: DataFrame) -> Table:
    """Create the raw table of a new warehouse with the schema of ``raw_df``."""
    return warehouse.table(replace(RAW_EVENTS, columns=dict(raw_df.dtypes)))


def create_unpartitioned_source_table(warehouse: Warehouse, df: DataFrame) -> Table:
    """Create an unpartitioned table with the schema of ``df``, for a job that accepts any input stream."""
    return warehouse.table(TableSpec("live", "replayed", dict(df.dtypes)))
