"""Ingest each line of the landing files into the raw table exactly once, with lineage and schema evolution."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_keys,
    timestamp_micros,
    unix_micros,
)

from forgelake.functions.time import utc_date
from forgelake.model.tables import RAW_EVENTS
from forgelake.sources.landing import file_date, parse_lines, stream_lines
from forgelake.sources.raw_schema import evolve_schema
from forgelake.storage.table import Table
from forgelake.storage.warehouse import Warehouse
from forgelake.streaming.runner import process_available_batches


def load_bronze(warehouse: Warehouse, landing: str) -> None:
    """Append new files from the landing folder to the raw table.

    New fields are detected in the batch where they first appear, so they require no restart and lose no values, and
    each file is decompressed and parsed once. All fields are stored as strings, without validation.
    """
    lines = stream_lines(warehouse.spark, landing)
    process_available_batches(
        lines,
        warehouse.progress("bronze"),
        partial(_append_lines, warehouse, warehouse.table(RAW_EVENTS)),
    )


def _append_lines(
    warehouse: Warehouse, raw: Table, lines: DataFrame, _batch_id: int
) -> None:
    files_df = lines.select(
        "file_path", "file_size", unix_micros("_ingest_ts").alias("micros")
    ).distinct()
    total_bytes, max_file_bytes, ingest_micros = files_df.agg(
        F.sum("file_size"), F.max("file_size"), F.max("micros")
    ).first()
    if ingest_micros is None:
        return
    parsed_df = parse_lines(lines, total_bytes, max_file_bytes).persist()
    try:
        _append_records(warehouse, raw, parsed_df, timestamp_micros(lit(ingest_micros)))
    finally:
        parsed_df.unpersist()


def _append_records(
    warehouse: Warehouse, raw: Table, parsed_df: DataFrame, ingest_ts: Column
) -> None:
    fields = evolve_schema(warehouse, _first_seen_dates(parsed_df))
    column_to_field = {"id": "id", "payload": "payload"} | {
        field.column_name: name for name, field in fields.items()
    }
    raw_df = parsed_df.select(
        *(
            col("fields")[name].alias(column)
            for column, name in column_to_field.items()
        ),
        "_corrupt_record",
        "_ingest_file",
        "_ingest_ts",
        utc_date(ingest_ts).alias("_ingest_date"),
    )

    # A replayed batch keeps its ingest timestamp, which identifies rows already written by an interrupted attempt.
    existing_df = raw.read().filter(
        (col("_ingest_date") == utc_date(ingest_ts)) & (col("_ingest_ts") == ingest_ts)
    )
    raw.append(
        (
            raw_df
            if existing_df.isEmpty()
            else raw_df.exceptAll(existing_df.select(*raw_df.columns))
        ),
        rebalance=False,
    )


def _first_seen_dates(parsed_df: DataFrame) -> dict:
    """Return the earliest file date for each field. Collects only one row per table column."""
    dated_df = parsed_df.select(file_date("_ingest_file").alias("day"), "fields")
    first_seen_df = (
        dated_df.select("day", explode(map_keys("fields")).alias("field"))
        .groupBy("field")
        .agg(F.min("day"))
    )
    return dict(first_seen_df.collect())
