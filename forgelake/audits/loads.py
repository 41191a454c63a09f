"""Reconcile raw deliveries: their source files, their load outcomes, and which are missing from the event table.

Deliveries are aggregated by id before the join to the event table, so duplicate or null ids cannot skew it.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from forgelake.functions.numbers import total
from forgelake.model import cleansing
from forgelake.model.tables import RAW_FIELDS
from forgelake.operators.skew import skew_safe_join
from forgelake.sources.raw_schema import get_raw_table
from forgelake.storage.warehouse import Warehouse

# Columns compared to detect conflicts between duplicates of an event.
_CONTENT_COLUMNS = (
    "type",
    "actor_id",
    "actor_login",
    "repo_id",
    "repo_name",
    "org_id",
    "org_login",
    "payload",
    "created_at",
)


def count_rows_per_file(deliveries: DataFrame) -> DataFrame:
    """Count rows per source file to help detect partial or duplicate loads."""
    return _count_by(deliveries, "_ingest_file")


def count_rows_per_file_and_layer(
    deliveries: DataFrame, events: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Count bronze, silver and quarantined rows per source file."""
    layers = {
        "bronze_rows": deliveries,
        "silver_rows": events,
        "quarantined_rows": quarantine,
    }
    tagged_dfs = (
        df.select("_ingest_file", lit(layer).alias("layer"))
        for layer, df in layers.items()
    )
    counts = (count_if(col("layer") == layer).alias(layer) for layer in layers)
    return (
        reduce(DataFrame.unionByName, tagged_dfs).groupBy("_ingest_file").agg(*counts)
    )


def summarize_field_usage(warehouse: Warehouse) -> DataFrame:
    """Return each raw table field with the date of the first file that contained it and its non-null row count."""
    raw_df = get_raw_table(warehouse).read()
    non_null_counts = (
        struct(lit(name).alias("column_name"), count(name).alias("filled_rows"))
        for name in raw_df.columns
    )
    column_stats = raw_df.agg(array(*non_null_counts).alias("columns")).select(
        inline("columns")
    )
    return (
        warehouse.read(RAW_FIELDS).join(column_stats, "column_name").drop("column_name")
    )


def quarantine_reasons(rejected: DataFrame) -> DataFrame:
    """Count rejected deliveries per reason."""
    return _count_by(rejected, "dq_reason")


def find_missing_events(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """Return deliveries whose id is null or not in the event table, with their row counts per file."""
    delivery_counts = (
        cleansing.unnest(deliveries)
        .groupBy("id", "created_at", "_ingest_file")
        .agg(count("*").alias("copies"))
    )
    return skew_safe_join(
        delivery_counts, events.select(col("event_id").alias("id")), "id", "left_anti"
    )


def count_missing_events(
    deliveries: DataFrame, events: DataFrame, run_time: datetime
) -> DataFrame:
    """Count deliveries whose id is missing from the event table, and those that would still be missing after a load.

    The second count covers ids with no valid delivery, so it can be nonzero after a successful load.
    """
    missing = _get_load_status_by_id(deliveries, events, run_time).filter(
        col("event_id").isNotNull() & ~col("is_stored")
    )
    return missing.agg(
        total("rows").alias("missing_before"),
        total(when(col("valid_rows") == 0, col("rows"))).alias("still_missing"),
    )


def reconcile_layers(
    deliveries: DataFrame, events: DataFrame, run_time: datetime
) -> DataFrame:
    """Return one row counting ``deliveries`` by load outcome: quarantined, already stored, duplicate or inserted."""
    is_new = ~col("is_stored") & (col("valid_rows") > 0)
    return (
        _get_load_status_by_id(deliveries, events, run_time)
        .agg(
            total("rows").alias("bronze_rows"),
            total(col("rows") - col("valid_rows")).alias("quarantined"),
            total(when(col("is_stored"), col("valid_rows"))).alias("already_stored"),
            total(when(is_new, col("valid_rows") - 1)).alias("repeats_dropped"),
            count_if(is_new).alias("inserted"),
        )
        .withColumn("silver_before", events.agg(count("*")).scalar())
        .withColumn("silver_after", col("silver_before") + col("inserted"))
    )


def find_redelivery_conflicts(deliveries: DataFrame) -> DataFrame:
    """Return ids that were delivered more than once. ``variants`` above 1 means the duplicates conflict.

    Duplicates are compared by a SHA-256 digest of their content to avoid shuffling payloads. Duplicate ids are found
    first so that the two distinct counts are skipped for all other ids.
    """
    digest = unhex(sha2(to_json(struct(*_CONTENT_COLUMNS)), 256))
    hashed_deliveries = cleansing.unnest(deliveries).select(
        "id", "_ingest_file", "_ingest_ts", digest.alias("digest")
    )
    duplicate_ids = (
        hashed_deliveries.groupBy("id").count().filter(col("count") > 1).select("id")
    )
    return (
        skew_safe_join(
            hashed_deliveries.groupBy(*hashed_deliveries.columns).count(),
            duplicate_ids,
            "id",
        )
        .groupBy("id")
        .agg(
            F.sum("count").alias("deliveries"),
            count_distinct("_ingest_file").alias("files"),
            count_distinct("digest").alias("variants"),
            F.min("_ingest_ts").alias("first_ingest_ts"),
            F.max("_ingest_ts").alias("last_ingest_ts"),
        )
    )


def _get_load_status_by_id(
    deliveries: DataFrame, events: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the ``rows`` and ``valid_rows`` counts and an ``is_stored`` flag for each delivered id."""
    return (
        cleansing.tag_dq_violations(cleansing.flatten(deliveries), run_time)
        .groupBy("event_id")
        .agg(
            count("*").alias("rows"),
            count_if(col("dq_reason").isNull()).alias("valid_rows"),
        )
        .join(
            events.select("event_id", lit(True).alias("is_stored")), "event_id", "left"
        )
        .fillna({"is_stored": False})
    )


def _count_by(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(count("*").alias("c")).orderBy(column)
