"""Predefined queries that run individual steps of the event model on a lake."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forgelake import defaults
from forgelake.model import cleansing, dimensions
from forgelake.operators.dedupe import deduplicate
from forgelake.sources.lake import open_lake


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw events into typed rows with a bot flag, without validating them."""
    return cleansing.flatten(open_lake(spark, data_dir).deliveries)


def flatten_text_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw events whose nested fields are JSON strings or missing, to the same schema as ``flatten_events``."""
    return cleansing.flatten(open_lake(spark, data_dir).text_deliveries)


def quality_tags(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Return each raw event's checked columns and the first data quality rule it violates, if any."""
    tagged = cleansing.tag_dq_violations(
        cleansing.flatten(open_lake(spark, data_dir).deliveries), run_time
    )
    return tagged.select(
        "event_id", "created_at", "repo_id", "_ingest_file", "dq_reason"
    )


def dedupe_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw events by id, keeping the earliest ingested row, valid or not. Null ids form a single group."""
    columns = (
        "id",
        "type",
        "created_at",
        "actor_id",
        "repo_id",
        "repo_name",
        "payload",
    )
    raw_events = cleansing.unnest(open_lake(spark, data_dir).deliveries).select(
        *columns, "_ingest_file", "_ingest_ts"
    )
    return deduplicate(raw_events, "id", cleansing.ARRIVAL_ORDER)


def date_range_scan(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.REFRESH_START,
    end: date = defaults.REFRESH_END,
) -> DataFrame:
    """Return typed events from ``start`` to ``end`` inclusive. In a warehouse, other date partitions are pruned."""
    return open_lake(spark, data_dir).events.filter(
        col("event_date").between(start, end)
    )


def repo_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's latest name, owner and language, and its first and last seen timestamps."""
    return dimensions.get_latest_repo_states(open_lake(spark, data_dir).events)


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each repository from the stored SCD history."""
    columns = ("repo_sk", "repo_name", "owner", "language", "effective_from")
    return dimensions.REPO_SCD_SPEC.current(
        open_lake(spark, data_dir).repo_versions, *columns
    )
