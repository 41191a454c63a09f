"""Trial runs of the streaming jobs.

Each replays a lake's rows into a scratch warehouse in arrival order, stops and resumes the job between batches,
and returns the job's output.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forgelake import defaults
from forgelake.model import cleansing, tables
from forgelake.sources.lake import open_lake
from forgelake.sources.replay import (
    create_unpartitioned_source_table,
    create_raw_source_table,
    replay,
)
from forgelake.storage.warehouse import Warehouse
from forgelake.streaming import (
    actors,
    daily_metrics,
    fork_matches,
    hourly_activity,
    sessions,
)
from forgelake.streaming.silver import load_silver, reprocess_quarantine

# A run time earlier than the latest events, simulating a job with an incorrect clock or parameter.
STALE_RUN_TIME = defaults.RUN_TIME - timedelta(days=4)


def silver_build(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = defaults.RUN_TIME,
    batches: int = 2,
) -> DataFrame:
    """Stream the lake's raw deliveries into a copy of its typed event table and return the result."""
    lake = open_lake(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.table(tables.EVENTS).append(lake.events)
    _replay_silver_load(warehouse, lake.deliveries, run_time, batches)
    return warehouse.read(tables.EVENTS)


def silver_quarantine(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = defaults.RUN_TIME,
    batches: int = 2,
) -> DataFrame:
    """Cleanse the raw deliveries and return the quarantined rows, with the checked columns parsed from ``raw``."""
    warehouse = Warehouse.scratch(spark)
    _replay_silver_load(
        warehouse, open_lake(spark, data_dir).deliveries, run_time, batches
    )
    checked_columns = ("event_id", "created_at", "repo_id")
    rejected_df = cleansing.from_quarantine(
        warehouse.read(tables.QUARANTINE), *checked_columns
    )
    return rejected_df.select("dq_reason", "_ingest_file", *checked_columns, "raw")


def quarantine_readmission(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime = STALE_RUN_TIME,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Return the events quarantined as future-dated at ``loaded_at`` and accepted on reprocessing at ``run_time``."""
    warehouse = Warehouse.scratch(spark)
    _replay_silver_load(
        warehouse, open_lake(spark, data_dir).deliveries, loaded_at, batches=1
    )
    reprocess_quarantine(warehouse, run_time)
    _, recovered_df = cleansing.split_valid_and_rejected(
        cleansing.tag_dq_violations(warehouse.read(tables.EVENTS), loaded_at)
    )
    return recovered_df.drop("dq_reason")


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = defaults.RUN_TIME,
    batches: int = 3,
) -> DataFrame:
    """Replay the raw deliveries and return event counts per hour and type."""
    deliveries = open_lake(spark, data_dir).deliveries.drop("actor", "org", "payload")
    warehouse = _replay_stream(
        partial(hourly_activity.follow_hourly_activity, run_time=run_time),
        deliveries,
        batches,
    )
    return warehouse.read(hourly_activity.HOURLY_ACTIVITY).drop("batch_id")


def stream_repo_daily_metrics(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay the typed events and return the main measures of the daily fact table."""
    events = open_lake(spark, data_dir).events.select(
        *daily_metrics.INPUT_COLUMNS, "_ingest_ts"
    )
    metrics_df = _replay_stream(
        daily_metrics.follow_daily_metrics, events, batches
    ).read(daily_metrics.DAILY_METRICS)
    return metrics_df.drop(
        "date_key", "prs_opened", "prs_merged", "issues_opened", "releases"
    )


def stream_dim_actor(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Replay the typed events and return the actor dimension."""
    events = open_lake(spark, data_dir).events.select(
        *actors.INPUT_COLUMNS, "_ingest_ts"
    )
    warehouse = _replay_stream(actors.follow_actors, events, batches)
    actors.ACTOR_UPSERTS.fold(warehouse)
    return warehouse.read(actors.ACTOR_UPSERTS.folded).drop("as_of")


def stream_actor_sessions(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay the typed events and return each human actor's sessions, including open ones."""
    events = open_lake(spark, data_dir).events.select(
        *sessions.INPUT_COLUMNS, "_ingest_ts"
    )
    warehouse = _replay_stream(sessions.follow_sessions, events, batches)
    sessions.SESSION_UPSERTS.fold(warehouse)
    return warehouse.read(sessions.SESSION_UPSERTS.folded).drop("version")


def stream_fork_to_pull_request(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Replay the typed events and match forks to pull requests opened within a week, by actor and repository."""
    events = open_lake(spark, data_dir).events.select(
        *fork_matches.INPUT_COLUMNS, "_ingest_ts"
    )
    return (
        _replay_stream(fork_matches.follow_fork_matches, events, batches)
        .read(fork_matches.FORK_MATCHES)
        .drop("batch_id")
    )


def _replay_silver_load(
    warehouse: Warehouse, deliveries: DataFrame, run_time: datetime, batches: int
) -> None:
    replay(
        deliveries,
        create_raw_source_table(warehouse, deliveries),
        partial(load_silver, warehouse, run_time),
        batches,
    )


def _replay_stream(
    job: Callable[[Warehouse, DataFrame], None], rows: DataFrame, batches: int
) -> Warehouse:
    warehouse = Warehouse.scratch(rows.sparkSession)
    source_table = create_unpartitioned_source_table(warehouse, rows)
    replay(rows, source_table, lambda: job(warehouse, source_table.stream()), batches)
    return warehouse
