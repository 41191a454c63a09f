"""Dry runs of the star-schema jobs. Each reads a lake, writes to a scratch warehouse and returns the result."""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, count_if, lit, row_number

from forgelake import defaults
from forgelake.audits import star_schema
from forgelake.functions.time import as_utc
from forgelake.model import tables
from forgelake.model.dimensions import get_latest_repo_states
from forgelake.plans import gold
from forgelake.plans.incremental import update_gold
from forgelake.plans.rollback import loaded_on, roll_back_load
from forgelake.session import run_concurrently
from forgelake.sources.lake import open_lake
from forgelake.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Ingestion cutoffs of the earlier runs, for the queries that simulate successive runs.
EARLIER_MERGES = (datetime(2026, 6, 1, tzinfo=UTC), datetime(2026, 7, 1, tzinfo=UTC))
EARLIER_FACT_LOAD = datetime(2026, 7, 8, 12, tzinfo=UTC)


def dim_date(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.CALENDAR_START,
    end: date = defaults.CALENDAR_END,
    day: date = defaults.CHECK_DAY,
) -> DataFrame:
    """Build the date dimension and return it with daily event counts. ``day`` is looked up as a sanity check."""
    warehouse = Warehouse.scratch(spark)
    gold.rebuild_calendar(warehouse, start, end)
    calendar = warehouse.read(tables.DIM_DATE)
    day_row = star_schema.get_calendar_day(calendar, day).first()
    if day_row is None and start <= day <= end:
        raise RuntimeError(f"The stored calendar lacks {day}")
    log.info("Calendar check: %s", day_row)
    daily_counts = (
        open_lake(spark, data_dir)
        .events.groupBy(col("event_date").alias("date"))
        .count()
    )
    return calendar.join(daily_counts, "date", "left").select(
        *calendar.columns, coalesce("count", lit(0)).alias("events")
    )


def dim_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the actor dimension: latest login and bot flag, first and last seen dates."""
    warehouse = Warehouse.scratch(spark)
    gold.rebuild_actors(warehouse, open_lake(spark, data_dir).events)
    return warehouse.read(tables.DIM_ACTOR)


def dim_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the event type dimension, sorted by event type."""
    warehouse = Warehouse.scratch(spark)
    gold.rebuild_event_types(warehouse, open_lake(spark, data_dir).events)
    return warehouse.read(tables.DIM_EVENT_TYPE).orderBy("event_type")


def dim_repo_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's repository history after one SCD2 merge. ``stored_sk`` is null for newly inserted versions."""
    lake = open_lake(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.table(tables.DIM_REPO).replace(lake.repo_versions)
    gold.merge_repo_versions(warehouse, get_latest_repo_states(lake.events))
    existing_keys = lake.repo_versions.select(
        "repo_sk", col("repo_sk").alias("stored_sk")
    )
    return _reorder_version_columns(
        "stored_sk",
        warehouse.read(tables.DIM_REPO).join(existing_keys, "repo_sk", "left"),
    )


def dim_repo_successive_runs(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[datetime] = EARLIER_MERGES,
) -> DataFrame:
    """Build the repository history from scratch: merge at each cutoff in ``earlier_runs``, then merge all events."""
    events = open_lake(spark, data_dir).events
    warehouse = Warehouse.scratch(spark)
    for run_time in earlier_runs:
        gold.merge_repo_versions(
            warehouse, get_latest_repo_states(_filter_ingested_before(events, run_time))
        )
    gold.merge_repo_versions(warehouse, get_latest_repo_states(events))
    version_no = row_number().over(Window.partitionBy("repo_id").orderBy("repo_sk"))
    return _reorder_version_columns(
        "version_no",
        warehouse.read(tables.DIM_REPO).withColumn("version_no", version_no),
    )


def fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the event fact table for all dates."""
    events = open_lake(spark, data_dir).events
    warehouse = Warehouse.scratch(spark)
    gold.rebuild_event_facts(warehouse, events, *gold.get_date_range(events))
    return warehouse.read(tables.FACT_EVENTS)


def fact_repo_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the daily fact table for all dates: eleven measures per repository and day."""
    events = open_lake(spark, data_dir).events
    warehouse = Warehouse.scratch(spark)
    gold.rebuild_daily_metrics(warehouse, events, *gold.get_date_range(events))
    return warehouse.read(tables.FACT_REPO_DAILY_METRICS)


def fact_language_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the language fact table for all dates, using the languages in the lake's repository history."""
    lake = open_lake(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    gold.rebuild_language_trends(
        warehouse,
        lake.daily_counts,
        lake.repo_versions,
        *gold.get_date_range(lake.events),
    )
    return warehouse.read(tables.FACT_LANGUAGE_TRENDS)


def fact_range_rebuild(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.REFRESH_START,
    end: date = defaults.REFRESH_END,
    first_load: datetime = EARLIER_FACT_LOAD,
) -> DataFrame:
    """Return the daily fact table as of ``first_load``, with later arrivals backfilled for one date range only."""
    events = open_lake(spark, data_dir).events
    warehouse = Warehouse.scratch(spark)
    gold.rebuild_daily_metrics(
        warehouse,
        _filter_ingested_before(events, first_load),
        *gold.get_date_range(events),
    )
    gold.rebuild_daily_metrics(warehouse, events, start, end)
    return warehouse.read(tables.FACT_REPO_DAILY_METRICS).select(
        "repo_id",
        "event_date",
        "events_total",
        "stars",
        "forks",
        "pushes",
        "unique_actors",
    )


def gold_build(
    spark: SparkSession,
    data_dir: str,
    start: date = defaults.REFRESH_START,
    end: date = defaults.REFRESH_END,
) -> DataFrame:
    """Summarize each star-schema table after a full build and a rerun for one date range."""
    lake = open_lake(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.table(tables.DIM_REPO).replace(lake.repo_versions)
    gold.build_gold(
        warehouse, *gold.get_date_range(lake.events), defaults.CALENDAR, lake.events
    )
    gold.build_gold(warehouse, start, end, defaults.CALENDAR, lake.events)
    return star_schema.summarize_tables(warehouse)


def gold_incremental(
    spark: SparkSession, data_dir: str, first_load: datetime = EARLIER_FACT_LOAD
) -> DataFrame:
    """Summarize the star schema after two incremental updates: events ingested before ``first_load``, then the rest."""
    events = open_lake(spark, data_dir).events
    warehouse = Warehouse.scratch(spark)
    for load in (
        _filter_ingested_before(events, first_load),
        events.filter(col("_ingest_ts") >= as_utc(first_load)),
    ):
        warehouse.table(tables.EVENTS).append(load)
        update_gold(warehouse)
    return star_schema.summarize_tables(warehouse)


def load_rollback(
    spark: SparkSession, data_dir: str, load_date: date = defaults.BAD_LOAD_DATE
) -> DataFrame:
    """Summarize the silver events and the star schema by date after rolling back one day's load."""
    lake = open_lake(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    events = lake.events
    date_range = gold.get_date_range(lake.events)
    run_concurrently(
        spark,
        lambda: warehouse.table(tables.EVENTS).append(events),
        lambda: warehouse.table(tables.DIM_REPO).replace(lake.repo_versions),
        lambda: gold.rebuild_calendar(
            warehouse, *gold.expand_to_full_years(*date_range)
        ),
        lambda: gold.rebuild_actors(warehouse, events),
        lambda: gold.rebuild_event_types(warehouse, events),
        lambda: gold.rebuild_event_facts(warehouse, events, *date_range),
        lambda: gold.rebuild_daily_metrics(warehouse, events, *date_range),
        lambda: gold.rebuild_language_trends(
            warehouse, lake.daily_counts, lake.repo_versions, *date_range
        ),
    )
    roll_back_load(warehouse, load_date)
    removed_counts = events.groupBy("event_date").agg(
        count_if(loaded_on(load_date)).alias("removed_events")
    )
    return removed_counts.join(
        star_schema.summarize_tables_by_date(warehouse), "event_date", "left"
    ).fillna(0)


def _filter_ingested_before(events: DataFrame, cutoff: datetime) -> DataFrame:
    return events.filter(col("_ingest_ts") < as_utc(cutoff))


def _reorder_version_columns(extra_column: str, versions: DataFrame) -> DataFrame:
    return versions.select(
        "repo_id",
        extra_column,
        *(name for name in tables.DIM_REPO.columns if name != "repo_id"),
    )
