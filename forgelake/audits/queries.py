"""Built-in audit queries that run on a lake: a warehouse directory or a directory of exported tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from forgelake import defaults
from forgelake.audits import feed, loads, profiles, star_schema
from forgelake.sources.lake import open_lake


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per source file."""
    return loads.count_rows_per_file(open_lake(spark, data_dir).deliveries)


def quarantine_reasons(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Count rejected deliveries per data quality rule."""
    return loads.quarantine_reasons(open_lake(spark, data_dir).rejected(run_time))


def layer_reconciliation(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Count raw deliveries by load outcome, with the event table's row count before and after the load."""
    lake = open_lake(spark, data_dir)
    return loads.reconcile_layers(lake.deliveries, lake.events, run_time)


def missing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw deliveries whose id is missing from the silver event table."""
    lake = open_lake(spark, data_dir)
    return loads.find_missing_events(lake.deliveries, lake.events)


def missing_event_count(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Count raw rows whose id is missing from the silver event table before and after a load."""
    lake = open_lake(spark, data_dir)
    return loads.count_missing_events(lake.deliveries, lake.events, run_time)


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids delivered more than once and report whether the duplicates conflict."""
    return loads.find_redelivery_conflicts(open_lake(spark, data_dir).deliveries)


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's event count with its baseline and flag hours that appear to be missing data."""
    return feed.detect_feed_gaps(open_lake(spark, data_dir).watched_feed)


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, cardinality and value range of each column in the three base tables."""
    lake = open_lake(spark, data_dir)
    return profiles.build_data_dictionary(
        {
            "bronze_events": lake.deliveries,
            "silver_events": lake.events,
            "repo_versions": lake.repo_versions,
        }
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per date, the events that arrived after the next morning's load."""
    return feed.count_late_arrivals(open_lake(spark, data_dir).events)


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly payload field coverage for each event type."""
    return feed.compute_payload_field_drift(open_lake(spark, data_dir).events)


def pr_language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pull request events that include their repository's language."""
    return feed.compute_pr_language_coverage(open_lake(spark, data_dir).events)


def payload_preview(spark: SparkSession, data_dir: str, limit: int = 2) -> DataFrame:
    """Preview a few truncated pull request payloads."""
    return feed.preview_payloads(open_lake(spark, data_dir).events, limit=limit)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the raw table, the silver event table, the date dimension and the three fact tables."""
    lake = open_lake(spark, data_dir)
    return star_schema.count_table_rows(
        {
            "bronze.events_raw": lake.deliveries,
            "silver.events": lake.events,
            "gold.dim_date": lake.calendar,
            "gold.fact_events": lake.event_facts,
            "gold.fact_repo_daily_metrics": lake.daily_counts,
            "gold.fact_language_trends": lake.language_trends,
        }
    )


def calendar_lookup(
    spark: SparkSession, data_dir: str, day: date = defaults.CHECK_DAY
) -> DataFrame:
    """Look up one day in the date dimension, with the number of event facts that reference its key."""
    lake = open_lake(spark, data_dir)
    fact_counts = (
        lake.event_facts.filter(col("event_date") == day)
        .groupBy("date_key")
        .agg(count("*").alias("events"))
    )
    return (
        star_schema.get_calendar_day(lake.calendar, day)
        .join(fact_counts, "date_key", "left")
        .fillna({"events": 0})
    )


def actor_bot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all actors and those that are bots."""
    return star_schema.count_actors_and_bots(open_lake(spark, data_dir).actors)


def repo_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repository versions: total, current, and with a language."""
    return star_schema.count_repo_versions(open_lake(spark, data_dir).repo_versions)


def repo_history_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each repository's SCD Type 2 history is contiguous and ends in exactly one current version."""
    return star_schema.check_repo_history(open_lake(spark, data_dir).repo_versions)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events that reports silently drop because their key is missing from a dimension."""
    lake = open_lake(spark, data_dir)
    keys_by_dimension = {
        "dim_date": lake.calendar.select("date_key"),
        "dim_actor": lake.actors.select("actor_id"),
        "dim_event_type": lake.event_types,
        "dim_repo": lake.repo_versions.filter("is_current").select("repo_id"),
    }
    return star_schema.orphan_facts(lake.event_facts, keys_by_dimension)


def metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the grand totals of the daily fact table."""
    return star_schema.metric_totals(open_lake(spark, data_dir).measures)
