"""Totals and spot checks for the dimension and fact tables."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from forgelake.functions.numbers import total
from forgelake.model import tables
from forgelake.storage.schema import TableSpec
from forgelake.storage.warehouse import Warehouse


def count_table_rows(tables_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its name and row count."""
    row_count = count("*").alias("row_count")
    counts = (
        df.agg(lit(name).alias("table_name"), row_count)
        for name, df in tables_by_name.items()
    )
    return reduce(DataFrame.unionByName, counts)


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each star schema table and, for fact tables, the number of events covered."""
    event_count_exprs = {
        tables.FACT_EVENTS.name: count("*"),
        tables.FACT_REPO_DAILY_METRICS.name: total("events_total"),
        tables.FACT_LANGUAGE_TRENDS.name: total("events"),
    }
    summaries = (
        warehouse.read(spec).agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            event_count_exprs.get(spec.name, lit(None)).cast("bigint").alias("events"),
        )
        for spec in (*tables.DIMENSIONS, *tables.FACTS)
    )
    return reduce(DataFrame.unionByName, summaries)


def summarize_tables_by_date(warehouse: Warehouse) -> DataFrame:
    """Return one row per date with counts from the event table, the three fact tables and the actor dimension."""

    def aggregate_by_date(
        spec: TableSpec, date_column: str, **measures: Column
    ) -> DataFrame:
        grouped = warehouse.read(spec).groupBy(col(date_column).alias("event_date"))
        return grouped.agg(*(measure.alias(name) for name, measure in measures.items()))

    row_count = count("*")
    summaries = (
        aggregate_by_date(tables.EVENTS, "event_date", events=row_count),
        aggregate_by_date(tables.FACT_EVENTS, "event_date", fact_rows=row_count),
        aggregate_by_date(
            tables.FACT_REPO_DAILY_METRICS,
            "event_date",
            repo_days=row_count,
            repo_actors=F.sum("unique_actors"),
        ),
        aggregate_by_date(
            tables.FACT_LANGUAGE_TRENDS, "event_date", language_events=F.sum("events")
        ),
        aggregate_by_date(
            tables.DIM_ACTOR, "first_seen_date", first_seen_actors=row_count
        ),
        aggregate_by_date(
            tables.DIM_ACTOR,
            "last_seen_date",
            last_seen_actors=row_count,
            last_seen_bots=count_if("is_bot"),
        ),
    )
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return unioned.groupBy("event_date").agg(
        *(total(name).alias(name) for name in unioned.columns[1:])
    )


def get_calendar_day(calendar: DataFrame, day: date) -> DataFrame:
    """Return the date dimension row for ``day``."""
    return calendar.filter(col("date") == day).select(
        "date_key", "date", "day_name", "is_weekend"
    )


def count_actors_and_bots(actors: DataFrame) -> DataFrame:
    """Count all actors and those classified as bots based on their latest event."""
    return actors.agg(count("*").alias("actors"), count_if("is_bot").alias("bots"))


def count_repo_versions(repo_versions: DataFrame) -> DataFrame:
    """Count repository versions: total, current, and with a language."""
    return repo_versions.agg(
        count("*").alias("total"),
        count_if("is_current").alias("current_rows"),
        count("language").alias("with_language"),
    )


def check_repo_history(repo_versions: DataFrame) -> DataFrame:
    """Check that each repository's SCD Type 2 history is contiguous and ends in exactly one current version.

    ``malformed`` counts versions with a null start, an end before the start, or an ``is_current`` flag inconsistent with
    the end. ``loose_ends`` counts closed versions with no successor starting at their end, indicating a gap or overlap.
    """
    start = col("effective_from")
    end = col("effective_to")
    is_malformed = start.isNull() | (end < start) | (col("is_current") != end.isNull())
    version_counts = repo_versions.groupBy("repo_id").agg(
        count("*").alias("versions"),
        count_if("is_current").alias("current_versions"),
        count_if(is_malformed).alias("malformed"),
    )
    bounds = (
        struct(bound.alias("at"), lit(delta).alias("excess"))
        for bound, delta in ((start, -1), (end, 1))
    )
    unmatched_ends = (
        repo_versions.select("repo_id", inline(array(*bounds)))
        .groupBy("repo_id", "at")
        .agg(F.sum("excess").alias("excess"))
        .groupBy("repo_id")
        .agg(
            total(
                when(col("at").isNotNull() & (col("excess") > 0), col("excess"))
            ).alias("loose_ends")
        )
    )
    is_valid = (col("current_versions") == 1) & (
        col("malformed") + col("loose_ends") == 0
    )
    return version_counts.join(unmatched_ends, "repo_id").withColumn(
        "is_sound", is_valid
    )


def orphan_facts(
    event_facts: DataFrame, keys_by_dimension: Mapping[str, DataFrame]
) -> DataFrame:
    """Count, per dimension, the unmatched foreign keys in the facts and the events an inner join would drop.

    Pass each dimension as just its key column, named as in the fact table. Null keys are not counted as orphans.
    """

    def count_orphans(dimension: str, dim_keys: DataFrame) -> DataFrame:
        (key,) = dim_keys.columns
        orphans = (
            event_facts.filter(col(key).isNotNull())
            .groupBy(key)
            .count()
            .join(dim_keys.distinct(), key, "left_anti")
        )
        return orphans.agg(
            lit(dimension).alias("dimension"),
            count("*").alias("missing_keys"),
            total("count").alias("events"),
        )

    return reduce(
        DataFrame.unionByName, starmap(count_orphans, keys_by_dimension.items())
    )


def metric_totals(measures: DataFrame) -> DataFrame:
    """Compute the grand totals of the event counts in the daily fact table."""
    metric_columns = (
        "stars",
        "forks",
        "pushes",
        "prs_opened",
        "prs_merged",
        "issues_opened",
        "releases",
    )
    return measures.agg(
        total("events_total").alias("events"),
        *(total(name).alias(name) for name in metric_columns)
    )
