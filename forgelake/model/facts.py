"""The three fact tables of the star schema: events, daily repository metrics and daily language trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when, zeroifnull

from forgelake.functions.events import (
    FORK,
    ISSUE,
    PULL_REQUEST,
    PUSH,
    RELEASE,
    STAR,
    is_human,
    is_type,
)
from forgelake.functions.time import date_key
from forgelake.model.dimensions import get_current_attribute
from forgelake.model.tables import (
    FACT_EVENTS,
    FACT_LANGUAGE_TRENDS,
    FACT_REPO_DAILY_METRICS,
)
from forgelake.storage.schema import TableSpec

# Maps each count measure to the (event type, action) it counts.
_COUNT_MEASURES = {
    "stars": (STAR, None),
    "forks": (FORK, None),
    "pushes": (PUSH, None),
    "prs_opened": (PULL_REQUEST, "opened"),
    "prs_merged": (PULL_REQUEST, "merged"),
    "issues_opened": (ISSUE, "opened"),
    "releases": (RELEASE, None),
}

# Measures that can be summed over actors, days and repositories, unlike the two distinct actor counts.
ADDITIVE_MEASURES = ("events_total", *_COUNT_MEASURES, "commits_pushed")


def event_facts(events: DataFrame) -> DataFrame:
    """Return one fact row per event, with its date key and without names or payload."""
    return _to_fact_schema(events, FACT_EVENTS)


def with_event_measures(events: DataFrame) -> DataFrame:
    """Keep events with a ``repo_id`` and add the additive measures, so callers can sum them at any grain."""
    return events.filter(col("repo_id").isNotNull()).withColumns(
        _event_measure_columns()
    )


def measure_sums() -> list[Column]:
    """Return a sum expression for each additive measure, aliased to the measure name."""
    return [F.sum(name).alias(name) for name in ADDITIVE_MEASURES]


def daily_counts(events: DataFrame) -> DataFrame:
    """Sum only the additive measures per repository and day, using one shuffle fewer than ``daily_metrics``."""
    return (
        with_event_measures(events)
        .groupBy("repo_id", "event_date")
        .agg(*measure_sums())
    )


def daily_metrics(events: DataFrame) -> DataFrame:
    """Compute all eleven measures per repository and day. Days without events are omitted."""
    return roll_up_actor_days(aggregate_actor_days(events))


def aggregate_actor_days(events: DataFrame) -> DataFrame:
    """Sum the additive measures per repository, day and actor. ``is_human`` is true if it holds for any event."""
    per_actor = with_event_measures(events).groupBy("repo_id", "event_date", "actor_id")
    return per_actor.agg(*measure_sums(), bool_or(is_human()).alias("is_human"))


def roll_up_actor_days(per_actor: DataFrame) -> DataFrame:
    """Roll up rows at (repository, day, actor) grain to the daily fact table.

    The intermediate grain distributes a hot repository across its actors and turns both distinct counts into plain
    counts. Two ``count_distinct`` calls would triple the rows before the shuffle.
    """
    per_day = per_actor.groupBy("repo_id", "event_date").agg(
        *measure_sums(),
        count("actor_id").alias("unique_actors"),
        count_if("is_human").alias("unique_human_actors"),
    )
    return _to_fact_schema(per_day, FACT_REPO_DAILY_METRICS)


def language_trends(repo_daily: DataFrame, repo_versions: DataFrame) -> DataFrame:
    """Compute active repositories, events and share of known-language events per day and language.

    A repository's current language applies to all its dates. Using daily aggregates avoids joining individual events.
    """
    per_language = (
        repo_daily.join(get_current_attribute(repo_versions, "language"), "repo_id")
        .groupBy("event_date", "language")
        .agg(count("*").alias("active_repos"), F.sum("events_total").alias("events"))
    )
    daily_total = F.sum("events").over(Window.partitionBy("event_date"))
    return _to_fact_schema(
        per_language.withColumn("share_of_events", col("events") / daily_total),
        FACT_LANGUAGE_TRENDS,
    )


def _event_measure_columns() -> dict[str, Column]:
    """Return the per-event expression for each additive measure."""
    return {
        "events_total": lit(1),
        **{
            name: when(is_type(*criteria), 1).otherwise(0)
            for name, criteria in _COUNT_MEASURES.items()
        },
        "commits_pushed": when(is_type(PUSH), zeroifnull("push_size")).otherwise(0),
    }


def _to_fact_schema(df: DataFrame, fact_table: TableSpec) -> DataFrame:
    return df.withColumn("date_key", date_key("event_date")).select(*fact_table.columns)
