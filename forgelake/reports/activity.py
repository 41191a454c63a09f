"""Activity reports by time, repository, owner and event type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    dayofweek,
    desc,
    grouping,
    lit,
    when,
)

from forgelake.functions.events import ISSUE, PULL_REQUEST, STAR, is_human, is_type
from forgelake.functions.numbers import total
from forgelake.functions.time import month_start
from forgelake.model.dimensions import get_current_attribute
from forgelake.operators.skew import skew_safe_join
from forgelake.reports.momentum import DEFAULT_TOP_N


def activity_patterns(
    event_facts: DataFrame, calendar: DataFrame, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the busiest combinations of weekday, hour and event type, excluding dates outside the calendar.

    Events are pre-aggregated by date to reduce the input to the calendar join.
    """
    group_keys = ["day_name", "event_hour", "event_type"]
    return (
        event_facts.groupBy(col("event_date").alias("date"), "event_hour", "event_type")
        .count()
        .join(calendar, "date")
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("events"))
        .orderBy(desc("events"), *group_keys)
        .limit(limit)
    )


def event_mix_by_time(events: DataFrame) -> DataFrame:
    """Return each event type's count, bot count and share of events per weekday (1 is Sunday) and hour."""
    slot_total = F.sum("events").over(Window.partitionBy("day_of_week", "event_hour"))
    return (
        events.groupBy(
            dayofweek("event_date").alias("day_of_week"), "event_hour", "event_type"
        )
        .agg(count("*").alias("events"), count_if("is_bot").alias("bot_events"))
        .withColumn("share_of_slot", col("events") / slot_total)
    )


def action_mix(events: DataFrame) -> DataFrame:
    """Count issue and pull request events by action. Null actions form their own group."""
    return (
        events.filter(col("event_type").isin(ISSUE, PULL_REQUEST))
        .groupBy("event_type", "action")
        .agg(count("*").alias("c"))
        .orderBy("event_type", desc("c"), "action")
    )


def top_repo_days(daily_metrics: DataFrame, measure: str, limit: int = 10) -> DataFrame:
    """Return the top daily fact rows by ``measure``, considering only positive values."""
    return (
        daily_metrics.filter(col(measure) > 0)
        .orderBy(desc(measure), "repo_id", "event_date")
        .limit(limit)
    )


def owner_activity_rollup(events: DataFrame, repo_versions: DataFrame) -> DataFrame:
    """Roll up events, stars, active repositories and human actors by current owner and month, by owner, and overall.

    Repositories with no known owner are grouped under a null owner; ``level`` distinguishes those rows from the grand
    total. Distinct repository and actor counts are exact at every level, and are computed in separate branches that
    each pre-aggregate to their own grain.
    """
    owners = get_current_attribute(repo_versions, "owner")
    events_with_month = events.withColumn("month_start", month_start("event_date"))
    level = when(grouping("owner") == 1, "total").when(
        grouping("month_start") == 1, "owner"
    )
    level = level.otherwise("owner_month").alias("level")

    repo_rollup = (
        events_with_month.groupBy("repo_id", "month_start")
        .agg(count("*").alias("events"), count_if(is_type(STAR)).alias("stars"))
        .join(owners, "repo_id", "left")
        .rollup("owner", "month_start")
        .agg(
            level,
            F.sum("events").alias("events"),
            F.sum("stars").alias("stars"),
            count_distinct("repo_id").alias("active_repos"),
        )
    )
    human_actors = (
        events_with_month.filter(is_human())
        .select("repo_id", "month_start", "actor_id")
        .distinct()
    )
    actor_rollup = (
        skew_safe_join(human_actors, owners, "repo_id", "left")
        .rollup("owner", "month_start")
        .agg(level, count_distinct("actor_id").alias("human_actors"))
    )
    # A rollup over empty input produces no grand total row, so add a placeholder.
    empty_total = events.sparkSession.range(1, numPartitions=1).select(
        lit("total").alias("level")
    )
    return (
        repo_rollup.unionByName(actor_rollup, allowMissingColumns=True)
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("level", "owner", "month_start")
        .agg(
            *(
                total(name).alias(name)
                for name in ("events", "stars", "active_repos", "human_actors")
            )
        )
    )
