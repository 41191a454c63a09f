"""Reports on activity trends by programming language and repository topic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    lag,
    lower,
    map_from_entries,
    min_by,
    rank,
    size,
    struct,
    transform,
    trim,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from forgelake.functions.events import (
    PULL_REQUEST,
    TOPICS_PATH,
    is_contribution,
    is_human,
    is_type,
    latest_value,
    get_payload_value,
)
from forgelake.functions.numbers import rounded_ratio
from forgelake.functions.time import month_start, week_start
from forgelake.model.dimensions import get_current_attribute
from forgelake.operators.columns import with_column_evaluated_once
from forgelake.operators.skew import skew_safe_join
from forgelake.storage.scratch import materialize


def language_share(language_trends: DataFrame) -> DataFrame:
    """Return each language's percentage of daily events, ordered by date and descending event count."""
    daily_total = F.sum("events").over(Window.partitionBy("event_date"))
    percent = rounded_ratio(col("events") * 100, daily_total, decimals=2).alias(
        "pct_of_day"
    )
    shares = language_trends.select(
        "event_date", "language", "active_repos", "events", percent
    )
    return shares.orderBy("event_date", desc("events"), "language")


def language_weekly_shift(language_trends: DataFrame) -> DataFrame:
    """Return each language's weekly event share, rank and change in share from the previous calendar week.

    Every week with events has a row for every language. Missing counts are zero-filled so a drop to zero is visible.
    """
    grouped = language_trends.groupBy(
        week_start("event_date").alias("week_start"), "language"
    )
    weekly_counts = materialize(
        grouped.agg(F.sum("events").alias("events")), "language-weeks"
    )
    # The size of both collections is bounded by the number of calendar weeks.
    all_weeks = weekly_counts.agg(collect_set("week_start")).scalar()
    events_by_week = map_from_entries(collect_list(struct("week_start", "events")))
    week_window = Window.partitionBy("week_start")
    previous_week_window = (
        Window.partitionBy("language")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        weekly_counts.groupBy("language")
        .agg(events_by_week.alias("by_week"))
        .withColumn("all_weeks", all_weeks)
        .withColumn("week_start", explode("all_weeks"))
        .select(
            "week_start",
            "language",
            zeroifnull(try_element_at("by_week", "week_start")).alias("events"),
        )
        .withColumn("share", col("events") / F.sum("events").over(week_window))
        .withColumn("week_rank", rank().over(week_window.orderBy(desc("events"))))
        .withColumn(
            "share_change", col("share") - F.max("share").over(previous_week_window)
        )
        .select(
            "week_start", "language", "events", "share", "share_change", "week_rank"
        )
    )


def language_migration(events: DataFrame, repo_versions: DataFrame) -> DataFrame:
    """Count contributors by primary language transition between consecutive months, including those with no change.

    A contributor's primary language for a month is the one with the most of their push and pull request events.
    """
    contributions = (
        events.filter(is_contribution() & is_human())
        .groupBy("actor_id", month_start("event_date").alias("month_start"), "repo_id")
        .count()
    )
    primary_language = min_by(
        "language", struct((-col("count")).alias("rank"), "language")
    )
    actor_window = Window.partitionBy("actor_id").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(actor_window) == add_months(
        "month_start", -1
    )
    return (
        skew_safe_join(
            contributions, get_current_attribute(repo_versions, "language"), "repo_id"
        )
        .groupBy("actor_id", "month_start", "language")
        .agg(F.sum("count").alias("count"))
        # Each actor now has only one row per month and language, so the aggregation and window can share one shuffle.
        .repartition("actor_id")
        .groupBy("actor_id", "month_start")
        .agg(primary_language.alias("to_language"))
        .withColumn(
            "from_language",
            when(is_consecutive_month, lag("to_language").over(actor_window)),
        )
        .filter(col("from_language").isNotNull())
        .groupBy("month_start", "from_language", "to_language")
        .agg(count("*").alias("actors"))
    )


def repo_topics(events: DataFrame) -> DataFrame:
    """Return each repository's ``topics`` from its latest pull request event with a topics array, even an empty one.

    Topics are trimmed, lowercased and deduplicated. Empty topics and repositories left with no topics are dropped.
    """
    pr_events = with_column_evaluated_once(
        events.filter(is_type(PULL_REQUEST)),
        "topics",
        get_payload_value(TOPICS_PATH, "array<string>"),
    )
    normalised = transform(latest_value("topics"), lambda topic: lower(trim(topic)))
    return (
        pr_events.filter(col("topics").isNotNull())
        .groupBy("repo_id")
        .agg(
            array_distinct(F.filter(normalised, lambda topic: topic != "")).alias(
                "topics"
            )
        )
        .filter(size("topics") > 0)
    )


def topic_trends(measures: DataFrame, topics: DataFrame) -> DataFrame:
    """Return the active repository count, event count and event share per week and topic.

    Shares are relative to the week's events in repositories with at least one topic. A repository counts fully
    towards each of its topics, so a week's shares may sum to more than 1.
    """
    repo_weeks = (
        measures.groupBy("repo_id", week_start("event_date").alias("week_start"))
        .agg(F.sum("events_total").alias("events"))
        .join(topics, "repo_id")
    )
    weekly_totals = repo_weeks.groupBy("week_start").agg(
        F.sum("events").alias("week_events")
    )
    topic_counts = (
        repo_weeks.withColumn("topic", explode_outer("topics"))
        .groupBy("week_start", "topic")
        .agg(count("*").alias("active_repos"), F.sum("events").alias("events"))
    )
    share = (col("events") / col("week_events")).alias("share_of_events")
    return skew_safe_join(topic_counts, weekly_totals, "week_start").select(
        *topic_counts.columns, share
    )
