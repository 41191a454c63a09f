"""Community health reports: contributor cohorts, retention, bus factor and the contribution funnel."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    count_if,
    date_diff,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    max_by,
    months_between,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from forgelake.functions.events import (
    FORK,
    PULL_REQUEST,
    STAR,
    is_human,
    is_type,
    max_event_date,
)
from forgelake.functions.numbers import integer_divide
from forgelake.functions.time import month_start, week_start
from forgelake.operators.sequences import with_first_follower
from forgelake.operators.skew import skew_safe_join
from forgelake.reports.momentum import DEFAULT_TOP_N


def contributor_cohorts(
    event_facts: DataFrame, actors: DataFrame, month: date, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top repositories by human contributors first seen in ``month`` (new) or earlier (returning).

    First-seen dates span the whole dataset, and a contributor is anyone with an event in the repository at any time.
    """
    month_offset = months_between(
        month_start("first_seen_date"), lit(month.replace(day=1))
    )
    human_actors = actors.filter(~col("is_bot")).select(
        "actor_id", month_offset.alias("months_late")
    )
    return (
        skew_safe_join(
            event_facts.select("repo_id", "actor_id").distinct(),
            human_actors,
            "actor_id",
        )
        .groupBy("repo_id")
        .agg(
            count_if(col("months_late") == 0).alias("new_contributors"),
            count_if(col("months_late") < 0).alias("returning_contributors"),
        )
        .orderBy(
            desc(col("new_contributors") + col("returning_contributors")), "repo_id"
        )
        .limit(limit)
    )


def contributor_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention of human actors by first-seen cohort, through the last week in the data."""
    cohort_week = F.min("week").over(Window.partitionBy("actor_id"))
    active_counts = (
        events.filter(is_human())
        .select("actor_id", week_start("event_date").alias("week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy(
            "cohort_week",
            _weeks_between(col("cohort_week"), col("week")).alias("week_offset"),
        )
        .count()
    )
    # The map holds at most one entry per calendar week. Looking up every offset fills in the weeks with no activity.
    counts_by_offset = map_from_entries(collect_list(struct("week_offset", "count")))
    return (
        active_counts.groupBy("cohort_week")
        .agg(counts_by_offset.alias("by_offset"))
        .withColumn(
            "last_offset", _weeks_between(col("cohort_week"), max_event_date(events))
        )
        .withColumn("week_offset", explode(sequence(lit(0), "last_offset")))
        .select(
            "cohort_week",
            "week_offset",
            col("by_offset")[0].alias("cohort_size"),
            zeroifnull(try_element_at("by_offset", "week_offset")).alias(
                "active_actors"
            ),
        )
        .withColumn("retention", col("active_actors") / col("cohort_size"))
    )


def repo_monthly_contributors(events: DataFrame) -> DataFrame:
    """Count human contributors per repository and month: total, new, returning and retained from the previous month."""
    prev_active_month = lag("month_start").over(
        Window.partitionBy("repo_id", "actor_id").orderBy("month_start")
    )
    return (
        events.filter(is_human())
        .select("repo_id", "actor_id", month_start("event_date").alias("month_start"))
        .distinct()
        .withColumn("last_there", prev_active_month)
        .groupBy("repo_id", "month_start")
        .agg(
            count("*").alias("contributors"),
            count_if(col("last_there").isNull()).alias("new_to_repo"),
            count("last_there").alias("returning_to_repo"),
            count_if(add_months("last_there", 1) == col("month_start")).alias(
                "retained"
            ),
        )
    )


def bus_factor(events: DataFrame) -> DataFrame:
    """Compute each repository's bus factor and most active contributor.

    The bus factor is the fewest contributors who together account for at least half of the repository's human events.
    Contributors with equal event counts are ranked as one tier. N events yield at most about sqrt(2N) tiers, so window
    partitions stay small even for a repository with very many contributors.
    """
    tiers = (
        events.filter(is_human())
        .groupBy("repo_id", "actor_id")
        .agg(count("*").alias("each"))
        .groupBy("repo_id", "each")
        .agg(count("*").alias("people"), F.min("actor_id").alias("lowest_actor"))
        .withColumn("events", col("each") * col("people"))
    )
    repo_window = Window.partitionBy("repo_id")
    half_total = integer_divide(F.sum("events").over(repo_window) + 1, 2)
    higher_tier_events = F.sum("events").over(repo_window.orderBy(desc("each"))) - col(
        "events"
    )
    contributors_needed = least(
        "people", integer_divide(col("lacking") + col("each") - 1, col("each"))
    )
    return (
        tiers.withColumn("lacking", greatest(half_total - higher_tier_events, lit(0)))
        .groupBy("repo_id")
        .agg(
            F.sum("events").alias("human_events"),
            F.sum("people").alias("contributors"),
            F.sum(contributors_needed).alias("bus_factor"),
            max_by("lowest_actor", "each").alias("top_actor_id"),
            (F.max("each") / F.sum("events")).alias("top_actor_share"),
        )
    )


def star_to_contribution_funnel(events: DataFrame) -> DataFrame:
    """Count the human actors per repository at each funnel stage: starred, then forked, then opened a pull request."""
    keys = ["repo_id", "actor_id"]
    created_at = col("created_at")
    human_events = events.filter(is_human() & col("repo_id").isNotNull())
    stargazers = (
        human_events.filter(is_type(STAR) | is_type(PULL_REQUEST, "opened"))
        .groupBy(*keys)
        .agg(
            F.min(when(is_type(STAR), created_at)).alias("starred_at"),
            F.max(when(is_type(PULL_REQUEST), created_at)).alias("last_opened_at"),
        )
        .filter(col("starred_at").isNotNull())
    )
    forks = human_events.filter(is_type(FORK)).select(
        *keys, created_at.alias("forked_at")
    )
    return (
        with_first_follower(
            stargazers, forks, keys, "forked_at", col("forked_at") >= col("starred_at")
        )
        .groupBy("repo_id")
        .agg(
            count("*").alias("stargazers"),
            count("forked_at").alias("forkers"),
            count_if(col("last_opened_at") >= col("forked_at")).alias("contributors"),
        )
    )


def _weeks_between(start_week: Column, end_date: Column) -> Column:
    return integer_divide(date_diff(end_date, start_week), 7).cast("int")
