"""Report entry points that read from a lake: a warehouse directory or a directory of exported tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgelake import defaults
from forgelake.reports import (
    activity,
    community,
    history,
    momentum,
    technology,
    trust,
    workflow,
)
from forgelake.reports.momentum import DEFAULT_TOP_N
from forgelake.sources.lake import open_lake


def star_momentum(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top repository-weeks by increase in stars over the repository's previous active week."""
    lake = open_lake(spark, data_dir)
    return momentum.star_momentum(lake.measures, lake.repo_versions, limit)


def fork_momentum(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top repositories by week-over-week increase in forks for the latest week."""
    lake = open_lake(spark, data_dir)
    return momentum.fork_momentum(lake.measures, lake.repo_versions, limit)


def rising_stars(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top repositories by stars in the last eight days, with that count as a share of their total stars."""
    lake = open_lake(spark, data_dir)
    return momentum.rising_stars(lake.measures, lake.repo_versions, limit)


def star_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily star counts per repository, flagging spikes relative to the previous seven days."""
    return momentum.star_spikes(open_lake(spark, data_dir).measures)


def language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each programming language's percentage of daily events."""
    return technology.language_share(open_lake(spark, data_dir).language_trends)


def language_weekly_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's weekly event share, rank and week-over-week change in share."""
    return technology.language_weekly_shift(open_lake(spark, data_dir).language_trends)


def language_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contributors by primary language transition between consecutive months."""
    lake = open_lake(spark, data_dir)
    return technology.language_migration(lake.events, lake.repo_versions)


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly activity per repository topic."""
    lake = open_lake(spark, data_dir)
    return technology.topic_trends(lake.measures, technology.repo_topics(lake.events))


def contributor_cohorts(
    spark: SparkSession,
    data_dir: str,
    month: date = defaults.COHORT_MONTH,
    limit: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Count new and returning contributors for a cohort month in the top repositories by contributor count."""
    lake = open_lake(spark, data_dir)
    return community.contributor_cohorts(lake.event_facts, lake.actors, month, limit)


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention of each weekly contributor cohort in every subsequent week."""
    return community.contributor_retention(open_lake(spark, data_dir).events)


def repo_monthly_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contributors per repository and month: new, returning, and retained from the previous month."""
    return community.repo_monthly_contributors(open_lake(spark, data_dir).events)


def bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of contributors who account for half of each repository's human activity."""
    return community.bus_factor(open_lake(spark, data_dir).events)


def star_to_contribution_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's stargazers and those who go on to fork it and then open a pull request."""
    return community.star_to_contribution_funnel(open_lake(spark, data_dir).events)


def activity_patterns(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top combinations of weekday, hour and event type by event count."""
    lake = open_lake(spark, data_dir)
    return activity.activity_patterns(lake.event_facts, lake.calendar, limit)


def event_mix_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of event types per weekday and hour, with bot event counts."""
    return activity.event_mix_by_time(open_lake(spark, data_dir).events)


def action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issue and pull request events by action."""
    return activity.action_mix(open_lake(spark, data_dir).events)


def busiest_repo_days(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top repository-days by event count, with their activity metrics."""
    top_days = activity.top_repo_days(
        open_lake(spark, data_dir).daily_metrics, "events_total", limit
    )
    return top_days.select(
        "repo_id",
        "events_total",
        "stars",
        "forks",
        "pushes",
        "prs_opened",
        "unique_human_actors",
    )


def top_starred_repo_days(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top repository-days by star count."""
    top_days = activity.top_repo_days(
        open_lake(spark, data_dir).daily_counts, "stars", limit
    )
    return top_days.select("repo_id", "stars", "forks", "prs_opened", "events_total")


def owner_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity by repository owner and month, with owner subtotals and a grand total."""
    lake = open_lake(spark, data_dir)
    return activity.owner_activity_rollup(lake.events, lake.repo_versions)


def push_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode push payloads into one row per commit."""
    return workflow.push_commits(open_lake(spark, data_dir).events)


def pr_merge_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opened and merged pull request counts and time to merge per repository."""
    return workflow.pr_merge_times(open_lake(spark, data_dir).events)


def issue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open issue count per repository for each day with issue activity."""
    return workflow.issue_backlog(open_lake(spark, data_dir).events)


def issue_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of issues answered by a non-author and the time to first response per repository."""
    return workflow.issue_response_times(open_lake(spark, data_dir).events)


def release_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's release intervals and days since its latest release."""
    return workflow.release_cadence(open_lake(spark, data_dir).events)


def events_name_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to the repository version that was valid at event time."""
    lake = open_lake(spark, data_dir)
    return history.events_name_as_of(lake.events, lake.repo_versions)


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each repository's full name history from its events."""
    return history.repo_name_history(open_lake(spark, data_dir).events)


def star_credibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's stars by category: anonymous, repeated, bot, throwaway account or credible."""
    return trust.star_credibility(open_lake(spark, data_dir).events)


def pr_review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's merged pull requests that a non-author reviewed or approved before the merge."""
    return trust.pr_review_coverage(open_lake(spark, data_dir).events)
