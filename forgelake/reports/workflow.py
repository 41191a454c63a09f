"""Development workflow reports built from event payloads: commits, pull requests, issues and releases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    lag,
    max_by,
    min_by,
    posexplode,
    struct,
    transform,
    when,
)

from forgelake.functions.events import (
    ISSUE,
    ISSUE_COMMENT,
    PULL_REQUEST,
    PUSH,
    RELEASE,
    event_sort_key,
    is_human,
    is_type,
    max_event_date,
    latest_value,
    get_payload_value,
    get_payload_integer,
)
from forgelake.functions.json import get_json_value, parse_json
from forgelake.functions.time import SECONDS_PER_HOUR, seconds_between
from forgelake.operators.columns import with_column_evaluated_once
from forgelake.operators.ranking import exact_median
from forgelake.operators.sequences import with_first_follower
from forgelake.storage.scratch import materialize

_COMMIT_SCHEMA = "struct<sha: string, author: struct<name: string>, message: string, `distinct`: string>"


def push_commits(events: DataFrame) -> DataFrame:
    """Explode push payloads into one row per commit, numbered from 1, without a shuffle."""
    # Payloads matching the schema are parsed once. Fall back to per-field parsing only for nonconforming elements.
    parsed = parse_json(col("payload"), f"struct<commits: array<{_COMMIT_SCHEMA}>>")
    fallback = struct(
        transform(get_payload_value("commits", "array<string>"), _parse_commit).alias(
            "commits"
        )
    )
    distinct_flag = col("commit.distinct")
    return (
        events.filter(is_type(PUSH))
        .select(
            "*",
            posexplode(coalesce(parsed, fallback)["commits"]).alias(
                "position", "commit"
            ),
        )
        .select(
            "event_id",
            (col("position") + 1).alias("commit_no"),
            "repo_id",
            "event_date",
            "commit.sha",
            col("commit.author.name").alias("author_name"),
            "commit.message",
            when(distinct_flag == "true", True)
            .when(distinct_flag == "false", False)
            .alias("is_distinct"),
        )
    )


def pr_merge_times(events: DataFrame) -> DataFrame:
    """Return opened and merged pull request counts and the exact median and maximum time to merge per repository.

    Time to merge is measured from the first ``opened`` action to the first ``merged`` action at or after it.
    """
    pr_keys = ["repo_id", "number"]
    open_events, merge_events = (
        extract_numbered_events(events, is_type(PULL_REQUEST, action), "number")
        for action in ("opened", "merged")
    )
    merge_intervals = with_first_follower(
        open_events.groupBy(*pr_keys).agg(F.min("created_at").alias("opened_at")),
        merge_events.select(*pr_keys, col("created_at").alias("ended_at")),
        pr_keys,
        "ended_at",
        col("ended_at") >= col("opened_at"),
    )
    return _aggregate_wait_times(merge_intervals, "merged")


def issue_response_times(events: DataFrame) -> DataFrame:
    """Return opened and answered issue counts and the exact median and maximum time to first response per repository.

    A response is a comment at or after the issue's first ``opened`` action, by a human other than its author.
    """
    issue_keys = ["repo_id", "number"]
    open_events_by_issue = extract_numbered_events(
        events, is_type(ISSUE, "opened"), "issue.number"
    ).groupBy(*issue_keys)
    comments = extract_numbered_events(
        events, is_type(ISSUE_COMMENT, "created") & is_human(), "issue.number"
    )
    response_intervals = with_first_follower(
        open_events_by_issue.agg(
            F.min("created_at").alias("opened_at"),
            min_by("actor_id", event_sort_key()).alias("author_id"),
        ),
        comments.select(*issue_keys, "actor_id", col("created_at").alias("ended_at")),
        issue_keys,
        "ended_at",
        (col("ended_at") >= col("opened_at"))
        & ~col("actor_id").eqNullSafe(col("author_id")),
    )
    return _aggregate_wait_times(response_intervals, "answered")


def issue_backlog(events: DataFrame) -> DataFrame:
    """Count openings, closings and end-of-day open issues per repository for each day with issue activity.

    Only state transitions change the backlog, so duplicate open events and close events for issues never seen open
    do not affect it. Both window functions run over daily aggregates.
    """
    is_state_event = is_type(ISSUE) & col("action").isin("opened", "reopened", "closed")
    is_open_event = col("action") != "closed"
    was_open = lag("is_open", default=0).over(
        Window.partitionBy("repo_id", "number").orderBy("event_date")
    )
    backlog = F.sum("change").over(Window.partitionBy("repo_id").orderBy("event_date"))
    return (
        extract_numbered_events(events, is_state_event, "issue.number")
        .groupBy("repo_id", "number", "event_date")
        .agg(
            count_if(is_open_event).alias("openings"),
            count_if(~is_open_event).alias("closings"),
            latest_value(is_open_event.cast("int")).alias("is_open"),
        )
        .withColumn("change", col("is_open") - was_open)
        .groupBy("repo_id", "event_date")
        .agg(*(F.sum(name).alias(name) for name in ("openings", "closings", "change")))
        .select(
            "repo_id",
            "event_date",
            "openings",
            "closings",
            backlog.alias("open_issues"),
        )
    )


def release_cadence(events: DataFrame) -> DataFrame:
    """Return the release count, latest tag, release gaps and recency for each repository with a release.

    Gaps are measured in days between distinct release dates. Recency is relative to the table's latest event date.
    """
    gap_days = date_diff(
        "event_date",
        lag("event_date").over(Window.partitionBy("repo_id").orderBy("event_date")),
    )
    return (
        events.filter(is_type(RELEASE))
        .withColumn("tag", get_payload_value("release.tag_name"))
        .groupBy("repo_id", "event_date")
        .agg(count("*").alias("releases"), latest_value("tag").alias("tag"))
        .withColumn("pause", gap_days)
        .groupBy("repo_id")
        .agg(
            F.sum("releases").alias("releases"),
            max_by("tag", "event_date").alias("latest_tag"),
            F.max("event_date").alias("last_release_date"),
            avg("pause").alias("mean_pause_days"),
            F.max("pause").alias("longest_pause_days"),
        )
        .withColumn(
            "days_since_release", date_diff(max_event_date(events), "last_release_date")
        )
    )


def _aggregate_wait_times(intervals: DataFrame, completed_alias: str) -> DataFrame:
    """Return opened and completed counts and the median and maximum wait time in seconds per repository."""
    # The counts and median scan the wait times several times, so materialize them to avoid reparsing the payloads.
    wait_times = materialize(
        intervals.select(
            "repo_id", seconds_between("opened_at", "ended_at").alias("seconds")
        ),
        "waits",
    )
    counts = wait_times.groupBy("repo_id").agg(
        count("*").alias("opened"),
        count("seconds").alias(completed_alias),
        F.max("seconds").alias("max_seconds"),
    )
    medians = exact_median(
        wait_times, "repo_id", "seconds", band_width=SECONDS_PER_HOUR
    )
    return counts.join(medians, "repo_id", "left").select(
        "repo_id",
        "opened",
        completed_alias,
        col("median").alias("median_seconds"),
        "max_seconds",
    )


def extract_numbered_events(
    events: DataFrame, predicate: Column, path: str
) -> DataFrame:
    """Filter events by ``predicate`` and extract the payload integer at ``path`` as ``number``.

    Rows with a null ``repo_id`` or ``number`` are dropped.
    """
    candidates = events.filter(predicate & col("repo_id").isNotNull())
    return with_column_evaluated_once(
        candidates, "number", get_payload_integer(path)
    ).filter(col("number").isNotNull())


def _parse_commit(element: Column) -> Column:
    return struct(
        get_json_value(element, "sha").alias("sha"),
        struct(get_json_value(element, "author.name").alias("name")).alias("author"),
        get_json_value(element, "message").alias("message"),
        get_json_value(element, "distinct").alias("distinct"),
    )
