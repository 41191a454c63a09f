"""Reports on repository trust signals: star credibility and pull request review coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    when,
)

from forgelake.functions.events import (
    PULL_REQUEST,
    REVIEW,
    STAR,
    event_sort_key,
    is_human,
    is_type,
    get_payload_value,
)
from forgelake.functions.numbers import total
from forgelake.operators.skew import skew_safe_join
from forgelake.reports.workflow import extract_numbered_events
from forgelake.storage.scratch import materialize

_PULL_REQUEST_KEYS = ["repo_id", "number"]


def star_credibility(events: DataFrame) -> DataFrame:
    """Count each repository's stars by first matching category: anonymous, repeated, bot, throwaway or credible.

    A throwaway account has only star events across all repositories, all on the same day. Stars are pre-aggregated to
    one row per repository and account before the join to avoid skew from hot repositories or high-volume bots.
    """
    has_only_same_day_stars = bool_and(is_type(STAR).eqNullSafe(True)) & (
        F.min("event_date") == F.max("event_date")
    )
    throwaway_accounts = (
        events.groupBy("actor_id")
        .agg(has_only_same_day_stars.alias("is_throwaway"))
        .filter("is_throwaway")
    )
    stargazers = (
        events.filter(is_type(STAR))
        .groupBy("repo_id", "actor_id")
        .agg(
            count("*").alias("given"),
            min_by("is_bot", event_sort_key()).alias("is_bot"),
        )
    )
    has_actor = col("actor_id").isNotNull()
    is_throwaway = col("is_throwaway").isNotNull()
    return (
        skew_safe_join(stargazers, throwaway_accounts, "actor_id", "left")
        .groupBy("repo_id")
        .agg(
            F.sum("given").alias("stars"),
            total(when(~has_actor, col("given"))).alias("anonymous_stars"),
            total(when(has_actor, col("given") - 1)).alias("repeated_stars"),
            count_if(has_actor & col("is_bot")).alias("bot_stars"),
            count_if(is_human() & is_throwaway).alias("throwaway_stars"),
            count_if(is_human() & ~is_throwaway).alias("credible_stars"),
        )
        .withColumn("credible_share", col("credible_stars") / col("stars"))
    )


def pr_review_coverage(events: DataFrame) -> DataFrame:
    """Count merged, reviewed, approved and unreviewed self-merged pull requests and distinct reviewers per repository.

    A review counts if a human other than the author submitted it between the open and merge times, inclusive. Events
    without an actor are ignored.
    """
    merged_prs = materialize(
        _merged_pull_requests(events.filter(col("actor_id").isNotNull())),
        "merged-pull-requests",
    )
    is_approval = (get_payload_value("review.state") == "approved").alias("approves")
    reviews = extract_numbered_events(
        events, is_type(REVIEW) & is_human(), "pull_request.number"
    )
    is_in_review_period = col("created_at").between(col("opened_at"), col("merged_at"))
    approvals_by_reviewer = (
        skew_safe_join(
            reviews.select(
                *_PULL_REQUEST_KEYS, "actor_id", "created_at", is_approval
            ).distinct(),
            merged_prs,
            _PULL_REQUEST_KEYS,
        )
        .filter(is_in_review_period & (col("actor_id") != col("author_id")))
        .groupBy(*_PULL_REQUEST_KEYS, "actor_id")
        .agg(count_if("approves").alias("approvals"))
    )
    approvals_by_reviewer = materialize(approvals_by_reviewer, "reviews")
    reviewed_prs = approvals_by_reviewer.groupBy(*_PULL_REQUEST_KEYS).agg(
        F.sum("approvals").alias("approvals")
    )
    reviewer_counts = approvals_by_reviewer.groupBy("repo_id").agg(
        count_distinct("actor_id").alias("reviewers")
    )
    return (
        merged_prs.join(reviewed_prs, _PULL_REQUEST_KEYS, "left")
        .groupBy("repo_id")
        .agg(
            count("*").alias("merged"),
            count("approvals").alias("reviewed"),
            count_if(col("approvals") > 0).alias("approved"),
            count_if(col("is_self_merged") & col("approvals").isNull()).alias(
                "self_merged_unreviewed"
            ),
        )
        .join(reviewer_counts, "repo_id", "left")
        .fillna({"reviewers": 0})
    )


def _merged_pull_requests(events: DataFrame) -> DataFrame:
    """Match each pull request's first ``opened`` event to the first ``merged`` event at or after it."""

    def build_first_event_aggs(time_alias: str, actor_alias: str) -> list[Column]:
        return [
            F.min("created_at").alias(time_alias),
            min_by("actor_id", event_sort_key()).alias(actor_alias),
        ]

    open_events, merge_events = (
        extract_numbered_events(events, is_type(PULL_REQUEST, action), "number")
        for action in ("opened", "merged")
    )
    return (
        skew_safe_join(
            merge_events,
            open_events.groupBy(*_PULL_REQUEST_KEYS).agg(
                *build_first_event_aggs("opened_at", "author_id")
            ),
            _PULL_REQUEST_KEYS,
        )
        .filter(col("created_at") >= col("opened_at"))
        .groupBy(*_PULL_REQUEST_KEYS, "opened_at", "author_id")
        .agg(*build_first_event_aggs("merged_at", "merger_id"))
        .withColumn("is_self_merged", col("merger_id") == col("author_id"))
    )
