"""Join forks to subsequent pull requests, regardless of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, when

from forgelake.functions.events import FORK, PULL_REQUEST, is_type
from forgelake.functions.time import (
    period_number,
    shift_timestamp,
    utc_week,
    seconds_between,
)
from forgelake.operators.skew import Salting
from forgelake.storage.schema import TableSpec
from forgelake.storage.warehouse import Warehouse
from forgelake.streaming.runner import (
    process_available_batches,
    store_batch,
    get_overlapping_weeks,
)

INPUT_COLUMNS = (
    "event_id",
    "event_type",
    "action",
    "repo_id",
    "actor_id",
    "created_at",
)

# A pull request matches a fork if it is opened at most this long after the fork.
MAX_WAIT = timedelta(hours=168)

# Salting threshold: above this many pull requests per actor, repository and period, the join is split across tasks.
_PULL_REQUESTS_PER_TASK = 256

# Join state: every fork and opened pull request seen so far, since a matching event may arrive at any time.
CANDIDATES = TableSpec(
    "live",
    "forks_and_pull_requests",
    {
        "event_id": "string",
        "event_type": "string",
        "repo_id": "bigint",
        "actor_id": "bigint",
        "created_at": "timestamp",
        "week": "date",
        "batch_id": "bigint",
    },
    partition_by=("week", "batch_id"),
)

FORK_MATCHES = TableSpec(
    "live",
    "fork_to_pull_request",
    {
        "fork_event_id": "string",
        "pr_event_id": "string",
        "repo_id": "bigint",
        "actor_id": "bigint",
        "wait_seconds": "bigint",
        "batch_id": "bigint",
    },
    required=("fork_event_id", "pr_event_id"),
    partition_by=("batch_id",),
)


def follow_fork_matches(
    warehouse: Warehouse, events: DataFrame, max_wait: timedelta = MAX_WAIT
) -> None:
    """Update the matches table from a stream of typed events. Each pair is written when its second event arrives."""
    candidates_table = warehouse.table(CANDIDATES)
    matches_table = warehouse.table(FORK_MATCHES)

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        week_filter = col("week").isin(get_overlapping_weeks(batch, max_wait))
        existing_df = (
            candidates_table.read()
            .filter(week_filter & (col("batch_id") < batch_id))
            .drop("week", "batch_id")
        )
        store_batch(
            matches_table, find_new_matches(existing_df, batch, max_wait), batch_id
        )
        store_batch(
            candidates_table, batch.withColumn("week", utc_week("created_at")), batch_id
        )

    candidates_df = events.filter(
        col("actor_id").isNotNull() & (is_type(FORK) | is_type(PULL_REQUEST, "opened"))
    )
    process_available_batches(
        candidates_df.select(*INPUT_COLUMNS).drop("action"),
        warehouse.progress(FORK_MATCHES.name),
        match_batch,
    )


def find_new_matches(
    existing_df: DataFrame, new_df: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Return the fork and pull request pairs, per repository and actor, with at least one event in ``new_df``.

    The join key includes a time bucket of width ``max_wait``, so a fork is compared only with pull requests in its own
    bucket and the next. It also includes whether the pull request is new, so existing pairs are never regenerated.
    """
    candidates_df = existing_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    period = period_number("created_at", int(max_wait.total_seconds()))
    join_key = struct("repo_id", "actor_id", "period", "is_new").alias("place")
    forks_df = (
        candidates_df.filter(is_type(FORK))
        .withColumn("period", explode(array(period, period + 1)))
        .withColumn(
            "is_new",
            explode(when(col("is_new"), lit([False, True])).otherwise(lit([True]))),
        )
        .select(
            join_key,
            col("event_id").alias("fork_event_id"),
            col("created_at").alias("forked_at"),
        )
    )
    pull_requests_df = (
        candidates_df.filter(is_type(PULL_REQUEST))
        .withColumn("period", period)
        .select(
            join_key,
            col("event_id").alias("pr_event_id"),
            col("created_at").alias("opened_at"),
        )
    )
    return (
        Salting.of(pull_requests_df, "place", _PULL_REQUESTS_PER_TASK)
        .join(pull_requests_df, forks_df, spread_by="pr_event_id")
        .filter(
            col("opened_at").between(
                col("forked_at"), shift_timestamp("forked_at", max_wait)
            )
        )
        .withColumn("wait_seconds", seconds_between("forked_at", "opened_at"))
        .select(
            "fork_event_id",
            "pr_event_id",
            "place.repo_id",
            "place.actor_id",
            "wait_seconds",
        )
    )
