"""Incremental sessionization of each actor's event stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from forgelake.functions.events import is_human
from forgelake.functions.time import shift_timestamp, utc_week
from forgelake.operators.merging import MergeSpec
from forgelake.operators.sessions import aggregate_bursts, sessionize_intervals
from forgelake.operators.skew import skew_safe_join
from forgelake.storage.schema import TableSpec
from forgelake.storage.scratch import ScratchSpace
from forgelake.storage.warehouse import Warehouse
from forgelake.streaming.runner import process_available_batches, get_overlapping_weeks
from forgelake.streaming.upserts import UpsertTable

INPUT_COLUMNS = ("actor_id", "is_bot", "created_at", "repo_id")

# Inactivity longer than this gap ends a session.
SESSION_GAP = timedelta(minutes=30)

_SESSION_COLUMNS = {
    "actor_id": "bigint",
    "session_start": "timestamp",
    "session_end": "timestamp",
}

# One row per session and repository, needed to determine whether a late event's repository is new to the session.
# In both tables, version is the batch ID that wrote a row, and a row with zero events is a tombstone for its key.
SESSION_REPOS = TableSpec(
    "live",
    "session_repos",
    {**_SESSION_COLUMNS, "repo_id": "bigint", "events": "bigint", "version": "bigint"},
    required=tuple(_SESSION_COLUMNS),
    cluster_by="session_end",
)

SESSIONS = TableSpec(
    "live",
    "actor_sessions",
    {**_SESSION_COLUMNS, "events": "bigint", "repos": "bigint", "version": "bigint"},
    required=tuple(_SESSION_COLUMNS),
    cluster_by="actor_id",
)


def _build_versioned_upserts(table: TableSpec, *keys: str) -> UpsertTable:
    latest_value_exprs = {
        name: f"max_by({name}, version)" for name in table.columns if name not in keys
    }
    return UpsertTable(table, MergeSpec(keys, latest_value_exprs, kept="events > 0"))


SESSION_REPO_UPSERTS = _build_versioned_upserts(
    SESSION_REPOS, *_SESSION_COLUMNS, "repo_id"
)
SESSION_UPSERTS = _build_versioned_upserts(SESSIONS, *_SESSION_COLUMNS)


def follow_sessions(
    warehouse: Warehouse, events: DataFrame, gap: timedelta = SESSION_GAP
) -> None:
    """Upsert human actors' sessions from a stream of typed events. A late event may extend or merge sessions.

    Each micro-batch writes only the sessions its events could affect. It reads only the state from earlier batches,
    so replays are idempotent.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(warehouse.spark, "sessions") as scratch:
            candidates_df = _find_candidate_sessions(
                SESSION_REPO_UPSERTS.unmerged(warehouse, before=batch_id),
                batch_df,
                gap,
                scratch,
            )
            changes_df = compute_session_repo_changes(
                scratch.save(SESSION_REPO_UPSERTS.merge(candidates_df)), batch_df, gap
            )
            SESSION_REPO_UPSERTS.store(
                warehouse,
                changes_df.withColumn("version", lit(batch_id).cast("bigint")),
                batch_id,
            )
        session_repos_df = warehouse.read(SESSION_REPO_UPSERTS.changes).filter(
            col("batch_id") == batch_id
        )
        agg_exprs = F.sum("events").alias("events"), count(
            when(col("events") > 0, col("repo_id"))
        ).alias("repos")
        SESSION_UPSERTS.store(
            warehouse,
            session_repos_df.groupBy(*_SESSION_COLUMNS, "version").agg(*agg_exprs),
            batch_id,
        )

    SESSION_UPSERTS.create_view(warehouse)
    human_events_df = events.filter(is_human()).select(
        "actor_id", "created_at", "repo_id"
    )
    process_available_batches(
        human_events_df, warehouse.progress(SESSIONS.name), merge_batch
    )


def compute_session_repo_changes(
    stored_df: DataFrame, events: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge new events into stored session-repository rows, emitting tombstones (0 events) for superseded rows."""
    column_mapping = {"start": "session_start", "end": "session_end", "rows": "events"}
    existing_df = stored_df.drop("version")
    intervals_df = existing_df.unionByName(
        aggregate_bursts(
            events, ["actor_id", "repo_id"], "created_at", gap
        ).withColumnsRenamed(column_mapping)
    )
    return (
        sessionize_intervals(
            intervals_df, "actor_id", "session_start", "session_end", gap
        )
        .unionByName(existing_df.withColumn("events", lit(0)))
        .groupBy(*_SESSION_COLUMNS, "repo_id")
        .agg(F.sum("events").alias("events"))
    )


def _find_candidate_sessions(
    stored_df: DataFrame, events: DataFrame, gap: timedelta, scratch: ScratchSpace
) -> DataFrame:
    """Return the sessions that their actor's events could affect. Other weeks are filtered out before the join."""
    bounds = shift_timestamp(F.min("created_at"), -gap).alias("since"), shift_timestamp(
        F.max("created_at"), gap
    ).alias("until")
    actor_bounds_df = scratch.save(events.groupBy("actor_id").agg(*bounds))
    earliest_ts = timestamp_micros(
        lit(actor_bounds_df.agg(unix_micros(F.min("since"))).first()[0] or 0)
    )
    weeks = lit(sorted(get_overlapping_weeks(events, gap))).cast("array<date>")
    overlaps_weeks = exists(
        weeks,
        lambda week: week.between(utc_week("session_start"), utc_week("session_end")),
    )
    overlaps_bounds = (col("session_end") >= col("since")) & (
        col("session_start") <= col("until")
    )
    pruned_df = stored_df.filter((col("session_end") >= earliest_ts) & overlaps_weeks)
    return skew_safe_join(
        pruned_df, actor_bounds_df, "actor_id", "left_semi", overlaps_bounds
    )
