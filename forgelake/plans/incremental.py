"""Update the star schema incrementally, at a cost that scales with the new events rather than the whole event table.

``gold.build_gold`` scans all events to build its dimensions and needs an explicit date range for its facts. This job
instead maintains mergeable actor, repository and daily aggregates, so each event is read only once.
"""

from collections.abc import Collection
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from forgelake.functions.events import PULL_REQUEST, is_type
from forgelake.model import dimensions, facts, tables
from forgelake.plans import gold
from forgelake.session import run_concurrently
from forgelake.storage.schema import TableSpec
from forgelake.storage.scratch import ScratchSpace
from forgelake.storage.table import MAX_BYTES_PER_BATCH
from forgelake.storage.warehouse import Warehouse
from forgelake.streaming.actors import ACTORS
from forgelake.streaming.daily_metrics import (
    ACTOR_DAYS,
    recompute_repo_days,
    store_actor_days,
)
from forgelake.streaming.runner import process_available_batches, store_batch
from forgelake.streaming.upserts import UpsertTable

_STREAM = "gold_summaries"

_REPO_OBSERVATIONS = TableSpec(
    "gold",
    "repo_sightings",
    {
        "repo_id": "bigint",
        "named": f"struct<as_of:{ACTORS.columns['as_of']},repo_name:string>",
        "first_seen_ts": "timestamp",
        "stated": f"struct<as_of:{ACTORS.columns['as_of']},language:string>",
    },
    required=("repo_id",),
)

REPO_OBSERVATION_UPSERTS = UpsertTable(_REPO_OBSERVATIONS, dimensions.MERGE_REPOS)
ACTOR_OBSERVATION_UPSERTS = UpsertTable(
    replace(ACTORS, layer="gold", name="actor_sightings"), dimensions.MERGE_ACTORS
)
REPO_ACTOR_DAYS = replace(ACTOR_DAYS, layer="gold")

# Staging table for event facts that have been ingested but not yet published.
UNPUBLISHED_EVENTS = TableSpec(
    "gold",
    "unpublished_events",
    {**tables.FACT_EVENTS.columns, "batch_id": "bigint"},
    partition_by=("batch_id",),
)


def update_gold(
    warehouse: Warehouse, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> None:
    """Load the silver events added since the last update into the star schema.

    The result matches running ``build_gold`` for exactly the dates of those events. Publishing waits for the last
    batch, because a partially processed backlog may contain stale names. Every step is idempotent, so a failed
    update can be retried.
    """
    payload = when(is_type(PULL_REQUEST), col("payload"))
    events = warehouse.table(tables.EVENTS).stream(max_bytes_per_batch)
    pruned_events = events.withColumn("payload", payload).drop(
        "org_id", "org_login", "_ingest_file", "_ingest_ts"
    )
    process_available_batches(
        pruned_events, warehouse.progress(_STREAM), partial(_ingest_batch, warehouse)
    )

    unpublished = warehouse.table(UNPUBLISHED_EVENTS)
    if dates := unpublished.read().agg(collect_set("event_date")).first()[0]:
        _publish(warehouse, dates, unpublished.read().drop("batch_id"))
        unpublished.clear()


def reset_incremental_state(warehouse: Warehouse) -> None:
    """Drop the incremental state after a rollback. The next update rebuilds it from all events."""
    warehouse.restart(
        _STREAM,
        *REPO_OBSERVATION_UPSERTS.stored,
        *ACTOR_OBSERVATION_UPSERTS.stored,
        REPO_ACTOR_DAYS,
        UNPUBLISHED_EVENTS,
    )


def _ingest_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    def upsert(table: UpsertTable, observations: DataFrame) -> None:
        table.store(warehouse, table.merge(observations), batch_id)

    run_concurrently(
        warehouse.spark,
        partial(
            upsert,
            REPO_OBSERVATION_UPSERTS,
            dimensions.extract_repo_observations(batch),
        ),
        partial(
            upsert,
            ACTOR_OBSERVATION_UPSERTS,
            dimensions.extract_actor_observations(batch),
        ),
        partial(store_actor_days, warehouse.table(REPO_ACTOR_DAYS), batch, batch_id),
        partial(
            store_batch,
            warehouse.table(UNPUBLISHED_EVENTS),
            facts.event_facts(batch),
            batch_id,
        ),
    )


def _publish(warehouse: Warehouse, dates: list[date], new_facts: DataFrame) -> None:
    date_filter = col("event_date").isin(dates)
    daily_table = warehouse.table(tables.FACT_REPO_DAILY_METRICS)
    event_types = warehouse.read(tables.DIM_EVENT_TYPE).unionByName(
        new_facts.select("event_type")
    )

    def read_affected(table: UpsertTable, key: str) -> DataFrame:
        return table.merge(
            table.unmerged(warehouse).join(
                new_facts.select(key).distinct(), key, "left_semi"
            )
        )

    run_concurrently(
        warehouse.spark,
        lambda: gold.merge_repo_versions(
            warehouse,
            dimensions.to_repo_states(
                read_affected(REPO_OBSERVATION_UPSERTS, "repo_id")
            ),
        ),
        lambda: recompute_repo_days(
            daily_table, warehouse.read(REPO_ACTOR_DAYS), new_facts
        ),
        lambda: _append_event_facts(warehouse, new_facts, date_filter),
        lambda: _update_actors(
            warehouse,
            read_affected(ACTOR_OBSERVATION_UPSERTS, "actor_id").drop("as_of"),
        ),
        lambda: gold.rebuild_event_types(warehouse, event_types),
        lambda: _extend_calendar(warehouse, dates),
    )
    language_trends = facts.language_trends(
        daily_table.read().filter(date_filter), warehouse.read(tables.DIM_REPO)
    )
    warehouse.table(tables.FACT_LANGUAGE_TRENDS).replace_where(
        language_trends, date_filter
    )


def _append_event_facts(
    warehouse: Warehouse, new_facts: DataFrame, date_filter: Column
) -> None:
    """Append event facts, skipping any already written by an interrupted update or a full build."""
    table = warehouse.table(tables.FACT_EVENTS)
    existing_ids = (
        table.read()
        .filter(date_filter)
        .select("event_id")
        .join(new_facts, "event_id", "left_semi")
    )
    table.append(new_facts.join(existing_ids, "event_id", "left_anti"))


def _update_actors(warehouse: Warehouse, actors: DataFrame) -> None:
    """Upsert ``actors`` into the actor dimension, rewriting it only if a row is new or changed."""
    table = warehouse.table(tables.DIM_ACTOR)
    with ScratchSpace(warehouse.spark, "actor-changes") as scratch:
        actors = scratch.save(actors)
        if not actors.exceptAll(
            table.read().join(actors, "actor_id", "left_semi")
        ).isEmpty():
            table.replace(
                table.read().join(actors, "actor_id", "left_anti").unionByName(actors)
            )


def _extend_calendar(warehouse: Warehouse, dates: Collection[date]) -> None:
    current_range = tuple(
        warehouse.read(tables.DIM_DATE).agg(F.min("date"), F.max("date")).first()
    )
    all_dates = [*dates, *filter(None, current_range)]
    if (
        required_range := gold.expand_to_full_years(min(all_dates), max(all_dates))
    ) != current_range:
        gold.rebuild_calendar(warehouse, *required_range)
