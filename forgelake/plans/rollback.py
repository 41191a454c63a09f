"""Roll back a bad load: delete its events and rebuild the affected parts of the star schema."""

from collections.abc import Callable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit

from forgelake.functions.time import utc_date
from forgelake.model import dimensions, facts, tables
from forgelake.plans.incremental import reset_incremental_state
from forgelake.session import run_concurrently
from forgelake.storage.key_index import KeyIndex
from forgelake.storage.schema import TableSpec
from forgelake.storage.warehouse import Warehouse
from forgelake.streaming.live import reset_live_tables

# Journal of the dates and keys affected by an unfinished rollback. Once the events are deleted, this is the only
# record of what to repair.
PENDING_ROLLBACK = TableSpec(
    "silver",
    "withdrawing",
    {
        "load_date": "date",
        "event_date": "date",
        "actor_id": "bigint",
        "event_type": "string",
    },
)


def loaded_on(load_date: date) -> Column:
    """Match events ingested on the given UTC date, using a range predicate so scans can skip other loads' files."""
    midnight = datetime.combine(load_date, time(), UTC)
    return (col("_ingest_ts") >= midnight) & (
        col("_ingest_ts") < midnight + timedelta(days=1)
    )


def roll_back_load(warehouse: Warehouse, load_date: date) -> list[date]:
    """Delete the silver events ingested on ``load_date`` and return the event dates that were repaired.

    Afterwards, the facts and the actor and event-type dimensions match a build from the remaining events. Other dates
    are not rewritten, and the raw table and repository history are unchanged. An interrupted rollback is completed by
    the next one, and a rollback with nothing to undo is a no-op. Deleted event ids can be ingested again.

    Streams that consumed the deleted events are reset, so the next incremental or live update reads all events once.
    """
    events = warehouse.table(tables.EVENTS)
    journal = warehouse.table(PENDING_ROLLBACK)
    to_delete = (
        events.read()
        .filter(loaded_on(load_date))
        .withColumn("load_date", lit(load_date))
    )
    if not to_delete.isEmpty():
        journal.replace(
            journal.read()
            .unionByName(to_delete.select(*PENDING_ROLLBACK.columns))
            .distinct()
        )
    load_dates, event_dates = (
        journal.read().agg(collect_set("load_date"), collect_set("event_date")).first()
    )
    if event_dates:
        date_filter = col("event_date").isin(event_dates)
        is_rolled_back = utc_date("_ingest_ts").isin(load_dates).eqNullSafe(True)
        events.rewrite_where(
            events.read().filter(date_filter & ~is_rolled_back), date_filter
        )
        _repair(warehouse, events.read(), date_filter, journal.read())
        KeyIndex(warehouse, tables.EVENTS, "event_id").reset()
        reset_incremental_state(warehouse)
        reset_live_tables(warehouse)
        journal.clear()
    return sorted(event_dates)


def _repair(
    warehouse: Warehouse,
    remaining_events: DataFrame,
    date_filter: Column,
    affected_keys: DataFrame,
) -> None:
    def rebuild_aggregate_facts() -> None:
        daily_table = warehouse.table(tables.FACT_REPO_DAILY_METRICS)
        daily_table.replace_where(
            facts.daily_metrics(remaining_events.filter(date_filter)), date_filter
        )
        language_trends = facts.language_trends(
            daily_table.read().filter(date_filter), warehouse.read(tables.DIM_REPO)
        )
        warehouse.table(tables.FACT_LANGUAGE_TRENDS).replace_where(
            language_trends, date_filter
        )

    def repair_dimension(
        spec: TableSpec, key: str, build: Callable[[DataFrame], DataFrame]
    ) -> None:
        table = warehouse.table(spec)
        keys = affected_keys.select(key).distinct()
        rebuilt = build(remaining_events).join(keys, key, "left_semi")
        table.replace(table.read().join(keys, key, "left_anti").unionByName(rebuilt))

    event_facts = facts.event_facts(remaining_events.filter(date_filter))
    run_concurrently(
        warehouse.spark,
        rebuild_aggregate_facts,
        lambda: warehouse.table(tables.FACT_EVENTS).replace_where(
            event_facts, date_filter
        ),
        lambda: repair_dimension(tables.DIM_ACTOR, "actor_id", dimensions.actors),
        lambda: repair_dimension(
            tables.DIM_EVENT_TYPE, "event_type", dimensions.event_types
        ),
    )
