"""Update, read and reset the live tables derived from a warehouse's raw and typed event tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from forgelake.model.tables import EVENTS
from forgelake.sources.raw_schema import get_raw_table
from forgelake.storage.schema import TableSpec
from forgelake.storage.table import MAX_BYTES_PER_BATCH
from forgelake.storage.warehouse import Warehouse
from forgelake.streaming.actors import ACTOR_UPSERTS, ACTORS, follow_actors
from forgelake.streaming.daily_metrics import (
    ACTOR_DAYS,
    DAILY_METRICS,
    follow_daily_metrics,
)
from forgelake.streaming.fork_matches import (
    CANDIDATES,
    FORK_MATCHES,
    follow_fork_matches,
)
from forgelake.streaming.hourly_activity import HOURLY_ACTIVITY, follow_hourly_activity
from forgelake.streaming.sessions import (
    SESSION_UPSERTS,
    SESSIONS,
    SESSION_REPO_UPSERTS,
    follow_sessions,
)
from forgelake.streaming.upserts import UpsertTable


@dataclass(frozen=True)
class _StreamingJob:
    """A streaming job over the typed events and the tables it writes. The output table is listed first."""

    follow: Callable[[Warehouse, DataFrame], None]
    tables: tuple[TableSpec, ...] = ()
    upserts: tuple[UpsertTable, ...] = ()


_STREAMING_JOBS = {
    ACTORS.name: _StreamingJob(follow_actors, upserts=(ACTOR_UPSERTS,)),
    DAILY_METRICS.name: _StreamingJob(
        follow_daily_metrics, tables=(DAILY_METRICS, ACTOR_DAYS)
    ),
    FORK_MATCHES.name: _StreamingJob(
        follow_fork_matches, tables=(FORK_MATCHES, CANDIDATES)
    ),
    SESSIONS.name: _StreamingJob(
        follow_sessions, upserts=(SESSION_UPSERTS, SESSION_REPO_UPSERTS)
    ),
}

LIVE_TABLES = (HOURLY_ACTIVITY.name, *_STREAMING_JOBS)


def update_live_table(
    warehouse: Warehouse, name: str, run_time: datetime, fold: bool = False
) -> None:
    """Update one of ``LIVE_TABLES`` with the rows loaded since its last update.

    The actor and session tables accumulate deltas over several batches. ``fold`` compacts them immediately.
    """
    if name == HOURLY_ACTIVITY.name:
        follow_hourly_activity(warehouse, get_raw_table(warehouse).stream(), run_time)
        return
    _STREAMING_JOBS[name].follow(
        warehouse, warehouse.table(EVENTS).stream(MAX_BYTES_PER_BATCH)
    )
    for upsert_table in _STREAMING_JOBS[name].upserts if fold else ():
        upsert_table.fold(warehouse)


def read_live_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the current rows of one of ``LIVE_TABLES``."""
    if name == HOURLY_ACTIVITY.name:
        return warehouse.read(HOURLY_ACTIVITY)
    job = _STREAMING_JOBS[name]
    return (
        job.upserts[0].read(warehouse) if job.upserts else warehouse.read(job.tables[0])
    )


def reset_live_tables(warehouse: Warehouse) -> None:
    """Reset the live tables derived from the typed events, so their next update reprocesses all events."""
    for name, job in _STREAMING_JOBS.items():
        upsert_specs = (
            spec for upsert_table in job.upserts for spec in upsert_table.stored
        )
        warehouse.restart(name, *job.tables, *upsert_specs)
