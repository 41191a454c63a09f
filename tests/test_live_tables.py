"""Tests for live table updates with late-arriving events and replayed batches."""

from datetime import date

import pytest

from forgelake.model.tables import EVENTS
from forgelake.sources.replay import split_by_ingest_time, create_raw_source_table
from forgelake.storage.schema import TableSpec
from forgelake.storage.table import Table
from forgelake.storage.warehouse import Warehouse
from forgelake.streaming import upserts
from forgelake.streaming.actors import ACTOR_UPSERTS, ACTORS
from forgelake.streaming.daily_metrics import DAILY_METRICS
from forgelake.streaming.fork_matches import FORK_MATCHES
from forgelake.streaming.hourly_activity import HOURLY_ACTIVITY
from forgelake.streaming.live import read_live_table, update_live_table
from forgelake.streaming.sessions import SESSION_UPSERTS, SESSIONS
from tests.building import at, deliveries, make_delivery, make_event, events
from tests.comparing import counting_written_rows, collect_rows, collect_values
from tests.crashing import crashing_at, crashing_before_progress_is_saved

RUN_TIME = at("2026-07-14")


def update_and_read(warehouse: Warehouse, table: TableSpec, replayed: bool = False):
    if replayed:
        with crashing_before_progress_is_saved():
            update_live_table(warehouse, table.name, RUN_TIME)
    update_live_table(
        Warehouse.at(warehouse.spark, warehouse.folder.path), table.name, RUN_TIME
    )
    return read_live_table(warehouse, table.name)


@pytest.fixture
def load(spark, warehouse):
    return lambda *rows: warehouse.table(EVENTS).append(events(spark, *rows))


def test_late_event_updates_first_seen_date_but_keeps_latest_login(warehouse, load):
    load(make_event("2026-06-09 08:00", actor_login="newer"))
    update_and_read(warehouse, ACTORS)
    load(
        make_event("2026-06-01 08:00", actor_login="older[bot]", is_bot=True),
        make_event(actor_id=None),
    )
    actors_df = update_and_read(warehouse, ACTORS, replayed=True).drop("as_of")
    assert collect_rows(actors_df) == [
        (1, "newer", False, date(2026, 6, 1), date(2026, 6, 9))
    ]


def test_late_events_update_only_affected_dates(warehouse, load):
    load(make_event("2026-06-01 08:00", is_bot=True), make_event("2026-06-02 08:00"))
    unaffected_files = (
        update_and_read(warehouse, DAILY_METRICS)
        .filter("event_date = '2026-06-02'")
        .inputFiles()
    )
    load(
        make_event("2026-06-01 09:00"),
        make_event("2026-06-01 10:00", actor_id=2, is_bot=True),
    )
    metrics_df = update_and_read(warehouse, DAILY_METRICS, replayed=True)
    assert collect_rows(
        metrics_df, "date_key", "events_total", "unique_actors", "unique_human_actors"
    ) == [
        (20260601, 3, 2, 1),
        (20260602, 1, 1, 1),
    ]
    assert set(unaffected_files) < set(metrics_df.inputFiles())


def test_hourly_activity_counts_only_first_valid_delivery_per_id(spark, warehouse):
    first_batch_df = deliveries(
        spark, make_delivery("1"), make_delivery("1"), make_delivery("2", repo=None)
    )
    raw_table = create_raw_source_table(warehouse, first_batch_df)
    raw_table.append(first_batch_df)
    update_and_read(warehouse, HOURLY_ACTIVITY)
    raw_table.append(
        deliveries(
            spark,
            make_delivery("1", created_at="2026-06-01"),
            make_delivery("2"),
            make_delivery("3", type=None),
        )
    )
    noon = at("2026-07-01 12:00")
    counts_df = update_and_read(warehouse, HOURLY_ACTIVITY, replayed=True).drop(
        "batch_id"
    )
    assert collect_rows(counts_df) == [(noon, None, 1), (noon, "PushEvent", 2)]


def test_late_events_merge_and_extend_sessions_across_week_boundary(warehouse, load):
    load(
        make_event("2026-06-07 23:20"),
        make_event("2026-06-08 00:20", repo_id=2),
        make_event("2026-06-24 12:00"),
    )
    initial_files = update_and_read(warehouse, SESSIONS).inputFiles()
    load(make_event("2026-06-07 23:50"), make_event("2026-06-08 00:30", is_bot=True))
    update_and_read(warehouse, SESSIONS, replayed=True)
    # This event is more than one session gap before the next week, where its session is now stored.
    load(make_event("2026-06-07 22:50", repo_id=2))
    sessions_df = update_and_read(warehouse, SESSIONS, replayed=True)
    assert collect_rows(sessions_df.drop("version")) == [
        (1, at("2026-06-07 22:50"), at("2026-06-08 00:20"), 4, 2),
        (1, at("2026-06-24 12:00"), at("2026-06-24 12:00"), 1, 1),
    ]
    assert set(initial_files) < set(sessions_df.inputFiles())


@pytest.mark.parametrize("table", [ACTORS, SESSIONS], ids=lambda table: table.name)
def test_late_event_writes_only_affected_rows(warehouse, load, table):
    load(
        *(
            make_event(f"2026-06-0{day} 12:00", actor_id=actor_id)
            for actor_id in range(200)
            for day in (1, 2, 3)
        )
    )
    update_and_read(warehouse, table)
    load(make_event("2026-06-01 11:45", actor_id=7))
    with counting_written_rows(warehouse) as rows_written:
        update_and_read(warehouse, table)
    assert 0 < rows_written.total() <= 4


@pytest.mark.parametrize(
    "keyed", [ACTOR_UPSERTS, SESSION_UPSERTS], ids=lambda keyed: keyed.table.name
)
def test_changelog_compaction_recovers_from_crash_and_preserves_rows(
    warehouse, load, monkeypatch, keyed
):
    def read_catalog_rows() -> list[tuple]:
        return collect_rows(
            warehouse.spark.table(f"{warehouse.namespace}_live.{keyed.table.name}")
        )

    monkeypatch.setattr(upserts, "FOLD_EVERY", 1)
    load(make_event("2026-06-01 12:00"))
    assert collect_rows(update_and_read(warehouse, keyed.table)) == read_catalog_rows()
    load(make_event("2026-06-01 12:10"))
    with crashing_at(Table, "clear"):
        update_live_table(warehouse, keyed.table.name, RUN_TIME)
    (merged_row,) = collect_rows(update_and_read(warehouse, keyed.table))
    update_live_table(warehouse, keyed.table.name, RUN_TIME, fold=True)
    assert (
        collect_rows(warehouse.read(keyed.folded))
        == read_catalog_rows()
        == [merged_row]
    )
    assert warehouse.read(keyed.changes).isEmpty()
    if keyed is SESSION_UPSERTS:
        assert merged_row[:5] == (
            1,
            at("2026-06-01 12:00"),
            at("2026-06-01 12:10"),
            2,
            1,
        )


def test_fork_and_pull_request_match_once_regardless_of_arrival_order(warehouse, load):
    def make_pr_event(event_id, time, **columns):
        return make_event(
            time,
            "PullRequestEvent",
            event_id=event_id,
            **{"action": "opened", **columns},
        )

    load(
        make_pr_event("a week later", "2026-06-14 12:00"),
        make_pr_event("too late", "2026-06-14 12:00:00.000001"),
        make_pr_event("too early", "2026-06-07 11:59:59"),
        make_pr_event("by another", "2026-06-08 12:00", actor_id=2),
        make_pr_event("not opened", "2026-06-08 12:00", action="closed"),
    )
    update_and_read(warehouse, FORK_MATCHES)
    load(
        make_event("2026-06-07 12:00", "ForkEvent"),
        make_pr_event("at once", "2026-06-07 12:00"),
    )
    update_and_read(warehouse, FORK_MATCHES, replayed=True)
    load(make_pr_event("next day", "2026-06-08 12:00:00.9"))
    wait_seconds = dict(
        collect_rows(
            update_and_read(warehouse, FORK_MATCHES), "pr_event_id", "wait_seconds"
        )
    )
    assert wait_seconds == {"a week later": 604_800, "at once": 0, "next day": 86_400}


def test_replay_keeps_rows_with_same_ingest_time_in_one_batch(spark):
    events_df = events(
        spark,
        *(make_event(_ingest_ts=at(f"2026-06-0{day}")) for day in (3, 1, 1, 1, 1, 2)),
    )
    batches = [
        [ts.day for ts in collect_values(batch_df, "_ingest_ts")]
        for batch_df in split_by_ingest_time(events_df, parts=5)
    ]
    assert batches == [[1, 1, 1, 1], [2], [3]]
