"""Tests for the silver cleansing stream: event deduplication and crash recovery."""

import pytest

from forgelake.model.tables import EVENTS, QUARANTINE
from forgelake.sources.replay import create_raw_source_table
from forgelake.streaming.hourly_activity import HOURLY_ACTIVITY
from forgelake.streaming.live import update_live_table
from forgelake.streaming.silver import SilverLoader, load_silver, reprocess_quarantine
from tests.building import at, deliveries, make_delivery
from tests.comparing import collect_rows, collect_values
from tests.crashing import crashing_at, crashing_before_progress_is_saved

RUN_TIME = at("2026-07-14")


@pytest.fixture
def deliver(spark, warehouse):
    def append(*rows):
        raw_df = deliveries(spark, *rows)
        create_raw_source_table(warehouse, raw_df).append(raw_df)

    return append


def test_first_valid_delivery_is_stored_and_never_overwritten(warehouse, deliver):
    deliver(
        make_delivery("1", type="invalid", repo=None, _ingest_file="hour-1"),
        make_delivery("1", type="first as text", _ingest_file="hour-10"),
        make_delivery("1", type="first as number", _ingest_file="hour-9"),
    )
    load_silver(warehouse, RUN_TIME)
    deliver(
        make_delivery("1", type="on another date", created_at="2026-06-01T00:00:00Z")
    )
    deliver(make_delivery("01", type="years late", created_at="2012-01-01T00:00:00Z"))
    load_silver(warehouse, RUN_TIME)
    assert collect_rows(warehouse.read(EVENTS), "event_id", "event_type") == [
        ("01", "years late"),
        ("1", "first as text"),
    ]
    assert collect_rows(warehouse.read(QUARANTINE), "dq_reason", "_ingest_file") == [
        ("null_repo_id", "hour-1")
    ]


def test_deduplication_keeps_earliest_delivery_even_from_newer_file(warehouse, deliver):
    deliver(make_delivery("1", type="later", _ingest_ts=at("2026-07-03")))
    deliver(make_delivery("1", type="earlier", _ingest_ts=at("2026-07-02")))
    load_silver(warehouse, RUN_TIME)
    update_live_table(warehouse, HOURLY_ACTIVITY.name, RUN_TIME)
    for stream, table in (("silver", EVENTS), (HOURLY_ACTIVITY.name, HOURLY_ACTIVITY)):
        assert collect_values(warehouse.read(table), "event_type") == ["earlier"]
        assert (warehouse.progress(stream) / "commits").names("[0-9]*") == ["0"]


def test_crashes_cause_no_data_loss_or_duplicates(warehouse, deliver):
    deliver(
        make_delivery("1"),
        make_delivery("1"),
        make_delivery("2"),
        make_delivery(None),
        make_delivery(None),
    )
    crashes = crashing_at(SilverLoader, "insert_events"), crashing_at(
        SilverLoader, "quarantine"
    )
    for crash in (*crashes, crashing_before_progress_is_saved()):
        with crash:
            load_silver(warehouse, RUN_TIME)
    for _ in range(2):
        load_silver(warehouse, RUN_TIME)
        assert collect_values(warehouse.read(EVENTS), "event_id") == ["1", "2"]
        assert (
            collect_values(warehouse.read(QUARANTINE), "dq_reason")
            == ["null_event_id"] * 2
        )


def test_replay_at_later_run_time_moves_newly_valid_row_out_of_quarantine(
    warehouse, deliver
):
    deliver(make_delivery("1", created_at="2026-07-15T06:00:00Z"))
    with crashing_before_progress_is_saved():
        load_silver(warehouse, RUN_TIME)
    load_silver(warehouse, at("2026-07-15"))
    assert collect_values(warehouse.read(EVENTS), "event_id") == ["1"]
    assert warehouse.read(QUARANTINE).isEmpty()


def test_reprocess_quarantine_inserts_newly_valid_rows_once(warehouse, deliver):
    future_dated = {"created_at": "2026-07-20T00:00:00Z"}
    deliver(
        make_delivery("stored"),
        make_delivery("stored", type="later copy", **future_dated),
        make_delivery("early", **future_dated),
        make_delivery("early and nowhere", repo=None, **future_dated),
        make_delivery("far off", created_at="3001-01-01T00:00:00Z"),
    )
    load_silver(warehouse, RUN_TIME)
    for _ in range(2):
        reprocess_quarantine(warehouse, at("2026-07-21"))
    stored_rows = collect_rows(warehouse.read(EVENTS), "event_id", "event_type")
    assert stored_rows == [("early", "PushEvent"), ("stored", "PushEvent")]
    assert warehouse.read(QUARANTINE).count() == 4
