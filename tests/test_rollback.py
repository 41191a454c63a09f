"""Tests for load rollback: remaining data, unaffected partitions, crash recovery and idempotency."""

from datetime import date

from forgelake.model import tables
from forgelake.plans import gold, rollback
from forgelake.plans.incremental import update_gold
from forgelake.plans.rollback import roll_back_load
from forgelake.storage.warehouse import Warehouse
from forgelake.streaming.live import read_live_table, update_live_table
from forgelake.streaming.silver import SilverLoader
from tests.building import at, make_event, events, make_language_payload
from tests.comparing import counting_written_rows, collect_rows
from tests.crashing import crashing_at

BAD_LOAD_DATE = date(2026, 6, 10)
GOOD_EVENTS = [
    make_event(
        "2026-06-01 08:00", "PullRequestEvent", payload=make_language_payload("Ash")
    ),
    make_event("2026-06-02 08:00", _ingest_ts=at("2026-06-09 23:59:59")),
    make_event("2026-06-02 09:00", _ingest_ts=at("2026-06-11 00:00")),
]
BAD_EVENTS = [
    make_event(
        "2026-06-02 10:00",
        actor_login="renamed-bot",
        is_bot=True,
        _ingest_ts=at("2026-06-10 00:00"),
    ),
    make_event(
        "2026-06-03 10:00",
        "ForkEvent",
        actor_id=2,
        _ingest_ts=at("2026-06-10 23:59:59"),
    ),
]


def assert_matches_full_build(warehouse: Warehouse, rows: list[dict]) -> None:
    expected_warehouse = Warehouse.scratch(warehouse.spark)
    expected_warehouse.table(tables.EVENTS).append(events(warehouse.spark, *rows))
    gold.build_gold(expected_warehouse, date(2026, 6, 1), date(2026, 6, 30))
    for spec in (tables.EVENTS, tables.DIM_ACTOR, tables.DIM_EVENT_TYPE, *tables.FACTS):
        assert (
            collect_rows(warehouse.read(spec))
            == collect_rows(expected_warehouse.read(spec))
            != []
        ), spec.name


def test_interrupted_rollback_resumes_and_preserves_unaffected_partitions(
    spark, warehouse
):
    warehouse.table(tables.EVENTS).append(events(spark, *GOOD_EVENTS, *BAD_EVENTS))
    gold.build_gold(warehouse, date(2026, 6, 1), date(2026, 6, 30))

    def list_first_day_files() -> list[list[str]]:
        partitioned_specs = (tables.EVENTS, *tables.FACTS)
        return [
            warehouse.read(spec).filter("event_date = '2026-06-01'").inputFiles()
            for spec in partitioned_specs
        ]

    initial_files = list_first_day_files()
    with crashing_at(rollback, "_repair"):
        roll_back_load(warehouse, BAD_LOAD_DATE)
    assert roll_back_load(
        Warehouse.at(spark, warehouse.folder.path), BAD_LOAD_DATE
    ) == [date(2026, 6, 2), date(2026, 6, 3)]
    assert_matches_full_build(warehouse, GOOD_EVENTS)
    assert list_first_day_files() == initial_files
    with counting_written_rows(warehouse) as rows_written:
        assert roll_back_load(warehouse, BAD_LOAD_DATE) == []
    assert not rows_written


def test_rolled_back_ids_can_be_reloaded_without_double_counting(spark, warehouse):
    def load(*rows: dict) -> None:
        SilverLoader(warehouse).insert_events(events(spark, *rows))
        update_gold(warehouse)
        update_live_table(warehouse, "repo_daily_metrics", at("2026-07-01"))

    warehouse.table(tables.EVENTS).append(events(spark, *BAD_EVENTS))
    load(*GOOD_EVENTS)
    roll_back_load(warehouse, BAD_LOAD_DATE)
    corrected_event = BAD_EVENTS[1] | {"actor_id": 3, "_ingest_ts": at("2026-06-12")}
    load(corrected_event, GOOD_EVENTS[1])
    assert_matches_full_build(warehouse, [*GOOD_EVENTS, corrected_event])
    daily_metrics = collect_rows(warehouse.read(tables.FACT_REPO_DAILY_METRICS))
    assert (
        collect_rows(read_live_table(warehouse, "repo_daily_metrics")) == daily_metrics
    )
