"""Tests for the SCD Type 2 repository dimension, incremental star schema updates and the daily job."""

from contextlib import nullcontext
from datetime import date
from unittest.mock import Mock, patch

import pytest

from forgelake.model import tables
from forgelake.plans import daily, gold
from forgelake.plans.incremental import update_gold
from forgelake.storage.files import Folder
from forgelake.storage.warehouse import Warehouse
from tests.building import at, make_event, events, make_language_payload
from tests.comparing import counting_written_rows, collect_rows
from tests.crashing import crashing_at, crashing_before_progress_is_saved

FIRST_SEEN = at("2026-05-01")
VERSION_COLUMNS = (
    "repo_id",
    "effective_from",
    "effective_to",
    "is_current",
    "repo_name",
    "language",
)


def merge(warehouse: Warehouse, observed_on: str, *states: tuple) -> list[tuple]:
    """Merge ``(repo_id, name, language)`` states into ``dim_repo`` and return the stored history."""
    rows = [
        (repo_id, name, "wren", language, FIRST_SEEN, at(observed_on))
        for repo_id, name, language in states
    ]
    columns = "repo_id bigint, repo_name string, owner string, language string"
    updates_df = warehouse.spark.createDataFrame(
        rows, f"{columns}, first_seen_ts timestamp, observed_at timestamp"
    )
    gold.merge_repo_versions(warehouse, updates_df)
    return collect_rows(warehouse.read(tables.DIM_REPO), *VERSION_COLUMNS)


def test_rename_creates_new_version_and_language_updates_in_place(warehouse):
    merge(
        warehouse, "2026-06-01", *((repo_id, "kiln", "Ash") for repo_id in range(1, 6))
    )
    original_keys = set(
        collect_rows(warehouse.read(tables.DIM_REPO), "repo_sk", "repo_id", "repo_name")
    )
    changes = (
        (1, "Kiln", None),
        (2, "kiln", "Birch"),
        (3, "kiln", None),
        (4, None, "Birch"),
        (6, None, "Birch"),
    )
    renamed_at = at("2026-06-02")
    assert merge(warehouse, "2026-06-02", *changes, (7, "new", None)) == [
        (1, FIRST_SEEN, renamed_at, False, "kiln", "Ash"),
        (1, renamed_at, None, True, "Kiln", None),
        (2, FIRST_SEEN, None, True, "kiln", "Birch"),
        *((repo_id, FIRST_SEEN, None, True, "kiln", "Ash") for repo_id in (3, 4, 5)),
        (7, FIRST_SEEN, None, True, "new", None),
    ]
    stored_rows = collect_rows(warehouse.read(tables.DIM_REPO))
    assert original_keys < {row[:3] for row in stored_rows}
    assert len({row[0] for row in stored_rows}) == len(stored_rows)

    merge(warehouse, "2026-06-03", *changes)
    assert collect_rows(warehouse.read(tables.DIM_REPO)) == stored_rows


def test_failed_merge_leaves_history_unchanged(spark, warehouse):
    history_before = merge(warehouse, "2026-06-01", (1, "kiln", None))
    with pytest.raises(Exception, match="more than one state"):
        merge(warehouse, "2026-06-02", (1, "oven", None), (1, "forge", None))
    with crashing_at(Folder, "mark"):
        merge(warehouse, "2026-06-02", (1, "oven", None))
    restarted = Warehouse.at(spark, warehouse.folder.path)
    assert (
        collect_rows(restarted.read(tables.DIM_REPO), *VERSION_COLUMNS)
        == history_before
    )
    assert [row[3:5] for row in merge(restarted, "2026-06-02", (1, "oven", None))] == [
        (False, "kiln"),
        (True, "oven"),
    ]


def test_incremental_updates_match_full_builds_and_rewrite_only_affected_partitions(
    spark, warehouse
):
    initial_df = events(
        spark,
        make_event(
            "2026-06-01 08:00", "PullRequestEvent", payload=make_language_payload("Ash")
        ),
        make_event(
            "2026-06-09 08:00", actor_login="newest login", repo_name="newest/name"
        ),
    )
    late_df = events(
        spark,
        make_event(
            "2025-12-31 23:00",
            "WatchEvent",
            actor_login="older login",
            repo_name="older/name",
        ),
        make_event(
            "2026-06-01 09:00",
            "PullRequestEvent",
            payload=make_language_payload("Birch"),
            actor_id=2,
        ),
        make_event("2026-06-02 09:00", "ForkEvent", repo_id=2),
    )
    reference_warehouse = Warehouse.scratch(spark)
    for batch_df in (initial_df, late_df):
        reference_warehouse.table(tables.EVENTS).append(batch_df)
        gold.build_gold(reference_warehouse, *gold.get_date_range(batch_df))

    warehouse.table(tables.EVENTS).append(initial_df)
    update_gold(warehouse)
    unaffected_files = (
        warehouse.table(tables.FACT_EVENTS)
        .read_dates(date(2026, 6, 9), date(2026, 6, 9))
        .inputFiles()
    )
    warehouse.table(tables.EVENTS).append(late_df)
    for crash in (
        crashing_before_progress_is_saved(),
        crashing_at(gold, "merge_repo_versions"),
    ):
        with crash:
            update_gold(warehouse)
    update_gold(warehouse)

    for spec in (*tables.DIMENSIONS, *tables.FACTS):
        assert (
            collect_rows(warehouse.read(spec))
            == collect_rows(reference_warehouse.read(spec))
            != []
        ), spec.name
    assert warehouse.read(tables.DIM_DATE).count() == 2 * 365
    assert set(unaffected_files) < set(warehouse.read(tables.FACT_EVENTS).inputFiles())


def test_late_event_adds_one_fact_without_rewriting_dimensions(spark, warehouse):
    week_events = (
        make_event(f"2026-06-0{day}", actor_id=actor, repo_id=actor % 5)
        for actor in range(200)
        for day in range(1, 8)
    )
    warehouse.table(tables.EVENTS).append(events(spark, *week_events))
    update_gold(warehouse)
    warehouse.table(tables.EVENTS).append(
        events(spark, make_event("2026-06-03", actor_id=7, repo_id=3))
    )
    with counting_written_rows(warehouse) as rows_written:
        update_gold(warehouse)
    assert (
        rows_written["fact_events"],
        rows_written["dim_actor"],
        rows_written["dim_repo"],
    ) == (1, 0, 0)
    assert rows_written.total() <= 12
    metrics_df = warehouse.read(tables.FACT_REPO_DAILY_METRICS).filter(
        "date_key = 20260603"
    )
    assert collect_rows(metrics_df, "events_total", "unique_actors") == [
        (40, 40)
    ] * 4 + [(41, 41)]


def test_multi_batch_backlog_does_not_restore_stale_repo_names(spark, warehouse):
    merge(warehouse, "2026-06-02", (1, "new/name", None))
    for day, name in (("2026-06-01", "old/name"), ("2026-06-02", "new/name")):
        warehouse.table(tables.EVENTS).append(
            events(spark, make_event(day, repo_name=name))
        )
    update_gold(warehouse, max_bytes_per_batch=1)
    assert collect_rows(warehouse.read(tables.DIM_REPO), *VERSION_COLUMNS) == [
        (1, FIRST_SEEN, None, True, "new/name", None)
    ]


@pytest.mark.parametrize(("failures", "last_stages"), [(2, ["build_gold"]), (3, [])])
def test_stage_is_retried_twice_and_downstream_runs_only_on_success(
    warehouse, failures, last_stages
):
    stages = Mock()
    stages.load_silver.side_effect = [OSError("made up for the test")] * failures + [
        None
    ]
    stage_names = ("load_bronze", "load_silver", "build_gold")
    expectation = (
        nullcontext() if last_stages else pytest.raises(OSError, match="made up")
    )
    with patch.multiple(
        daily, **{name: getattr(stages, name) for name in stage_names}
    ), expectation:
        daily.refresh(
            warehouse, "landing", at("2026-07-14"), (date(2026, 7, 1), date(2026, 7, 1))
        )
    assert [name for name, *_ in stages.mock_calls] == [
        "load_bronze",
        *["load_silver"] * 3,
        *last_stages,
    ]
