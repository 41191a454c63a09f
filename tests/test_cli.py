"""End-to-end CLI tests, from archive backfill to reports."""

import pytest

from forgelake.cli import main, discover_queries
from tests.building import make_archive_record, make_language_payload, write_gzip_lines
from tests.comparing import collect_rows


def test_pipeline_runs_end_to_end_from_archive_to_reports(spark, tmp_path, capsys):
    source = tmp_path / "source"
    landing = tmp_path / "landing"
    warehouse = tmp_path / "from_the_shell"

    def run_cli(*args) -> list[str]:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out.splitlines()

    def run_query(name: str, *options: str) -> list[tuple]:
        run_cli("query", name, warehouse, "--output", tmp_path / name, *options)
        return collect_rows(spark.read.parquet(str(tmp_path / name)))

    pull_request = make_archive_record(
        "3", type="PullRequestEvent", payload=make_language_payload("Ash")
    )
    write_gzip_lines(
        source / "2026-07-01-12.json.gz",
        make_archive_record("1"),
        make_archive_record("1"),
        make_archive_record("2"),
        pull_request,
        make_archive_record(None),
    )
    backfill_args = ("backfill", "--source", source, "--landing", landing)
    assert run_cli(*backfill_args, "--days", "2026-07-01", "2026-07-01") == [
        "downloaded 1",
        "skipped 0",
        "failed 23",
    ]
    run_cli(
        "refresh",
        warehouse,
        "--landing",
        landing,
        "--dates",
        "2026-07-01",
        "2026-07-01",
        "--run-time",
        "2026-07-02",
    )
    assert run_query("star_momentum") == [("wren/kiln", 2, None, 2)]
    assert run_query("activity_patterns", "--set", "limit=1") == [
        ("Wednesday", 12, "WatchEvent", 2)
    ]
    assert run_query("quarantine_reasons") == [("null_event_id", 1)]
    assert {"gold.fact_language_trends", "    share_of_events double"} < set(
        run_cli("tables", warehouse)
    )

    write_gzip_lines(
        source / "2026-07-02-0.json.gz",
        make_archive_record("late", "2025-06-01T00:00:00Z"),
    )
    run_cli(*backfill_args, "--hours", "2026-07-02-0", "2026-07-02-0")
    run_cli("bronze", warehouse, "--landing", landing)
    run_cli("silver", warehouse, "--run-time", "2026-07-03")
    run_cli("readmit", warehouse, "--run-time", "2026-07-04")
    run_cli(
        "gold",
        warehouse,
        "--dates",
        "2026-07-01",
        "2026-07-01",
        "--calendar",
        "2026-07-01",
        "2026-07-31",
    )
    assert ("gold.dim_date", 31) in run_query("layer_row_counts")
    run_cli("follow", warehouse, "dim_actor")
    assert collect_rows(
        spark.table("from_the_shell_live.dim_actor"), "actor_login"
    ) == [("wren",)]
    run_cli("update", warehouse)
    run_cli("compact", warehouse)
    assert run_query("metric_totals") == [(4, 3, 0, 0, 1, 0, 0, 0)]
    assert {row[1:] for row in run_query("orphan_facts")} == {(0, 0)}


def test_list_command_shows_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_queries())
    assert descriptions["contributor_cohorts"].endswith("[month] [limit]")


@pytest.mark.parametrize("assignment", ["size=3", "limit=many"])
def test_invalid_parameter_is_rejected_before_spark_starts(capsys, assignment):
    with pytest.raises(SystemExit):
        main(["query", "star_momentum", "nowhere", "--set", assignment])
    assert "--set" in capsys.readouterr().err
