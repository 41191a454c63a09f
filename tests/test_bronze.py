"""Loading landed files into the raw table. The broken lines are made up for the tests."""

import json
import os
from datetime import date
from random import Random
from unittest.mock import patch

import pytest

from forgelake.audits.loads import summarize_field_usage
from forgelake.sources import landing
from forgelake.sources.raw_schema import get_raw_table
from forgelake.storage.table import Table
from forgelake.storage.warehouse import Warehouse
from forgelake.streaming.bronze import load_bronze
from tests.building import write_landing_file, make_archive_record
from tests.comparing import collect_rows, collect_values
from tests.crashing import crashing_before_progress_is_saved


@pytest.mark.parametrize("large_file_bytes", [0, 2**20], ids=["dealt out", "in place"])
def test_ingests_every_non_blank_line_with_lineage(
    warehouse, tmp_path, large_file_bytes
):
    malformed_lines = ['{"id":"cut', "[1]", "plain words", '{"id":"a"}{"id":"b"}']
    duplicate = make_archive_record(7, payload={"size": 2, "text": "é\n"})
    write_landing_file(
        tmp_path,
        "2026-07-01-9.json.gz",
        duplicate,
        duplicate,
        make_archive_record("8", payload="as text"),
        "",
        " \t",
        *malformed_lines,
    )
    write_landing_file(
        tmp_path, "2026-07-01-10.json.gz.tmp", make_archive_record("unfinished")
    )
    with patch.object(landing, "large_file_bytes", return_value=large_file_bytes):
        load_bronze(warehouse, str(tmp_path))

    raw_df = get_raw_table(warehouse).read()
    assert collect_values(raw_df, "id") == [None] * 4 + ["7", "7", "8"]
    assert collect_values(raw_df.filter("id IS NULL"), "_corrupt_record") == sorted(
        malformed_lines
    )
    payloads = dict(collect_rows(raw_df, "id", "payload"))
    assert (json.loads(payloads["7"]), payloads["8"]) == (
        duplicate["payload"],
        "as text",
    )
    ((ingest_file, ingest_ts, ingest_date),) = set(
        collect_rows(raw_df, "_ingest_file", "_ingest_ts", "_ingest_date")
    )
    assert ingest_file.endswith("/2026-07-01/2026-07-01-9.json.gz")
    assert ingest_date == ingest_ts.date()


def test_large_file_is_parsed_across_all_cores(spark, warehouse, tmp_path):
    rng = Random(1)
    write_landing_file(
        tmp_path,
        "2026-07-01-0.json.gz",
        *(
            make_archive_record(n, payload=rng.randbytes(1_000).hex())
            for n in range(2_000)
        ),
    )
    load_bronze(warehouse, str(tmp_path))
    raw_df = get_raw_table(warehouse).read()
    assert len(raw_df.inputFiles()) == spark.sparkContext.defaultParallelism
    assert sorted(map(int, collect_values(raw_df, "id"))) == list(range(2_000))


def test_each_file_is_ingested_once_regardless_of_mtime(warehouse, tmp_path):
    write_landing_file(tmp_path, "2026-07-01-0.json.gz", make_archive_record("1"))
    load_bronze(warehouse, str(tmp_path))
    os.utime(
        write_landing_file(tmp_path, "2015-01-01-0.json.gz", make_archive_record("2")),
        (10**9, 10**9),
    )
    write_landing_file(tmp_path, "2026-07-01-1.json.gz")
    load_bronze(warehouse, str(tmp_path))
    load_bronze(warehouse, str(tmp_path))
    assert collect_values(get_raw_table(warehouse).read(), "id") == ["1", "2"]


def test_schema_evolves_with_new_fields_and_persists_across_restarts(
    spark, warehouse, tmp_path
):
    write_landing_file(tmp_path, "2026-07-01-0.json.gz", {"id": "1", "zone": None})
    load_bronze(warehouse, str(tmp_path))
    spark.sql(f"DROP TABLE {get_raw_table(warehouse).name}")

    restarted = Warehouse.at(spark, warehouse.folder.path)
    write_landing_file(
        tmp_path,
        "2026-07-02-0.json.gz",
        {"id": "2", "zone": "north", "Zone": 1, "a.b `c`": {}, "_ingest_file": "x"},
    )
    load_bronze(restarted, str(tmp_path))
    first_date = date(2026, 7, 1)
    second_date = date(2026, 7, 2)
    assert collect_rows(summarize_field_usage(restarted)) == [
        ("Zone", second_date, 1),
        ("_ingest_file", second_date, 1),
        ("a.b `c`", second_date, 1),
        ("id", first_date, 2),
        ("zone", first_date, 1),
    ]
    assert collect_rows(get_raw_table(restarted).read(), "id", "zone") == [
        ("1", None),
        ("2", "north"),
    ]


def test_wide_record_loads_all_fields_and_does_not_block_later_files(
    warehouse, tmp_path
):
    wide_record = {f"key{number}": str(number) for number in range(2_001)}
    write_landing_file(tmp_path, "2026-07-01-0.json.gz", wide_record)
    load_bronze(warehouse, str(tmp_path))
    write_landing_file(tmp_path, "2026-07-01-1.json.gz", make_archive_record("1"))
    load_bronze(warehouse, str(tmp_path))
    stored_rows = collect_rows(get_raw_table(warehouse).read(), "id", *wide_record)
    assert stored_rows == [
        (None, *wide_record.values()),
        ("1", *(None for _ in wide_record)),
    ]


def test_files_in_same_run_share_ingest_timestamp_regardless_of_mtime(
    warehouse, tmp_path
):
    os.utime(
        write_landing_file(tmp_path, "2026-07-01-1.json.gz", make_archive_record("1")),
        (10**9, 10**9),
    )
    write_landing_file(tmp_path, "2026-07-01-0.json.gz", make_archive_record("1"))
    load_bronze(warehouse, str(tmp_path))
    first_ts, second_ts = collect_values(get_raw_table(warehouse).read(), "_ingest_ts")
    assert first_ts == second_ts


def test_large_file_threshold_scales_with_batch_size():
    assert landing.large_file_bytes(24 * 100 * 2**20, cores=4_000) < 100 * 2**20
    assert landing.large_file_bytes(24_000 * 100 * 2**20, cores=4_000) > 100 * 2**20


@pytest.mark.parametrize("stored", [2, 4])
def test_replayed_batch_appends_only_missing_rows(warehouse, tmp_path, stored):
    original_append = Table.append
    write_landing_file(
        tmp_path,
        "2026-07-01-0.json.gz",
        make_archive_record("1"),
        make_archive_record("1"),
        make_archive_record("1"),
        "broken",
    )
    with (
        patch.object(
            Table,
            "append",
            lambda table, df, rebalance: original_append(
                table, df.limit(stored), rebalance
            ),
        ),
        crashing_before_progress_is_saved(),
    ):
        load_bronze(warehouse, str(tmp_path))
    assert get_raw_table(warehouse).read().count() == stored
    load_bronze(warehouse, str(tmp_path))
    assert collect_values(get_raw_table(warehouse).read(), "id") == [
        None,
        "1",
        "1",
        "1",
    ]
