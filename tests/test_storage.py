"""Tests for write validation, date range overwrites, compaction and failure recovery."""

from dataclasses import replace
from datetime import date
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, md5, nullif, pmod, when

from forgelake.session import run_concurrently, temporary_settings
from forgelake.storage.compaction import compact, file_layout
from forgelake.storage.files import Folder, ManagedFolder
from forgelake.storage.schema import (
    NullViolation,
    OutOfRange,
    SchemaMismatch,
    TableSpec,
)
from forgelake.storage.scratch import ScratchSpace, get_checkpoint_root
from forgelake.storage.table import Table
from forgelake.storage.warehouse import Warehouse
from tests.comparing import collect_rows, collect_values
from tests.crashing import crashing_at

UNPARTITIONED_SPEC = TableSpec(
    "gold", "plain", {"id": "bigint", "day": "date", "note": "string"}, required=("id",)
)
PARTITIONED_SPEC = replace(
    UNPARTITIONED_SPEC, name="dated", partition_by=("day",), cluster_by="id"
)


def day(day_of_month: int) -> date:
    return date(2026, 6, day_of_month)


def make_notes_df(spark, note: str, *days: int):
    return spark.createDataFrame(
        [(n, day(n), note) for n in days], UNPARTITIONED_SPEC.ddl
    )


def make_fragmented_table(warehouse: Warehouse) -> Table:
    """Create a table with two date partitions of six files each, skewed so a third of the rows share one id."""
    row_id = col("id")
    table = warehouse.table(PARTITIONED_SPEC)
    df = warehouse.spark.range(6_000, numPartitions=6).select(
        when(row_id % 3 == 0, 500)
        .otherwise(pmod(F.hash(row_id), 1_000))
        .cast("bigint")
        .alias("id"),
        date_add(lit(day(1)), (row_id % 2).cast("int")).alias("day"),
        when(row_id % 5 > 0, md5(row_id.cast("string"))).alias("note"),
    )
    table.append(df, rebalance=False)
    return table


def test_columns_are_matched_by_name(spark, warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    table.append(make_notes_df(spark, "a", 1).select("note", "day", "id"))
    assert collect_rows(table.read()) == [(1, day(1), "a")]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_invalid_write_is_rejected_atomically(spark, warehouse, write):
    table = warehouse.table(UNPARTITIONED_SPEC)
    df = make_notes_df(spark, "new", 2, 3, 4)
    table.append(make_notes_df(spark, "old", 1))
    mismatched_dfs = (
        df.drop("note"),
        df.withColumn("more", lit(1)),
        df.withColumn("id", lit("text")),
    )
    for mismatched_df in mismatched_dfs:
        with pytest.raises(SchemaMismatch):
            write(table, mismatched_df)
    with pytest.raises(NullViolation):
        write(table, df.withColumn("id", nullif("id", lit(4))))
    assert collect_rows(table.read()) == [(1, day(1), "old")]


def test_replace_can_read_from_target_table(spark, warehouse):
    table = warehouse.table(UNPARTITIONED_SPEC)
    table.replace(make_notes_df(spark, "a", 1))
    for _ in range(3):
        table.replace(table.read().withColumn("id", col("id") * 2))
    assert collect_values(table.read(), "id") == [8]


def test_replace_dates_overwrites_or_clears_only_partitions_in_range(spark, warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    table.append(make_notes_df(spark, "old", 1, 2, 3, 5))
    out_of_range_files = table.read_dates(day(5), day(5)).inputFiles()
    table.replace_dates(make_notes_df(spark, "new", 2, 4), day(2), day(4))
    assert collect_rows(table.read(), "id", "note") == [
        (1, "old"),
        (2, "new"),
        (4, "new"),
        (5, "old"),
    ]
    assert len(out_of_range_files) == 1
    assert table.read_dates(day(5), day(5)).inputFiles() == out_of_range_files

    table.replace_dates(make_notes_df(spark, "none"), day(1), day(4))
    assert collect_values(table.read(), "id") == [5]


@pytest.mark.parametrize("stray", [day(3), None])
def test_out_of_range_row_raises_and_leaves_table_unchanged(spark, warehouse, stray):
    table = warehouse.table(PARTITIONED_SPEC)
    table.append(make_notes_df(spark, "old", 1, 2))
    df = make_notes_df(spark, "new", 1).union(
        spark.createDataFrame([(9, stray, "new")], UNPARTITIONED_SPEC.ddl)
    )
    with pytest.raises(OutOfRange):
        table.replace_dates(df, day(1), day(2))
    assert collect_values(table.read(), "note") == ["old", "old"]


def test_reopened_warehouse_registers_existing_tables(spark, tmp_path):
    root = str(tmp_path / "it's a folder")
    original = Warehouse(spark, "reopened", root)
    original.table(PARTITIONED_SPEC).append(make_notes_df(spark, "a", 1, 2, 3))
    original.table(PARTITIONED_SPEC).replace_dates(
        make_notes_df(spark, "none"), day(3), day(3)
    )
    original.table(UNPARTITIONED_SPEC).replace(make_notes_df(spark, "b", 4))
    spark.sql("DROP TABLE reopened_gold.dated")
    spark.sql("DROP TABLE reopened_gold.plain")

    reopened = Warehouse.at(spark, f"{root}/reopened")
    assert reopened.table_names() == ["gold.dated", "gold.plain"]
    assert collect_values(reopened.read(PARTITIONED_SPEC), "id") == [1, 2]
    assert collect_values(reopened.read(UNPARTITIONED_SPEC), "id") == [4]
    assert collect_values(spark.sql("SELECT id FROM reopened_gold.plain"), "id") == [4]
    with pytest.raises(ValueError, match="already has"):
        Warehouse(spark, "reopened", str(tmp_path / "elsewhere")).read(
            UNPARTITIONED_SPEC
        )


@pytest.mark.parametrize(
    ("spec", "write"),
    [(UNPARTITIONED_SPEC, Table.replace), (PARTITIONED_SPEC, Table.replace_partitions)],
)
def test_long_lived_session_sees_external_writes(spark, warehouse, spec, write):
    table = warehouse.table(spec)
    write(table, make_notes_df(spark, "ours", 1))
    # Simulate another process with a second catalog entry pointing to the same location.
    other_table = Table(spec, f"{table.name}_elsewhere", table.folder)
    other_table.register()
    write(other_table, make_notes_df(spark, "theirs", 1, 2))
    assert collect_values(warehouse.read(spec), "note") == ["theirs", "theirs"]


def test_invalid_namespace_is_rejected(spark):
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, "../other")


def test_compaction_preserves_rows_and_skips_compacted_partitions(warehouse):
    table = make_fragmented_table(warehouse)
    original_rows = collect_rows(table.read())
    assert compact(table, start=day(2)) == [day(2)]
    assert collect_rows(file_layout(table), "day", "files") == [
        (day(1), 6),
        (day(2), 1),
    ]
    assert compact(table) == [day(1)]
    assert compact(table) == []
    assert collect_rows(table.read()) == original_rows


def test_compaction_splits_large_partitions_into_non_overlapping_files(warehouse):
    table = make_fragmented_table(warehouse)
    original_rows = collect_rows(table.read())
    compact(
        table, target_bytes=max(collect_values(file_layout(table), "bytes")) // 4 + 1
    )
    assert collect_rows(file_layout(table), "files", "overlapping") == [
        (4, False),
        (4, False),
    ]
    assert collect_rows(table.read()) == original_rows


def test_compaction_recovers_from_crash_during_partition_swap(spark, warehouse):
    table = make_fragmented_table(warehouse)
    original_rows = collect_rows(table.read())
    with crashing_at(Table, "replace_partitions"):
        compact(table)
    # Simulate the worst case: a partition's old files are deleted but its new files are not yet in place.
    table.replace_dates(make_notes_df(spark, "none"), day(1), day(1))

    restarted = Warehouse.at(spark, warehouse.folder.path)
    assert collect_rows(restarted.table(PARTITIONED_SPEC).read()) == original_rows
    restarted.table(PARTITIONED_SPEC).replace_dates(
        make_notes_df(spark, "later", 1), day(1), day(2)
    )
    assert collect_values(restarted.table(PARTITIONED_SPEC).read(), "note") == ["later"]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark, "test") as scratch:
        (file,) = scratch.save(spark.range(3, numPartitions=1)).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file
    assert not Folder(spark, file).exists()


def test_checkpoint_dir_is_required_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_root(mock_spark)


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_temporary_settings_are_restored_after_last_context_exits(spark):
    conf_key = "spark.sql.sources.partitionOverwriteMode"
    with temporary_settings(spark, {conf_key: "dynamic"}):
        with temporary_settings(spark, {conf_key: "dynamic"}):
            pass
        assert spark.conf.get(conf_key) == "dynamic"
    assert spark.conf.get(conf_key, None) is None


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
