"""Compact date partitions into a few large files with non-overlapping ranges of the table's cluster column."""

import itertools
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, lag, least, xxhash64

from forgelake.storage.table import Table

TARGET_FILE_BYTES = 256 * 2**20

# Multi-file partitions rewritten per job: enough to saturate a cluster while keeping the staged copy small.
_LARGE_DATES_PER_JOB = 32


def file_layout(table: Table) -> DataFrame:
    """Return each date's number of ``files``, total ``bytes``, and whether any files' cluster column ranges overlap."""
    date_col = table.spec.partition_by[0]
    cluster_col = table.spec.cluster_by
    file_stats = (
        table.read()
        .select(date_col, cluster_col, "_metadata.file_name", "_metadata.file_size")
        .groupBy(date_col, "file_name", "file_size")
        .agg(F.min(cluster_col).alias("low"), F.max(cluster_col).alias("high"))
    )
    previous_high = lag("high").over(
        Window.partitionBy(date_col).orderBy("low", "high")
    )
    return (
        file_stats.withColumn("overlaps", col("low") < previous_high)
        .groupBy(date_col)
        .agg(
            count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            (count_if("overlaps") > 0).alias("overlapping"),
        )
    )


def compact(
    table: Table,
    start: date | None = None,
    end: date | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[date]:
    """Compact and cluster a date-partitioned table, or an inclusive range of it, and return the dates rewritten.

    Rows are unchanged, a partition's file count never increases, and already optimized partitions are skipped.
    Rows are staged before their files are replaced, so an interrupted run loses no data: the next
    ``Warehouse.table`` call recovers it. Do not compact a streaming source: the stream would treat the files as new.
    """
    if len(table.spec.partition_by) != 1 or not table.spec.cluster_by:
        raise ValueError(
            f"{table.name} needs one partition column and a cluster column to be compacted"
        )
    table.recover()
    target_counts = _target_file_counts(table, start, end, target_bytes)
    if small_partitions := {
        day: num_files for day, num_files in target_counts.items() if num_files == 1
    }:
        _rewrite_partitions(table, small_partitions)
    large_partitions = sorted(
        (day, num_files) for day, num_files in target_counts.items() if num_files > 1
    )
    for batch in itertools.batched(large_partitions, _LARGE_DATES_PER_JOB):
        _rewrite_partitions(table, dict(batch))
    return sorted(target_counts)


def _target_file_counts(
    table: Table, start: date | None, end: date | None, target_bytes: int
) -> dict[date, int]:
    """Return the target file count for each date that needs compaction. Collects at most one row per date."""
    date_col = col(table.spec.partition_by[0])
    target_count = least("files", ceil(col("bytes") / target_bytes))
    in_range = date_col.between(start or date_col, end or date_col)
    needs_rewrite = col("overlapping") | (target_count < col("files"))
    return dict(
        file_layout(table)
        .filter(in_range & needs_rewrite)
        .select(date_col, target_count)
        .collect()
    )


def _rewrite_partitions(table: Table, file_counts: Mapping[date, int]) -> None:
    date_col = col(table.spec.partition_by[0])
    staged = table.staging.stage(table.read().filter(date_col.isin(list(file_counts))))
    if max(file_counts.values()) == 1:
        repartitioned = staged.repartition(date_col)
    else:
        # The row hash lets a skewed cluster value span multiple files.
        range_keys = [table.spec.cluster_by, xxhash64(*staged.columns)]
        date_dfs = (
            staged.filter(date_col == day).repartitionByRange(n, *range_keys)
            for day, n in file_counts.items()
        )
        repartitioned = reduce(DataFrame.unionByName, date_dfs)
    table.replace_partitions(repartitioned, rebalance=False)
    table.staging.release()
