"""Helpers for running a stream over all available data and storing per-batch state."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from forgelake.functions.time import shift_timestamp, utc_week
from forgelake.storage.files import Folder
from forgelake.storage.table import Table

type BatchHandler = Callable[[DataFrame, int], None]


def process_available_batches(
    stream_df: DataFrame, checkpoint: Folder, handler: BatchHandler
) -> None:
    """Cache each micro-batch not yet committed to ``checkpoint`` and pass it to ``handler`` with its ID, then stop.

    After a failure, the next run replays the same rows with the same batch ID, so ``handler`` must be idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    query = writer.start(checkpointLocation=checkpoint.path)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def store_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Write a batch to a table partitioned by ``batch_id``, overwriting any rows from a previous attempt."""
    # batch_id is constant within a batch, so shuffling on it would send all rows to the same partition.
    rebalanced_df = rows.hint(
        "rebalance", *(name for name in table.spec.partition_by if name != "batch_id")
    )
    output_df = (rows if table.buckets else rebalanced_df).withColumn(
        "batch_id", lit(batch_id).cast("bigint")
    )
    table.replace_where(output_df, col("batch_id") == batch_id, rebalance=False)


def get_overlapping_weeks(events: DataFrame, margin: timedelta) -> set[date]:
    """Return the Monday of each week within ``margin`` of an event. The result has at most one date per calendar week.

    Filtering on these weeks lets a batch read only the state near its own events, even if one is years late.
    """
    bounds_df = events.select(
        utc_week(shift_timestamp("created_at", -margin)),
        utc_week(shift_timestamp("created_at", margin)),
    ).distinct()
    return {
        first + timedelta(days)
        for first, last in bounds_df.collect()
        for days in range(0, (last - first).days + 1, 7)
    }
