"""Hourly event counts per type, computed directly from raw deliveries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from forgelake.functions.time import hour_start
from forgelake.model import cleansing
from forgelake.operators.dedupe import deduplicate_new_rows
from forgelake.storage.schema import TableSpec
from forgelake.storage.warehouse import Warehouse
from forgelake.streaming.runner import process_available_batches, store_batch

# Deduplication state: every event ID counted so far, partitioned by the batch in which it first appeared.
COUNTED_EVENTS = TableSpec(
    "live",
    "counted_events",
    {
        "event_id": "string",
        "hour_start": "timestamp",
        "event_type": "string",
        "batch_id": "bigint",
    },
    required=("event_id",),
    partition_by=("batch_id",),
    bucket_by="event_id",
)

# batch_id identifies the last batch that incremented the row's count.
HOURLY_ACTIVITY = TableSpec(
    "live",
    "hourly_activity",
    {
        "hour_start": "timestamp",
        "event_type": "string",
        "events": "bigint",
        "batch_id": "bigint",
    },
    required=("hour_start",),
)


def follow_hourly_activity(
    warehouse: Warehouse, deliveries: DataFrame, run_time: datetime
) -> None:
    """Update the hourly counts from a stream of raw deliveries. Each event ID is counted once, however late it arrives.

    The first batch containing an ID determines its hour, so the stream must not use a batch size limit.
    """
    counted_table = warehouse.table(COUNTED_EVENTS)
    activity_table = warehouse.table(HOURLY_ACTIVITY)

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        totals_df = activity_table.read()
        # Totals are written last and atomically: if they include this batch, only the checkpoint commit failed.
        if not totals_df.filter(col("batch_id") == batch_id).isEmpty():
            return
        existing_df = counted_table.read().filter(col("batch_id") < batch_id)
        new_df = deduplicate_new_rows(
            batch,
            existing_df,
            "event_id",
            cleansing.ARRIVAL_ORDER,
            counted_table.buckets,
        )
        hourly_df = new_df.select(
            "event_id", hour_start("created_at").alias("hour_start"), "event_type"
        )
        store_batch(counted_table, hourly_df, batch_id)

        increments_df = (
            counted_table.read()
            .filter(col("batch_id") == batch_id)
            .drop("event_id")
            .withColumn("events", lit(1))
        )
        activity_table.replace(
            totals_df.unionByName(increments_df)
            .groupBy("hour_start", "event_type")
            .agg(F.sum("events").alias("events"), F.max("batch_id").alias("batch_id"))
        )

    valid_df, _ = cleansing.split_valid_and_rejected(
        cleansing.tag_dq_violations(cleansing.flatten(deliveries), run_time)
    )
    projected_df = valid_df.select(
        "event_id", *cleansing.ARRIVAL_ORDER, "event_type", "created_at"
    )
    process_available_batches(
        projected_df, warehouse.progress(HOURLY_ACTIVITY.name), update_counts
    )
