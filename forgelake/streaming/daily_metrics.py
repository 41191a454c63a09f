"""Incrementally maintain the daily fact table. Late events update their own date, so no lookback window is needed."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from forgelake.functions.time import week_start
from forgelake.model import facts
from forgelake.model.tables import FACT_REPO_DAILY_METRICS
from forgelake.operators.skew import skew_safe_join
from forgelake.storage.schema import TableSpec
from forgelake.storage.scratch import ScratchSpace
from forgelake.storage.table import Table
from forgelake.storage.warehouse import Warehouse
from forgelake.streaming.runner import process_available_batches, store_batch

INPUT_COLUMNS = (
    "repo_id",
    "event_date",
    "actor_id",
    "is_bot",
    "event_type",
    "action",
    "push_size",
)

# Per-batch aggregates by repository, day and actor. Exact distinct actor counts require this grain. Reads of a few
# dates prune partitions by week and skip the row groups of other days.
ACTOR_DAYS = TableSpec(
    "live",
    "repo_actor_days",
    {
        "repo_id": "bigint",
        "event_date": "date",
        "actor_id": "bigint",
        **dict.fromkeys(facts.ADDITIVE_MEASURES, "bigint"),
        "is_human": "boolean",
        "event_week": "date",
        "batch_id": "bigint",
    },
    required=("repo_id", "event_date"),
    partition_by=("event_week", "batch_id"),
    cluster_by="event_date",
)

DAILY_METRICS = replace(
    FACT_REPO_DAILY_METRICS, layer="live", name="repo_daily_metrics"
)


def follow_daily_metrics(warehouse: Warehouse, events: DataFrame) -> None:
    """Update the live daily fact table from a stream of typed events. Each batch rewrites only the affected dates."""
    actor_days_table = warehouse.table(ACTOR_DAYS)
    metrics_table = warehouse.table(DAILY_METRICS)

    def update_metrics(batch: DataFrame, batch_id: int) -> None:
        store_actor_days(actor_days_table, batch, batch_id)
        recompute_repo_days(metrics_table, actor_days_table.read(), batch)

    process_available_batches(
        events.select(*INPUT_COLUMNS),
        warehouse.progress(DAILY_METRICS.name),
        update_metrics,
    )


def store_actor_days(actor_days: Table, batch: DataFrame, batch_id: int) -> None:
    """Aggregate a batch of typed events and write the result to a table with the ``ACTOR_DAYS`` schema."""
    store_batch(
        actor_days,
        facts.aggregate_actor_days(batch).withColumn(
            "event_week", week_start("event_date")
        ),
        batch_id,
    )


def recompute_repo_days(
    metrics_table: Table, actor_days: DataFrame, events: DataFrame
) -> None:
    """Recompute daily metrics for the repository-days in ``events``. Other rows on those dates are copied unchanged."""
    key_columns = ["repo_id", "event_date"]
    with ScratchSpace(metrics_table.spark, "repo-days") as scratch:
        affected_keys_df = scratch.save(events.select(*key_columns).distinct())
        weeks, dates = affected_keys_df.agg(
            collect_set(week_start("event_date")), collect_set("event_date")
        ).first()
        date_filter = col("event_date").isin(dates)
        actor_totals_df = (
            skew_safe_join(
                actor_days.filter(col("event_week").isin(weeks) & date_filter),
                affected_keys_df,
                key_columns,
                "left_semi",
            )
            .groupBy(*key_columns, "actor_id")
            .agg(*facts.measure_sums(), F.max("is_human").alias("is_human"))
        )
        unchanged_df = (
            metrics_table.read()
            .filter(date_filter)
            .join(affected_keys_df, key_columns, "left_anti")
        )
        metrics_table.rewrite_where(
            unchanged_df.unionByName(facts.roll_up_actor_days(actor_totals_df)),
            date_filter,
        )
