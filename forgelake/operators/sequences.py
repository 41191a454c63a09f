"""Event sequence operators that avoid sorting all rows of a key in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from forgelake.operators.skew import skew_safe_join
from forgelake.storage.scratch import materialize


def with_first_follower(
    start_events: DataFrame,
    follow_up_events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    condition: Column,
) -> DataFrame:
    """Add ``time_col`` to ``start_events``: the earliest follow-up time matching ``keys`` and ``condition``, or null.

    ``start_events`` must have one row per key and share only the key columns with ``follow_up_events``.
    """
    matches = (
        skew_safe_join(follow_up_events.distinct(), start_events, keys)
        .filter(condition)
        .select(*start_events.columns, time_col)
    )
    return (
        matches.unionByName(start_events, allowMissingColumns=True)
        .groupBy(*start_events.columns)
        .agg(F.min(time_col).alias(time_col))
    )


def find_value_runs(
    df: DataFrame, key: str, value_col: str, time_col: str, tiebreak: str
) -> DataFrame:
    """Find runs of consecutive equal non-null ``value_col`` values per key, ordered by ``time_col`` and ``tiebreak``.

    Each run has a 1-based ``run_no``, a ``rows`` count, a ``start``, and an ``end`` equal to the next run's start.

    Most keys never change value and are resolved with an aggregate, so only the remaining keys' rows are sorted.
    """
    df = df.select(key, value_col, time_col, tiebreak).dropna(
        subset=[key, value_col, time_col]
    )
    per_value = df.groupBy(key, value_col).agg(
        count("*").alias("rows"), F.min(time_col).alias("start")
    )
    per_key = per_value.groupBy(key).agg(
        (count("*") > 1).alias("_changes"),
        F.min(struct(value_col, "rows", "start")).alias("_only"),
    )
    per_key = materialize(per_key, "values-per-key")
    constant_key_runs = per_key.filter("NOT _changes").select(
        key, lit(1).cast("bigint").alias("run_no"), "_only.*"
    )
    changing_key_rows = skew_safe_join(
        df,
        materialize(per_key.filter("_changes").select(key), "changing-keys"),
        key,
        "left_semi",
    )
    return _find_runs_by_chunk(
        changing_key_rows, key, value_col, time_col, tiebreak
    ).unionByName(constant_key_runs, allowMissingColumns=True)


def _find_runs_by_chunk(
    df: DataFrame, key: str, value_col: str, time_col: str, tiebreak: str
) -> DataFrame:
    """Find runs within evenly sized range partitions (chunks), which split a key even if its rows share a timestamp.

    A second pass, over one summary row per key and chunk, detects runs that span chunk boundaries and computes each
    chunk's run number offset.
    """
    chunk_window = Window.partitionBy(key, "_chunk").orderBy(time_col, tiebreak)
    partial_runs = (
        df.repartitionByRange(key, time_col, tiebreak)
        .withColumn("_chunk", spark_partition_id())
        .withColumn(
            "_changed", ~lag(value_col).over(chunk_window).eqNullSafe(col(value_col))
        )
        .withColumn("_piece", count_if("_changed").over(chunk_window))
        .groupBy(key, "_chunk", "_piece", value_col)
        .agg(count("*").alias("rows"), F.min(time_col).alias("start"))
    )
    # Range partition boundaries are sampled, so materialize to ensure both consumers see the same chunks.
    partial_runs = materialize(partial_runs, "run-pieces")

    key_window = Window.partitionBy(key).orderBy("_chunk")
    chunk_summaries = (
        partial_runs.groupBy(key, "_chunk")
        .agg(
            F.max("_piece").alias("_pieces"),
            min_by(value_col, "_piece").alias("_first"),
            max_by(value_col, "_piece").alias("_last"),
            F.min("start").alias("start"),
        )
        .withColumn(
            "_carries_on",
            lag("_last").over(key_window).eqNullSafe(col("_first")).cast("int"),
        )
        .select(
            key,
            "_chunk",
            (
                F.sum(col("_pieces") - col("_carries_on")).over(key_window)
                - col("_pieces")
            ).alias("_runs_before"),
            lead("start").over(key_window).alias("_next_chunk_start"),
        )
    )

    next_partial_run_start = lead("start").over(
        Window.partitionBy(key, "_chunk").orderBy("_piece")
    )
    return (
        partial_runs.join(chunk_summaries, [key, "_chunk"])
        .withColumn("end", coalesce(next_partial_run_start, "_next_chunk_start"))
        .groupBy(key, (col("_runs_before") + col("_piece")).alias("run_no"), value_col)
        .agg(
            F.sum("rows").alias("rows"),
            F.min("start").alias("start"),
            max_by("end", "_chunk").alias("end"),
        )
    )
