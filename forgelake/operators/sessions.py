"""Sessionize events and time intervals using an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from forgelake.functions.time import period_number, shift_timestamp
from forgelake.operators.skew import skew_safe_join


def aggregate_bursts(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate rows into bursts by ``keys`` and fixed time slots of length ``gap``.

    Rows in a burst always belong to the same session. Each burst has a ``start``, an ``end`` and a ``rows`` count.
    """
    bursts = df.groupBy(*keys, _slot(time_col, gap)).agg(
        F.min(time_col).alias("start"),
        F.max(time_col).alias("end"),
        count("*").alias("rows"),
    )
    return bursts.drop("_slot")


def sessionize_intervals(
    intervals: DataFrame, key: str, start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    """Replace each row's ``start_col`` and ``end_col`` with the bounds of its session.

    A session is a sequence of a key's intervals separated by at most ``gap``. Intervals can be event bursts or stored
    sessions, so this also extends and merges existing sessions.

    Intervals that start in the same fixed time slot of length ``gap`` always share a session. Only one row per key and
    slot is therefore sorted, so the sort size is bounded by the time range even for hot keys.
    """
    with_slot = intervals.select("*", _slot(start_col, gap))
    slot_bounds = with_slot.groupBy(key, "_slot").agg(
        F.min(start_col).alias(start_col), F.max(end_col).alias(end_col)
    )

    key_window = Window.partitionBy(key).orderBy("_slot")
    max_previous_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy(key, "_session")
    session_bounds = (
        slot_bounds.withColumn(
            "_after_pause", col(start_col) > shift_timestamp(max_previous_end, gap)
        )
        .withColumn("_session", count_if("_after_pause").over(key_window))
        .select(
            key,
            "_slot",
            F.min(start_col).over(session_window).alias(start_col),
            F.max(end_col).over(session_window).alias(end_col),
        )
    )
    return skew_safe_join(
        with_slot.drop(start_col, end_col), session_bounds, [key, "_slot"]
    ).select(*intervals.columns)


def _slot(time_col: str, gap: timedelta) -> Column:
    return period_number(time_col, int(gap.total_seconds())).alias("_slot")
