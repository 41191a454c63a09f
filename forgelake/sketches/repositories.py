"""Estimate the distribution of activity across repositories."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
)

from forgelake.functions.time import week_start

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

# A frequent-items sketch has a maximum error of 3.5 / counters of all rows. This keeps it below half the tolerance.
_COUNTERS_PER_TOLERANCE = 8


def activity_percentiles(daily_counts: DataFrame) -> DataFrame:
    """Return each date's active repository count and the approximate p50, p90, p99 and exact max of their events."""
    daily_stats = daily_counts.groupBy("event_date").agg(
        count("*").alias("active_repos"),
        F.max("events_total").alias("max_events"),
        percentile_approx(
            "events_total", list(_QUANTILES.values()), _RANK_ACCURACY
        ).alias("quantiles"),
    )
    quantile_cols = {name: col("quantiles")[i] for i, name in enumerate(_QUANTILES)}
    return daily_stats.withColumns(quantile_cols).drop("quantiles")


def hot_repos(
    events: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return the weekly heavy hitters: all repositories with at least ``min_share`` of the week's events.

    Repositories that fall short of ``min_share`` by ``tolerance`` or more are never returned. Each task emits one
    frequent-items sketch per week, so the shuffle does not grow with the number of repositories.
    """
    threshold = min_share - tolerance / 2
    k = math.ceil(1 / (min_share - tolerance))
    num_counters = math.ceil(_COUNTERS_PER_TOLERANCE / tolerance)
    top_k = call_function("approx_top_k", col("repo_id"), lit(k), lit(num_counters))
    return (
        events.groupBy(week_start("event_date").alias("week_start"))
        .agg(count("*").alias("week_events"), top_k.alias("top"))
        .select(
            "week_start",
            "week_events",
            inline("top").alias("repo_id", "events_estimate"),
        )
        .filter(col("events_estimate") >= threshold * col("week_events"))
        .select("week_start", "repo_id", "week_events", "events_estimate")
    )
