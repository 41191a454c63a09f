"""Repository momentum reports: growth in stars and forks.

These reports take ``measures``: the daily fact table, or finer-grained rows with the same additive columns. They
aggregate by day or week before applying window functions, so the date range bounds the partition size of even the
busiest repository.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_diff,
    date_sub,
    desc,
    lag,
    unix_date,
    when,
    zeroifnull,
)

from forgelake.functions.events import max_event_date
from forgelake.functions.numbers import rounded_ratio, total
from forgelake.functions.time import week_start
from forgelake.model.dimensions import get_current_attribute

DEFAULT_TOP_N = 20


def star_momentum(
    measures: DataFrame, repo_versions: DataFrame, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the repository-weeks with the largest increase in stars, labeled with the current repository name.

    Each week is compared with the repository's previous week with any event, however long ago. The ranking covers
    all weeks.
    """
    prev_week_stars = lag("stars_wk").over(
        Window.partitionBy("repo_id").orderBy("week")
    )
    return (
        measures.groupBy("repo_id", week_start("event_date").alias("week"))
        .agg(F.sum("stars").alias("stars_wk"))
        .withColumn("stars_prev_wk", prev_week_stars)
        .filter(col("stars_wk") > 0)
        .withColumn("star_delta", col("stars_wk") - zeroifnull("stars_prev_wk"))
        .join(get_current_attribute(repo_versions, "repo_name"), "repo_id")
        .orderBy(desc("star_delta"), "repo_id", "week")
        .limit(limit)
        .select("repo_name", "stars_wk", "stars_prev_wk", "star_delta")
    )


def fork_momentum(
    measures: DataFrame, repo_versions: DataFrame, limit: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top repositories by week-over-week fork growth in the latest calendar week, which may be partial."""
    this_week = week_start(max_event_date(measures))
    is_this_week = col("event_date") >= col("this_week")
    sort_keys = [desc("fork_delta"), "repo_id"]
    fork_deltas = (
        measures.filter(
            (col("forks") > 0) & (col("event_date") >= date_sub(this_week, 7))
        )
        .withColumn("this_week", this_week)
        .groupBy("repo_id")
        .agg(
            total(when(is_this_week, col("forks"))).alias("forks_wk"),
            total(when(~is_this_week, col("forks"))).alias("forks_prev_wk"),
        )
        .filter(col("forks_wk") > 0)
        .withColumn("fork_delta", col("forks_wk") - col("forks_prev_wk"))
    )
    return (
        fork_deltas.join(
            get_current_attribute(repo_versions, "repo_name"), "repo_id", "left"
        )
        .orderBy(*sort_keys)
        .limit(limit)
        .select("repo_id", "repo_name", "forks_wk", "forks_prev_wk", "fork_delta")
    )


def rising_stars(
    measures: DataFrame,
    repo_versions: DataFrame,
    limit: int = DEFAULT_TOP_N,
    min_stars: int = 20,
) -> DataFrame:
    """Return the top repositories by recent stars, with those stars as a share of each repository's total.

    The recent period is the latest date in the table and the seven days before it. A repository must have an event
    of any type in that period and at least ``min_stars`` stars in total.
    """
    repo_stars = (
        measures.withColumn(
            "is_recent", date_diff(max_event_date(measures), "event_date") <= 7
        )
        .groupBy("repo_id")
        .agg(
            F.sum(when(col("is_recent"), col("stars"))).alias("stars_7d"),
            F.sum("stars").alias("stars_total"),
        )
        .filter(col("stars_7d").isNotNull() & (col("stars_total") >= min_stars))
    )
    growth_rate = when(
        col("stars_total") > 0,
        rounded_ratio(col("stars_7d"), col("stars_total"), decimals=3),
    )
    return (
        repo_stars.join(get_current_attribute(repo_versions, "repo_name"), "repo_id")
        .orderBy(desc("stars_7d"), "repo_id")
        .limit(limit)
        .select(
            "repo_name", "stars_7d", "stars_total", growth_rate.alias("growth_rate")
        )
    )


def star_spikes(measures: DataFrame, min_stars: int = 5, factor: int = 3) -> DataFrame:
    """Return daily and cumulative star counts per repository, flagging spikes.

    A spike is a day with at least ``min_stars`` stars and at least ``factor`` times the mean of the prior seven days.
    """
    date_window = Window.partitionBy("repo_id").orderBy(unix_date("event_date"))
    stars = col("stars")
    return (
        measures.filter(stars > 0)
        .groupBy("repo_id", "event_date")
        .agg(F.sum(stars).alias("stars"))
        .select(
            "repo_id",
            "event_date",
            "stars",
            zeroifnull(F.sum(stars).over(date_window.rangeBetween(-7, -1))).alias(
                "stars_prev_7d"
            ),
            F.sum(stars).over(date_window).alias("stars_to_date"),
        )
        .withColumn(
            "is_spike",
            (stars >= min_stars) & (7 * stars >= factor * col("stars_prev_7d")),
        )
    )
