"""Forecast each repository's stars for the coming week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_diff,
    desc,
    explode,
    expm1,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log1p,
    pmod,
    sequence,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from forgelake.functions.events import max_event_date
from forgelake.functions.numbers import total
from forgelake.learning.features import recency_weight
from forgelake.learning.models import Learned, fit_linear
from forgelake.storage.scratch import materialize

_FEATURES = (
    "last_week",
    "week_before",
    "last_days",
    "monthly_rate",
    "faded_rate",
    "busy_week",
    "busy_month",
)


def forecast_stars(daily_counts: DataFrame, days_held_out: int = 7) -> Learned:
    """Compute ``predicted_stars`` for the week after a cutoff, for each repository starred by that date.

    The cutoff is ``days_held_out`` days before the last date in the daily fact table. The model trains on every week
    between a repository's first star and the cutoff, so no later data leaks into it.
    The default backtests on the last week; pass 0 to forecast the next one. ``quality`` holds the mean squared error
    of ln(1 + stars) for the model, a naive baseline that repeats the previous week, and the best constant baseline.
    """
    examples = materialize(
        build_weekly_examples(daily_counts, days_held_out), "star-history"
    )
    predicted_log_stars = fit_linear(
        examples.filter(col("weeks_back") > 0), _FEATURES, "outcome"
    )
    forecast = examples.filter(col("weeks_back") == 0).select(
        "repo_id",
        "recent_stars",
        "actual_stars",
        expm1(greatest(predicted_log_stars, lit(0.0))).alias("predicted_stars"),
    )
    actual_log_stars = log1p("actual_stars")
    metrics = forecast.agg(
        avg((log1p("predicted_stars") - actual_log_stars) ** 2).alias("model_error"),
        avg((log1p("recent_stars") - actual_log_stars) ** 2).alias(
            "recent_stars_error"
        ),
        var_pop(actual_log_stars).alias("best_constant_error"),
    )
    return Learned(forecast, metrics.first().asDict())


def build_weekly_examples(daily_counts: DataFrame, days_held_out: int) -> DataFrame:
    """Build end-of-week features for each repository since its first star, labelled with the next week's stars.

    Weeks count back from the cutoff. Inactive weeks are zero-filled, so the windows run over one row per week.
    """
    age_days = date_diff(max_event_date(daily_counts), "event_date") - days_held_out
    weeks_back = floor(col("age") / 7)
    measures = {
        "stars": col("stars"),
        "events": col("events_total"),
        "final_stars": when(pmod("age", 7) < 2, col("stars")),
        "faded_stars": col("stars") * recency_weight(col("age")),
    }
    weekly_totals = (
        daily_counts.withColumn("age", age_days)
        .groupBy("repo_id", weeks_back.alias("weeks_back"))
        .agg(*(total(value).alias(name) for name, value in measures.items()))
    )
    starred_weeks_by_repo = weekly_totals.filter(
        (col("weeks_back") >= 0) & (col("stars") > 0)
    ).groupBy("repo_id")
    week_spine = starred_weeks_by_repo.agg(
        explode(sequence(lit(-1), F.max("weeks_back"))).alias("weeks_back")
    )
    repo_window = Window.partitionBy("repo_id").orderBy(desc("weeks_back"))

    def rolling_four_week_sum(measure: str) -> Column:
        return F.sum(measure).over(repo_window.rowsBetween(-3, 0))

    week_weight = recency_weight(7 * col("weeks_back"))
    star_counts = {
        "recent_stars": col("stars"),
        "actual_stars": lead("stars").over(repo_window),
    }
    raw_columns = {
        "outcome": star_counts["actual_stars"],
        "last_week": col("stars"),
        "week_before": lag("stars", default=0).over(repo_window),
        "last_days": col("final_stars"),
        "monthly_rate": rolling_four_week_sum("stars") / 4,
        "faded_rate": zeroifnull(
            try_divide(F.sum("faded_stars").over(repo_window), week_weight)
        )
        / 3,
        "busy_week": col("events") / 7,
        "busy_month": rolling_four_week_sum("events") / 28,
    }
    filled_weeks = week_spine.join(
        weekly_totals, ["repo_id", "weeks_back"], "left"
    ).fillna(0)
    log_columns = {name: log1p(column) for name, column in raw_columns.items()}
    return (
        filled_weeks.withColumns(star_counts | log_columns)
        .filter(col("weeks_back") >= 0)
        .drop(*measures)
    )
