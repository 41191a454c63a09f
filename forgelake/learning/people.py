"""Account-level models for new contributor retention and bot detection."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    cos,
    count,
    count_distinct,
    count_if,
    date_diff,
    hypot,
    log,
    log1p,
    pmod,
    sin,
    unix_seconds,
    when,
)

from forgelake.functions.events import is_human, is_type, max_event_date, latest_value
from forgelake.functions.time import SECONDS_PER_HOUR, is_weekend
from forgelake.learning.features import TYPE_SHARES
from forgelake.learning.models import Learned, areas_under_roc, fit_logistic, is_holdout
from forgelake.storage.scratch import materialize

# Length of the observation window starting at an actor's first event, and of the label window that follows it.
EARLY_DAYS = 14

_RETURN_FEATURES = (
    "log_events",
    "log_active_days",
    "log_second_half_events",
    "last_active_day",
)
_BOT_FEATURES = (
    "log_events",
    "log_active_hours",
    "log_repos",
    "log_days_spanned",
    "weekend_share",
    "top_of_hour_share",
    "daily_rhythm",
    *TYPE_SHARES,
)

# Scheduled jobs tend to run in the first minutes of an hour.
_TOP_OF_HOUR_SECONDS = 300


def predict_returns(events: DataFrame) -> Learned:
    """Predict each human actor's ``return_probability``: the chance of activity in weeks 3-4, given weeks 1-2.

    Only actors whose first four weeks are covered by the data are included. ``quality`` holds the holdout ROC AUC for
    the model and for a baseline that ranks by early event count.
    """
    features = materialize(_build_early_activity_features(events), "newcomers")
    probability = fit_logistic(
        features.filter("NOT is_holdout"), _RETURN_FEATURES, "returned"
    )
    scored = features.withColumn("return_probability", probability).drop(
        *_RETURN_FEATURES
    )
    model_auc, baseline_auc = areas_under_roc(
        scored.filter("is_holdout"), "returned", "return_probability", "early_events"
    )
    return Learned(scored, {"holdout_auc": model_auc, "early_events_auc": baseline_auc})


def score_bots(events: DataFrame) -> Learned:
    """Compute each actor's ``bot_score``: how closely its behaviour matches accounts flagged by the login rule.

    Features cover volume, timing, event types and repository count, but exclude names, flags and text. A high score on
    an unflagged account therefore suggests a bot that the rule misses. ``quality`` holds the holdout ROC AUC.
    """
    features = materialize(_build_behaviour_features(events), "behaviour")
    probability = fit_logistic(
        features.filter("NOT is_holdout"), _BOT_FEATURES, "is_bot"
    )
    scored = features.withColumn("bot_score", probability).drop(*_BOT_FEATURES)
    (auc,) = areas_under_roc(scored.filter("is_holdout"), "is_bot", "bot_score")
    return Learned(scored, {"holdout_auc": auc})


def _build_early_activity_features(events: DataFrame) -> DataFrame:
    day_offset = date_diff("event_date", "first_date")
    is_early = day_offset < EARLY_DAYS
    early_events = F.sum(when(is_early, col("count")))
    second_half_events = F.sum(
        when(is_early & (day_offset >= EARLY_DAYS // 2), col("count")).otherwise(0)
    )
    return (
        events.filter(is_human())
        .groupBy("actor_id", "event_date")
        .count()
        .withColumn(
            "first_date", F.min("event_date").over(Window.partitionBy("actor_id"))
        )
        .filter(date_diff(max_event_date(events), "first_date") >= 2 * EARLY_DAYS - 1)
        .groupBy("actor_id", "first_date")
        .agg(
            early_events.alias("early_events"),
            bool_or(~is_early & (day_offset < 2 * EARLY_DAYS)).alias("returned"),
            log(early_events).alias("log_events"),
            log(count_if(is_early)).alias("log_active_days"),
            log1p(second_half_events).alias("log_second_half_events"),
            (F.max(when(is_early, day_offset)) / EARLY_DAYS).alias("last_active_day"),
        )
        .withColumn("is_holdout", is_holdout())
    )


def _build_behaviour_features(events: DataFrame) -> DataFrame:
    """Build per-actor features for bot detection.

    Hours, repositories and labels are aggregated separately: one aggregation would triple the event rows and sort them.
    """
    actor_events = events.filter(col("actor_id").isNotNull())
    is_top_of_hour = (
        pmod(unix_seconds("created_at"), SECONDS_PER_HOUR) < _TOP_OF_HOUR_SECONDS
    )
    share_conditions = {
        "weekend_share": is_weekend("event_date"),
        "top_of_hour_share": is_top_of_hour,
        **{name: is_type(event_type) for name, event_type in TYPE_SHARES.items()},
    }
    hourly_counts = actor_events.groupBy("actor_id", "event_date", "event_hour").agg(
        count("*").alias("events"),
        *(
            count_if(condition).alias(name)
            for name, condition in share_conditions.items()
        ),
    )
    event_count = F.sum("events")
    # Mean resultant length of event hours on a 24-hour circle. It is high for humans, who follow a daily sleep cycle.
    angle = col("event_hour") * (math.tau / 24)
    mean_resultant_length = (
        hypot(F.sum(col("events") * sin(angle)), F.sum(col("events") * cos(angle)))
        / event_count
    )
    activity_features = hourly_counts.groupBy("actor_id").agg(
        event_count.alias("events"),
        log(event_count).alias("log_events"),
        log(count("*")).alias("log_active_hours"),
        log1p(date_diff(F.max("event_date"), F.min("event_date"))).alias(
            "log_days_spanned"
        ),
        mean_resultant_length.alias("daily_rhythm"),
        *((F.sum(name) / event_count).alias(name) for name in share_conditions),
    )
    repo_counts = actor_events.groupBy("actor_id").agg(
        log(count_distinct("repo_id")).alias("log_repos")
    )
    labels = actor_events.groupBy("actor_id").agg(
        latest_value("is_bot").alias("is_bot")
    )
    return (
        activity_features.join(repo_counts, "actor_id")
        .join(labels, "actor_id")
        .withColumn("is_holdout", is_holdout())
    )
