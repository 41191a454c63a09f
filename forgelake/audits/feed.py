"""Monitor the source feed for missing hours, late-arriving events and payload schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_diff,
    explode,
    floor,
    get,
    least,
    left,
    lit,
    map_keys,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from forgelake.functions.events import (
    LANGUAGE_PATH,
    PULL_REQUEST,
    is_type,
    get_payload_value,
)
from forgelake.functions.json import parse_json_map
from forgelake.functions.time import utc_date, week_start
from forgelake.operators.skew import skew_safe_join

# An event is on time if it is loaded by the day after it happened.
MAX_ON_TIME_LAG_DAYS = 1


def detect_feed_gaps(
    events: DataFrame,
    drop_factor: int = 4,
    min_baseline: int = 10,
    lookback_days: int = 91,
) -> DataFrame:
    """Return ``events``, the ``usual_events`` baseline and an ``is_gap`` flag for every hour in the events' date range.

    A missing file leaves no rows to count, so the hours are generated from the date range. The baseline is the median
    (lower median for an even count) of the seven highest counts for that hour in the preceding ``lookback_days``. An
    outage cannot lower it, even if late events partly fill the outage, and a few spikes cannot raise it. An hour is a
    gap if its baseline is at least ``min_baseline`` and its count is below the baseline divided by ``drop_factor``.
    """
    days = events.agg(sequence(F.min("event_date"), F.max("event_date")).alias("days"))
    hours = days.select(explode("days").alias("event_date")).withColumn(
        "event_hour", explode(sequence(lit(0), lit(23)))
    )
    lookback_window = (
        Window.partitionBy("event_hour")
        .orderBy("event_date")
        .rowsBetween(-lookback_days, -1)
    )
    median_index = floor(least(size("earlier"), lit(7)) / 2).cast("int")
    baseline = col("usual_events")
    return (
        hours.join(events.groupBy(*hours.columns).count(), hours.columns, "left")
        .withColumn("events", zeroifnull("count"))
        .withColumn(
            "earlier",
            sort_array(collect_list("events").over(lookback_window), asc=False),
        )
        .select(
            *hours.columns,
            "events",
            zeroifnull(get("earlier", median_index)).alias("usual_events")
        )
        .withColumn(
            "is_gap",
            (baseline >= min_baseline) & (drop_factor * col("events") < baseline),
        )
    )


def count_late_arrivals(events: DataFrame) -> DataFrame:
    """Count, per date, the events and repositories that missed the next morning's load and so require a rebuild."""
    lag_days = date_diff(utc_date("_ingest_ts"), "event_date")
    is_late = lag_days > MAX_ON_TIME_LAG_DAYS
    return events.groupBy("event_date").agg(
        count("*").alias("events"),
        count_if(is_late).alias("late_events"),
        count_distinct(when(is_late, col("repo_id"))).alias("late_repos"),
        F.max(lag_days).alias("max_lag_days"),
        F.max("_ingest_ts").alias("last_ingest_ts"),
    )


def compute_payload_field_drift(events: DataFrame) -> DataFrame:
    """Compute the fraction of events containing each top-level payload field, per week and event type."""
    # A struct join key also matches events whose type is null.
    keyed_events = events.withColumn(
        "group", struct(week_start("event_date").alias("week_start"), "event_type")
    )
    field_counts = (
        keyed_events.withColumn(
            "field_name",
            explode(array_distinct(map_keys(parse_json_map(col("payload"))))),
        )
        .groupBy("group", "field_name")
        .agg(count("*").alias("events_with_field"))
    )
    totals = keyed_events.groupBy("group").agg(count("*").alias("events"))
    coverage = (col("events_with_field") / col("events")).alias("coverage")
    return skew_safe_join(field_counts, totals, "group").select(
        "group.*", "field_name", "events_with_field", "events", coverage
    )


def compute_pr_language_coverage(events: DataFrame) -> DataFrame:
    """Count all pull request events and those with a language, which the language fact table depends on."""
    pull_requests = events.filter(is_type(PULL_REQUEST))
    return pull_requests.agg(
        count("*").alias("pr_events"),
        count(get_payload_value(LANGUAGE_PATH)).alias("with_lang"),
    )


def preview_payloads(
    events: DataFrame,
    event_type: str = PULL_REQUEST,
    limit: int = 2,
    max_length: int = 600,
) -> DataFrame:
    """Return a few truncated payloads for inspection, taking the lowest event ids so the result is deterministic."""
    previews = events.filter(is_type(event_type)).withColumn(
        "payload_head", left("payload", lit(max_length))
    )
    return previews.orderBy("event_id").limit(limit).select("payload_head")
