"""The four dimensions of the star schema: dates, actors, event types and repositories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofweek,
    lit,
    month,
    quarter,
    struct,
    substring_index,
    year,
)

from forgelake.functions.events import (
    LANGUAGE_PATH,
    PULL_REQUEST,
    event_sort_key,
    is_type,
    get_payload_value,
)
from forgelake.functions.time import date_key, is_weekend
from forgelake.operators.columns import with_column_evaluated_once
from forgelake.operators.merging import MergeSpec
from forgelake.operators.versioning import ScdSpec

# A rename creates a new version (SCD Type 2), while a language change overwrites the current version (Type 1).
REPO_SCD_SPEC = ScdSpec(
    key="repo_id",
    surrogate="repo_sk",
    tracked=("repo_name",),
    overwritten=("language",),
)

# Observations are merged using only min and max, so the merges are order-independent and idempotent.
MERGE_ACTORS = MergeSpec(
    ("actor_id",),
    {
        **{
            name: f"max(struct(as_of, actor_login, is_bot)).{name}"
            for name in ("actor_login", "is_bot")
        },
        "first_seen_date": "min(first_seen_date)",
        "last_seen_date": "max(last_seen_date)",
        "as_of": "max(as_of)",
    },
)
MERGE_REPOS = MergeSpec(
    ("repo_id",),
    {
        "named": "max(named)",
        "first_seen_ts": "min(first_seen_ts)",
        "stated": "max(stated)",
    },
)


def calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build the date dimension for an inclusive range (empty if reversed). ``day_of_week`` starts at 1 on Sunday."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    day = date_add(lit(start), col("id").cast("int"))
    date_columns = {
        "date_key": date_key(day),
        "date": day,
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "day": F.day(day),
        "day_of_week": dayofweek(day),
        "day_name": date_format(day, "EEEE"),
        "is_weekend": is_weekend(day),
    }
    return offsets.withColumns(date_columns).drop("id")


def extract_actor_observations(events: DataFrame) -> DataFrame:
    """Map each event with a non-null actor to an actor dimension row, with the event's sort key as ``as_of``."""
    return events.filter(col("actor_id").isNotNull()).select(
        "actor_id",
        "actor_login",
        "is_bot",
        col("event_date").alias("first_seen_date"),
        col("event_date").alias("last_seen_date"),
        event_sort_key().alias("as_of"),
    )


def actors(events: DataFrame) -> DataFrame:
    """Return one row per actor with their latest login and bot flag, and their first and last seen dates."""
    return MERGE_ACTORS(extract_actor_observations(events)).drop("as_of")


def event_types(events: DataFrame) -> DataFrame:
    """Return the distinct non-null event types, including those the library does not recognize."""
    return events.select("event_type").dropna().distinct()


def extract_repo_observations(events: DataFrame) -> DataFrame:
    """Extract repository names (``named``) and languages (``stated``), each paired with the event's sort key.

    Languages come from a separate scan so that only pull request payloads have to be read.
    """
    repo_events = events.filter(col("repo_id").isNotNull())
    as_of = event_sort_key().alias("as_of")
    names = repo_events.select(
        "repo_id",
        struct(as_of, "repo_name").alias("named"),
        col("created_at").alias("first_seen_ts"),
    )
    languages = (
        with_column_evaluated_once(
            repo_events.filter(is_type(PULL_REQUEST)),
            "language",
            get_payload_value(LANGUAGE_PATH),
        )
        .filter(col("language").isNotNull())
        .select("repo_id", struct(as_of, "language").alias("stated"))
    )
    return names.unionByName(languages, allowMissingColumns=True)


def to_repo_states(merged: DataFrame) -> DataFrame:
    """Project merged observations to the input schema of the repository SCD."""
    return merged.select(
        "repo_id",
        "named.repo_name",
        substring_index("named.repo_name", "/", 1).alias("owner"),
        col("named.as_of.created_at").alias("observed_at"),
        "first_seen_ts",
        "stated.language",
    )


def get_latest_repo_states(events: DataFrame) -> DataFrame:
    """Return each repository's latest name, owner and non-null language, and its first and last seen timestamps.

    Requires one shuffle, with a single row per repository per task.
    """
    return to_repo_states(MERGE_REPOS(extract_repo_observations(events)))


def get_current_attribute(repo_versions: DataFrame, attribute: str) -> DataFrame:
    """Return ``repo_id`` and ``attribute`` from each repository's current version, excluding null values."""
    return REPO_SCD_SPEC.current(repo_versions, attribute).filter(
        col(attribute).isNotNull()
    )
