"""Convert raw events to typed events: flatten, validate, and format rejected rows for quarantine."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    from_json,
    struct,
    to_csv,
    to_json,
)

from forgelake.functions.events import is_bot_login
from forgelake.functions.time import as_utc, parse_instant, utc_date, utc_hour
from forgelake.model.tables import EVENTS
from forgelake.operators.columns import extract_nested_fields, text_column
from forgelake.operators.rules import split_by_violation, tag_first_violation

# Valid event times range from the first day of the public archive to one day after the run time.
EARLIEST_EVENT = datetime(2011, 2, 12, tzinfo=UTC)
CLOCK_TOLERANCE = timedelta(days=1)

# The only rejection reason that depends on the run time, so it may no longer apply in a later run.
BAD_TIMESTAMP = "bad_timestamp"

# Deduplication order: when an event is delivered more than once, the first record is kept.
ARRIVAL_ORDER = ("_ingest_ts", "_ingest_file")

# Maps each nested raw column to its output columns, as {output column: (source field, type)}.
_NESTED_FIELDS = {
    "actor": {"actor_id": ("id", "bigint"), "actor_login": ("login", "string")},
    "repo": {"repo_id": ("id", "bigint"), "repo_name": ("name", "string")},
    "org": {"org_id": ("id", "bigint"), "org_login": ("login", "string")},
    "payload": {"action": ("action", "string"), "push_size": ("size", "int")},
}

# Spark's defaults would truncate timestamps to milliseconds and write them in the session time zone.
_RAW_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def unnest(raw_events: DataFrame) -> DataFrame:
    """Extract nested fields into columns and convert ``created_at`` and ``payload`` to strings, for any input schema.

    ``actor``, ``repo``, ``org`` and ``payload`` may each be a struct, a JSON string or missing.
    """
    dtypes = dict(raw_events.dtypes)
    string_columns = {
        name: text_column(raw_events, name)
        for name in ("id", "type", "created_at", "payload")
    }
    if dtypes.get("payload", "").startswith("struct"):
        string_columns["payload"] = to_json("payload")
    if dtypes.get("created_at") == "timestamp":
        string_columns["created_at"] = to_csv(struct("created_at"), _RAW_JSON)
    df = raw_events.withColumns(string_columns)
    for parent, fields in _NESTED_FIELDS.items():
        df = extract_nested_fields(df, parent, fields)
    return df


def flatten(raw_events: DataFrame) -> DataFrame:
    """Flatten each raw event into the typed event columns, without validation. Malformed values become null."""
    derived_columns = {
        "event_id": col("id"),
        "event_type": col("type"),
        "event_date": utc_date("created_at"),
        "event_hour": utc_hour("created_at"),
        "is_bot": is_bot_login(col("actor_login")),
    }
    parsed = unnest(raw_events).withColumn(
        "created_at", parse_instant(col("created_at"))
    )
    return parsed.withColumns(derived_columns).select(*EVENTS.columns)


def tag_dq_violations(events: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``dq_reason`` to flattened events: the first data quality rule a row violates, or null if it is valid."""
    rules = {
        "null_event_id": col("event_id").isNotNull(),
        BAD_TIMESTAMP: col("created_at").between(
            EARLIEST_EVENT, as_utc(run_time) + CLOCK_TOLERANCE
        ),
        "null_repo_id": col("repo_id").isNotNull(),
    }
    return tag_first_violation(events, "dq_reason", rules)


def split_valid_and_rejected(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``tag_dq_violations`` into valid events and rejected rows."""
    return split_by_violation(tagged, "dq_reason")


def to_quarantine(rejected: DataFrame) -> DataFrame:
    """Convert rejected rows to the quarantine schema: the row as JSON, its reason, source file and quarantine time."""
    return rejected.select(
        to_json(struct(*EVENTS.columns), _RAW_JSON).alias("raw"),
        "dq_reason",
        "_ingest_file",
        current_timestamp().alias("_quarantined_ts"),
    )


def from_quarantine(quarantine: DataFrame, *columns: str) -> DataFrame:
    """Add the given typed event ``columns`` to quarantined rows by parsing their JSON."""
    schema = ", ".join(f"{name} {EVENTS.columns[name]}" for name in columns)
    return quarantine.withColumn("_row", from_json("raw", schema, _RAW_JSON)).select(
        *quarantine.columns, "_row.*"
    )
