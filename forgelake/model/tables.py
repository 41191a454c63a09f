"""Table definitions for the bronze (raw), silver (typed) and gold (star schema) layers."""

from forgelake.storage.schema import TableSpec

# Initial schema of the raw table. Schema evolution adds a column for each new source field.
RAW_EVENTS = TableSpec(
    "bronze",
    "events_raw",
    {
        "id": "string",
        "payload": "string",
        "_corrupt_record": "string",
        "_ingest_file": "string",
        "_ingest_ts": "timestamp",
        "_ingest_date": "date",
    },
    partition_by=("_ingest_date",),
)

RAW_FIELDS = TableSpec(
    "bronze",
    "fields",
    {"field_name": "string", "column_name": "string", "first_date": "date"},
    required=("field_name", "column_name"),
)

EVENTS = TableSpec(
    "silver",
    "events",
    {
        "event_id": "string",
        "event_type": "string",
        "created_at": "timestamp",
        "event_date": "date",
        "event_hour": "int",
        "actor_id": "bigint",
        "actor_login": "string",
        "is_bot": "boolean",
        "repo_id": "bigint",
        "repo_name": "string",
        "org_id": "bigint",
        "org_login": "string",
        "action": "string",
        "push_size": "int",
        "payload": "string",
        "_ingest_file": "string",
        "_ingest_ts": "timestamp",
    },
    required=("event_id",),
    partition_by=("event_date",),
    # Most reports read payloads for a single event type, so clustering lets them skip the rest.
    cluster_by="event_type",
)

# Partitioned by micro-batch so that a replayed batch overwrites its own rows.
QUARANTINE = TableSpec(
    "silver",
    "events_quarantine",
    {
        "raw": "string",
        "dq_reason": "string",
        "_ingest_file": "string",
        "_quarantined_ts": "timestamp",
        "batch_id": "bigint",
    },
    partition_by=("batch_id",),
)

DIM_DATE = TableSpec(
    "gold",
    "dim_date",
    {
        "date_key": "int",
        "date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
    },
)

DIM_ACTOR = TableSpec(
    "gold",
    "dim_actor",
    {
        "actor_id": "bigint",
        "actor_login": "string",
        "is_bot": "boolean",
        "first_seen_date": "date",
        "last_seen_date": "date",
    },
)

DIM_EVENT_TYPE = TableSpec("gold", "dim_event_type", {"event_type": "string"})

DIM_REPO = TableSpec(
    "gold",
    "dim_repo",
    {
        "repo_sk": "bigint",
        "repo_id": "bigint",
        "repo_name": "string",
        "owner": "string",
        "language": "string",
        "effective_from": "timestamp",
        "effective_to": "timestamp",
        "is_current": "boolean",
    },
    required=("repo_sk", "repo_id", "repo_name", "is_current"),
)

FACT_EVENTS = TableSpec(
    "gold",
    "fact_events",
    {
        "event_id": "string",
        "date_key": "int",
        "event_type": "string",
        "actor_id": "bigint",
        "repo_id": "bigint",
        "event_hour": "int",
        "action": "string",
        "event_date": "date",
    },
    required=("event_id",),
    partition_by=("event_date",),
    cluster_by="repo_id",
)

FACT_REPO_DAILY_METRICS = TableSpec(
    "gold",
    "fact_repo_daily_metrics",
    {
        "repo_id": "bigint",
        "event_date": "date",
        "date_key": "int",
        "events_total": "bigint",
        "stars": "bigint",
        "forks": "bigint",
        "pushes": "bigint",
        "commits_pushed": "bigint",
        "prs_opened": "bigint",
        "prs_merged": "bigint",
        "issues_opened": "bigint",
        "releases": "bigint",
        "unique_actors": "bigint",
        "unique_human_actors": "bigint",
    },
    required=("repo_id",),
    partition_by=("event_date",),
    cluster_by="repo_id",
)

FACT_LANGUAGE_TRENDS = TableSpec(
    "gold",
    "fact_language_trends",
    {
        "event_date": "date",
        "date_key": "int",
        "language": "string",
        "active_repos": "bigint",
        "events": "bigint",
        "share_of_events": "double",
    },
    partition_by=("event_date",),
)

DIMENSIONS = (DIM_DATE, DIM_ACTOR, DIM_EVENT_TYPE, DIM_REPO)
FACTS = (FACT_EVENTS, FACT_REPO_DAILY_METRICS, FACT_LANGUAGE_TRENDS)
