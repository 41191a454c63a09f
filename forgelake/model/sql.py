"""Reference implementations of the model's queries, in DuckDB SQL over the exported tables.

The library does not run this SQL. Tests compare the Spark results against it, and other packages reuse its fragments.
"""

from forgelake import defaults


def json_text(document: str, path: str) -> str:
    """Build SQL that extracts the string at ``path`` from a possibly malformed JSON document."""
    return f"CASE WHEN json_valid({document}) THEN json_extract_string({document}, '$.{path}') END"


def json_integer(document: str, path: str, data_type: str = "BIGINT") -> str:
    """Build SQL that extracts the quoted or unquoted integer at ``path`` from a JSON document."""
    return f"TRY_CAST(regexp_extract({json_text(document, path)}, '^-?[0-9]+$') AS {data_type})"


def flatten_events_sql(raw_events: str) -> str:
    """Build SQL that flattens a relation with the raw table's schema, including struct columns, into typed rows."""
    return rf"""
    SELECT id AS event_id, type AS event_type, instant AS created_at,
           timezone('UTC', instant)::DATE AS event_date, hour(timezone('UTC', instant))::INTEGER AS event_hour,
           actor.id AS actor_id, actor.login AS actor_login,
           coalesce(ends_with(actor.login, '[bot]') OR actor.login ILIKE '%-bot', false) AS is_bot,
           repo.id AS repo_id, repo.name AS repo_name, org.id AS org_id, org.login AS org_login,
           {json_text("payload", "action")} AS action, {json_integer("payload", "size", "INTEGER")} AS push_size,
           payload, _ingest_file, _ingest_ts
    FROM (
        SELECT *, CASE
            WHEN regexp_full_match(created_at, '\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
                THEN timezone('UTC', TRY_CAST(created_at AS TIMESTAMP))
            WHEN regexp_full_match(created_at, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN TRY_CAST(regexp_replace(created_at, '^(.{{16}})([Z+-])', '\1:00\2') AS TIMESTAMPTZ)
        END AS instant
        FROM {raw_events}
    )"""


def with_structs(raw_text_events: str) -> str:
    """Build SQL that parses the JSON string columns ``actor`` and ``repo`` into structs and adds a null ``org``."""
    return f"""(
        SELECT * REPLACE (
            struct_pack(id := {json_integer("actor", "id")}, login := {json_text("actor", "login")}) AS actor,
            struct_pack(id := {json_integer("repo", "id")}, name := {json_text("repo", "name")}) AS repo
        ), NULL::STRUCT(id BIGINT, login VARCHAR) AS org
        FROM {raw_text_events}
    )"""


def tag_dq_violations_sql(raw_events: str) -> str:
    """Build SQL that adds ``dq_reason`` to the output of ``flatten_events_sql``."""
    return f"""
    SELECT *, CASE
        WHEN event_id IS NULL THEN 'null_event_id'
        WHEN created_at IS NULL OR created_at < TIMESTAMPTZ '2011-02-12 00:00:00+00'
            OR created_at > TIMESTAMPTZ '{defaults.RUN_TIME}' + INTERVAL 24 HOURS THEN 'bad_timestamp'
        WHEN repo_id IS NULL THEN 'null_repo_id'
    END AS dq_reason
    FROM ({flatten_events_sql(raw_events)})"""


def latest_repo_states_sql(events: str) -> str:
    """Build SQL that selects each repository's latest state from a relation of typed events."""
    return f"""
    SELECT repo_id, name AS repo_name, split_part(name, '/', 1) AS owner, observed_at, first_seen_ts, language
    FROM (
        SELECT repo_id, last(repo_name ORDER BY created_at, event_id) AS name,
               max(created_at) AS observed_at, min(created_at) AS first_seen_ts,
               last(stated ORDER BY created_at, event_id)
                   FILTER (event_type = 'PullRequestEvent' AND stated IS NOT NULL) AS language
        FROM (SELECT *, {json_text("payload", "pull_request.base.repo.language")} AS stated FROM {events})
        GROUP BY repo_id
    )"""


def daily_metrics(events: str) -> str:
    """Build SQL that computes the daily fact table from a relation of typed events."""
    return f"""
    SELECT repo_id, event_date, strftime(event_date, '%Y%m%d')::INTEGER AS date_key,
           count(*) AS events_total,
           count(*) FILTER (event_type = 'WatchEvent') AS stars,
           count(*) FILTER (event_type = 'ForkEvent') AS forks,
           count(*) FILTER (event_type = 'PushEvent') AS pushes,
           coalesce(sum(push_size) FILTER (event_type = 'PushEvent'), 0)::BIGINT AS commits_pushed,
           count(*) FILTER (event_type = 'PullRequestEvent' AND action = 'opened') AS prs_opened,
           count(*) FILTER (event_type = 'PullRequestEvent' AND action = 'merged') AS prs_merged,
           count(*) FILTER (event_type = 'IssuesEvent' AND action = 'opened') AS issues_opened,
           count(*) FILTER (event_type = 'ReleaseEvent') AS releases,
           count(DISTINCT actor_id) AS unique_actors,
           count(DISTINCT actor_id) FILTER (NOT is_bot) AS unique_human_actors
    FROM {events}
    GROUP BY repo_id, event_date"""


FLAT_EVENTS = flatten_events_sql("bronze_events")

FLAT_TEXT_EVENTS = flatten_events_sql(with_structs("bronze_text_events"))

TAGGED_DELIVERIES = tag_dq_violations_sql("bronze_events")

QUALITY_TAGS = f"SELECT event_id, created_at, repo_id, _ingest_file, dq_reason FROM ({TAGGED_DELIVERIES})"

EARLIEST_DELIVERIES = """
    SELECT id, type, created_at, actor.id AS actor_id, repo.id AS repo_id, repo.name AS repo_name, payload,
           _ingest_file, _ingest_ts
    FROM bronze_events
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY _ingest_ts, _ingest_file, type NULLS FIRST, created_at NULLS FIRST, actor.id NULLS FIRST,
                 repo.id NULLS FIRST, repo.name NULLS FIRST, payload NULLS FIRST
    ) = 1"""

IN_REFRESH_RANGE = f"event_date BETWEEN DATE '{defaults.REFRESH_START}' AND DATE '{defaults.REFRESH_END}'"

EVENTS_IN_DATE_RANGE = f"SELECT * FROM silver_events WHERE {IN_REFRESH_RANGE}"

HUMAN_EVENTS = "SELECT * FROM silver_events WHERE actor_id IS NOT NULL AND NOT is_bot"

REPO_LATEST_STATE = latest_repo_states_sql("silver_events")

CURRENT_VERSIONS = """
    SELECT repo_id, repo_sk, repo_name, owner, language, effective_from
    FROM repo_versions
    WHERE is_current
    QUALIFY repo_sk = max(repo_sk) OVER (PARTITION BY repo_id)"""

EVENTS_WITH_LANGUAGE = f"""
    SELECT e.*, v.language
    FROM silver_events e JOIN ({CURRENT_VERSIONS}) v USING (repo_id)
    WHERE v.language IS NOT NULL"""

CALENDAR = f"""
    SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS date, year(d)::INTEGER AS year,
           quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month, day(d)::INTEGER AS day,
           (dayofweek(d) + 1)::INTEGER AS day_of_week, dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend
    FROM generate_series(DATE '{defaults.CALENDAR_START}', DATE '{defaults.CALENDAR_END}', INTERVAL 1 DAY) days(d)"""

ACTORS = """
    SELECT actor_id, last(actor_login ORDER BY created_at, event_id) AS actor_login,
           last(is_bot ORDER BY created_at, event_id) AS is_bot,
           min(event_date) AS first_seen_date, max(event_date) AS last_seen_date
    FROM silver_events
    WHERE actor_id IS NOT NULL
    GROUP BY actor_id"""

EVENT_TYPES = "SELECT DISTINCT event_type FROM silver_events WHERE event_type IS NOT NULL ORDER BY event_type"

EVENT_FACTS = """
    SELECT event_id, strftime(event_date, '%Y%m%d')::INTEGER AS date_key, event_type, actor_id, repo_id, event_hour,
           action, event_date
    FROM silver_events"""

DAILY_METRICS = daily_metrics("silver_events")

LANGUAGE_TRENDS = f"""
    SELECT event_date, strftime(event_date, '%Y%m%d')::INTEGER AS date_key, language,
           count(DISTINCT repo_id) AS active_repos, count(*) AS events,
           count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share_of_events
    FROM ({EVENTS_WITH_LANGUAGE})
    GROUP BY event_date, language"""
