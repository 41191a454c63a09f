"""DuckDB reference queries over the exported tables, used in tests as the streaming jobs' expected results."""

from forgelake.model import sql as model
from forgelake.model.tables import EVENTS
from forgelake.streaming.queries import STALE_RUN_TIME

_VALID_DELIVERIES = f"SELECT * EXCLUDE (dq_reason) FROM ({model.TAGGED_DELIVERIES}) WHERE dq_reason IS NULL"
_ALL_COLUMNS_NULLS_FIRST = ", ".join(f"{name} NULLS FIRST" for name in EVENTS.columns)

FIRST_VALID_DELIVERIES = f"""
    SELECT * FROM ({_VALID_DELIVERIES})
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _ingest_ts, _ingest_file, {_ALL_COLUMNS_NULLS_FIRST}) = 1
"""

EVENTS_AFTER_LOAD = f"""
    SELECT * FROM silver_events
    UNION ALL
    SELECT * FROM ({FIRST_VALID_DELIVERIES}) ANTI JOIN silver_events USING (event_id)"""

# The raw column is omitted because its JSON layout is unspecified.
QUARANTINED_DELIVERIES = f"""
    SELECT dq_reason, _ingest_file, event_id, created_at, repo_id
    FROM ({model.TAGGED_DELIVERIES})
    WHERE dq_reason IS NOT NULL"""

_FUTURE_AT_STALE_RUN_TIME = (
    f"created_at > TIMESTAMPTZ '{STALE_RUN_TIME}' + INTERVAL 24 HOURS"
)

REPROCESSED_EVENTS = f"""
    SELECT * FROM ({FIRST_VALID_DELIVERIES})
    WHERE event_id NOT IN (SELECT event_id FROM ({_VALID_DELIVERIES}) WHERE NOT {_FUTURE_AT_STALE_RUN_TIME})"""

HOURLY_ACTIVITY = f"""
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', created_at))) AS hour_start, event_type,
           count(*) AS events
    FROM ({FIRST_VALID_DELIVERIES})
    GROUP BY ALL"""

MAIN_DAILY_METRICS = f"""
    SELECT repo_id, event_date, events_total, stars, forks, pushes, commits_pushed, unique_actors, unique_human_actors
    FROM ({model.DAILY_METRICS})"""

ACTOR_SESSIONS = f"""
    WITH gaps AS (
        SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER (PARTITION BY actor_id ORDER BY created_at)
                  > 30 * 60 * 1000000 AS after_pause
        FROM ({model.HUMAN_EVENTS})
    ), numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY actor_id ORDER BY created_at) AS session FROM gaps
    )
    SELECT actor_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS events,
           count(DISTINCT repo_id) AS repos
    FROM numbered
    GROUP BY actor_id, session"""

FORK_MATCHES = """
    SELECT f.event_id AS fork_event_id, p.event_id AS pr_event_id, repo_id, actor_id,
           (epoch_us(p.created_at) - epoch_us(f.created_at)) // 1000000 AS wait_seconds
    FROM silver_events f JOIN silver_events p USING (repo_id, actor_id)
    WHERE f.event_type = 'ForkEvent' AND p.event_type = 'PullRequestEvent' AND p.action = 'opened'
      AND p.created_at BETWEEN f.created_at AND f.created_at + INTERVAL 168 HOURS"""
