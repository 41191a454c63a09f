"""Reference implementations of the audits in DuckDB SQL over the exported tables, used by the tests."""

from forgelake import defaults
from forgelake.model import sql as model

_DELIVERIES_WITH_STATUS = f"""
    SELECT event_id, dq_reason IS NULL AS is_valid,
           EXISTS (SELECT 1 FROM silver_events s WHERE s.event_id = d.event_id) AS is_stored,
           bool_or(dq_reason IS NULL) OVER (PARTITION BY event_id) AS has_valid_copy
    FROM ({model.TAGGED_DELIVERIES}) d"""

ROWS_PER_FILE = "SELECT _ingest_file, count(*) AS c FROM bronze_events GROUP BY ALL ORDER BY _ingest_file"

QUARANTINE_REASONS = f"""
    SELECT dq_reason, count(*) AS c FROM ({model.TAGGED_DELIVERIES}) WHERE dq_reason IS NOT NULL GROUP BY ALL"""

LAYER_RECONCILIATION = f"""
    WITH counted AS (
        SELECT count(*) AS bronze_rows, count(*) FILTER (NOT is_valid) AS quarantined,
               count(*) FILTER (is_valid AND is_stored) AS already_stored,
               count(*) FILTER (is_valid AND NOT is_stored) AS fresh,
               count(DISTINCT event_id) FILTER (is_valid AND NOT is_stored) AS inserted,
               (SELECT count(*) FROM silver_events) AS silver_before
        FROM ({_DELIVERIES_WITH_STATUS})
    )
    SELECT bronze_rows, quarantined, already_stored, fresh - inserted AS repeats_dropped, inserted, silver_before,
           silver_before + inserted AS silver_after
    FROM counted"""

MISSING_EVENTS = """
    SELECT id, created_at, _ingest_file, count(*) AS copies
    FROM bronze_events
    WHERE NOT EXISTS (SELECT 1 FROM silver_events WHERE event_id = id)
    GROUP BY ALL"""

MISSING_EVENT_COUNT = f"""
    SELECT count(*) AS missing_before, count(*) FILTER (NOT has_valid_copy) AS still_missing
    FROM ({_DELIVERIES_WITH_STATUS})
    WHERE event_id IS NOT NULL AND NOT is_stored"""

REDELIVERY_CONFLICTS = """
    SELECT id, count(*) AS deliveries, count(DISTINCT _ingest_file) AS files,
           count(DISTINCT (type, actor.id, actor.login, repo.id, repo.name, org.id, org.login, payload, created_at))
               AS variants,
           min(_ingest_ts) AS first_ingest_ts, max(_ingest_ts) AS last_ingest_ts
    FROM bronze_events
    WHERE id IS NOT NULL
    GROUP BY id
    HAVING count(*) > 1"""

_HOURS_WITH_BASELINE = """
    WITH hours AS (
        SELECT slot::DATE AS event_date, hour(slot)::INTEGER AS event_hour
        FROM (
            SELECT unnest(range(min(event_date)::TIMESTAMP, (max(event_date) + 1)::TIMESTAMP, INTERVAL 1 HOUR)) AS slot
            FROM patchy_events
        )
    ), counted AS (
        SELECT h.*, count(e.event_hour) AS events
        FROM hours h LEFT JOIN patchy_events e USING (event_date, event_hour)
        GROUP BY ALL
    )
    SELECT *, coalesce((
               SELECT quantile_disc(events, 0.5)
               FROM (
                   SELECT events FROM counted earlier
                   WHERE earlier.event_hour = this.event_hour
                     AND earlier.event_date BETWEEN this.event_date - 91 AND this.event_date - 1
                   ORDER BY events DESC LIMIT 7
               )
           ), 0) AS usual_events
    FROM counted this"""

FEED_GAPS = f"SELECT *, usual_events >= 10 AND 4 * events < usual_events AS is_gap FROM ({_HOURS_WITH_BASELINE})"

LATE_ARRIVALS = """
    SELECT event_date, count(*) AS events, count(*) FILTER (lag_days > 1) AS late_events,
           count(DISTINCT repo_id) FILTER (lag_days > 1) AS late_repos, max(lag_days)::INTEGER AS max_lag_days,
           max(_ingest_ts) AS last_ingest_ts
    FROM (SELECT *, timezone('UTC', _ingest_ts)::DATE - event_date AS lag_days FROM silver_events)
    GROUP BY event_date"""

PAYLOAD_FIELD_DRIFT = """
    WITH keyed AS (
        SELECT date_trunc('week', event_date)::DATE AS week_start, event_type,
               CASE WHEN json_valid(payload) THEN list_distinct(json_keys(payload)) END AS names,
               count(*) OVER (PARTITION BY week_start, event_type) AS events
        FROM silver_events
    )
    SELECT week_start, event_type, field_name, count(*) AS events_with_field, events, count(*) / events AS coverage
    FROM (SELECT *, unnest(names) AS field_name FROM keyed)
    GROUP BY week_start, event_type, field_name, events"""

PR_LANGUAGE_COVERAGE = f"""
    SELECT count(*) AS pr_events, count({model.json_text("payload", "pull_request.base.repo.language")}) AS with_lang
    FROM silver_events
    WHERE event_type = 'PullRequestEvent'"""

PAYLOAD_PREVIEW = """
    SELECT left(payload, 600) AS payload_head
    FROM silver_events
    WHERE event_type = 'PullRequestEvent'
    ORDER BY event_id
    LIMIT 2"""

LAYER_ROW_COUNTS = f"""
    SELECT 'bronze.events_raw' AS table_name, count(*) AS row_count FROM bronze_events
    UNION ALL SELECT 'silver.events', count(*) FROM silver_events
    UNION ALL SELECT 'gold.dim_date', count(*) FROM ({model.CALENDAR})
    UNION ALL SELECT 'gold.fact_events', count(*) FROM ({model.EVENT_FACTS})
    UNION ALL SELECT 'gold.fact_repo_daily_metrics', count(*) FROM ({model.DAILY_METRICS})
    UNION ALL SELECT 'gold.fact_language_trends', count(*) FROM ({model.LANGUAGE_TRENDS})"""

CALENDAR_DAY = f"""
    SELECT date_key, date, day_name, is_weekend, (SELECT count(*) FROM silver_events WHERE event_date = date) AS events
    FROM ({model.CALENDAR})
    WHERE date = DATE '{defaults.CHECK_DAY}'"""

ACTOR_BOT_COUNTS = (
    f"SELECT count(*) AS actors, count(*) FILTER (is_bot) AS bots FROM ({model.ACTORS})"
)

REPO_VERSION_COUNTS = """
    SELECT count(*) AS total, count(*) FILTER (is_current) AS current_rows, count(language) AS with_language
    FROM repo_versions"""

REPO_HISTORY_HEALTH = """
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY repo_id, effective_to ORDER BY repo_sk) AS nth_to_end,
               (SELECT count(*) FROM repo_versions n WHERE n.repo_id = v.repo_id AND n.effective_from = v.effective_to)
                   AS successors
        FROM repo_versions v
    )
    SELECT repo_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
           count(*) FILTER (
               effective_from IS NULL OR effective_to < effective_from OR is_current <> (effective_to IS NULL)
           ) AS malformed,
           count(effective_to) FILTER (nth_to_end > successors) AS loose_ends,
           current_versions = 1 AND malformed = 0 AND loose_ends = 0 AS is_sound
    FROM numbered
    GROUP BY repo_id"""

ORPHAN_FACTS = f"""
    SELECT 'dim_date' AS dimension, count(DISTINCT event_date) AS missing_keys, count(*) AS events
    FROM silver_events ANTI JOIN ({model.CALENDAR}) ON date = event_date
    UNION ALL SELECT 'dim_actor', count(DISTINCT actor_id), count(actor_id)
    FROM silver_events ANTI JOIN ({model.ACTORS}) USING (actor_id)
    UNION ALL SELECT 'dim_event_type', count(DISTINCT event_type), count(event_type)
    FROM silver_events ANTI JOIN ({model.EVENT_TYPES}) USING (event_type)
    UNION ALL SELECT 'dim_repo', count(DISTINCT repo_id), count(*)
    FROM silver_events ANTI JOIN ({model.CURRENT_VERSIONS}) USING (repo_id)"""

METRIC_TOTALS = f"""
    SELECT coalesce(sum(events_total), 0)::BIGINT AS events,
           coalesce(sum(COLUMNS('^(stars|forks|pushes|prs_.*|issues_opened|releases)$')), 0)::BIGINT
    FROM ({model.DAILY_METRICS})"""
