"""DuckDB reference queries over the exported tables, used in tests as the expected output of the star-schema jobs."""

from collections.abc import Sequence
from datetime import datetime

from forgelake import defaults
from forgelake.model import sql as model
from forgelake.plans.queries import EARLIER_FACT_LOAD, EARLIER_MERGES

CALENDAR_WITH_EVENTS = f"""
    SELECT c.*, (SELECT count(*) FROM silver_events WHERE event_date = c.date) AS events FROM ({model.CALENDAR}) c"""

# Surrogate keys of new versions are arbitrary, so neither history query returns repo_sk.
MERGED_REPO_VERSIONS = f"""
    WITH merged AS (
        SELECT s.*, c.repo_sk, c.repo_name IS DISTINCT FROM s.repo_name AS opens
        FROM ({model.REPO_LATEST_STATE}) s LEFT JOIN ({model.CURRENT_VERSIONS}) c USING (repo_id)
        WHERE s.repo_name IS NOT NULL
    )
    SELECT v.repo_id, v.repo_sk AS stored_sk, v.repo_name, v.owner,
           CASE WHEN NOT m.opens THEN coalesce(m.language, v.language) ELSE v.language END AS language,
           v.effective_from, CASE WHEN m.opens THEN m.observed_at ELSE v.effective_to END AS effective_to,
           v.is_current AND m.opens IS NOT true AS is_current
    FROM repo_versions v LEFT JOIN merged m USING (repo_sk)
    UNION ALL
    SELECT repo_id, NULL, repo_name, owner, language, if(repo_sk IS NULL, first_seen_ts, observed_at), NULL, true
    FROM merged
    WHERE opens"""


def _versions_after_merges_sql(earlier_runs: Sequence[datetime]) -> str:
    """Return SQL for the repository history after merging at each cutoff in ``earlier_runs``, then over all events."""
    states_by_run = " UNION ALL ".join(
        f"SELECT {run} AS run, * FROM ({model.latest_repo_states_sql(f'(SELECT * FROM silver_events WHERE {predicate})')})"
        for run, predicate in enumerate(
            [
                *(f"_ingest_ts < TIMESTAMPTZ '{cutoff}'" for cutoff in earlier_runs),
                "true",
            ]
        )
    )
    return f"""
    WITH named AS (
        SELECT *, repo_name IS DISTINCT FROM lag(repo_name) OVER (PARTITION BY repo_id ORDER BY run) AS opens
        FROM ({states_by_run})
        WHERE repo_name IS NOT NULL
    ), numbered AS (
        SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY repo_id ORDER BY run))::INTEGER AS version_no FROM named
    ), versions AS (
        SELECT repo_id, version_no, repo_name, owner,
               last(language ORDER BY run) FILTER (language IS NOT NULL) AS language,
               first(if(version_no = 1, first_seen_ts, observed_at) ORDER BY run) AS effective_from
        FROM numbered
        GROUP BY repo_id, version_no, repo_name, owner
    )
    SELECT *, lead(effective_from) OVER (PARTITION BY repo_id ORDER BY version_no) AS effective_to,
           effective_to IS NULL AS is_current
    FROM versions"""


REPO_VERSIONS_OF_SUCCESSIVE_RUNS = _versions_after_merges_sql(EARLIER_MERGES)

_IN_FIRST_LOAD = f"_ingest_ts < TIMESTAMPTZ '{EARLIER_FACT_LOAD}'"

_COUNTED_AFTER_REBUILD = (
    f"(SELECT * FROM silver_events WHERE {model.IN_REFRESH_RANGE} OR {_IN_FIRST_LOAD})"
)

DAILY_METRICS_AFTER_RANGE_REBUILD = f"""
    SELECT repo_id, event_date, events_total, stars, forks, pushes, unique_actors
    FROM ({model.daily_metrics(_COUNTED_AFTER_REBUILD)})"""

_EVENT_DERIVED_CONTENTS = """
    SELECT 'dim_actor' AS table_name, count(DISTINCT actor_id) AS row_count, NULL::BIGINT AS events FROM silver_events
    UNION ALL SELECT 'dim_event_type', count(DISTINCT event_type), NULL FROM silver_events
    UNION ALL SELECT 'fact_events', count(*), count(*) FROM silver_events
    UNION ALL SELECT 'fact_repo_daily_metrics', count(DISTINCT (repo_id, event_date)), count(*) FROM silver_events"""

STAR_SCHEMA_CONTENTS = f"""
    WITH versions AS ({MERGED_REPO_VERSIONS}), languages AS (
        SELECT repo_id, last(language ORDER BY stored_sk NULLS LAST) AS language
        FROM versions
        WHERE is_current
        GROUP BY repo_id
    )
    {_EVENT_DERIVED_CONTENTS}
    UNION ALL SELECT 'dim_date', count(*), NULL FROM ({model.CALENDAR})
    UNION ALL SELECT 'dim_repo', count(*), NULL FROM versions
    UNION ALL SELECT 'fact_language_trends', count(DISTINCT (event_date, language)), count(*)
              FROM silver_events JOIN languages USING (repo_id) WHERE language IS NOT NULL"""

# Dates unaffected by the second load keep the languages as of the first update.
STAR_SCHEMA_CONTENTS_AFTER_UPDATES = f"""
    WITH versions AS ({_versions_after_merges_sql([EARLIER_FACT_LOAD])}), with_language AS (
        SELECT event_date,
               if(bool_and({_IN_FIRST_LOAD}) OVER (PARTITION BY event_date), earlier.language, v.language) AS language
        FROM silver_events e
        LEFT JOIN ({model.latest_repo_states_sql(f"(SELECT * FROM silver_events WHERE {_IN_FIRST_LOAD})")}) earlier
            ON earlier.repo_id = e.repo_id AND earlier.repo_name IS NOT NULL
        LEFT JOIN versions v ON v.repo_id = e.repo_id AND v.is_current
    )
    {_EVENT_DERIVED_CONTENTS}
    UNION ALL SELECT 'dim_date',
                     coalesce(make_date(max(year(event_date)) + 1, 1, 1) - make_date(min(year(event_date)), 1, 1), 0),
                     NULL
              FROM silver_events
    UNION ALL SELECT 'dim_repo', count(*), NULL FROM versions
    UNION ALL SELECT 'fact_language_trends', count(DISTINCT (event_date, language)), count(*)
              FROM with_language WHERE language IS NOT NULL"""

CONTENTS_AFTER_ROLLBACK = f"""
    WITH judged AS (
        SELECT *, timezone('UTC', _ingest_ts)::DATE <> DATE '{defaults.BAD_LOAD_DATE}' AS stays,
               repo_id IN (SELECT repo_id FROM ({model.CURRENT_VERSIONS}) WHERE language IS NOT NULL) AS has_language
        FROM silver_events
    ), people AS (
        SELECT min(event_date) AS first_day, max(event_date) AS last_day,
               last(is_bot ORDER BY created_at, event_id) AS is_bot
        FROM judged
        WHERE stays AND actor_id IS NOT NULL
        GROUP BY actor_id
    )
    SELECT event_date, count(*) FILTER (NOT stays) AS removed_events, count(*) FILTER (stays) AS events,
           count(*) FILTER (stays) AS fact_rows, count(DISTINCT repo_id) FILTER (stays) AS repo_days,
           count(DISTINCT (repo_id, actor_id)) FILTER (stays AND actor_id IS NOT NULL) AS repo_actors,
           count(*) FILTER (stays AND has_language) AS language_events,
           (SELECT count(*) FROM people WHERE first_day = event_date) AS first_seen_actors,
           (SELECT count(*) FROM people WHERE last_day = event_date) AS last_seen_actors,
           (SELECT count(*) FROM people WHERE last_day = event_date AND people.is_bot) AS last_seen_bots
    FROM judged
    GROUP BY event_date"""
