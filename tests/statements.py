"""Map each built-in query with a deterministic result to its reference SQL."""

import pytest

from forgelake.audits import queries as audits
from forgelake.audits import sql as audits_sql
from forgelake.model import queries as model
from forgelake.model import sql as model_sql
from forgelake.networks import queries as networks
from forgelake.networks import sql as networks_sql
from forgelake.plans import queries as plans
from forgelake.plans import sql as plans_sql
from forgelake.reports import queries as reports
from forgelake.reports import sql as reports_sql
from forgelake.streaming import queries as streaming
from forgelake.streaming import sql as streaming_sql

# Read-only queries with a defined row order.
REPORT_QUERIES = {
    reports.star_momentum: reports_sql.STAR_MOMENTUM,
    reports.fork_momentum: reports_sql.FORK_MOMENTUM,
    reports.rising_stars: reports_sql.RISING_STARS,
    reports.language_share: reports_sql.LANGUAGE_SHARE,
    reports.contributor_cohorts: reports_sql.CONTRIBUTOR_COHORTS,
    reports.activity_patterns: reports_sql.ACTIVITY_PATTERNS,
    reports.action_mix: reports_sql.ACTION_MIX,
    reports.busiest_repo_days: reports_sql.BUSIEST_REPO_DAYS,
    reports.top_starred_repo_days: reports_sql.TOP_STARRED_REPO_DAYS,
    audits.rows_per_file: audits_sql.ROWS_PER_FILE,
    audits.payload_preview: audits_sql.PAYLOAD_PREVIEW,
}

# Read-only queries, which do not persist any tables.
READ_QUERIES = REPORT_QUERIES | {
    model.flatten_events: model_sql.FLAT_EVENTS,
    model.flatten_text_events: model_sql.FLAT_TEXT_EVENTS,
    model.quality_tags: model_sql.QUALITY_TAGS,
    model.dedupe_earliest: model_sql.EARLIEST_DELIVERIES,
    model.date_range_scan: model_sql.EVENTS_IN_DATE_RANGE,
    model.repo_latest_state: model_sql.REPO_LATEST_STATE,
    model.current_versions: model_sql.CURRENT_VERSIONS,
    reports.star_spikes: reports_sql.STAR_SPIKES,
    reports.language_weekly_shift: reports_sql.LANGUAGE_WEEKLY_SHIFT,
    reports.language_migration: reports_sql.LANGUAGE_MIGRATION,
    reports.topic_trends: reports_sql.TOPIC_TRENDS,
    reports.contributor_retention: reports_sql.CONTRIBUTOR_RETENTION,
    reports.repo_monthly_contributors: reports_sql.REPO_MONTHLY_CONTRIBUTORS,
    reports.bus_factor: reports_sql.BUS_FACTOR,
    reports.star_to_contribution_funnel: reports_sql.STAR_TO_CONTRIBUTION_FUNNEL,
    reports.event_mix_by_time: reports_sql.EVENT_MIX_BY_TIME,
    reports.owner_activity_rollup: reports_sql.OWNER_ACTIVITY_ROLLUP,
    reports.push_commits: reports_sql.PUSH_COMMITS,
    reports.pr_merge_times: reports_sql.PR_MERGE_TIMES,
    reports.star_credibility: reports_sql.STAR_CREDIBILITY,
    reports.pr_review_coverage: reports_sql.PR_REVIEW_COVERAGE,
    reports.issue_backlog: reports_sql.ISSUE_BACKLOG,
    reports.issue_response_times: reports_sql.ISSUE_RESPONSE_TIMES,
    reports.release_cadence: reports_sql.RELEASE_CADENCE,
    reports.events_name_as_of: reports_sql.EVENTS_WITH_NAME_AS_OF,
    reports.repo_name_history: reports_sql.REPO_NAME_HISTORY,
    audits.quarantine_reasons: audits_sql.QUARANTINE_REASONS,
    audits.layer_reconciliation: audits_sql.LAYER_RECONCILIATION,
    audits.missing_events: audits_sql.MISSING_EVENTS,
    audits.missing_event_count: audits_sql.MISSING_EVENT_COUNT,
    audits.redelivery_conflicts: audits_sql.REDELIVERY_CONFLICTS,
    audits.feed_gaps: audits_sql.FEED_GAPS,
    audits.late_arrivals: audits_sql.LATE_ARRIVALS,
    audits.payload_field_drift: audits_sql.PAYLOAD_FIELD_DRIFT,
    audits.pr_language_coverage: audits_sql.PR_LANGUAGE_COVERAGE,
    audits.layer_row_counts: audits_sql.LAYER_ROW_COUNTS,
    audits.calendar_lookup: audits_sql.CALENDAR_DAY,
    audits.actor_bot_counts: audits_sql.ACTOR_BOT_COUNTS,
    audits.repo_version_counts: audits_sql.REPO_VERSION_COUNTS,
    audits.repo_history_health: audits_sql.REPO_HISTORY_HEALTH,
    audits.orphan_facts: audits_sql.ORPHAN_FACTS,
    audits.metric_totals: audits_sql.METRIC_TOTALS,
}

# Queries that run a job or an iterative algorithm before returning.
JOB_QUERIES = {
    plans.dim_date: plans_sql.CALENDAR_WITH_EVENTS,
    plans.dim_actor: model_sql.ACTORS,
    plans.dim_event_type: model_sql.EVENT_TYPES,
    plans.fact_events: model_sql.EVENT_FACTS,
    plans.fact_repo_daily_metrics: model_sql.DAILY_METRICS,
    plans.fact_language_trends: model_sql.LANGUAGE_TRENDS,
    plans.fact_range_rebuild: plans_sql.DAILY_METRICS_AFTER_RANGE_REBUILD,
    plans.gold_build: plans_sql.STAR_SCHEMA_CONTENTS,
    plans.gold_incremental: plans_sql.STAR_SCHEMA_CONTENTS_AFTER_UPDATES,
    plans.load_rollback: plans_sql.CONTENTS_AFTER_ROLLBACK,
    streaming.silver_build: streaming_sql.EVENTS_AFTER_LOAD,
    streaming.quarantine_readmission: streaming_sql.REPROCESSED_EVENTS,
    streaming.stream_hourly_activity: streaming_sql.HOURLY_ACTIVITY,
    streaming.stream_repo_daily_metrics: streaming_sql.MAIN_DAILY_METRICS,
    streaming.stream_dim_actor: model_sql.ACTORS,
    streaming.stream_actor_sessions: streaming_sql.ACTOR_SESSIONS,
    streaming.stream_fork_to_pull_request: streaming_sql.FORK_MATCHES,
    networks.fork_network_roots: networks_sql.FORK_NETWORK_ROOTS,
    networks.contributor_communities: networks_sql.CONTRIBUTOR_COMMUNITIES,
    networks.repo_influence_rank: networks_sql.REPO_INFLUENCE_RANK,
    networks.related_repos: networks_sql.RELATED_REPOS,
}

# Jobs whose surrogate keys are arbitrary, so the reference SQL omits them.
HISTORY_QUERIES = {
    plans.dim_repo_upsert: plans_sql.MERGED_REPO_VERSIONS,
    plans.dim_repo_successive_runs: plans_sql.REPO_VERSIONS_OF_SUCCESSIVE_RUNS,
}


def parametrize_queries(queries):
    """Run a test once for each ``query``."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)
