"""Tests that each deterministic built-in query matches its reference SQL."""

import json

import pytest

from forgelake.audits import queries as audits
from forgelake.model.tables import EVENTS
from forgelake.plans import queries as plans
from forgelake.reports import queries as reports
from forgelake.streaming import queries as streaming
from forgelake.streaming import sql as streaming_sql
from tests.comparing import assert_matches_sql, collect_rows, collect_values
from tests.statements import (
    HISTORY_QUERIES,
    JOB_QUERIES,
    REPORT_QUERIES,
    READ_QUERIES,
    parametrize_queries,
)


@pytest.mark.parametrize("export", ["sample_export", "odd_export"])
@parametrize_queries(READ_QUERIES)
def test_read_query_matches_reference_sql(spark, request, query, export):
    data_dir = request.getfixturevalue(export)
    assert_matches_sql(
        query(spark, data_dir),
        READ_QUERIES[query],
        data_dir,
        ordered=query in REPORT_QUERIES,
    )


@parametrize_queries(JOB_QUERIES)
def test_job_output_matches_reference_sql(spark, odd_export, query):
    assert_matches_sql(
        query(spark, odd_export),
        JOB_QUERIES[query],
        odd_export,
        ordered=query is plans.dim_event_type,
    )


@parametrize_queries(HISTORY_QUERIES)
def test_history_matches_reference_sql_and_has_unique_surrogate_keys(
    spark, odd_export, query
):
    history_df = query(spark, odd_export)
    assert_matches_sql(history_df.drop("repo_sk"), HISTORY_QUERIES[query], odd_export)
    surrogate_keys = collect_values(history_df, "repo_sk")
    assert None not in surrogate_keys
    assert len(set(surrogate_keys)) == len(surrogate_keys)


def test_quarantine_stores_each_rejected_delivery_as_flattened_row(spark, odd_export):
    quarantine_df = streaming.silver_quarantine(spark, odd_export)
    assert_matches_sql(
        quarantine_df.drop("raw"), streaming_sql.QUARANTINED_DELIVERIES, odd_export
    )
    for ingest_file, raw_json in collect_rows(quarantine_df, "_ingest_file", "raw"):
        assert list(json.loads(raw_json)) == list(EVENTS.columns)
        assert json.loads(raw_json)["_ingest_file"] == ingest_file


@parametrize_queries(
    [
        audits.actor_bot_counts,
        audits.layer_reconciliation,
        audits.metric_totals,
        audits.missing_event_count,
        audits.pr_language_coverage,
        audits.repo_version_counts,
        reports.owner_activity_rollup,
    ]
)
def test_totals_of_empty_tables_are_zero(spark, empty_export, query):
    assert_matches_sql(query(spark, empty_export), READ_QUERIES[query], empty_export)
