"""Tests for the execution plan properties that let queries scale to a large cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from forgelake.model import dimensions, facts
from forgelake.model.tables import EVENTS
from forgelake.operators.dedupe import deduplicate_new_rows
from forgelake.operators.skew import skew_safe_join
from forgelake.reports import queries as reports
from forgelake.session import build_session, create_isolated_session, temporary_settings
from forgelake.sources.lake import open_lake
from forgelake.storage.key_index import KeyIndex
from tests.building import make_event, events
from tests.statements import READ_QUERIES, parametrize_queries


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def get_parquet_scans(plan: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.match(r"\s*\(\d+\) Scan parquet", node)
    ]


@parametrize_queries(READ_QUERIES)
def test_read_queries_avoid_cross_joins_python_udfs_and_unpartitioned_windows(
    spark, sample_export, plan_of, query
):
    plan = plan_of(query(spark, sample_export))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    # A Window node lists its functions, then its partition spec (if any), then its order spec.
    for window_args in re.findall(r"\) Window\n.*\nArguments: (.*)", plan):
        _, partition_spec, *_ = window_args.split("], [")
        assert " NULLS " not in partition_spec


@parametrize_queries(
    [
        reports.star_momentum,
        reports.language_share,
        reports.contributor_cohorts,
        reports.activity_patterns,
    ]
)
def test_count_reports_prune_payload_column(spark, sample_export, plan_of, query):
    scans = get_parquet_scans(plan_of(query(spark, sample_export)))
    assert scans
    assert not any("payload" in scan for scan in scans)


def test_latest_repo_states_shuffle_once_and_read_only_pull_request_payloads(
    spark, sample_export, plan_of
):
    plan = plan_of(
        dimensions.get_latest_repo_states(open_lake(spark, sample_export).events)
    )
    (payload_scan,) = (scan for scan in get_parquet_scans(plan) if "payload" in scan)
    assert "EqualTo(event_type,PullRequestEvent)" in payload_scan
    assert plan.count("from_json(") == 1
    assert plan.count("hashpartitioning(") == 1


def test_date_range_read_prunes_partitions(spark, warehouse):
    table = warehouse.table(EVENTS)
    table.append(
        events(spark, *(make_event(f"2026-06-0{day} 12:00") for day in (1, 2, 3)))
    )
    (file,) = facts.daily_metrics(
        table.read_dates(date(2026, 6, 2), date(2026, 6, 2))
    ).inputFiles()
    assert "event_date=2026-06-02" in file


def test_deduplication_does_not_shuffle_key_index(spark, warehouse):
    with temporary_settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.forgelake.buckets": "3"},
    ):
        warehouse.table(EVENTS).append(
            events(spark, *(make_event(event_id=str(number)) for number in range(20)))
        )
        key_index = KeyIndex(warehouse, EVENTS, "event_id").current()
        batch_df = events(spark, make_event(event_id="7"), make_event(event_id="new"))
        new_df = deduplicate_new_rows(
            batch_df, key_index.read(), "event_id", ["_ingest_ts"], key_index.buckets
        )
        assert [row.event_id for row in new_df.collect()] == ["new"]
    plan = new_df._jdf.queryExecution().executedPlan().toString()
    join_to_scan_plan = re.search(
        r"SortMergeJoin [^\n]*LeftSemi(.*?)FileScan parquet \S*event_ids",
        plan,
        re.DOTALL,
    )[1]
    assert "Exchange" not in join_to_scan_plan


def test_isolated_session_inherits_only_session_level_settings(spark, tmp_path):
    timezone_key = "spark.sql.session.timeZone"
    checkpoint_key = "spark.checkpoint.dir"
    original_settings = {
        name: spark.conf.get(name) for name in (timezone_key, checkpoint_key)
    }
    build_session(settings={**original_settings, checkpoint_key: str(tmp_path)})
    try:
        with temporary_settings(spark, {"spark.forgelake.buckets": "3"}):
            isolated_session = create_isolated_session(
                spark, {"spark.sql.adaptive.enabled": "false"}
            )
    finally:
        build_session(settings=original_settings)
    assert [
        isolated_session.conf.get(name)
        for name in (timezone_key, "spark.forgelake.buckets")
    ] == [original_settings[timezone_key], "3"]
    assert [
        session.conf.get("spark.sql.adaptive.enabled")
        for session in (spark, isolated_session)
    ] == ["true", "false"]


def test_skewed_join_key_is_split_between_aggregations_on_same_key(spark, plan_of):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(90_000).withColumn(
        "k", when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    )
    with temporary_settings(spark, skew_join_settings):
        result_df = (
            skew_safe_join(df, df.groupBy("k").count(), "k")
            .groupBy("k")
            .agg(F.sum(col("id") / col("count")))
        )
        result_df.collect()
    assert "skew=true" in plan_of(result_df)
