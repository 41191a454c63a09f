"""Tests for feed gap detection, column profiling and orphan fact checks."""

from datetime import date, timedelta

import pytest

from forgelake.audits import feed, profiles
from forgelake.audits import queries as audits
from forgelake.model import tables
from forgelake.plans import gold
from tests.building import at, make_event, events
from tests.comparing import collect_rows, collect_sql_rows


def test_feed_gaps_flag_entire_outage_but_not_low_traffic_hours_or_days_after_spike(
    spark,
):
    outage_days = range(7, 21)
    noon_counts = {
        day: day % 3 if day in outage_days else 400 if day == 2 else 40
        for day in range(24)
    }
    noon_events = (
        make_event(at("2026-06-01 12:00") + timedelta(day))
        for day, count in noon_counts.items()
        for _ in range(count)
    )
    hourly_df = feed.detect_feed_gaps(
        events(
            spark,
            *noon_events,
            *(make_event(f"2026-06-0{day} 03:00") for day in range(1, 8)),
        )
    )
    assert hourly_df.count() == 24 * 24
    assert collect_rows(hourly_df.filter("is_gap")) == [
        (date(2026, 6, 1 + day), 12, day % 3, 40, True) for day in outage_days
    ]


def test_profile_columns_handles_arbitrary_schemas(spark):
    df = spark.sql("""SELECT * FROM VALUES
               (-7, named_struct('b', named_struct('c', 'né😀')), DATE '2026-06-01', map('k', 1)),
               (-7, named_struct('b', named_struct('c', '')), DATE '2026-06-03', map('k', 2)),
               (9, NULL, NULL, NULL)
           AS t(`odd.name`, a, day, pairs)""")
    assert collect_rows(profiles.profile_columns(df)) == [
        ("a.b.c", 3, 1, 2, None, None, None, None, 3),
        ("day", 3, 1, 2, None, None, at("2026-06-01"), at("2026-06-03"), None),
        ("odd.name", 3, 0, 2, -7, 9, None, None, None),
        ("pairs", 3, 1, 2, None, None, None, None, None),
    ]
    assert collect_rows(profiles.profile_columns(df.select("day").limit(0))) == [
        ("day", 0, 0, 0, None, None, None, None, None)
    ]


def test_data_dictionary_has_exact_row_counts_and_approximate_distinct_counts(
    spark, sample_export
):
    entries = collect_rows(audits.data_dictionary(spark, sample_export))
    assert len(entries) == 13 + len(tables.EVENTS.columns) + len(
        tables.DIM_REPO.columns
    )
    counts_sql = "SELECT '{0}', '{1}', count(*), count(*) - count({1}), count(DISTINCT {1}) FROM {0}"
    expected = sorted(
        collect_sql_rows(
            " UNION ALL ".join(counts_sql.format(*entry) for entry in entries),
            sample_export,
        )
    )
    for entry, (*exact_fields, distinct_count) in zip(entries, expected, strict=True):
        assert entry[:5] == (
            *exact_fields,
            pytest.approx(distinct_count, rel=0.05, abs=2),
        )


def test_orphan_facts_are_reported_for_each_stale_dimension(spark, warehouse):
    initial_date = date(2026, 6, 1)
    later_date = date(2027, 1, 1)
    gold.build_gold(
        warehouse, initial_date, initial_date, events=events(spark, make_event())
    )
    orphan_events = [
        make_event("2027-01-01", "ForkEvent", actor_id=2, repo_id=2),
        make_event("2027-01-01", None, actor_id=3, repo_id=2),
        make_event("2027-01-01", actor_id=None),
    ]
    gold.rebuild_event_facts(
        warehouse, events(spark, *orphan_events), later_date, later_date
    )
    assert collect_rows(audits.orphan_facts(spark, warehouse.folder.path)) == [
        ("dim_actor", 2, 2),
        ("dim_date", 1, 3),
        ("dim_event_type", 1, 1),
        ("dim_repo", 1, 2),
    ]
