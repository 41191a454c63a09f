"""Compare sketch estimates with exact counts on sample tables and on inputs large enough to force approximation."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from forgelake.model.sql import EVENTS_WITH_LANGUAGE, HUMAN_EVENTS
from forgelake.sketches import audience, queries, repositories
from tests.building import make_df
from tests.comparing import collect_rows, collect_sql_rows

MONDAY = date(2026, 6, 1)


@pytest.fixture(params=["large_export", "odd_export"])
def export(request) -> str:
    return request.getfixturevalue(request.param)


def generate_events_df(spark, num_rows: int, **columns):
    """Generate non-bot events for one day; ``columns`` adds or overrides columns and may reference the row's ``id``."""
    return spark.range(num_rows).withColumns(
        {"event_date": lit(MONDAY), "is_bot": lit(False), **columns}
    )


def test_active_actors_are_within_five_percent(spark, export):
    exact = collect_sql_rows(
        f"""SELECT grain, date_trunc(grain, event_date)::DATE, count(*), count(DISTINCT actor_id)
            FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ({HUMAN_EVENTS}))
            GROUP BY ALL ORDER BY ALL""",
        export,
    )
    expected = [
        (*exact_fields, pytest.approx(actor_count, rel=0.05, abs=2))
        for *exact_fields, actor_count in exact
    ]
    assert collect_rows(queries.approx_active_actors(spark, export)) == expected


def test_daily_sketch_size_is_bounded_and_rebuild_preserves_other_dates(
    spark, warehouse
):
    tuesday = date(2026, 6, 2)
    audience.rebuild_daily_sketches(
        warehouse, generate_events_df(spark, 400_000, actor_id=col("id"))
    )
    tuesday_df = generate_events_df(
        spark, 400_000, actor_id=col("id") + 200_000, event_date=lit(tuesday)
    )
    audience.rebuild_daily_sketches(warehouse, tuesday_df, tuesday, tuesday)
    sketches_df = warehouse.read(audience.DAILY_ACTOR_SKETCHES)
    assert all(len(sketch) < 2**15 for (sketch,) in collect_rows(sketches_df, "actors"))
    weekly_df = audience.active_actors(sketches_df).filter("grain = 'week'")
    assert collect_rows(weekly_df) == [
        ("week", MONDAY, 800_000, pytest.approx(600_000, rel=0.05))
    ]


def test_language_overlaps_are_within_three_percent(spark, export):
    exact = collect_sql_rows(
        f"""WITH audiences AS (
                SELECT language, list(DISTINCT actor_id) AS people FROM ({EVENTS_WITH_LANGUAGE})
                WHERE actor_id IS NOT NULL AND NOT is_bot GROUP BY ALL
            )
            SELECT a.language, b.language, list_unique(a.people || b.people), len(list_intersect(a.people, b.people))
            FROM audiences a JOIN audiences b ON a.language < b.language ORDER BY ALL""",
        export,
    )
    expected = [
        (
            a,
            b,
            *(
                pytest.approx(size, abs=max(2, 0.03 * union_size))
                for size in (union_size, intersection_size)
            ),
        )
        for a, b, union_size, intersection_size in exact
    ]
    assert collect_rows(queries.approx_language_overlap(spark, export)) == expected


def test_high_cardinality_language_overlap_is_within_three_percent(spark):
    versions = [
        {"repo_sk": n, "repo_id": n, "language": name, "is_current": True}
        for n, name in enumerate("AB")
    ]
    repo_id = (col("id") >= 500_000).cast("bigint")
    events_df = generate_events_df(
        spark, 1_000_000, repo_id=repo_id, actor_id=col("id") - 200_000 * repo_id
    )
    df = audience.language_overlap(events_df, make_df(spark, "repo_versions", versions))
    assert collect_rows(df) == [
        (
            "A",
            "B",
            pytest.approx(800_000, abs=24_000),
            pytest.approx(200_000, abs=24_000),
        )
    ]


def test_percentiles_are_within_rank_error_tolerance(spark, export):
    per_repo_sql = "SELECT event_date, count(*) AS n FROM silver_events GROUP BY event_date, repo_id"
    exact = dict(
        collect_sql_rows(
            f"SELECT event_date, list(n ORDER BY n) FROM ({per_repo_sql}) GROUP BY ALL",
            export,
        )
    )
    estimated = collect_rows(queries.approx_repo_activity_percentiles(spark, export))
    assert [row[:3] for row in estimated] == sorted(
        (day, len(counts), counts[-1]) for day, counts in exact.items()
    )
    for day, n_repos, _, *estimates in estimated:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            allowed = [
                n
                for rank, n in enumerate(exact[day], 1)
                if abs(rank - q * n_repos) <= 0.005 * n_repos + 1
            ]
            assert estimate in allowed


def test_hot_repos_includes_all_heavy_hitters_and_excludes_low_activity_repos(
    spark, export
):
    exact = collect_sql_rows(
        """SELECT date_trunc('week', event_date)::DATE AS monday, repo_id, count(*),
                  (sum(count(*)) OVER (PARTITION BY monday))::BIGINT
           FROM silver_events GROUP BY monday, repo_id""",
        export,
    )
    reported = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_hot_repos(spark, export))
    }
    for week, repo_id, event_count, weekly_total in exact:
        if (week, repo_id) in reported:
            assert event_count >= 0.004 * weekly_total
            assert reported.pop((week, repo_id)) == (
                weekly_total,
                pytest.approx(event_count, abs=0.001 * weekly_total),
            )
        else:
            assert event_count < 0.005 * weekly_total
    assert not reported


def test_hot_repos_detects_repo_at_threshold_in_long_tail_data(spark):
    bucket = col("id") % 1_000
    repo_id = when(bucket < 5, -1).when(bucket < 8, -2).otherwise(col("id"))
    hot_repos_df = repositories.hot_repos(
        generate_events_df(spark, 1_000_000, repo_id=repo_id)
    )
    assert collect_rows(hot_repos_df) == [
        (MONDAY, -1, 1_000_000, pytest.approx(5_000, abs=1_000))
    ]
