"""Tests for the ML models: holdout metrics, computed independently of the reported ones, and data leakage."""

import itertools
import random
import subprocess
import sys
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when
from forgelake.learning.forecast import forecast_stars, build_weekly_examples
from forgelake.learning.people import predict_returns, score_bots
from forgelake.learning.segments import segment_repos
from forgelake.model import facts
from forgelake.model.sql import ACTORS, HUMAN_EVENTS
from forgelake.sources.lake import open_lake
from tests.building import make_event, events
from tests.comparing import assert_matches_sql, collect_rows, collect_sql_rows

LAST_DATE = "(SELECT max(event_date) FROM silver_events)"


@pytest.fixture
def lake(spark, large_export):
    return open_lake(spark, large_export)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_star_forecast_beats_baselines_without_target_leakage(lake, large_export):
    result = forecast_stars(lake.daily_counts)
    expected_sql = f"""
        SELECT repo_id, count(*) FILTER (age BETWEEN 7 AND 13) AS recent_stars,
               count(*) FILTER (age < 7) AS actual_stars
        FROM (SELECT *, {LAST_DATE} - event_date AS age FROM silver_events WHERE event_type = 'WatchEvent')
        GROUP BY ALL HAVING max(age) >= 7"""
    assert_matches_sql(
        result.predictions.drop("predicted_stars"), expected_sql, large_export
    )

    log_stars = np.log1p(result.predictions.drop("repo_id").toPandas())
    assert log_stars.predicted_stars.min() >= 0
    forecasts = (
        log_stars.predicted_stars,
        log_stars.recent_stars,
        log_stars.actual_stars.mean(),
    )
    model_mse, *baseline_mses = (
        ((forecast - log_stars.actual_stars) ** 2).mean() for forecast in forecasts
    )
    assert model_mse <= 0.9 * min(baseline_mses)
    assert list(result.quality.values()) == pytest.approx([model_mse, *baseline_mses])

    ((last_date,),) = collect_sql_rows(LAST_DATE, large_export)
    boost = when(col("event_date") > last_date - timedelta(days=7), 50).otherwise(0)
    perturbed_df = lake.daily_counts.withColumns(
        {name: col(name) + boost for name in ("stars", "events_total")}
    )
    perturbed_result = forecast_stars(perturbed_df)
    before, after = (
        dict(collect_rows(run.predictions, "repo_id", "predicted_stars"))
        for run in (result, perturbed_result)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_weekly_examples_cover_every_week_since_first_star(spark):
    events_df = events(
        spark,
        *(
            make_event(f"2026-{day}", "WatchEvent")
            for day in ("01-04", "01-05", "01-11", "03-01")
        ),
    )
    examples = collect_rows(
        build_weekly_examples(facts.daily_counts(events_df), 7),
        "weeks_back",
        "recent_stars",
        "actual_stars",
    )
    assert examples == [
        (0, 0, 1),
        *((week, 0, 0) for week in range(1, 6)),
        (6, 2, 0),
        (7, 1, 2),
    ]


def test_return_model_beats_event_count_baseline_on_holdout(lake, large_export):
    result = predict_returns(lake.events)
    expected_sql = f"""
        SELECT actor_id, first_date, count(*) FILTER (event_date - first_date < 14) AS early_events,
               bool_or(event_date - first_date BETWEEN 14 AND 27) AS returned, actor_id % 5 = 0 AS is_holdout
        FROM (SELECT *, min(event_date) OVER (PARTITION BY actor_id) AS first_date FROM ({HUMAN_EVENTS}))
        WHERE first_date + 27 <= {LAST_DATE} GROUP BY actor_id, first_date"""
    assert_matches_sql(
        result.predictions.drop("return_probability"), expected_sql, large_export
    )

    holdout_pdf = result.predictions.where("is_holdout").toPandas()
    model_auc = compute_roc_auc(holdout_pdf.returned, holdout_pdf.return_probability)
    assert holdout_pdf.return_probability.between(0, 1).all()
    assert model_auc > max(
        0.65, compute_roc_auc(holdout_pdf.returned, holdout_pdf.early_events)
    )
    assert result.quality["holdout_auc"] == pytest.approx(model_auc)


def test_bot_model_detects_holdout_bots_without_label_leakage(lake, large_export):
    result = score_bots(lake.events)
    expected_sql = (
        f"SELECT actor_id, is_bot, actor_id % 5 = 0 AS is_holdout FROM ({ACTORS})"
    )
    assert_matches_sql(
        result.predictions.drop("events", "bot_score"), expected_sql, large_export
    )

    holdout_pdf = result.predictions.where("is_holdout").toPandas()
    assert result.quality["holdout_auc"] == pytest.approx(
        compute_roc_auc(holdout_pdf.is_bot, holdout_pdf.bot_score)
    )
    assert result.quality["holdout_auc"] >= 0.8

    flipped_holdout_labels = col("is_bot") != (col("actor_id") % 5 == 0)
    no_text_df = lake.events.drop("actor_login", "repo_name", "payload")
    perturbed_result = score_bots(
        no_text_df.withColumn("is_bot", flipped_holdout_labels)
    )
    before, after = (
        dict(collect_rows(run.predictions, "actor_id", "bot_score"))
        for run in (result, perturbed_result)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_segments_have_lower_inertia_than_push_share_bins(lake):
    result = segment_repos(lake.events)
    repos_pdf = result.predictions.toPandas()
    features = repos_pdf.drop(columns=["repo_id", "segment"])

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(repos_pdf.segment).mean().to_numpy()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_centroid == repos_pdf.segment).mean() >= 0.95
    assert compute_inertia(repos_pdf.segment) < compute_inertia(
        np.digitize(repos_pdf.push_share, [0.2, 0.4, 0.6, 0.8])
    )
    sizes = {
        segment["segment"]: segment["repos"] for segment in result.quality["segments"]
    }
    assert sizes == repos_pdf.segment.value_counts().to_dict()
    assert sorted(sizes) == [0, 1, 2, 3, 4]


def test_single_class_labels_produce_scores_but_no_auc(spark):
    result = score_bots(
        events(spark, *(make_event(actor_id=actor_id) for actor_id in (1, 2, 5, None)))
    )
    assert collect_rows(result.predictions, "actor_id", "bot_score") == [
        (1, 0.0),
        (2, 0.0),
        (5, 0.0),
    ]
    assert result.quality == {"holdout_auc": None}


def test_identical_points_share_segment_with_fewer_points_than_clusters(spark):
    events_df = events(
        spark, *(make_event(repo_id=repo_id) for repo_id in [1, 2] * 10 + [3] * 9)
    )
    assert collect_rows(segment_repos(events_df).predictions, "repo_id", "segment") == [
        (1, 0),
        (2, 0),
    ]


@pytest.mark.parametrize("export", ["odd_export", "empty_export"])
def test_models_handle_edge_case_and_empty_tables(spark, request, export):
    lake = open_lake(spark, request.getfixturevalue(export))
    results = (
        predict_returns(lake.events),
        score_bots(lake.events),
        segment_repos(lake.events),
    )
    for result in (*results, forecast_stars(lake.daily_counts)):
        outputs = [row[-1] for row in collect_rows(result.predictions)]
        assert np.isfinite(outputs).all()
        assert bool(outputs) == (export == "odd_export")
