"""Edge case tests for reports and audits, using inputs small enough to verify by hand."""

from datetime import date

from forgelake.audits import star_schema
from forgelake.model import dimensions, facts
from forgelake.reports import activity, community, momentum, technology, trust, workflow
from tests.building import at, make_event, events, make_df, make_language_payload
from tests.comparing import collect_rows


def make_star_events(day: str, count: int, repo_id: int = 1) -> list[dict]:
    return [make_event(day, "WatchEvent", repo_id=repo_id) for _ in range(count)]


def make_named_repos(spark, *names: str):
    return make_repo_versions(spark, "repo_name", *names)


def make_repo_versions(spark, attribute: str, *values: str | None):
    """Build one current repository version per value, with repository IDs starting at 1."""
    rows = (
        {"repo_sk": n, "repo_id": n, attribute: value, "is_current": True}
        for n, value in enumerate(values, 1)
    )
    return make_df(spark, "repo_versions", rows)


def pull_request(time: str, action: str, number: int, **columns) -> dict:
    return make_event(
        f"2026-06-01 {time}",
        "PullRequestEvent",
        payload={"action": action, "number": number},
        **columns,
    )


def test_star_momentum_compares_with_previous_active_week(spark):
    events_df = events(
        spark,
        *make_star_events("2026-06-01", 2),
        *make_star_events("2026-06-21", 7),
        make_event("2026-06-22"),
        *make_star_events("2026-06-29", 1),
    )
    assert collect_rows(
        momentum.star_momentum(
            facts.daily_metrics(events_df), make_named_repos(spark, "kiln")
        )
    ) == [
        ("kiln", 1, 0, 1),
        ("kiln", 2, None, 2),
        ("kiln", 7, 2, 5),
    ]


def test_rising_stars_uses_eight_day_window_and_requires_twenty_stars_and_recent_event(
    spark,
):
    events_df = events(
        spark,
        *make_star_events("2026-06-01", 17),
        *make_star_events("2026-06-02", 3),
        *make_star_events("2026-06-09", 19, repo_id=2),
        *make_star_events("2026-06-01", 20, repo_id=3),
        *make_star_events("2026-06-01", 20, repo_id=4),
        make_event("2026-06-05", repo_id=4),
    )
    rising_df = momentum.rising_stars(
        facts.daily_metrics(events_df),
        make_named_repos(spark, "kiln", "too few", "dormant", "only busy"),
    )
    assert collect_rows(rising_df) == [("kiln", 3, 20, 0.15), ("only busy", 0, 20, 0.0)]


def test_contributor_is_new_only_without_prior_activity_in_any_repo(spark):
    events_df = events(
        spark,
        make_event("2026-05-31", actor_id=1, repo_id=2),
        make_event("2026-06-10", actor_id=1),
        make_event("2026-06-30", actor_id=2),
        make_event("2026-07-01", actor_id=3, repo_id=3),
        make_event("2026-06-10", actor_id=4),
        make_event("2026-06-11", actor_id=4, is_bot=True),
    )
    cohorts_df = community.contributor_cohorts(
        events_df, dimensions.actors(events_df), month=date(2026, 6, 15)
    )
    assert collect_rows(cohorts_df) == [(1, 1, 1), (2, 0, 1), (3, 0, 0)]


def test_bus_factor_counts_only_as_many_tied_contributors_as_needed(spark):
    events_df = events(
        spark,
        *(make_event(actor_id=actor_id) for actor_id in [9, 9, 9, 1, 2, 3, 4, 5, 6]),
    )
    assert collect_rows(community.bus_factor(events_df)) == [(1, 9, 7, 3, 9, 1 / 3)]


def test_issue_response_is_first_non_author_human_comment_after_opening(spark):
    def make_comment_event(time, **columns):
        return make_event(
            time,
            "IssueCommentEvent",
            payload={"action": "created", "issue": {"number": 1}},
            **columns,
        )

    opened_payloads = (
        {"action": "opened", "issue": {"number": number}} for number in (1, 2)
    )
    events_df = events(
        spark,
        *(
            make_event("2026-06-01 10:00", "IssuesEvent", payload=payload)
            for payload in opened_payloads
        ),
        make_comment_event("2026-06-01 09:00", actor_id=2),
        make_comment_event("2026-06-01 10:01"),
        make_comment_event("2026-06-01 10:02", actor_id=3, is_bot=True),
        make_comment_event("2026-06-01 10:03", actor_id=2),
        make_comment_event("2026-06-01 10:04", actor_id=4),
    )
    assert collect_rows(workflow.issue_response_times(events_df)) == [
        (1, 2, 1, 180.0, 180)
    ]


def test_release_cadence_ignores_gaps_between_same_day_releases(spark):
    tags = {
        "2026-06-01": "v1",
        "2026-06-03": "v2",
        "2026-06-09 08:00": "v3",
        "2026-06-09 09:00": "v3.1",
    }
    releases = (
        make_event(time, "ReleaseEvent", payload={"release": {"tag_name": tag}})
        for time, tag in tags.items()
    )
    cadence_df = workflow.release_cadence(
        events(spark, *releases, make_event("2026-06-20", repo_id=2))
    )
    assert collect_rows(cadence_df) == [(1, 4, "v3.1", date(2026, 6, 9), 4.0, 6, 11)]


def test_repo_history_check_flags_gaps_multiple_current_versions_and_inverted_ranges(
    spark,
):
    def make_version(repo_id, start, end=None):
        effective_range = {
            "effective_from": at(f"2026-06-0{start}"),
            "effective_to": end and at(f"2026-06-0{end}"),
        }
        return {"repo_id": repo_id, "is_current": end is None, **effective_range}

    contiguous = [make_version(1, 1, 2), make_version(1, 2, 2), make_version(1, 2)]
    with_gap = [make_version(2, 1, 2), make_version(2, 3)]
    multiple_current = [make_version(3, 1), make_version(3, 2)]
    inverted = [make_version(4, 5, 2), make_version(4, 2)]
    health_df = star_schema.check_repo_history(
        make_df(
            spark, "repo_versions", contiguous + with_gap + multiple_current + inverted
        )
    )
    assert collect_rows(health_df) == [
        (1, 3, 1, 0, 0, True),
        (2, 2, 1, 0, 1, False),
        (3, 2, 2, 0, 0, False),
        (4, 2, 1, 1, 0, False),
    ]


def test_fork_momentum_compares_calendar_weeks_and_breaks_ties_by_lowest_id(spark):
    forks = {
        "2026-06-15": [1, 1, 2, 3, 5],
        "2026-06-14": [1, 4, 5, 5],
        "2026-06-07": [2],
    }
    events_df = events(
        spark,
        *(
            make_event(day, "ForkEvent", repo_id=repo)
            for day, repos in forks.items()
            for repo in repos
        ),
    )
    measures_df = facts.with_event_measures(events_df)
    repos_df = make_named_repos(spark, "kiln")
    assert collect_rows(momentum.fork_momentum(measures_df, repos_df, limit=2)) == [
        (1, "kiln", 2, 1, 1),
        (2, None, 1, 0, 1),
    ]
    assert dict(
        collect_rows(
            momentum.fork_momentum(measures_df, repos_df), "repo_id", "fork_delta"
        )
    ) == {1: 1, 2: 1, 3: 1, 5: -1}


def test_star_spike_requires_five_stars_and_three_times_seven_day_mean(spark):
    stars_by_repo = {1: (14, 6), 2: (15, 6), 3: (0, 4), 4: (0, 5)}
    rows = [*make_star_events("2026-06-01", 30)]
    for repo_id, (prior_week_stars, daily_stars) in stars_by_repo.items():
        rows += make_star_events(
            "2026-06-02", prior_week_stars, repo_id
        ) + make_star_events("2026-06-09", daily_stars, repo_id)
    spikes_df = momentum.star_spikes(
        facts.with_event_measures(events(spark, *rows))
    ).filter("event_date = '2026-06-09'")
    assert collect_rows(spikes_df.drop("event_date")) == [
        (1, 6, 14, 50, True),
        (2, 6, 15, 21, False),
        (3, 4, 0, 4, False),
        (4, 5, 0, 5, True),
    ]


def test_repo_topics_use_latest_list_even_if_empty(spark):
    def make_topics_event(event_id, repo_id, topics):
        payload = make_language_payload(None, topics=topics)
        return make_event(
            "2026-06-08",
            "PullRequestEvent",
            event_id=event_id,
            repo_id=repo_id,
            payload=payload,
        )

    events_df = events(
        spark,
        *(
            make_topics_event("9", 1, [" Clay ", "clay", "", None, "fire"]),
            make_topics_event("10", 1, ["old"]),
            make_topics_event("99", 1, None),
        ),
        *(
            make_topics_event("2", 2, ["clay"]),
            make_topics_event("3", 3, ["clay"]),
            make_topics_event("4", 3, []),
            make_event("2026-06-07", repo_id=2),
        ),
    )
    assert collect_rows(
        technology.topic_trends(
            facts.with_event_measures(events_df), technology.repo_topics(events_df)
        )
    ) == [
        (date(2026, 6, 1), "clay", 1, 1, 1.0),
        (date(2026, 6, 8), "clay", 2, 4, 1.0),
        (date(2026, 6, 8), "fire", 1, 3, 0.75),
    ]


def test_language_migration_requires_consecutive_months_and_breaks_ties_by_lowest_code_point(
    spark,
):
    pushes = [
        ("05-31", 1, 1),
        ("05-31", 1, 2),
        ("06-01", 1, 1),
        ("06-02", 1, 3),
        ("06-03", 1, 3),
    ]
    pushes += [("04-30", 2, 1), ("06-01", 2, 2), ("05-01", 3, 1), ("06-30", 3, 1)]
    events_df = events(
        spark,
        *(
            make_event(f"2026-{day}", actor_id=actor, repo_id=repo)
            for day, actor, repo in pushes
        ),
    )
    migrations_df = technology.language_migration(
        events_df, make_repo_versions(spark, "language", "ash", "Birch", None)
    )
    assert collect_rows(migrations_df) == [
        (date(2026, 6, 1), "Birch", "ash", 1),
        (date(2026, 6, 1), "ash", "ash", 1),
    ]


def test_retention_includes_inactive_weeks_through_max_event_date(spark):
    active_days = [("06-01", 1), ("06-07", 2), ("06-15", 1), ("06-21", 1)]
    rows = [make_event(f"2026-{day}", actor_id=actor) for day, actor in active_days] + [
        make_event("2026-06-22", is_bot=True)
    ]
    retention_df = community.contributor_retention(events(spark, *rows))
    assert collect_rows(retention_df) == [
        (date(2026, 6, 1), week, 2, retained, retained / 2)
        for week, retained in enumerate([2, 0, 1, 0])
    ]


def test_rollup_counts_distinct_per_level_and_separates_null_owner_from_total(spark):
    events_df = events(
        spark,
        make_event("2026-05-31", "WatchEvent"),
        make_event("2026-06-01"),
        make_event(repo_id=2, is_bot=True),
    )
    assert collect_rows(
        activity.owner_activity_rollup(
            events_df, make_repo_versions(spark, "owner", "wren")
        )
    ) == [
        ("owner", None, None, 1, 0, 1, 0),
        ("owner", "wren", None, 2, 1, 1, 1),
        ("owner_month", None, date(2026, 6, 1), 1, 0, 1, 0),
        ("owner_month", "wren", date(2026, 5, 1), 1, 1, 1, 1),
        ("owner_month", "wren", date(2026, 6, 1), 1, 0, 1, 1),
        ("total", None, None, 3, 1, 2, 1),
    ]


def test_backlog_tracks_state_per_issue_and_breaks_ties_by_highest_event_id(spark):
    actions = [(1, "a", "opened", 1), (1, "b", "opened", 1), (1, "c", "closed", 2)]
    actions += [
        (2, "9", "closed", 1),
        (2, "10", "reopened", 1),
        (4, "d", "reopened", 2),
        (5, "e", "labeled", 2),
    ]
    rows = (
        make_event(
            f"2026-06-0{day}",
            "IssuesEvent",
            event_id=event_id,
            payload={"action": action, "issue": {"number": number}},
        )
        for day, event_id, action, number in actions
    )
    backlog = collect_rows(workflow.issue_backlog(events(spark, *rows)))
    assert [(day.day, *counts) for _, day, *counts in backlog] == [
        (1, 2, 1, 1),
        (2, 1, 1, 0),
        (4, 1, 0, 1),
    ]


def test_pr_merge_time_starts_at_first_open_and_can_be_zero(spark):
    events_df = events(
        spark,
        *(pull_request("10:00", "opened", number) for number in (1, 2, 3)),
        *(pull_request("10:00", "merged", 1), pull_request("10:00:03", "opened", 2)),
        *(pull_request(time, "merged", 2) for time in ("09:00", "10:00:05.9", "11:00")),
        *(pull_request("11:00", "closed", 3), pull_request("11:00", "merged", 4)),
        pull_request("10:00", "opened", 1, repo_id=2),
    )
    assert collect_rows(workflow.pr_merge_times(events_df)) == [
        (1, 3, 2, 2.5, 5),
        (2, 1, 0, None, None),
    ]


def test_push_commits_returns_one_row_per_commit_even_with_missing_fields(spark):
    complete_commit = {
        "sha": "a1",
        "author": {"name": "Wren"},
        "message": 'say "é"\n',
        "distinct": False,
    }
    payloads = (
        {"size": 9, "commits": [complete_commit, {"sha": "a1"}, 7]},
        {"commits": []},
        '{"commits":[{"sha":"cut"}]',
    )
    commits_df = workflow.push_commits(
        events(spark, *(make_event(payload=payload) for payload in payloads))
    )
    assert collect_rows(commits_df.drop("event_id", "repo_id", "event_date")) == [
        (1, "a1", "Wren", 'say "é"\n', False),
        (2, "a1", None, None, None),
        (3, None, None, None, None),
    ]


def test_star_credibility_classifies_by_first_matching_rule(spark):
    def make_star(actor_id, time="2026-06-01", **columns):
        return make_event(time, "WatchEvent", actor_id=actor_id, **columns)

    events_df = events(
        spark,
        *(
            make_star(None),
            make_star(None),
            make_star(1, event_id="10", is_bot=True),
            make_star(1, event_id="9"),
        ),
        *(
            make_star(2),
            make_star(2, repo_id=2),
            make_star(3),
            make_event("2026-06-01", None, actor_id=3, repo_id=9),
        ),
        *(make_star(4), make_star(4, "2026-06-02")),
    )
    assert collect_rows(trust.star_credibility(events_df)) == [
        (1, 8, 2, 2, 1, 1, 2, 0.25),
        (2, 1, 0, 0, 0, 1, 0, 0.0),
    ]


def test_review_coverage_counts_non_author_human_reviews_from_open_through_merge(spark):
    def make_review_event(time, number, state, **columns):
        payload = {"pull_request": {"number": number}, "review": {"state": state}}
        return make_event(
            f"2026-06-01 {time}", "PullRequestReviewEvent", payload=payload, **columns
        )

    events_df = events(
        spark,
        *(pull_request("10:00", "opened", number) for number in range(1, 6)),
        *(
            pull_request("12:00", "merged", number, actor_id=2 if number == 4 else 1)
            for number in range(1, 5)
        ),
        *(
            make_review_event("10:00", 1, "approved", actor_id=2),
            make_review_event("12:00", 2, "Approved", actor_id=2),
        ),
        *(
            make_review_event("11:00", 3, "approved"),
            make_review_event("11:00", 3, "approved", actor_id=3, is_bot=True),
        ),
        *(
            make_review_event("12:00:01", 3, "approved", actor_id=4),
            make_review_event("11:00", 5, "approved", actor_id=5),
        ),
    )
    assert collect_rows(trust.pr_review_coverage(events_df)) == [(1, 4, 2, 1, 1, 1)]
