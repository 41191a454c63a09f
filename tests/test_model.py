"""Tests for cleansing, dimensions and facts, using inputs small enough to verify by hand."""

from datetime import date

from pyspark.sql.functions import lit, struct

from forgelake.model import cleansing, dimensions, facts
from forgelake.model.tables import EVENTS
from tests.building import (
    serialize_structs,
    at,
    deliveries,
    make_delivery,
    make_event,
    events,
    make_df,
    make_language_payload,
)
from tests.comparing import collect_rows

RUN_TIME = at("2026-07-14")


def test_flatten_converts_delivery_to_one_row(spark):
    delivery = make_delivery(
        "007",
        actor={"id": 2**40, "login": "tidy[bot]"},
        org={"id": 3, "login": "guild"},
        created_at="2026-06-30T23:30:00-02:00",
        payload='{"size":"4","action":"moved"}',
    )
    assert cleansing.flatten(deliveries(spark, delivery)).toArrow().to_pylist() == [
        {
            "event_id": "007",
            "event_type": "PushEvent",
            "created_at": at("2026-07-01 01:30"),
            "event_date": date(2026, 7, 1),
            "event_hour": 1,
            "actor_id": 2**40,
            "actor_login": "tidy[bot]",
            "is_bot": True,
            "repo_id": 1,
            "repo_name": "wren/kiln",
            "org_id": 3,
            "org_login": "guild",
            "action": "moved",
            "push_size": 4,
            **{
                name: delivery[name]
                for name in ("payload", "_ingest_file", "_ingest_ts")
            },
        }
    ]


def test_flatten_is_consistent_across_source_schemas(spark):
    delivery = make_delivery("1", payload='{"size":2}')
    struct_df = deliveries(spark, delivery)
    json_df = make_df(spark, "bronze_text_events", [serialize_structs(delivery)])
    typed_df = struct_df.withColumns(
        {
            "id": lit(1),
            "created_at": lit(at(delivery["created_at"])),
            "payload": struct(lit(2).alias("size")),
        }
    )
    for source_df in (json_df, typed_df):
        assert dict(cleansing.flatten(source_df).dtypes) == EVENTS.columns
        assert collect_rows(cleansing.flatten(source_df)) == collect_rows(
            cleansing.flatten(struct_df)
        )


def test_malformed_json_does_not_affect_or_combine_with_other_columns(spark):
    # The JSON strings are intentionally truncated.
    truncated_actor = serialize_structs(make_delivery("1", actor='{"id":5,"login":"cu'))
    split_json = serialize_structs(
        make_delivery("2", actor='{"id":5,"more":{"a":1', repo='{"id":6}}}')
    )
    flat_df = cleansing.flatten(
        make_df(
            spark,
            "bronze_text_events",
            [
                truncated_actor,
                split_json,
                serialize_structs(make_delivery("3", repo=None)),
            ],
        )
    )
    assert collect_rows(flat_df, "event_id", "actor_id", "repo_id") == [
        ("1", None, 1),
        ("2", None, None),
        ("3", 1, None),
    ]


def test_missing_columns_and_fields_become_null(spark):
    minimal_df = deliveries(spark, make_delivery("1")).select(
        struct("actor.id").alias("actor"), "_ingest_file", "_ingest_ts"
    )
    flat_df = cleansing.flatten(minimal_df)
    assert dict(flat_df.dtypes) == EVENTS.columns
    assert collect_rows(
        flat_df, "event_id", "actor_id", "actor_login", "is_bot", "repo_id"
    ) == [(None, 1, None, False, None)]


def test_dq_reason_is_first_failed_rule_and_timestamp_bounds_are_inclusive(spark):
    raw_df = deliveries(
        spark,
        make_delivery(None, created_at=None, repo=None),
        make_delivery("", type=None, actor=None),
        make_delivery("earliest", created_at="2011-02-12T00:00:00Z"),
        make_delivery("too early", created_at="2011-02-11T23:59:59.999999Z", repo=None),
        make_delivery("latest", created_at="2026-07-15T00:00:00Z"),
        make_delivery("too late", created_at="2026-07-15T00:00:00.000001Z"),
        make_delivery("nowhere", repo={"name": "wren/kiln"}),
    )
    assert dict(
        collect_rows(
            cleansing.tag_dq_violations(cleansing.flatten(raw_df), RUN_TIME),
            "event_id",
            "dq_reason",
        )
    ) == {
        None: "null_event_id",
        "": None,
        "earliest": None,
        "too early": "bad_timestamp",
        "latest": None,
        "too late": "bad_timestamp",
        "nowhere": "null_repo_id",
    }


def test_quarantine_round_trip_is_lossless(spark):
    delivery = make_delivery(
        "1", created_at="3001-01-01T00:00:00.000001Z", payload='{"title":"é \\" \\n"}'
    )
    flat_df = cleansing.flatten(
        deliveries(spark, delivery, make_delivery(None, created_at="soon"))
    )
    quarantine_df = cleansing.to_quarantine(
        cleansing.tag_dq_violations(flat_df, RUN_TIME)
    ).select("raw")
    assert collect_rows(
        cleansing.from_quarantine(quarantine_df, *EVENTS.columns).drop("raw")
    ) == collect_rows(flat_df)


def test_calendar_range_is_inclusive_and_weekdays_start_on_sunday(spark):
    assert collect_rows(
        dimensions.calendar(spark, date(2028, 12, 30), date(2029, 1, 1))
    ) == [
        (20281230, date(2028, 12, 30), 2028, 4, 12, 30, 7, "Saturday", True),
        (20281231, date(2028, 12, 31), 2028, 4, 12, 31, 1, "Sunday", True),
        (20290101, date(2029, 1, 1), 2029, 1, 1, 1, 2, "Monday", False),
    ]
    assert dimensions.calendar(spark, date(2029, 1, 5), date(2029, 1, 1)).isEmpty()


def test_actors_use_latest_event_and_break_ties_by_lexicographic_id(spark):
    events_df = events(
        spark,
        make_event("2026-06-01 08:00", actor_login="tidy[bot]", is_bot=True),
        make_event("2026-06-03 08:00", event_id="10", actor_login="loses the tie"),
        make_event("2026-06-03 08:00", event_id="9", actor_login=None),
        make_event("2026-06-04 08:00", actor_id=None),
    )
    assert collect_rows(dimensions.actors(events_df)) == [
        (1, None, False, date(2026, 6, 1), date(2026, 6, 3))
    ]


def test_repo_state_keeps_latest_non_null_pull_request_language(spark):
    events_df = events(
        spark,
        make_event(
            "2026-06-01 08:00", "PullRequestEvent", payload=make_language_payload("Ash")
        ),
        make_event(
            "2026-06-02 08:00",
            "PullRequestEvent",
            payload=make_language_payload("Birch"),
        ),
        make_event(
            "2026-06-03 08:00", "PullRequestEvent", payload=make_language_payload(None)
        ),
        make_event(
            "2026-06-04 08:00",
            "PullRequestReviewEvent",
            payload=make_language_payload("Cedar"),
            repo_name="guild/kiln/x",
        ),
        make_event("2026-06-05 08:00", repo_id=2, repo_name="lone"),
    )
    assert collect_rows(dimensions.get_latest_repo_states(events_df)) == [
        (
            1,
            "guild/kiln/x",
            "guild",
            at("2026-06-04 08:00"),
            at("2026-06-01 08:00"),
            "Birch",
        ),
        (2, "lone", "lone", at("2026-06-05 08:00"), at("2026-06-05 08:00"), None),
    ]


def test_daily_metrics_match_event_types_and_actions_exactly(spark):
    events_df = events(
        spark,
        make_event(push_size=2**31 - 1),
        make_event(push_size=5, actor_id=2, is_bot=True),
        make_event(push_size=None, actor_id=None),
        make_event(event_type="WatchEvent", actor_id=3, push_size=9),
        make_event(event_type="watchevent", actor_id=3, is_bot=True),
        make_event(event_type=None),
        *(
            make_event(event_type="PullRequestEvent", action=action)
            for action in ("opened", "Opened", "merged", "closed")
        ),
        make_event(event_type="IssuesEvent", action="opened"),
    )
    assert facts.daily_metrics(events_df).first().asDict() == {
        "repo_id": 1,
        "event_date": date(2026, 6, 1),
        "date_key": 20260601,
        "events_total": 11,
        "stars": 1,
        "forks": 0,
        "pushes": 3,
        "commits_pushed": 2**31 + 4,
        "prs_opened": 1,
        "prs_merged": 1,
        "issues_opened": 1,
        "releases": 0,
        "unique_actors": 3,
        "unique_human_actors": 2,
    }
