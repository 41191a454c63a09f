"""Generate a small test export made up mostly of edge cases.

All values are synthetic, and the malformed strings are intentional. Values are sampled from short lists so that ties,
duplicates and conflicts are frequent. The data is skewed: one repository, one actor and one id each account for a
third of the rows.
"""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from tests.building import (
    serialize_structs,
    at,
    make_delivery,
    make_event,
    write_export,
)

_HOT_KEY = 2**40
_EVENT_TYPES = (
    *("PushEvent", "WatchEvent", "PullRequestEvent") * 3,
    *("ForkEvent", "IssuesEvent") * 2,
    *("ReleaseEvent", "IssueCommentEvent", "watchevent", "", None),
)
_ACTIONS = (
    *["opened"] * 3,
    *["merged"] * 2,
    "closed",
    "reopened",
    "created",
    "Opened",
    "closed ",
    None,
)
_LOGINS = (
    "wren",
    "wren",
    "ansel",
    "robot",
    "tidy[BOT]",
    "élan",
    "",
    None,
    "tidy[bot]",
    "night-BoT",
)
_REPO_NAMES = (
    "wren/kiln",
    "wren/kiln",
    "wren/Kiln",
    "guild/kiln",
    "lone",
    "a/b/c",
    "/bare",
    "öl/werk",
    "",
)
_LANGUAGES = ("Ash", "Ash", "ash", "Birch", "Çedar", "", None)
_TOPICS = (["web", " Web ", "cli"], ["CLI", None, "", " "], ["Öl"], [], None, "web")
_NUMBERS = (1, 1, 2, 3, 4, "5", 6.5, "six", None)
_MALFORMED_PAYLOADS = (
    None,
    "",
    "{}",
    "[]",
    "null",
    '{"action":"opened","number":1',
    '{"action":"opened"} and more',
)
_DAYS = (
    "2025-12-31",
    "2026-05-04",
    "2026-05-31",
    "2026-06-01",
    "2026-06-30",
    "2026-07-04",
    "2026-07-07",
    "2026-07-10",
)
_TIMESTAMP_STRINGS = (
    *("2026-07-01T12:00:00Z", "2026-07-08T23:59:59Z", "2026-07-12T00:00:00Z") * 3,
    *(
        "2026-07-01T23:30:00-02:00",
        "2026-07-01 12:00:00",
        "2026-07-01T12:00:00.123456Z",
        "2026-07-01",
    ),
    *(
        "2011-02-12T00:00:00Z",
        "2011-02-11T23:59:59Z",
        "2026-07-15T00:00:00Z",
        "2026-07-15T00:00:01Z",
    ),
    *("2026-02-30T00:00:00Z", "2026", "10:15", "soon", "", None),
)


def write_edge_case_export(output_dir: Path) -> str:
    """Write the edge-case tables using a fixed seed and return the export directory."""
    rng = Random(7)
    bronze_rows = [_random_delivery(rng) for _ in range(400)]
    return write_export(
        output_dir,
        silver_events=[_random_event(rng, event_id) for event_id in range(1_500)],
        repo_versions=[_random_repo_version(rng, index) for index in range(150)],
        bronze_events=bronze_rows + bronze_rows[:20],
        bronze_text_events=[
            _maybe_corrupt_actor(rng, serialize_structs(row)) for row in bronze_rows
        ],
    )


def _key(rng: Random, upper_bound: int) -> int:
    return _HOT_KEY if rng.random() < 1 / 3 else rng.randrange(-1, upper_bound)


def _random_timestamp(rng: Random):
    """Return a timestamp, usually half-hour aligned to produce ties and hit version and session-gap boundaries."""
    jitter = timedelta(microseconds=rng.choice((0, 0, 0, 1, 1_500_000)))
    return at(rng.choice(_DAYS)) + timedelta(minutes=30 * rng.randrange(96)) + jitter


def _random_payload(rng: Random, action: str | None) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(_MALFORMED_PAYLOADS)
    commit = {
        "sha": "a1",
        "author": {"name": "Zoë"},
        "message": 'say "hi"\n' * 80,
        "distinct": True,
    }
    repo = {"language": rng.choice(_LANGUAGES), "topics": rng.choice(_TOPICS)}
    fields = {
        "action": action,
        "size": rng.choice((1, "2", None, "many", 2**40, 1.5)),
        "commits": rng.choice(
            ([commit, commit], [{"distinct": False}, None, {"author": "x"}], [], None)
        ),
        "number": rng.choice(_NUMBERS),
        "issue": {"number": rng.choice(_NUMBERS)},
        "pull_request": rng.choice(
            ({"base": {"repo": repo}},) * 4 + ({"head": {"repo": repo}}, "gone")
        ),
        "forkee": {
            "id": rng.choice((rng.randrange(150), rng.randrange(150), "none", None))
        },
        "release": {"tag_name": rng.choice(("v1", "v2", None))},
    }
    return json.dumps(
        {name: value for name, value in fields.items() if rng.random() < 0.9}
    )


def _random_event(rng: Random, event_id: int) -> dict:
    login = rng.choice(_LOGINS)
    action = rng.choice(_ACTIONS)
    event_ts = _random_timestamp(rng)
    repo_id = _key(rng, 60)
    return make_event(
        event_ts,
        rng.choice(_EVENT_TYPES),
        event_id=str(event_id),
        actor_id=None if rng.random() < 0.05 else _key(rng, 120),
        actor_login=login,
        is_bot=login in _LOGINS[-2:],
        repo_id=repo_id,
        repo_name=(
            rng.choice((*_REPO_NAMES, None)) if repo_id % 2 == 0 else _REPO_NAMES[0]
        ),
        action=action,
        push_size=rng.choice((None, 0, 3, 2**31 - 1)),
        payload=_random_payload(rng, action),
        _ingest_ts=event_ts + timedelta(days=rng.choice((-1, 0, 1, 1, 2, 40))),
    )


def _random_repo_version(rng: Random, index: int) -> dict:
    repo_name = rng.choice(_REPO_NAMES)
    return {
        "repo_sk": 3 * index - 5,
        "repo_id": _key(rng, 70),
        "repo_name": repo_name,
        "owner": rng.choice((repo_name.partition("/")[0],) * 5 + (None,)),
        "language": rng.choice(_LANGUAGES),
        "effective_from": None if rng.random() < 0.1 else _random_timestamp(rng),
        "effective_to": None if rng.random() < 0.3 else _random_timestamp(rng),
        "is_current": rng.random() < 0.7,
    }


def _random_delivery(rng: Random) -> dict:
    event_id = rng.randrange(1_450, 1_600)
    account = {"id": rng.choice((1, _HOT_KEY, None)), "login": rng.choice(_LOGINS)}
    return make_delivery(
        (
            "hot"
            if rng.random() < 1 / 3
            else rng.choice((str(event_id),) * 9 + (f"0{event_id}", "", None))
        ),
        type=rng.choice(_EVENT_TYPES),
        actor=rng.choice((account, account, None)),
        org=rng.choice((account, {}, None)),
        repo=rng.choice(
            ({"id": _key(rng, 5), "name": rng.choice(_REPO_NAMES)},) * 8
            + ({"name": "lone"}, None)
        ),
        payload=_random_payload(rng, rng.choice(_ACTIONS)),
        created_at=rng.choice(_TIMESTAMP_STRINGS),
        _ingest_file=rng.choice(
            ("2026-07-01-9.json.gz", "2026-07-01-10.json.gz", "odd name/é.json.gz")
        ),
        _ingest_ts=at("2026-07-10 06:00") + timedelta(days=rng.randrange(4)),
    )


def _maybe_corrupt_actor(rng: Random, row: dict) -> dict:
    actor_variants = (
        '{ "login" : "a\\u002dbot", "id" : "7", "more": [1] }',
        '{"id":"seven"}',
        '{"id":7,"login":"cu',
        "7",
    )
    return row | {"actor": rng.choice(actor_variants)} if rng.random() < 0.3 else row
