"""Event feed constants and column expressions for the typed event table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from forgelake.functions.json import get_json_value
from forgelake.functions.numbers import parse_integer

# Event type names used by the feed. Stars are reported as WatchEvent.
PUSH = "PushEvent"
STAR = "WatchEvent"
FORK = "ForkEvent"
PULL_REQUEST = "PullRequestEvent"
REVIEW = "PullRequestReviewEvent"
ISSUE = "IssuesEvent"
ISSUE_COMMENT = "IssueCommentEvent"
RELEASE = "ReleaseEvent"

# JSON paths to the base repository's metadata in a pull request payload.
LANGUAGE_PATH = "pull_request.base.repo.language"
TOPICS_PATH = "pull_request.base.repo.topics"

# Bot login suffixes: "[bot]" (case-sensitive) or "-bot" (case-insensitive).
_BOT_SUFFIX_PATTERN = r"(?:\[bot\]|(?i:-bot))\z"


def is_bot_login(login: Column) -> Column:
    """Return whether a login has a bot suffix, or false if it is null."""
    return login.isNotNull() & login.rlike(_BOT_SUFFIX_PATTERN)


def is_type(event_type: str, action: str | None = None) -> Column:
    """Return whether an event exactly matches ``event_type`` and, if given, ``action``."""
    matches_type = col("event_type") == event_type
    return matches_type if action is None else matches_type & (col("action") == action)


def is_contribution() -> Column:
    """Return whether an event is a code contribution (a push or a pull request)."""
    return col("event_type").isin(PUSH, PULL_REQUEST)


def is_human() -> Column:
    """Return whether an event has a non-null actor that is not a bot."""
    return col("actor_id").isNotNull() & ~col("is_bot")


def event_sort_key() -> Column:
    """Return the event sort key. The ID breaks timestamp ties, so results do not depend on ingestion order."""
    return struct("created_at", "event_id")


def latest_value(value: Column | str) -> Column:
    """Return ``value`` from the latest event in each group, even if it is null."""
    return max_by(value, event_sort_key())


def max_event_date(df: DataFrame) -> Column:
    """Return the maximum ``event_date`` in ``df`` as a scalar subquery."""
    return df.agg(F.max("event_date")).scalar()


def get_payload_value(path: str, value_type: str = "string") -> Column:
    """Extract the payload value at a dotted path, or null if it is missing or the payload is malformed."""
    return get_json_value(col("payload"), path, value_type)


def get_payload_integer(path: str) -> Column:
    """Extract the payload integer at a dotted path, or null if the value is not an integer."""
    return parse_integer(get_payload_value(path))
