"""Repository name history and point-in-time name lookups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from forgelake.operators.as_of import join_as_of
from forgelake.operators.sequences import find_value_runs


def events_name_as_of(events: DataFrame, repo_versions: DataFrame) -> DataFrame:
    """Join each event to the repository version valid at its event time, choosing the newest if versions overlap.

    ``name_matches`` is false where the stored history disagrees with the name recorded on the event.
    """
    versions = repo_versions.select(
        "repo_id",
        col("repo_sk").alias("rank"),
        col("effective_from").alias("start"),
        col("effective_to").alias("end"),
        struct("repo_sk", "repo_name", "owner").alias("value"),
    )
    return join_as_of(
        events, versions, "repo_id", "created_at", row_id="event_id"
    ).select(
        "event_id",
        "repo_id",
        "value.repo_sk",
        col("value.repo_name").alias("name_as_of"),
        col("value.owner").alias("owner_as_of"),
        (col("value.repo_name") == col("repo_name")).alias("name_matches"),
    )


def repo_name_history(events: DataFrame) -> DataFrame:
    """Derive each repository's name history from its events, including renames between two dimension loads."""
    return find_value_runs(
        events, "repo_id", "repo_name", "created_at", tiebreak="event_id"
    ).select(
        "repo_id",
        col("run_no").cast("int").alias("version_no"),
        "repo_name",
        col("rows").alias("events"),
        col("start").alias("effective_from"),
        col("end").alias("effective_to"),
        col("end").isNull().alias("is_current"),
    )
