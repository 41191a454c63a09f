"""Cluster repositories into segments by event type distribution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count

from forgelake.learning.features import TYPE_SHARES, type_shares
from forgelake.learning.models import Learned, cluster
from forgelake.storage.scratch import materialize


def segment_repos(
    events: DataFrame, num_segments: int = 5, min_events: int = 10, seed: int = 1
) -> Learned:
    """Assign a ``segment`` to each repository with at least ``min_events``, by k-means on its main event type shares.

    ``quality`` lists each segment's repository count and mean shares, which help to label the segment.
    """
    share_columns = list(TYPE_SHARES)
    repo_features = events.groupBy("repo_id").agg(
        count("*").alias("events"), *type_shares()
    )
    active_repos = materialize(
        repo_features.filter(col("events") >= min_events).drop("events"), "repo-mix"
    )
    points = active_repos.withColumn("point", array(*share_columns))
    assignments = cluster(
        points, "segment", k=num_segments, seed=seed, maxIter=100, tol=1e-3
    )
    profiles = assignments.groupBy("segment").agg(
        count("*").alias("repos"), *(avg(c).alias(c) for c in share_columns)
    )
    return Learned(
        assignments, {"segments": [row.asDict() for row in sorted(profiles.collect())]}
    )
