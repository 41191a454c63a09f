"""Deduplicate rows by key, within a batch and against previously stored data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def deduplicate(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key, sorted ascending by ``order_by`` and then all other columns, nulls first.

    Null is treated as a key like any other. Using an aggregate instead of a ranking window lets each task reduce the
    duplicates of a hot key before the shuffle.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name != key and name not in order_by),
    ]
    first_per_key = df.groupBy(key).agg(F.min(struct(*sort_cols)).alias("_first"))
    return first_per_key.select(key, "_first.*").select(*df.columns)


def deduplicate_new_rows(
    batch: DataFrame,
    existing: DataFrame,
    key: str,
    order_by: Sequence[str],
    num_buckets: int | None = None,
) -> DataFrame:
    """Deduplicate ``batch`` and drop keys already in ``existing``, returning the rows for an insert-only merge.

    ``batch`` is read twice, so it should be cached. If ``existing`` is bucketed by the key, pass ``num_buckets`` to
    repartition the batch's keys to match. Existing keys are then shuffled only if they also appear in the batch.
    """
    batch_keys = batch.select(key).distinct()
    matched_keys = existing.select(key).join(
        batch_keys.repartition(num_buckets, key) if num_buckets else batch_keys,
        key,
        "left_semi",
    )
    return (
        deduplicate(batch, key, order_by)
        .join(matched_keys, key, "left_anti")
        .select(*batch.columns)
    )
