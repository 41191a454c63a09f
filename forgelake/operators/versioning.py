"""Slowly changing dimensions (SCD) with Type 2 (versioned) and Type 1 (overwritten in place) attributes.

A history table has the columns ``effective_from``, ``effective_to`` and ``is_current``. The states merged into it have
one row per key, with the history's attributes and the timestamps ``first_seen_ts`` and ``observed_at``.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    greatest,
    lit,
    max_by,
    pmod,
    raise_error,
    struct,
    when,
    xxhash64,
)

# Surrogate keys are generated in this many interleaved buckets, so that no single task has to assign them all.
_SURROGATE_KEY_BUCKETS = 1_024


@dataclass(frozen=True)
class ScdSpec:
    """Change tracking rules for a slowly changing dimension.

    Attributes:
        key: Natural key column that identifies an entity.
        surrogate: Surrogate key column that identifies a version. Values are stable, and later merges assign higher ones.
        tracked: Type 2 attributes, where a change opens a new version. A state with null in any of them is ignored.
        overwritten: Type 1 attributes, where a new non-null value updates the current version in place.
    """

    key: str
    surrogate: str
    tracked: tuple[str, ...]
    overwritten: tuple[str, ...] = ()

    def current(self, history: DataFrame, *columns: str) -> DataFrame:
        """Return the key and ``columns`` of each entity's current version, using the latest if several are current."""
        latest_values = (max_by(name, self.surrogate).alias(name) for name in columns)
        return history.filter("is_current").groupBy(self.key).agg(*latest_values)

    def changes(self, history: DataFrame, states: DataFrame) -> DataFrame:
        """Return the states that differ from the history. A duplicate key in ``states`` fails the job.

        ``opens`` flags states that open a new version. The surrogate key refers to the version being closed or updated.
        """
        attributes = [*self.tracked, *self.overwritten]
        current_versions = self.current(history, self.surrogate, *attributes).select(
            self.key, self.surrogate, struct(*attributes).alias("_stored")
        )
        has_type2_change = _any(_has_changed(name) for name in self.tracked)
        has_type1_change = _any(
            col(name).isNotNull() & _has_changed(name) for name in self.overwritten
        )
        duplicate_key_error = raise_error(
            format_string(f"{self.key} %s has more than one state", self.key)
        )
        return (
            states.dropna(subset=[self.key, *self.tracked])
            .withColumn("_copies", count("*").over(Window.partitionBy(self.key)))
            .join(current_versions, self.key, "left")
            .withColumn(
                "opens",
                when(col("_copies") > 1, duplicate_key_error).otherwise(
                    has_type2_change
                ),
            )
            .filter(col("opens") | has_type1_change)
            .drop("_stored", "_copies")
        )

    def apply(self, history: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the full history with ``changes`` applied. ``changes`` is read twice, so materialize it first."""
        return self._edited(history, changes).unionByName(
            self._opened(history, changes)
        )

    def _edited(self, history: DataFrame, changes: DataFrame) -> DataFrame:
        updates = changes.select(
            self.surrogate,
            struct("opens", "observed_at", *self.overwritten).alias("_edit"),
        )
        update = col("_edit")
        columns = {
            "effective_to": when(update["opens"], update["observed_at"]).otherwise(
                col("effective_to")
            ),
            "is_current": when(update["opens"], False).otherwise(col("is_current")),
            **{
                name: coalesce(when(~update["opens"], update[name]), name)
                for name in self.overwritten
            },
        }
        return (
            history.join(updates, self.surrogate, "left")
            .withColumns(columns)
            .select(*history.columns)
        )

    def _opened(self, history: DataFrame, changes: DataFrame) -> DataFrame:
        # Surrogate keys are deterministic, so a task retried after executor loss assigns the same ones.
        bucket = pmod(xxhash64(self.key), _SURROGATE_KEY_BUCKETS)
        row_number = (
            F.row_number()
            .over(Window.partitionBy(bucket).orderBy(self.key))
            .cast("bigint")
        )
        max_surrogate_key = history.agg(
            greatest(F.max(self.surrogate), lit(0))
        ).scalar()
        is_first_version = col(self.surrogate).isNull()
        columns = {
            self.surrogate: max_surrogate_key + col("_offset"),
            "effective_from": when(is_first_version, col("first_seen_ts")).otherwise(
                col("observed_at")
            ),
            "effective_to": lit(None).cast("timestamp"),
            "is_current": lit(True),
        }
        new_versions = changes.filter("opens").withColumn(
            "_offset", (row_number - 1) * _SURROGATE_KEY_BUCKETS + bucket + 1
        )
        return new_versions.withColumns(columns).select(*history.columns)


def _has_changed(name: str) -> Column:
    return ~col(name).eqNullSafe(col("_stored")[name])


def _any(conditions) -> Column:
    return reduce(operator.or_, conditions, lit(False))
