"""Merge rules that aggregate to one row per key, defined once for both DataFrames and SQL views."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class MergeSpec:
    """An aggregation whose output has the same columns as its input, so results can be merged again.

    Attributes:
        keys: The columns that identify a row.
        values: The SQL aggregate expression for each non-key column.
        kept: The SQL predicate used to filter the merged rows.
    """

    keys: tuple[str, ...]
    values: Mapping[str, str]
    kept: str = "true"

    def __call__(self, rows: DataFrame) -> DataFrame:
        aggregates = (
            expr(aggregate).alias(name) for name, aggregate in self.values.items()
        )
        return rows.groupBy(*self.keys).agg(*aggregates).filter(self.kept)

    def sql(self, rows: str) -> str:
        """Return SQL that applies this merge to the subquery ``rows``."""
        keys = ", ".join(self.keys)
        aggregates = ", ".join(
            f"{aggregate} AS {name}" for name, aggregate in self.values.items()
        )
        return f"SELECT * FROM (SELECT {keys}, {aggregates} FROM ({rows}) GROUP BY {keys}) WHERE {self.kept}"
