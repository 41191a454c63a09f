"""Validate rows against named rules and split them into valid and invalid rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when


def tag_first_violation(
    df: DataFrame, violation_col: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Add ``violation_col`` with the name of the first rule that evaluates to false or null, or null if all pass."""
    violations = (
        when(~condition.eqNullSafe(True), lit(name))
        for name, condition in rules.items()
    )
    return df.withColumn(violation_col, coalesce(*violations))


def split_by_violation(
    df: DataFrame, violation_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, with ``violation_col`` dropped, and the invalid rows."""
    return df.filter(col(violation_col).isNull()).drop(violation_col), df.filter(
        col(violation_col).isNotNull()
    )
