"""Joins for skewed data, where a single key may account for a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
)

SALT = "_salt"
ROWS_PER_SALT = 20_000

# Only this many of the most frequent keys are salted. Any other key holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
_MAX_SALTS = 4_096


def skew_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    only_if: Column | None = None,
) -> DataFrame:
    """Equi-join two DataFrames so that Spark can always split a hot key's rows across tasks.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, and ``only_if`` is an additional join condition.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream reuses that shuffle. An aggregate on the same key, before or after the join, silently disables this.
    Joining on both the key and its hash forces dedicated shuffles for the join. AQE measures skew in compressed bytes,
    so it misses large numbers of identical rows: deduplicate or aggregate those first.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if mismatched_keys := [
        key
        for key in join_keys
        if dict(left_df.dtypes)[key] != dict(right_df.dtypes)[key]
    ]:
        raise TypeError(
            f"Keys must have the same type on both sides to have the same hash, unlike {mismatched_keys}"
        )
    left_hashed, right_hashed = (
        df.withColumn("_hash", F.hash(*join_keys)) for df in (left_df, right_df)
    )
    if only_if is None:
        return left_hashed.join(right_hashed, [*join_keys, "_hash"], how).drop("_hash")
    right_aliases = {name: f"_their_{name}" for name in (*join_keys, "_hash")}
    key_conditions = [col(name) == col(alias) for name, alias in right_aliases.items()]
    return left_hashed.join(
        right_hashed.withColumnsRenamed(right_aliases), [*key_conditions, only_if], how
    ).drop("_hash", *right_aliases.values())


@dataclass(frozen=True)
class Salting:
    """Salts a table's hot keys, for windows and fan-out joins where ``skew_safe_join`` cannot help.

    ``deal`` and ``copy`` add the column ``SALT``. Group or join on it together with the key.

    Attributes:
        key: The potentially skewed column.
        hot_keys: The number of salts for each hot key; other keys have one. It has at most ``MAX_HOT_KEYS`` rows, which
            makes it safe to broadcast.
    """

    key: str
    hot_keys: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT) -> Self:
        """Find the keys with more than ``rows_per_salt`` rows. Requires one scan of the key column."""
        hot_key_counts = (
            df.groupBy(key)
            .count()
            .filter(col("count") > rows_per_salt)
            .orderBy(desc("count"), key)
        )
        num_salts = least(ceil(col("count") / rows_per_salt), lit(_MAX_SALTS)).cast(
            "int"
        )
        return cls(
            key,
            hot_key_counts.limit(MAX_HOT_KEYS).select(key, num_salts.alias("_salts")),
        )

    def deal(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Assign each row one of its key's salts by hashing the ``spread_by`` column."""
        return self._salted(df, pmod(F.hash(spread_by), self._salts()))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for each of its key's salts."""
        return self._salted(df, explode(sequence(lit(0), self._salts() - 1)))

    def join(
        self, left_df: DataFrame, right_df: DataFrame, spread_by: str
    ) -> DataFrame:
        """Run a many-to-many inner join, salting ``left_df`` and replicating ``right_df`` to spread hot keys over tasks.

        The partition count is fixed because AQE would coalesce based on the small input rather than the large output.
        """
        num_partitions = int(
            left_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salted_df = self.deal(left_df, spread_by).repartition(
            num_partitions, self.key, SALT
        )
        return salted_df.join(self.copy(right_df).hint("merge"), [self.key, SALT]).drop(
            SALT
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(self.hot_keys), self.key, "left")
            .withColumn(SALT, salt)
            .drop("_salts")
        )

    @staticmethod
    def _salts() -> Column:
        return coalesce("_salts", lit(1))
