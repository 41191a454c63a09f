"""Tests for the generic operators against brute-force results, with low thresholds so small inputs trigger skew handling."""

import itertools
import statistics
from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, when

from forgelake.operators.as_of import join_as_of
from forgelake.operators.dedupe import deduplicate_new_rows, deduplicate
from forgelake.operators.sequences import find_value_runs
from forgelake.operators.sessions import sessionize_intervals
from forgelake.operators.skew import SALT, Salting, skew_safe_join
from forgelake.session import temporary_settings
from tests.building import at
from tests.comparing import collect_rows, collect_values

START = at("2026-03-08 00:00")
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "40",
}


def random_skewed_key(rng: Random) -> int:
    return rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 6])


def test_deduplicate_breaks_ties_by_remaining_columns_with_nulls_first(spark):
    rows = [
        ("a", 2, None),
        ("a", 1, "y"),
        ("a", 1, "x"),
        ("b", 1, "x"),
        ("b", 1, None),
        *[(None, 1, "z")] * 2,
    ]
    df = spark.createDataFrame(rows, "id string, arrival int, text string")
    assert collect_rows(deduplicate(df, "id", ["arrival"])) == [
        (None, 1, "z"),
        ("a", 1, "x"),
        ("b", 1, None),
    ]


def test_deduplicate_new_rows_compares_keys_exactly(spark):
    existing_df = spark.createDataFrame([("",), ("1",), ("a",), ("z",)], "id string")
    batch_df = spark.createDataFrame(
        [("", 1), ("01", 2), ("01", 1), ("1", 1), ("A", 1), ("z", 1)],
        "id string, n int",
    )
    assert collect_rows(deduplicate_new_rows(batch_df, existing_df, "id", ["n"])) == [
        ("01", 1),
        ("A", 1),
    ]
    assert deduplicate_new_rows(batch_df.limit(0), existing_df, "id", ["n"]).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_standard_join(spark, how):
    left_df = spark.createDataFrame([(1, 1), (1, 5), (2, 1), (None, 1)], "k int, a int")
    right_df = spark.createDataFrame(
        [(1, 2), (1, 3), (3, 2), (None, 2)], "k int, b int"
    )
    assert collect_rows(skew_safe_join(left_df, right_df, "k", how)) == collect_rows(
        left_df.join(right_df, "k", how)
    )
    condition = col("a") < col("b")
    renamed_df = right_df.withColumnRenamed("k", "other")
    expected_df = left_df.join(
        renamed_df, (col("k") == col("other")) & condition, how
    ).drop("other")
    assert collect_rows(
        skew_safe_join(left_df, right_df, "k", how, condition)
    ) == collect_rows(expected_df)


def test_skew_safe_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_safe_join(
            spark.range(1), spark.range(1).select(col("id").cast("int")), "id"
        )


def test_salting_splits_only_hot_keys_and_preserves_matches(spark):
    df = spark.range(3_000).withColumn(
        "k", when(col("id") < 1_000, 0).otherwise(col("id"))
    )
    salting = Salting.of(df, "k", rows_per_salt=100)
    salted_df = salting.deal(df, "id")
    replicated_df = salting.copy(df.select("k").distinct())
    assert max(Counter(collect_rows(salted_df, "k", SALT)).values()) < 150
    assert replicated_df.count() == 2_000 + 10
    assert collect_values(
        salting.join(df, df.select("k").distinct(), "id"), "id"
    ) == list(range(3_000))


@pytest.mark.parametrize(
    "few_versions", [0, 20, 1_000], ids=["all crowded", "one crowded", "none crowded"]
)
def test_as_of_join_selects_highest_ranked_valid_version(spark, few_versions):
    rng = Random(few_versions)

    def random_timestamp():
        return START + timedelta(
            seconds=20 * rng.randrange(60), microseconds=rng.choice([0, 0, 1])
        )

    def random_end_time(start):
        return rng.choice(
            [start + timedelta(seconds=20 * rng.randrange(-1, 9))] * 15 + [None]
        )

    starts = [random_timestamp() for _ in range(90)]
    versions = [
        (random_skewed_key(rng), rank, f"v{rank}", start, random_end_time(start))
        for rank, start in enumerate(starts, -9)
    ]
    rows = [
        (
            row_id,
            rng.choice([random_skewed_key(rng)] * 9 + [99, None]),
            random_timestamp(),
        )
        for row_id in range(400)
    ]
    joined_df = join_as_of(
        spark.createDataFrame([*rows, (400, 0, None)], "id int, k int, t timestamp"),
        spark.createDataFrame(
            [
                *versions,
                (0, 500, "never", None, None),
                (None, 501, "nobody's", START, None),
            ],
            "k int, rank bigint, value string, start timestamp, end timestamp",
        ),
        "k",
        "t",
        "id",
        few_versions,
        rows_per_salt=5,
    )

    def get_expected_value(key, ts):
        candidates = [
            (rank, value, end)
            for version_key, rank, value, start, end in versions
            if version_key == key and start <= ts
        ]
        return max(
            ((rank, value) for rank, value, end in candidates if not end or ts < end),
            default=(0, None),
        )[1]

    assert collect_rows(joined_df, "id", "value") == [
        *((row_id, get_expected_value(key, ts)) for row_id, key, ts in rows),
        (400, None),
    ]


def test_value_runs_span_chunk_boundaries(spark):
    rng = Random(3)
    rows = []
    for number in range(400):
        key = random_skewed_key(rng)
        ts = START + timedelta(minutes=20 * rng.randrange(40))
        rows.append(
            (key, ts, str(number), rng.choice("aaaaAb") if key < 3 else "steady")
        )
    df = spark.createDataFrame(
        [*rows, (0, START, "x", None)], "k int, t timestamp, id string, v string"
    )
    expected = []
    for key, key_rows in itertools.groupby(sorted(rows), lambda row: row[0]):
        runs = [
            (value, [row[1] for row in run])
            for value, run in itertools.groupby(key_rows, lambda row: row[3])
        ]
        ends = [timestamps[0] for _, timestamps in runs[1:]] + [None]
        for number, ((value, timestamps), end) in enumerate(
            zip(runs, ends, strict=True), start=1
        ):
            expected.append((key, number, value, len(timestamps), timestamps[0], end))
    with temporary_settings(spark, MANY_PARTITIONS_CONF):
        assert collect_rows(find_value_runs(df, "k", "v", "t", "id")) == expected


def test_sessionize_merges_intervals_within_inclusive_gap(spark):
    def make_interval(key, start, end):
        return key, START + timedelta(minutes=start), START + timedelta(minutes=end)

    rows = [
        make_interval(1, 0, 0),
        make_interval(1, 30, 200),
        make_interval(1, 50, 50),
        make_interval(1, 230, 230),
        make_interval(1, 260.01, 261),
        make_interval(2, 9, 9),
    ]
    intervals_df = spark.createDataFrame(rows, "k int, a timestamp, b timestamp")
    sessions_df = sessionize_intervals(
        intervals_df, "k", "a", "b", timedelta(minutes=30)
    )
    assert collect_rows(sessions_df) == [
        *[make_interval(1, 0, 230)] * 4,
        make_interval(1, 260.01, 261),
        make_interval(2, 9, 9),
    ]
