"""Point-in-time (as-of) join that avoids row fan-out and sorting an entire key in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_sort,
    array_union,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lead,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from forgelake.functions.time import MICROS_PER_SECOND
from forgelake.operators.ranking import with_places
from forgelake.operators.skew import ROWS_PER_SALT, SALT, Salting, skew_safe_join
from forgelake.storage.scratch import ScratchSpace, materialize

# A key with more versions than this is treated as a hot key.
HOT_KEY_VERSION_THRESHOLD = 32

_MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
_OPEN_END_MICROS = 2**62


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    row_id: str,
    hot_key_threshold: int = HOT_KEY_VERSION_THRESHOLD,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Add ``value`` to each row from the version of its key valid at ``time_col``, or null if there is none.

    ``versions`` contains the join key, a unique integer ``rank``, a ``value``, and ``start`` and ``end`` timestamps.
    ``end`` is exclusive, and null for an open version. Where versions overlap, the highest rank takes precedence.

    Each key's timeline is split into disjoint intervals with one value each, and a row joins the interval containing
    its timestamp. Most keys have few intervals. Hot keys are bucketed by minute, so a row is compared only with the
    intervals in its bucket. Join keys with many rows are salted by ``row_id``.
    """
    time_micros = unix_micros(time_col)
    bounds_micros = {
        "start": unix_micros("start"),
        "end": coalesce(unix_micros("end"), lit(_OPEN_END_MICROS)),
    }
    valid_versions = versions.withColumns(bounds_micros).filter(
        col(key).isNotNull() & (col("start") < col("end"))
    )
    hot_keys = (
        valid_versions.groupBy(key)
        .count()
        .filter(col("count") > hot_key_threshold)
        .select(key, lit(True).alias("_crowded"))
    )
    if hot_keys.isEmpty():
        bucketed, intervals = df.withColumn(
            "_minute", lit(_OPEN_END_MICROS)
        ), _build_cold_key_intervals(valid_versions, key)
    else:
        hot_keys = materialize(hot_keys, "crowded-keys")
        minute_bucket = when(
            col("_crowded"), _truncate_to_minute(time_micros)
        ).otherwise(_OPEN_END_MICROS)
        bucketed = skew_safe_join(df, hot_keys, key, "left").withColumn(
            "_minute", minute_bucket
        )
        minutes = (
            bucketed.filter("_crowded")
            .select(key, col("_minute").alias("_at"))
            .dropna()
        )
        with ScratchSpace(df.sparkSession, "cuts") as scratch:
            hot_intervals = materialize(
                _build_hot_key_intervals(
                    skew_safe_join(valid_versions, hot_keys, key, "left_semi"),
                    minutes,
                    key,
                    scratch,
                ),
                "pieces",
            )
        intervals = hot_intervals.unionByName(
            _build_cold_key_intervals(
                skew_safe_join(valid_versions, hot_keys, key, "left_anti"), key
            )
        )

    bucketed, intervals = (
        side.withColumn("_place", xxhash64(key, "_minute"))
        for side in (bucketed, intervals)
    )
    salting = Salting.of(bucketed, "_place", rows_per_salt)
    in_interval = (col("_at") <= time_micros) & (time_micros < col("_until"))
    joined = skew_safe_join(
        salting.deal(bucketed, row_id),
        salting.copy(intervals),
        [key, "_minute", SALT],
        "left",
        in_interval,
    )
    return joined.select(*df.columns, "value")


def _build_cold_key_intervals(versions: DataFrame, key: str) -> DataFrame:
    """Build intervals for cold keys, without minute buckets. The hot key threshold bounds the collected arrays."""
    version_lists = versions.groupBy(key).agg(
        collect_list(struct("rank", "start", "end", "value")).alias("versions")
    )
    boundary = col("_at")
    active_versions = F.filter(
        "versions",
        lambda version: (version["start"] <= boundary) & (boundary < version["end"]),
    )
    return (
        version_lists.withColumn(
            "cuts", array_sort(array_union("versions.start", "versions.end"))
        )
        .select("*", posexplode("cuts").alias("position", "_at"))
        .filter(boundary < _OPEN_END_MICROS)
        .select(
            key,
            lit(_OPEN_END_MICROS).alias("_minute"),
            "_at",
            get("cuts", col("position") + 1).alias("_until"),
            array_max(active_versions)["value"].alias("value"),
        )
    )


def _build_hot_key_intervals(
    versions: DataFrame, minutes: DataFrame, key: str, scratch: ScratchSpace
) -> DataFrame:
    """Split each key's timeline at ``minutes`` and at every version start and end, then resolve interval values."""
    endpoints = versions.select(
        key, "rank", explode(array("start", "end")).alias("_at")
    )
    boundaries = scratch.save(
        with_places(
            endpoints.drop("rank").unionByName(minutes).distinct(),
            key,
            ["_at"],
            scratch,
        )
    )
    ranges = (
        skew_safe_join(endpoints, boundaries, [key, "_at"])
        .groupBy(key, "rank")
        .agg(F.min("place").alias("from_place"), F.max("place").alias("to_place"))
    )
    next_boundary = lead("_at", default=_OPEN_END_MICROS).over(
        Window.partitionBy(key, "_minute").orderBy("_at")
    )
    intervals = _max_rank_per_boundary(boundaries, ranges, key).withColumn(
        "_minute", _truncate_to_minute(col("_at"))
    )
    return skew_safe_join(
        intervals.withColumn("_until", next_boundary),
        versions.select("rank", "value"),
        "rank",
    ).drop("rank")


def _max_rank_per_boundary(
    boundaries: DataFrame, ranges: DataFrame, key: str
) -> DataFrame:
    """Return the highest rank among the ranges that contain each boundary's position.

    Each range is covered by O(log n) aligned blocks of 1, 2, 4, ... positions. A position falls in one block of each
    size, so an equi-join on blocks finds its ranges regardless of how much they overlap.
    """

    def explode_levels(length: Column) -> Column:
        return explode(sequence(lit(0), F.length(F.bin(length)) - 1))

    def block_index(position: Column) -> Column:
        return call_function("shiftright", position, col("level"))

    first_block = block_index(col("from_place") - 1) + 1
    last_block = block_index(col("to_place")) - 1
    block_ranks = (
        ranges.withColumn("level", explode_levels(col("to_place") - col("from_place")))
        .filter(first_block <= last_block)
        .withColumn("block", explode(array(first_block, last_block)))
        .groupBy(key, "level", "block")
        .agg(F.max("rank").alias("rank"))
    )
    probes = boundaries.withColumn("level", explode_levels(col("places"))).withColumn(
        "block", block_index(col("place"))
    )
    joined = skew_safe_join(probes, block_ranks, [key, "level", "block"], "left")
    return joined.groupBy(key, "_at").agg(F.max("rank").alias("rank"))


def _truncate_to_minute(micros: Column) -> Column:
    return micros - pmod(micros, _MICROS_PER_MINUTE)
