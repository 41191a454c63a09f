"""Approximate distinct actor counts using sketches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from forgelake.functions.events import is_human
from forgelake.functions.time import month_start, week_start
from forgelake.model.dimensions import get_current_attribute
from forgelake.operators.ranking import with_places
from forgelake.operators.skew import skew_safe_join
from forgelake.storage.schema import TableSpec
from forgelake.storage.scratch import ScratchSpace, materialize
from forgelake.storage.warehouse import Warehouse

# Log2 of the sketch sizes. HLL gives a standard error of 0.8% in 16 KiB; theta gives 0.6% in about 512 KiB.
_HLL_LG_CONFIG_K = 14
_THETA_LG_NOM_ENTRIES = 15

DAILY_ACTOR_SKETCHES = TableSpec(
    "gold",
    "daily_actor_sketches",
    {"event_date": "date", "events": "bigint", "actors": "binary"},
    required=("event_date", "actors"),
)


def rebuild_daily_sketches(
    warehouse: Warehouse,
    events: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> None:
    """Write the human event count and a HyperLogLog sketch of human actors for each day.

    Existing rows before ``start`` or after ``end`` are preserved, so a daily run scans only its own dates.
    """
    event_date = col("event_date")
    in_range = event_date.between(start or event_date, end or event_date)
    daily_sketches = (
        events.filter(in_range & is_human())
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("actor_id", _HLL_LG_CONFIG_K).alias("actors"),
        )
    )
    table = warehouse.table(DAILY_ACTOR_SKETCHES)
    table.replace(table.read().filter(~in_range).unionByName(daily_sketches))


def active_actors(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active actors from daily sketches, which merge unlike distinct counts."""
    event_date = col("event_date")
    starts = {
        "day": event_date,
        "week": week_start(event_date),
        "month": month_start(event_date),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return (
        daily_sketches.select(inline(array(*periods)), "events", "actors")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("actors")).alias("actors_estimate"),
        )
    )


def language_overlap(events: DataFrame, repo_versions: DataFrame) -> DataFrame:
    """For each pair of languages, estimate the number of human actors active in either and in both.

    Each language is aggregated into one theta sketch, which supports both union and intersection. Only the sketches
    are joined, so the number of pairs depends on the number of languages, not on the number of actors or events.
    """
    repo_actors = events.filter(is_human()).select("repo_id", "actor_id").distinct()
    sketches = (
        skew_safe_join(
            repo_actors, get_current_attribute(repo_versions, "language"), "repo_id"
        )
        .groupBy("language")
        .agg(theta_sketch_agg("actor_id", _THETA_LG_NOM_ENTRIES).alias("sketch"))
    )
    with ScratchSpace(events.sparkSession, "languages") as scratch:
        ranked = with_places(
            scratch.save(sketches).withColumn("all", lit(0)),
            "all",
            ["language"],
            scratch,
        )
        sketches = materialize(
            ranked.select("place", "language", "sketch"), "audiences"
        )
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _THETA_LG_NOM_ENTRIES)
    )
    overlap_size = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b"))
    return (
        sketches.filter(col("place") > 0)
        .select(
            explode(sequence(lit(0), col("place") - 1)).alias("a"),
            col("place").alias("b"),
        )
        .repartition(num_partitions, "a")
        .join(sketches.toDF("a", "language_a", "sketch_a"), "a")
        .join(sketches.toDF("b", "language_b", "sketch_b"), "b")
        .withColumn("either_estimate", union_size)
        .select(
            "language_a",
            "language_b",
            "either_estimate",
            least(overlap_size, "either_estimate").alias("both_estimate"),
        )
    )
