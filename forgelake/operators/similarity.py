"""Exact top-k nearest neighbour search by Jaccard similarity of member sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from forgelake.operators.hubs import HubIndex, top_k_by_similarity
from forgelake.operators.ranking import top_per_key
from forgelake.operators.skew import skew_safe_join
from forgelake.storage.scratch import ScratchSpace, materialize

# A member that belongs to more than this many items is treated as a hub.
HUB_DEGREE_THRESHOLD = 256

_PAIR_COLUMNS = ("item", "size", "other", "other_size")


def nearest_by_overlap(
    memberships: DataFrame,
    count: int,
    min_shared: int,
    hub_degree: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return the ``count`` nearest neighbours of each ``item`` in distinct ``memberships`` (``item``, ``member``).

    Each row has ``item``, ``other``, the number of ``shared`` members (at least ``min_shared``), the Jaccard
    ``similarity``, and the rank in ``place``. Ties are broken by the lowest ``other``.

    Pairs are generated by a self-join on member, whose cost is quadratic in a member's number of items. To limit this,
    large groups of items with the same members are searched once, and only non-hub members are fully self-joined. The
    resulting matches give each item a similarity threshold, used to prune hub pairs before they are generated.
    """
    with ScratchSpace(memberships.sparkSession, "overlap") as scratch:
        memberships = scratch.save(memberships)
        representatives = scratch.save(
            _find_representatives(memberships, count, min_shared)
        )
        if representatives.isEmpty():
            return materialize(
                _find_nearest_neighbours(
                    memberships, count, min_shared, hub_degree, scratch
                ),
                "nearest",
            )
        pruned_memberships = scratch.save(
            skew_safe_join(memberships, representatives, "item", "left_anti")
        )
        neighbours = scratch.save(
            _find_nearest_neighbours(
                pruned_memberships, count, min_shared, hub_degree, scratch
            )
        )
        copied_neighbours = skew_safe_join(
            representatives,
            neighbours.withColumnRenamed("item", "stand_in"),
            "stand_in",
        ).drop("stand_in")
        return materialize(neighbours.unionByName(copied_neighbours), "nearest")


def _find_representatives(
    memberships: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """Map each ``item`` that the search can skip to a representative (``stand_in``) with identical neighbours.

    Items are equivalent if they have the same size and the same members, ignoring members unique to one item.
    Equivalent items are equally similar to any other item, and ties go to the lowest ones. Those after the first
    ``count`` are therefore never selected as a neighbour, and all have the same neighbours. Member sets are compared
    by a 128-bit digest.
    """
    degrees = memberships.groupBy("member").count()
    is_shared = col("count") > 1
    digest = array(
        *(bit_xor(when(is_shared, xxhash64(lit(seed), "member"))) for seed in (1, 2))
    )
    items = (
        skew_safe_join(memberships, degrees, "member")
        .groupBy("item")
        .agg(
            F.count("*").alias("size"),
            count_if(is_shared).alias("common"),
            digest.alias("digest"),
        )
        .filter(col("common") >= min_shared)
    )
    equivalence_keys = ["size", "common", "digest"]
    representatives = top_per_key(items, equivalence_keys, ["item"], count + 1).filter(
        col("place") > count
    )
    with_representative = skew_safe_join(
        items, representatives.withColumnRenamed("item", "stand_in"), equivalence_keys
    )
    return with_representative.filter(col("item") > col("stand_in")).select(
        "item", "stand_in"
    )


def _find_nearest_neighbours(
    memberships: DataFrame,
    count: int,
    min_shared: int,
    hub_degree: int,
    scratch: ScratchSpace,
) -> DataFrame:
    hub_index = HubIndex(memberships, hub_degree, scratch)
    pairs = _count_non_hub_overlap(
        hub_index.ordinary,
        hub_index.items.filter(col("size") >= min_shared),
        min_shared,
    )
    neighbours = top_k_by_similarity(
        _symmetrize_pairs(
            hub_index.add_shared(pairs).filter(col("shared") >= min_shared)
        ),
        ["item"],
        count,
    )
    if hub_index.count >= min_shared:
        neighbours = scratch.save(neighbours)
        candidates = neighbours.unionByName(
            hub_index.best_partners(neighbours, count, min_shared),
            allowMissingColumns=True,
        )
        neighbours = top_k_by_similarity(
            candidates.groupBy(*_PAIR_COLUMNS).agg(F.max("shared").alias("shared")),
            ["item"],
            count,
        )
    return neighbours.select("item", "other", "place", "shared", "similarity")


def _count_non_hub_overlap(
    non_hub_memberships: DataFrame, items: DataFrame, min_shared: int
) -> DataFrame:
    """Count ``shared`` non-hub members per unordered pair, dropping pairs unable to reach ``min_shared`` with hubs."""
    enriched = skew_safe_join(
        non_hub_memberships, items.select("item", "size", "hubs"), "item"
    ).select("member", "item", "size", "hubs")
    return (
        enriched.join(
            enriched.toDF("member", "other", "other_size", "other_hubs"), "member"
        )
        .filter(array("hubs", "item") < array("other_hubs", "other"))
        .groupBy(*_PAIR_COLUMNS, "hubs")
        .agg(F.count("*").alias("shared"))
        .filter(col("shared") + col("hubs") >= min_shared)
        .drop("hubs")
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    swapped_cols = (
        col(name).alias(alias)
        for name, alias in zip(
            _PAIR_COLUMNS[2:] + _PAIR_COLUMNS[:2], _PAIR_COLUMNS, strict=True
        )
    )
    return pairs.select(
        inline(array(struct(*_PAIR_COLUMNS), struct(*swapped_cols))), "shared"
    )
