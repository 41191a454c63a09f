"""Top-k set similarity search over hubs: members of so many items that enumerating all pairs is too expensive.

Hubs are sorted globally, rarest first. A pair of items is generated only at its first shared hub, so its hub overlap
cannot exceed the number of hubs either item has from that position on. This gives an upper bound on similarity before
the pair is compared. An item that already has close neighbours therefore probes only a few of its hubs (prefix
filtering), and only for candidates of a suitable size (Xiao, Wang, Lin and Shang, "Top-k set similarity joins", 2009).
The remaining candidates are compared block by block as bitsets, and only each item's top matches per block are emitted.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from forgelake.functions.numbers import total
from forgelake.operators.ranking import top_per_key, with_places
from forgelake.operators.skew import Salting, skew_safe_join
from forgelake.storage.scratch import ScratchSpace

_WORD_BITS = 63
# Each hub's items are bucketed into cells for probing. Item sizes within a cell differ by less than this factor.
_CELL_RATIO = 4.0
_BLOCK_ITEMS = 1_024
_FLOAT_TOLERANCE = 1e-12
_PROFILE_KEYS = ["digest", "size"]
_OTHER_SIDE_ALIASES = {"item": "other", "size": "other_size", "bits": "other_bits"}


def top_k_by_similarity(pairs: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Return the top ``k`` pairs per key by Jaccard ``similarity``, breaking ties by the lowest ``other``."""
    scored = pairs.withColumn(
        "similarity", _jaccard_similarity(col("shared"), col("other_size"))
    )
    return top_per_key(scored, keys, [desc("similarity"), "other"], k)


class HubIndex:
    """Index of the hubs in a materialized memberships DataFrame, valid for the lifetime of ``scratch``.

    Attributes:
        count: The number of hubs.
        ordinary: The memberships of non-hub members.
        items: Each ``item`` with its ``size``, its number of ``hubs``, and a 128-bit ``digest`` of its hub set.
    """

    def __init__(
        self, memberships: DataFrame, degree_threshold: int, scratch: ScratchSpace
    ):
        self._scratch = scratch
        hubs = scratch.save(
            memberships.groupBy("member")
            .count()
            .filter(col("count") > degree_threshold)
        )
        self.count = hubs.count()
        self.ordinary = skew_safe_join(memberships, hubs, "member", "left_anti")
        digest = array(
            *(
                bit_xor(when(col("count") > 0, xxhash64(lit(seed), "member")))
                for seed in (1, 2)
            )
        )
        aggregates = (
            count("*").alias("size"),
            count("count").alias("hubs"),
            digest.alias("digest"),
        )
        self.items = scratch.save(
            skew_safe_join(memberships, hubs, "member", "left")
            .groupBy("item")
            .agg(*aggregates)
        )
        self._words = (
            scratch.save(self._as_bits(memberships, hubs)) if self.count else None
        )

    def add_shared(self, pairs: DataFrame) -> DataFrame:
        """Add the number of common hubs to ``shared`` for distinct pairs. Cost scales with the hubs of ``item``."""
        if not self.count:
            return pairs
        pairs_with_bits = skew_safe_join(
            pairs, self._words.select("item", "word", "bits"), "item", "left"
        )
        other_words = self._words.select("item", "word", "bits").withColumnsRenamed(
            _OTHER_SIDE_ALIASES
        )
        grouped = skew_safe_join(
            pairs_with_bits, other_words, ["other", "word"], "left"
        ).groupBy(*pairs.columns)
        hub_overlap = grouped.agg(
            total(bit_count(col("bits").bitwiseAND(col("other_bits")))).alias("common")
        )
        return hub_overlap.withColumn("shared", col("shared") + col("common")).drop(
            "common"
        )

    def best_partners(
        self, current_top_k: DataFrame, k: int, min_shared: int
    ) -> DataFrame:
        """Return all pairs that share only hubs and could displace one of an item's ``current_top_k`` matches.

        Considering hubs alone, items with the same profile (hub set and size) have the same matches, and among
        candidates with the same hub set, smaller ones are more similar. So only one item per profile is queried, and
        only the smallest items of each hub set are indexed. ``k + 1`` matches are kept, as an item may match itself.
        """
        thresholds = current_top_k.filter(col("place") == k).select(
            "item", col("similarity").alias("floor")
        )
        eligible = self.items.filter(col("hubs") >= min_shared)
        with_threshold = eligible.join(thresholds, "item", "left").fillna(
            {"floor": 0.0}
        )
        improvable_items = with_threshold.filter(
            _can_reach_threshold(col("hubs"), lit(0))
        )
        queries = improvable_items.groupBy(*_PROFILE_KEYS).agg(
            F.min("item").alias("item"), F.min("floor").alias("floor")
        )
        queries = self._scratch.save(queries)
        indexed_items = top_per_key(
            eligible, ["digest"], ["size", "item"], k + 1
        ).select("item", "size", "hubs")
        postings = self._scratch.save(self._per_hub(indexed_items))

        # Seed thresholds from each hub's items with the highest hub ratio, so items without non-hub matches get one too.
        seed_items = top_per_key(
            postings, ["hub"], [desc(col("hubs") / col("size")), "item"], k + 1
        )
        seed_items = seed_items.select("hub", "item", "size").withColumnsRenamed(
            _OTHER_SIDE_ALIASES
        )
        seed_pairs = (
            skew_safe_join(self._per_hub(queries), seed_items, "hub")
            .select("item", "size", "other", "other_size")
            .distinct()
        )
        seed_overlap = self.add_shared(seed_pairs.withColumn("shared", lit(0))).filter(
            col("shared") >= min_shared
        )
        seed_matches = top_k_by_similarity(seed_overlap, ["item"], k + 1)
        seeded_queries = queries.join(
            seed_matches.filter(col("place") > k).select("item", "similarity"),
            "item",
            "left",
        )
        bounded_queries = self._scratch.save(
            seeded_queries.select(
                "item", "size", greatest("floor", "similarity").alias("floor")
            )
        )

        candidates = self._candidates(
            self._per_hub(bounded_queries), postings, k + 1, min_shared
        )
        profile_matches = top_k_by_similarity(candidates, ["item"], k + 1).join(
            queries, ["item", "size"]
        )
        item_matches = skew_safe_join(
            improvable_items.select("item", *_PROFILE_KEYS),
            profile_matches.drop("item", "floor"),
            _PROFILE_KEYS,
        )
        return item_matches.filter(col("item") != col("other")).drop("digest")

    def _candidates(
        self, probes: DataFrame, postings: DataFrame, k: int, min_shared: int
    ) -> DataFrame:
        """Return each query item's top ``k`` pairs per block, pruning cells that cannot reach its ``floor``."""
        has_enough_hubs = col("rest") >= min_shared
        cell = struct("hub", floor(log(_CELL_RATIO, "size")).alias("band"))
        cell_postings = postings.filter(has_enough_hubs).withColumn("cell", cell)
        cell_bounds = cell_postings.groupBy("hub", "cell").agg(
            F.min("size").alias("least_size"), F.max("rest").alias("most_rest")
        )
        is_candidate_cell = _can_reach_threshold(
            least("rest", "most_rest"), col("least_size")
        )
        cell_probes = skew_safe_join(
            probes.filter(has_enough_hubs & _can_reach_threshold(col("rest"), lit(0))),
            cell_bounds,
            "hub",
            only_if=is_candidate_cell,
        )
        query_blocks = self._scratch.save(
            self._in_blocks(cell_probes, "askers", "floor")
        )
        candidate_blocks = self._in_blocks(
            skew_safe_join(
                cell_postings, query_blocks.select("cell").distinct(), "cell"
            ),
            "answerers",
        )
        block_pairs = Salting.of(query_blocks, "cell", rows_per_salt=1).join(
            query_blocks, candidate_blocks.drop("block"), spread_by="block"
        )
        item_type = dict(self.items.dtypes)["item"]
        schema = f"item {item_type}, size bigint, other {item_type}, other_size bigint, shared bigint"
        return block_pairs.select("cell.hub", "askers", "answerers").mapInArrow(
            _make_block_comparator(k, min_shared), schema
        )

    def _in_blocks(
        self, entries: DataFrame, output_col: str, *extra_cols: str
    ) -> DataFrame:
        """Collect each cell's items and their bitset ``words`` into arrays of about ``_BLOCK_ITEMS``."""
        words = self._words.groupBy("item").agg(
            collect_list(struct("word", "bits")).alias("words")
        )
        block_counts = entries.groupBy("cell").agg(
            ceil(count("*") / _BLOCK_ITEMS).alias("blocks")
        )
        with_block = skew_safe_join(entries, block_counts, "cell").withColumn(
            "block", pmod(xxhash64("item"), "blocks")
        )
        block_items = collect_list(struct("item", "size", "words", *extra_cols)).alias(
            output_col
        )
        return (
            skew_safe_join(with_block, words, "item")
            .groupBy("cell", "block")
            .agg(block_items)
        )

    def _as_bits(self, memberships: DataFrame, hubs: DataFrame) -> DataFrame:
        """Encode each item's hubs as a sparse bitset: ``bits`` per ``word``, plus the hub count in ``later`` words."""
        ranked_hubs = with_places(
            hubs.withColumn("all", lit(0)), "all", ["count", "member"], self._scratch
        )
        bit = call_function(
            "shiftleft", lit(1).cast("bigint"), (col("place") % _WORD_BITS).cast("int")
        )
        hub_bits = ranked_hubs.select(
            "member", floor(col("place") / _WORD_BITS).alias("word"), bit.alias("bit")
        )
        words = (
            skew_safe_join(memberships, hub_bits, "member")
            .groupBy("item", "word")
            .agg(bit_or("bit").alias("bits"))
        )
        suffix_count = F.sum(bit_count("bits")).over(
            Window.partitionBy("item").orderBy(desc("word"))
        )
        return words.withColumn("later", suffix_count - bit_count("bits"))

    def _per_hub(self, items: DataFrame) -> DataFrame:
        """Explode to one row per item and ``hub``, where ``rest`` counts the item's hubs at or after that position."""
        bit_masks = lit([1 << position for position in range(_WORD_BITS)])
        set_bit = explode(
            F.filter(bit_masks, lambda bit: col("bits").bitwiseAND(bit) != 0)
        )
        suffix_count = col("later") + bit_count(col("bits").bitwiseAND(-col("bit")))
        exploded = items.join(self._words, "item").withColumn("bit", set_bit)
        return exploded.withColumns(
            {"hub": struct("word", "bit"), "rest": suffix_count}
        )


def _make_block_comparator(
    k: int, min_shared: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that compares pairs of blocks.

    The helpers are nested so that they are pickled by value and executors do not need this library installed.
    """

    def unpack_block(block: pa.StructArray) -> list[np.ndarray]:
        words = block.field("words")
        columns = (
            block.field("item"),
            block.field("size"),
            words.value_parent_indices(),
            *words.flatten().flatten(),
        )
        return [column.to_numpy(zero_copy_only=False) for column in columns]

    def find_top_matches(
        hub: dict, queries: pa.StructArray, candidates: pa.StructArray
    ) -> dict[str, pa.Array | np.ndarray]:
        """Return each query item's top matches, omitting pairs that are handled at an earlier shared hub."""
        _, sizes, item_indices, words, bits = unpack_block(queries)
        other_items, other_sizes, other_item_indices, other_words, other_bits = (
            unpack_block(candidates)
        )
        shared = np.zeros((len(queries), len(candidates)), np.int64)
        shares_earlier_hub = np.zeros(shared.shape, bool)
        for word in np.intersect1d(words, other_words):
            mask = words == word
            other_mask = other_words == word
            pair_indices = np.ix_(item_indices[mask], other_item_indices[other_mask])
            common_bits = bits[mask, None] & other_bits[other_mask]
            shared[pair_indices] += np.bitwise_count(common_bits)
            if word <= hub["word"]:
                shares_earlier_hub[pair_indices] |= (
                    common_bits & (hub["bit"] - 1)
                    if word == hub["word"]
                    else common_bits
                ) != 0
        similarity = np.where(
            shared >= min_shared, shared / (sizes[:, None] + other_sizes - shared), -1
        )
        cutoff_index = max(0, len(candidates) - k)
        thresholds = np.maximum(
            np.partition(similarity, cutoff_index)[:, cutoff_index],
            queries.field("floor").to_numpy() - _FLOAT_TOLERANCE,
        )
        rows, columns = np.nonzero(similarity >= thresholds[:, None])
        order = np.lexsort((other_items[columns], -similarity[rows, columns], rows))
        top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        top_indices = top_indices[
            ~shares_earlier_hub[rows[top_indices], columns[top_indices]]
        ]
        rows = rows[top_indices]
        columns = columns[top_indices]
        return {
            "item": queries.field("item").take(rows),
            "size": sizes[rows],
            "other": candidates.field("item").take(columns),
            "other_size": other_sizes[columns],
            "shared": shared[rows, columns],
        }

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hub, queries, candidates in zip(*batch.columns, strict=True):
                yield pa.record_batch(
                    find_top_matches(hub.as_py(), queries.values, candidates.values)
                )

    return compare_blocks


def _jaccard_similarity(shared: Column, other_size: Column) -> Column:
    return shared / (col("size") + other_size - shared)


def _can_reach_threshold(max_shared: Column, min_other_size: Column) -> Column:
    return (
        _jaccard_similarity(max_shared, greatest(max_shared, min_other_size))
        >= col("floor") - _FLOAT_TOLERANCE
    )
