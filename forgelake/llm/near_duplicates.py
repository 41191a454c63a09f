"""Near-duplicate detection: circulant MinHash LSH generates candidate pairs, and exact Jaccard similarity verifies them.

Only the connected components are needed, so a bucket's pairs are never enumerated. Identical shingle sets are merged
first. Each document is then verified against its top two candidates, which resolves nearly every component. Later
passes compare only cross-component pairs in buckets that still span several components, until every candidate pair has
been checked. Buckets are split into tiles of bounded size, where parity sketches filter out dissimilar pairs with no
false negatives.

Two further steps avoid quadratic cost in hot buckets. Members with too many unique shingles are pruned, since they
cannot match anything in the bucket. Single-block passes are also repeated for as long as they merge its components.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.window import Window

from forgelake.llm import minhash
from forgelake.llm.inputs import select_text_bytes, exclude_docs
from forgelake.llm.tasks import (
    ScratchTables,
    checkpoint_result,
    map_partitions,
    map_rows,
)
from forgelake.operators.components import connected_components
from forgelake.operators.skew import skew_safe_join

_FIRST_TRIES, _GROWTH_OF_TRIES = 2, 12
_HOT_BUCKET_BLOCKS = 4
_SHINGLE_SET_KEY = ["doc_id", "digest"]
_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, buckets array<long>, sketch array<long>"


def find_near_duplicate_groups(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    miss_probability: float = 1e-7,
    block_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's lowest id) and ``kept`` for each input row.

    Two documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.
    Groups are the connected components of those matches. A text with fewer words forms a single shingle. Null and
    blank texts match nothing. Rows that share an id are treated as one document, which can match on any of its texts.
    Rows with a null id are dropped, and other columns are ignored.

    Args:
        miss_probability: LSH false negative rate for a pair at the threshold. It drops quickly at higher similarity.
        block_size: Bucket members per block; a task compares two blocks at a time. Does not affect the result.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"The similarity is a percentage above 0, not {percent}")
    texts = select_text_bytes(docs)
    build_signature = functools.partial(
        _build_signature_row,
        width,
        minhash.compute_num_bands(percent / 100, miss_probability),
        seed,
    )
    with ScratchTables(docs.sparkSession, "near-duplicates") as scratch:
        signatures = scratch.save(map_rows(texts, build_signature, _SIGNATURE_SCHEMA))
        exact_duplicates = scratch.save(_copies(signatures))
        unique_signatures = signatures.dropDuplicates(_SHINGLE_SET_KEY).join(
            exact_duplicates, _SHINGLE_SET_KEY, "left_anti"
        )
        members = scratch.save(_find_shared_buckets(unique_signatures))
        candidate_ids = members.select("doc_id").distinct()
        sketches = scratch.save(
            unique_signatures.join(candidate_ids, "doc_id").select(
                "doc_id", "n_shingles", "sketch"
            )
        )
        candidate_texts = scratch.save(texts.join(candidate_ids, "doc_id").distinct())

        hot_threshold = _HOT_BUCKET_BLOCKS * block_size
        if has_hot_buckets := not members.filter(col("size") > hot_threshold).isEmpty():
            members = scratch.save(
                _prune_hot_buckets(
                    members, candidate_texts, hot_threshold, percent, width
                )
            )

        linker = _Linker(exact_duplicates, candidate_texts, percent, width, scratch)
        for iteration in itertools.count():
            blocks = _build_single_block_tiles(
                linker.grouped(members), sketches, block_size, iteration
            )
            has_new_edges, _ = linker.try_partners(blocks, _FIRST_TRIES)
            if (
                not (has_hot_buckets and has_new_edges)
                or _compute_bucket_stats(linker.grouped(members))
                .filter(f"others > {hot_threshold}")
                .isEmpty()
            ):
                break
        max_candidates, has_more = _FIRST_TRIES, True
        while has_more:
            tiles, max_candidates = (
                _build_cross_group_tiles(linker.grouped(members), sketches, block_size),
                max_candidates * _GROWTH_OF_TRIES,
            )
            _, has_more = linker.try_partners(tiles, max_candidates)
        return checkpoint_result(
            _assign_component_ids(signatures, linker.groups), "near-duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Deduplicate ``docs``, keeping a single row with the lowest id from each near-duplicate group."""
    canonical_docs = exclude_docs(
        docs, find_near_duplicate_groups(docs, percent, width).filter("NOT kept")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return (
        canonical_docs.select(struct("*").alias("row"), row_number.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )


class _Linker:
    """Tracks the edges verified so far and their connected components, exposed as ``groups``."""

    def __init__(
        self,
        exact_duplicates: DataFrame,
        texts: DataFrame,
        percent: int,
        width: int,
        scratch: ScratchTables,
    ):
        self._links = exact_duplicates.select(
            col("doc_id").alias("node"), col("original").alias("neighbour")
        )
        self._bodies = texts
        self._percent = percent
        self._width = width
        self._steps = scratch
        self.groups: DataFrame | None = None

    def grouped(self, members: DataFrame) -> DataFrame:
        """Add each member's current ``component``."""
        if self.groups is None:
            return members.withColumn("component", col("doc_id"))
        return _with_component(members, self.groups)

    def try_partners(self, tiles: DataFrame, max_candidates: int) -> tuple[bool, bool]:
        """Verify each document's top candidates. Return whether any matched and whether unchecked candidates remain."""
        ranked = self._steps.save(
            _best_partners(tiles, self._percent, max_candidates + 1)
        )
        max_rank = ranked.agg(F.max("place")).first()[0] or 0
        has_new_edges = False
        if max_rank:
            candidates = ranked.filter(col("place") <= max_candidates)
            verified_edges = self._steps.save(
                _verify_pairs(candidates, self._bodies, self._percent, self._width)
            )
            self._links, has_new_edges = (
                self._links.union(verified_edges),
                not verified_edges.isEmpty(),
            )
        if has_new_edges or self.groups is None:
            self.groups = connected_components(self._links).withColumnRenamed(
                "node", "doc_id"
            )
        return has_new_edges, max_rank > max_candidates


def _build_signature_row(
    width: int, bands: int, seed: int, doc_id: int, text: bytes
) -> tuple:
    hashes = minhash.hash_shingles(text, width)
    if not len(hashes):
        return doc_id, 0, None, None, None
    fingerprints = (
        xxhash.xxh3_128_digest(hashes),
        minhash.compute_band_keys(hashes, bands, seed),
        minhash.build_parity_sketch(hashes),
    )
    return doc_id, len(hashes), *fingerprints


def _copies(signatures: DataFrame) -> DataFrame:
    """Find documents with the same shingle set as a lower id. ``original`` holds the lowest such id."""
    digests = signatures.filter(col("n_shingles") > 0).select("doc_id", "digest")
    originals = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    return skew_safe_join(digests, originals.filter("copies > 1"), "digest").filter(
        "doc_id > original"
    )


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    band_keys = signatures.select("doc_id", explode("buckets").alias("bucket"))
    return skew_safe_join(
        band_keys,
        band_keys.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"),
        "bucket",
    )


def _prune_hot_buckets(
    members: DataFrame, texts: DataFrame, hot_threshold: int, percent: int, width: int
) -> DataFrame:
    """Remove hot-bucket members that share too few shingles with all other hot-bucket texts combined.

    Such texts collide on a single common passage and would otherwise be compared pairwise without ever matching.
    """
    is_hot = col("size") > hot_threshold
    hot_texts = texts.join(members.filter(is_hot), "doc_id", "left_semi")

    def hash_document(doc_id: int, text: bytes) -> tuple:
        return doc_id, minhash.hash_shingles(text, width).view(np.int64)

    hashed_docs = map_rows(hot_texts, hash_document, "doc_id long, hashes array<long>")
    shingles = hashed_docs.select(
        "doc_id", size("hashes").alias("n_shingles"), explode("hashes").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*"), F.min("doc_id"), F.min("n_shingles")
    )
    unique_shingles = shingle_stats.toDF(
        "shingle", "holders", "doc_id", "n_shingles"
    ).filter("holders = 1")
    exceeds_unique_limit = 100 * col("count") > (100 - percent) * col("n_shingles")
    unmatchable_ids = (
        unique_shingles.groupBy("doc_id", "n_shingles")
        .count()
        .filter(exceeds_unique_limit)
        .select("doc_id")
    )
    single_text_ids = texts.groupBy("doc_id").count().filter("count = 1")
    retained_members = members.filter(is_hot).join(
        unmatchable_ids.join(single_text_ids, "doc_id"), "doc_id", "left_anti"
    )
    return members.filter(~is_hot).unionByName(retained_members)


def _assign_block(num_blocks: Column, salt: int = 0) -> Column:
    return pmod(xxhash64("doc_id", "bucket", lit(salt)), num_blocks)


def _collect_block_members(
    assignments: DataFrame, sketches: DataFrame, *block_cols: str
) -> DataFrame:
    """Collect the ``members`` and their sketches into one row per bucket and block."""
    members = collect_list(struct("doc_id", "component", "n_shingles", "sketch")).alias(
        "members"
    )
    return (
        skew_safe_join(assignments, sketches, "doc_id")
        .groupBy("bucket", *block_cols)
        .agg(members)
    )


def _build_single_block_tiles(
    members: DataFrame, sketches: DataFrame, block_size: int, salt: int
) -> DataFrame:
    """Build one tile per block. Each band and salt splits a large group differently, so its blocks still connect."""
    return _collect_block_members(
        members.withColumn(
            "block", _assign_block(ceil(col("size") / block_size), salt)
        ),
        sketches,
        "block",
    )


def _compute_bucket_stats(members: DataFrame) -> DataFrame:
    """Return each bucket's ``largest`` component with its member count, and the remaining member count, ``others``."""
    component_counts = members.groupBy("bucket", "component").count().groupBy("bucket")
    num_others = F.sum("count") - F.max("count")
    return component_counts.agg(
        F.max(struct("count", "component")).alias("largest"), num_others.alias("others")
    )


def _build_cross_group_tiles(
    members: DataFrame, sketches: DataFrame, block_size: int
) -> DataFrame:
    """Build two-block tiles covering every cross-component pair, skipping pairs within the largest component."""
    mixed_buckets = skew_safe_join(
        members, _compute_bucket_stats(members).filter("others > 0"), "bucket"
    )
    num_minor_blocks = ceil(col("others") / block_size)
    num_major_blocks = ceil(col("largest.count") / block_size)
    in_largest = col("component") == col("largest.component")
    block_id = when(
        in_largest, num_minor_blocks + _assign_block(num_major_blocks)
    ).otherwise(_assign_block(num_minor_blocks))
    assignments = mixed_buckets.withColumns(
        {
            "own": block_id,
            "meets": when(in_largest, num_minor_blocks).otherwise(
                num_minor_blocks + num_major_blocks
            ),
        }
    )
    other_block_id = explode(
        array_remove(sequence(lit(0), col("meets") - 1), col("own"))
    )
    block_pairs = _collect_block_members(
        assignments, sketches, "own", "meets"
    ).withColumn("other", other_block_id)
    tiles = block_pairs.groupBy(
        "bucket", least("own", "other"), greatest("own", "other")
    )
    return tiles.agg(flatten(collect_list("members")).alias("members"))


def _best_partners(tiles: DataFrame, percent: int, count: int) -> DataFrame:
    """Return each document's top ``count`` candidates from other components, ranked by sketch distance in ``place``."""
    packed_sketches = flatten("members.sketch").alias("sketches")
    tile_arrays = tiles.select(
        "members.doc_id", "members.component", "members.n_shingles", packed_sketches
    )

    def generate_candidates(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            candidate
            for tile in rows
            for candidate in _find_candidate_pairs(percent, count, *tile)
        )

    candidates = map_partitions(
        tile_arrays,
        generate_candidates,
        "doc_id long, partner long, distance double",
        batch_rows=8_192,
    )
    pairs = candidates.groupBy("doc_id", "partner").agg(
        F.max("distance").alias("distance")
    )
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("distance", "partner")
    )
    return pairs.select("doc_id", "partner", rank.alias("place")).filter(
        col("place") <= count
    )


def _find_candidate_pairs(
    percent: int,
    count: int,
    ids: np.ndarray,
    components: np.ndarray,
    set_sizes: np.ndarray,
    packed_sketches: np.ndarray,
) -> Iterator[tuple]:
    sketch_lengths = list(map(minhash.sketch_words, set_sizes))
    num_words = min(sketch_lengths)
    if num_words < max(sketch_lengths):
        packed_sketches = np.array(
            [
                minhash.fold_sketch(sketch, num_words)
                for sketch in np.split(packed_sketches, np.cumsum(sketch_lengths[:-1]))
            ]
        )
    sketches = packed_sketches.view(np.uint64).reshape(len(ids), num_words)
    min_diffs = np.array(
        [
            np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64)
            for sketch in sketches
        ]
    )
    min_diffs = np.maximum(min_diffs, abs(set_sizes[:, None] - set_sizes))
    size_sums = set_sizes[:, None] + set_sizes
    is_candidate = ((100 + percent) * min_diffs <= (100 - percent) * size_sums) & (
        components[:, None] != components
    )
    left_idx, right_idx = np.nonzero(is_candidate)
    distances = min_diffs[is_candidate] / size_sums[is_candidate]
    top_idx = np.lexsort((ids[right_idx], distances, left_idx))[
        np.arange(len(left_idx)) - np.searchsorted(left_idx, left_idx) < count
    ]
    return zip(
        ids[left_idx[top_idx]].tolist(),
        ids[right_idx[top_idx]].tolist(),
        distances[top_idx].tolist(),
        strict=True,
    )


def _verify_pairs(
    candidates: DataFrame, texts: DataFrame, percent: int, width: int
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity over unhashed shingles meets the threshold."""
    id_cols = ("doc_id", "partner")
    pairs = candidates.select(
        least(*id_cols).alias("node"), greatest(*id_cols).alias("neighbour")
    ).distinct()
    for join_key in ("neighbour", "node"):
        pairs = skew_safe_join(
            pairs, texts.toDF(join_key, f"{join_key}_text"), join_key
        )

    def verify_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        get_shingles = functools.lru_cache(4)(minhash.shingles)
        for node, neighbour, *pair_texts in rows:
            left, right = (get_shingles(text, width) for text in pair_texts)
            overlap = len(left & right)
            if overlap and 100 * overlap >= percent * (
                len(left) + len(right) - overlap
            ):
                yield node, neighbour

    pairs_with_text = pairs.select("node", "neighbour", "node_text", "neighbour_text")
    return map_partitions(
        pairs_with_text, verify_partition, "node long, neighbour long"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )


def _assign_component_ids(signatures: DataFrame, components: DataFrame) -> DataFrame:
    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("least"))
    component_ids = skew_safe_join(components, min_ids, "component").select(
        "doc_id", col("least").alias("component")
    )
    assignments = _with_component(
        signatures.select("doc_id", "n_shingles"), component_ids
    ).withColumnRenamed("component", "component_id")
    return assignments.withColumn("kept", col("doc_id") == col("component_id"))
