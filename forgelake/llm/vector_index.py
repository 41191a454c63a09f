"""An inverted index of vectors for cosine search, with balanced posting lists.

Centroids are kept in memory and postings in a table. Vectors near a cluster boundary are replicated to neighboring
clusters (Chen et al., "SPANN: highly-efficient billion-scale approximate nearest neighbor search", 2021).
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    forall,
    mode,
    pmod,
    struct,
    xxhash64,
)

from forgelake.llm.centroid_graph import CentroidGraph, normalize_vectors
from forgelake.llm.inputs import sample_by_hash
from forgelake.llm.tasks import (
    ScratchTables,
    checkpoint_result,
    map_partitions,
    repartition_for_compute,
)
from forgelake.operators.skew import skew_safe_join

BEAM_WIDTH = 32
SEARCH_BATCH_SIZE = 512
_BLOCK_VALUES = 1 << 16


@dataclass(frozen=True)
class VectorIndex:
    """An index over all valid rows of a vector table.

    Attributes:
        graph: The centroids, one per posting list.
        homes: The number of distinct vectors nearest to each list's centroid.
        postings: Size-bounded blocks with the ``list``, its ``ids`` and their flattened ``vectors``.
        vectors: Each distinct ``embedding`` with its smallest ``vec_id``. Only these appear in posting lists.
        copies: The ``vec_id`` of each duplicate, with that smallest id as its ``original``.
    """

    graph: CentroidGraph
    homes: np.ndarray
    postings: DataFrame
    vectors: DataFrame
    copies: DataFrame

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return self.graph.centroids.shape[1]


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, non-zero vector."""
    is_float = dict(rows.dtypes)["embedding"] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float else "array<double>")
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    vectors = rows.select(col("vec_id").cast("long"), embedding)
    return vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def build_index(
    rows: DataFrame,
    list_size: int = 64,
    replicas: int = 4,
    closure: float = 1.3,
    sample_values: int = 1 << 23,
    seed: int = 0,
) -> VectorIndex:
    """Index ``vec_id`` and ``embedding``; other columns are ignored.

    Rows are dropped if the id or vector is null, or if the vector is zero, has a null or non-finite component, or
    differs from the most common length. Duplicate rows count once. An empty input gives an index with no matches.

    Args:
        list_size: The target number of distinct vectors per cluster. Clusters grow larger once their count reaches
            the cap of one per four sampled vectors.
        replicas: The maximum number of posting lists per vector.
        closure: Vectors are assigned to centroids within this multiple of the squared distance to the nearest one.
        sample_values: The maximum size of the sample used to fit the centroids, as vectors times dimensions.
    """
    valid_rows = filter_valid_vectors(rows)
    dimensions = (
        valid_rows.agg(mode(F.size("embedding"), deterministic=True)).first()[0] or 1
    )
    valid_rows = valid_rows.filter(F.size("embedding") == dimensions)
    deduplicated = valid_rows.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("rows")
    )
    deduplicated = checkpoint_result(deduplicated, "vectors")
    originals = deduplicated.filter("rows > 1").select(
        "embedding", col("vec_id").alias("original")
    )
    duplicates = (
        skew_safe_join(valid_rows, originals, "embedding")
        .filter("vec_id > original")
        .select("vec_id", "original")
        .distinct()
    )
    vectors = deduplicated.select("vec_id", "embedding")
    count = deduplicated.count()

    sample = _sample_vectors(
        vectors, count, dimensions, max(1, sample_values // dimensions)
    )
    graph = CentroidGraph.fit(
        sample, max(1, min(math.ceil(count / list_size), len(sample) // 4)), seed
    )
    assign_lists = functools.partial(_assign_to_lists, graph, replicas, closure)
    with ScratchTables(rows.sparkSession, "postings") as scratch:
        assignments = scratch.save(
            map_partitions(
                repartition_for_compute(vectors),
                assign_lists,
                list_assignment_schema(vectors),
            )
        )
        cluster_sizes = np.zeros(len(graph), np.int64)
        for list_id, size in assignments.groupBy(col("lists")[0]).count().collect():
            cluster_sizes[list_id] = size
        postings = checkpoint_result(
            group_into_blocks(assignments, dimensions), "postings"
        )
    return VectorIndex(
        graph,
        cluster_sizes,
        postings,
        vectors,
        checkpoint_result(duplicates, "vectors"),
    )


def list_assignment_schema(vectors: DataFrame) -> str:
    """Return the schema for vectors with their posting list assignments."""
    return (
        f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}, lists array<int>"
    )


def group_into_blocks(assignments: DataFrame, dimensions: int) -> DataFrame:
    """Group vectors by posting list, splitting long lists by hash. Only one count per centroid is broadcast."""
    entries = assignments.select("vec_id", "embedding", explode("lists").alias("list"))
    block_size = min(2_048, max(64, _BLOCK_VALUES // dimensions))
    block_counts = entries.groupBy("list").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    grouped = entries.join(broadcast(block_counts), "list").groupBy(
        "list", pmod(xxhash64("vec_id"), "blocks")
    )
    blocks = grouped.agg(collect_list(struct("vec_id", "embedding")).alias("rows"))
    return blocks.select(
        "list",
        col("rows.vec_id").alias("ids"),
        flatten("rows.embedding").alias("vectors"),
    )


def _sample_vectors(
    vectors: DataFrame, count: int, dimensions: int, sample_size: int
) -> np.ndarray:
    if not count:
        return np.ones((1, dimensions), np.float32)
    sample = sample_by_hash(vectors, "vec_id", sample_size).toArrow()["embedding"]
    chunks = (
        chunk.flatten().to_numpy().reshape(-1, dimensions) for chunk in sample.chunks
    )
    return np.concatenate(
        [normalize_vectors(chunk).astype(np.float32) for chunk in chunks]
    )


def _assign_to_lists(
    graph: CentroidGraph, replicas: int, closure: float, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Assign vectors to posting lists, skipping centroids closer to an already selected one than to the vector."""
    for batch in batched(rows, SEARCH_BATCH_SIZE):
        candidates, distances = graph.search(
            normalize_vectors(np.array([vector for _, vector in batch])), BEAM_WIDTH
        )
        candidates, distances = (
            candidates[:, : 4 * replicas],
            distances[:, : 4 * replicas],
        )
        pairwise_distances = 2 - 2 * graph.centroids[candidates] @ graph.centroids[
            candidates
        ].transpose(0, 2, 1)
        selected = distances <= max(1, closure) * distances[:, :1]
        for rank in range(1, candidates.shape[1]):
            is_redundant = (
                selected[:, :rank]
                & (pairwise_distances[:, rank, :rank] < distances[:, rank, None])
            ).any(axis=1)
            selected[:, rank] &= ~is_redundant & (
                selected[:, :rank].sum(axis=1) < replicas
            )
        yield from (
            (*row, list_ids[mask].astype(np.int32))
            for row, list_ids, mask in zip(batch, candidates, selected, strict=True)
        )
