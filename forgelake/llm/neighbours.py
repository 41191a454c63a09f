"""Nearest neighbours by cosine in a ``VectorIndex``.

A query opens the lists whose centroids lie within a ratio of the distance of its nearest, however many those are. So
an easy query reads little and a hard one much. No ratio suits all data: it is set by measuring recall against brute
force on a sample of the queries.
"""

import functools
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    row_number,
    xxhash64,
)
from pyspark.sql.window import Window

from forgelake.llm.centroid_graph import CentroidGraph, normalize_vectors
from forgelake.llm.tasks import (
    checkpoint_result,
    map_batches,
    map_partitions,
    repartition_for_compute,
    iter_tuples,
)
from forgelake.llm.vector_index import (
    BEAM_WIDTH,
    SEARCH_BATCH_SIZE,
    VectorIndex,
    group_into_blocks,
    list_assignment_schema,
    filter_valid_vectors,
)
from forgelake.operators.skew import skew_safe_join

_SCORED_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_ROWS_AT_ONCE, _PENDING_PAIRS = 2_048, 1 << 20
# Keeps the ratio finite for a query that sits on a centroid.
_MIN_DISTANCE = 1e-3
_ROUNDING_TOLERANCE = 1e-12


class _Block(NamedTuple):
    ids: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, ids: Iterable[int], values: Iterable) -> "_Block":
        ids = np.asarray(ids, np.int64)
        return cls(ids, normalize_vectors(np.reshape(values, (len(ids), -1))))


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    ratio: float | None = None,
) -> DataFrame:
    """Each query's ``k`` nearest rows found, or all if fewer: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``vec_id`` and ``embedding``. A query never finds its own id. The score is the exact cosine in
    double precision, and ties go to the lower id. A query that the index would not take has no result, and rows that
    share an id are one query. A ``ratio`` of squared distances, if given, saves measuring it for ``recall``.
    """
    ratio = ratio or tune_probe_ratio(index, queries, k, recall)
    asked = _prepare_queries(index, queries)
    probe = functools.partial(_probe_lists, index.graph, index.homes, ratio, k + 1)
    probes = checkpoint_result(
        map_partitions(
            repartition_for_compute(asked), probe, list_assignment_schema(asked)
        ),
        "probes",
    )
    tiles = skew_safe_join(
        group_into_blocks(probes, index.dimensions).toDF(
            "list", "query_ids", "queries"
        ),
        index.postings,
        "list",
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _select_top_pairs(
            (
                (_Block.of(*row[:2]), _Block.of(*row[2:]))
                for row in iter_tuples(batches)
            ),
            k + 1,
        )

    return _rank_neighbours(
        index,
        map_batches(
            tiles.select("query_ids", "queries", "ids", "vectors"),
            search,
            _SCORED_PAIR_SCHEMA,
        ),
        k,
    )


def find_exact_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 5, most_queries: int = 400
) -> DataFrame:
    """The same by brute force, in one scan of all vectors, for a sample of at most ``most_queries`` of the queries."""
    sample = (
        _prepare_queries(index, queries)
        .orderBy(xxhash64("vec_id"), "vec_id")
        .limit(most_queries)
        .collect()
    )
    blocks = [_Block.of(*zip(*sample))] if sample else []

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = (
            _Block.of(*zip(*rows))
            for rows in batched(iter_tuples(batches), _ROWS_AT_ONCE)
        )
        return _select_top_pairs(
            ((asked, block) for block in stored for asked in blocks), k + 1
        )

    return _rank_neighbours(
        index, map_batches(index.vectors, search, _SCORED_PAIR_SCHEMA), k
    )


def tune_probe_ratio(
    index: VectorIndex, queries: DataFrame, k: int, recall: float
) -> float:
    """The least ratio at which sampled queries open a list of that share of their true neighbours."""
    true = find_exact_neighbours(index, queries, k).join(index.copies, "vec_id", "left")
    wanted = true.select(
        "query_id", "rank", coalesce("original", "vec_id").alias("vec_id")
    )
    posted = index.postings.select("list", explode("ids").alias("vec_id")).join(
        broadcast(wanted), "vec_id"
    )
    lists = posted.groupBy("query_id", "rank").agg(collect_list("list").alias("lists"))
    pairs = (
        _prepare_queries(index, queries)
        .toDF("query_id", "query")
        .join(broadcast(lists), "query_id")
    )
    needed = []
    for _, query, neighbours in (
        pairs.groupBy("query_id", "query").agg(collect_list("lists")).collect()
    ):
        distances = (
            2 - 2 * index.graph.centroids @ normalize_vectors(np.array([query]))[0]
        )
        needed += [
            distances[lists].min() / max(distances.min(), _MIN_DISTANCE)
            for lists in neighbours
        ]
    return 1.0001 * max(1.0, float(np.quantile(needed or [1], recall, method="higher")))


def _prepare_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    return (
        filter_valid_vectors(queries)
        .filter(F.size("embedding") == index.dimensions)
        .distinct()
    )


def _probe_lists(
    graph: CentroidGraph,
    homes: np.ndarray,
    ratio: float,
    fewest: int,
    rows: Iterator[tuple],
) -> Iterator[tuple]:
    """Widen a query's beam until it reaches past the ratio, and past the lists that hold its ``fewest`` vectors."""
    for batch in batched(rows, SEARCH_BATCH_SIZE):
        beam = BEAM_WIDTH
        while batch:
            found, distances = graph.search(
                normalize_vectors(np.array([vector for _, vector in batch])), beam
            )
            opened = distances <= ratio * np.maximum(distances[:, :1], _MIN_DISTANCE)
            opened |= np.cumsum(homes[found], axis=1) - homes[found] < fewest
            done = ~opened[:, -1] | (beam >= len(graph))
            yield from (
                (*batch[row], found[row, opened[row]].astype(np.int32))
                for row in np.flatnonzero(done)
            )
            batch, beam = [batch[row] for row in np.flatnonzero(~done)], graph.wider(
                beam
            )


def _select_top_pairs(
    tiles: Iterable[tuple[_Block, _Block]], count: int
) -> Iterator[pa.RecordBatch]:
    """Each query's ``count`` best pairs in a task's tiles, merged before they are shuffled."""
    pending, size = [], 0
    for asked, stored in tiles:
        pending.append(_score_tile(asked, stored, count))
        size += len(pending[-1][0])
        if size >= _PENDING_PAIRS:
            yield _merge_top_pairs(pending, count)
            pending, size = [], 0
    if pending:
        yield _merge_top_pairs(pending, count)


def _score_tile(asked: _Block, stored: _Block, count: int) -> tuple[np.ndarray, ...]:
    """A matrix product picks the pairs. They are scored again one by one, so that no score depends on its tile."""
    cosines = asked.units @ stored.units.T
    place = max(0, len(stored.ids) - count)
    rows, columns = np.nonzero(
        cosines >= np.partition(cosines, place)[:, place, None] - _ROUNDING_TOLERANCE
    )
    parts = (slice(at, at + _ROWS_AT_ONCE) for at in range(0, len(rows), _ROWS_AT_ONCE))
    scores = np.concatenate(
        [
            (asked.units[rows[part]] * stored.units[columns[part]]).sum(axis=1)
            for part in parts
        ]
    )
    return asked.ids[rows], stored.ids[columns], scores


def _merge_top_pairs(parts: list[tuple[np.ndarray, ...]], count: int) -> pa.RecordBatch:
    queries, ids, scores = map(np.concatenate, zip(*parts))
    order = np.lexsort((ids, -scores, queries))
    order = order[
        np.append(True, (np.diff(queries[order]) != 0) | (np.diff(ids[order]) != 0))
    ]
    best = order[
        np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) < count
    ]
    return pa.record_batch(
        {"query_id": queries[best], "vec_id": ids[best], "score": scores[best]}
    )


def _rank_neighbours(index: VectorIndex, pairs: DataFrame, k: int) -> DataFrame:
    """From distinct vectors back to rows. As ties go by id, only a vector's first ``k`` copies can be found."""

    def best(rows: DataFrame, count: int) -> DataFrame:
        distinct = rows.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return distinct.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= count)

    numbered = index.copies.withColumn(
        "place", row_number().over(Window.partitionBy("original").orderBy("vec_id"))
    )
    first_copies = (
        numbered.filter(col("place") <= k)
        .groupBy("original")
        .agg(collect_list("vec_id"))
    )
    vectors = skew_safe_join(
        best(pairs, k + 1), first_copies.toDF("vec_id", "copies"), "vec_id", "left"
    )
    rows = vectors.withColumn(
        "vec_id", explode(array_append(coalesce("copies", array()), col("vec_id")))
    )
    return best(rows.filter("vec_id != query_id"), k)
