"""Build a suffix array over many strings with Spark sorts, using the difference cover modulo 3 (DC3) algorithm.

Suffixes at positions not divisible by three form the sample. Their leading triples are sorted and replaced with
lexicographic names, and the resulting strings are sorted recursively. Any non-sample suffix and sample suffix both
reach already ranked sample suffixes within two symbols, which allows the non-sample suffixes to be merged in
(Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", 2006).

Every sort is range-partitioned with position as a tiebreaker, so equal suffixes cannot skew a single task.
"""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    floor,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.window import Window, WindowSpec

from forgelake.llm.tasks import ScratchTables, map_batches
from forgelake.operators.skew import skew_safe_join

_SUFFIX_KEY = ("string", "at")
_TRIPLE_COLUMNS = ("first", "second", "third")
_END_SENTINEL = -1


def build_suffix_array(
    symbols: DataFrame, depth: int, scratch: ScratchTables
) -> DataFrame:
    """Return the 0-based rank (``place``) of each suffix (``string``, ``at``), sorted by at least ``depth`` symbols.

    ``symbols`` has a non-negative ``symbol`` for each ``string`` and 0-based position ``at``. A suffix ends with its
    string and sorts before any suffix it is a prefix of. The recursion depth is logarithmic in ``depth``.
    """
    ranks = (
        _compute_rank_terms(symbols, 1, depth, scratch)
        .groupBy(*_SUFFIX_KEY)
        .agg(F.sum("term").alias("rank"))
    )
    return _count_preceding_rows(
        scratch.save(ranks), ["rank"], scratch, place=lit(True)
    )


def _compute_rank_terms(
    symbols: DataFrame, stride: int, depth: int, scratch: ScratchTables
) -> DataFrame:
    """Return rows whose ``term`` values sum to each suffix's rank, the number of suffixes that precede it.

    Only suffixes with the same first ``depth`` symbols may share a rank. Recursive calls need no reindexing: the
    symbols of a reduced string lie ``stride`` positions apart in the original string.
    """
    lead_columns = (
        lead("symbol", shift, _END_SENTINEL).over(_stride_window(stride)).alias(name)
        for shift, name in enumerate(_TRIPLE_COLUMNS)
    )
    triples = scratch.save(
        symbols.repartition("string").select(*_SUFFIX_KEY, *lead_columns)
    )
    if depth <= 3:
        return _count_preceding_rows(triples, _TRIPLE_COLUMNS, scratch, term=lit(True))
    sample = triples.filter(_phase(stride) != 0)
    sample_terms = _compute_rank_terms(
        _rank_triples(sample, scratch), 3 * stride, math.ceil(depth / 3), scratch
    )
    return sample_terms.union(_merge_terms(triples, sample_terms, stride, scratch))


def _rank_triples(sample: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Replace each triple with an order-preserving symbol."""
    distinct_triples = (
        sample.select(*_TRIPLE_COLUMNS).distinct().orderBy(*_TRIPLE_COLUMNS)
    )
    symbol_lookup = scratch.save(
        distinct_triples.withColumn("symbol", monotonically_increasing_id())
    )
    return skew_safe_join(sample, symbol_lookup, _TRIPLE_COLUMNS).select(
        *_SUFFIX_KEY, "symbol"
    )


def _merge_terms(
    triples: DataFrame, sample_terms: DataFrame, stride: int, scratch: ScratchTables
) -> DataFrame:
    """Sort the non-sample suffixes with each half of the sample, and count the preceding suffixes of the other kind.

    Comparisons with phase 1 use one symbol and the next rank. Those with phase 2 use two symbols and the next rank.
    """
    by_suffix = (
        triples.unionByName(sample_terms, allowMissingColumns=True)
        .repartition("string")
        .groupBy(*_SUFFIX_KEY)
    )
    ranked = by_suffix.agg(
        F.max("first").alias("first"),
        F.max("second").alias("second"),
        F.sum("term").alias("rank"),
    )
    next_ranks = {
        f"rank_{shift}": lead("rank", shift, _END_SENTINEL).over(_stride_window(stride))
        for shift in (1, 2)
    }
    phase, half = _phase(stride), col("half")
    halves = when(phase == 0, array(lit(1), lit(2))).otherwise(array(phase))
    sort_keys = {
        "second": when(half == 1, col("rank_1")).otherwise(col("second")),
        "third": when(half == 1, _END_SENTINEL).otherwise(col("rank_2")),
    }
    entries = (
        ranked.withColumns(next_ranks)
        .withColumn("half", explode(halves))
        .withColumns(sort_keys)
    )
    preceding_counts = _count_preceding_rows(
        scratch.save(entries.select(*_SUFFIX_KEY, "half", *_TRIPLE_COLUMNS)),
        ["half", *_TRIPLE_COLUMNS],
        scratch,
        carried=["half"],
        **{
            f"remaining_{sample_phase}": (half == sample_phase) & (phase == 0)
            for sample_phase in (1, 2)
        },
        **{f"sampled_{sample_phase}": phase == sample_phase for sample_phase in (1, 2)},
    )
    term = when(phase == 1, col("remaining_1")).when(phase == 2, col("remaining_2"))
    term = term.when(half == 1, col("remaining_1") + col("sampled_1")).otherwise(
        col("sampled_2")
    )
    return preceding_counts.select(*_SUFFIX_KEY, term.alias("term"))


def _count_preceding_rows(
    rows: DataFrame,
    sort_keys: Sequence[str],
    scratch: ScratchTables,
    carried: Sequence[str] = (),
    **conditions: Column,
) -> DataFrame:
    """Sort the rows globally and count, for each suffix, the preceding rows that meet each named condition.

    Running counts are computed per range partition. Only the totals, one row per partition, are collected and broadcast.
    """
    names = list(conditions)
    sorted_rows = rows.repartitionByRange(
        *sort_keys, *_SUFFIX_KEY
    ).sortWithinPartitions(*sort_keys, *_SUFFIX_KEY)
    flags = (
        condition.cast("long").alias(name) for name, condition in conditions.items()
    )
    flagged = sorted_rows.select(
        *_SUFFIX_KEY, *carried, *flags, spark_partition_id().alias("part")
    )

    def compute_prefix_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Replace the flags with exclusive prefix sums, then emit a totals row with a null ``string``."""
        totals, batch = dict.fromkeys(names, 0), None
        for batch in batches:
            for name in names:
                prefix_sums = np.cumsum(np.append(totals[name], batch[name].to_numpy()))
                totals[name] = prefix_sums[-1]
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, pa.array(prefix_sums[:-1])
                )
            yield batch
        if batch is not None:
            yield pa.RecordBatch.from_pylist(
                [{**batch[:1].to_pylist()[0], **totals, "string": None}], batch.schema
            )

    local_counts = scratch.save(
        map_batches(flagged, compute_prefix_sums, flagged.schema.toNullable())
    )
    totals = sorted(
        local_counts.filter("string IS NULL").select("part", *names).collect()
    )
    starts = {
        f"start_{name}": [0, *itertools.accumulate(row[name] for row in totals)][:-1]
        for name in names
    }
    columns = {"part": [row.part for row in totals], **starts}
    offsets = rows.sparkSession.createDataFrame(
        pa.table({name: pa.array(columns[name], "int64") for name in columns})
    )
    with_offsets = local_counts.filter("string IS NOT NULL").join(
        broadcast(offsets), "part"
    )
    return with_offsets.select(
        *_SUFFIX_KEY,
        *carried,
        *((col(name) + col(f"start_{name}")).alias(name) for name in names),
    )


def _stride_window(stride: int) -> WindowSpec:
    return Window.partitionBy("string", col("at") % stride).orderBy("at")


def _phase(stride: int) -> Column:
    return (floor(col("at") / stride) % 3).cast("int")
