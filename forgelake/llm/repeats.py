"""Exact substring deduplication: remove all long repeated substrings from a corpus using a distributed suffix array.

A byte-level suffix array would shuffle roughly 100 times the corpus size. The array is built over phrases instead (see
``phrases``), and only over runs of phrases that occur more than once, since unique phrases cannot be part of a repeat.

Adjacent suffixes are then compared. A window fully covered by their common phrases is a confirmed duplicate. If those
phrases cover its core but end inside the window, it is an edge window and is verified by hashing its bytes. Equal cores
are contiguous in the array, so any duplicate of an edge window has at least one copy that is also an edge window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    decode,
    encode,
    first,
    get,
    inline,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from forgelake.llm.difference_cover import build_suffix_array
from forgelake.llm.inputs import select_text_bytes
from forgelake.llm.phrases import PhraseParser
from forgelake.llm.ranges import ranges_to_mask, mask_to_ranges
from forgelake.llm.tasks import (
    ScratchTables,
    checkpoint_result,
    map_batches,
    map_partitions,
    map_rows,
)
from forgelake.operators.skew import skew_safe_join
from forgelake.session import temporary_settings

_WINDOWS_PER_ROW = 2_048
_WINDOW_ROWS_PER_BATCH = 32

# Rows contain full texts, and batches sent to Python are copied several times off-heap, where Spark cannot spill them.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

# A scan buffers one row group at a time. By default, Parquet does not check a row group's size until it has 100 rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Maps each byte to one character, so arbitrary bytes can be concatenated as strings.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def remove_repeats(docs: DataFrame, window: int = 400, depth: int = 9) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, ``end``), and the
    ``kept`` bytes, which may begin or end mid-character. Matches never cross document boundaries, but may occur within
    one document and overlap. All copies are removed, so duplicate texts of at least ``window`` bytes become empty.
    Nothing is removed from null, empty or shorter texts. Rows with a null ID are dropped; other columns are ignored.

    ``depth`` is the number of leading phrases used to sort suffixes. It does not affect the result: windows spanning
    more phrases are verified as edge windows.
    """
    parser = PhraseParser(window)
    texts = select_text_bytes(docs).withColumn("digest", unhex(sha2("text", 256)))
    with temporary_settings(docs.sparkSession, _SMALL_BATCH_CONF), ScratchTables(
        docs.sparkSession, "repeats"
    ) as scratch:
        parsed = scratch.save(_parse_phrases(texts, parser), **_SMALL_ROW_GROUP_OPTIONS)
        with ScratchTables(docs.sparkSession, "suffixes") as suffix_scratch:
            runs = suffix_scratch.save(_find_repeated_runs(parsed, parser))
            symbols = runs.select("string", posexplode("symbols").alias("at", "symbol"))
            matches = _compare_adjacent_suffixes(
                runs, build_suffix_array(symbols, depth, suffix_scratch), depth
            )
            classified = scratch.save(_classify_windows(parsed, matches, parser, depth))
        # Ranges are much smaller than texts, so use them as the hash join's build side and stream the texts unsorted.
        candidates = classified.filter(F.size("edges") > 0).hint("shuffle_hash")
        edges = candidates.join(texts, ["doc_id", "digest"]).select(
            "key", "text", "edges"
        )
        unique_windows = scratch.save(
            _find_unique_windows(
                scratch.save(edges, **_SMALL_ROW_GROUP_OPTIONS), window
            )
        )
        spans = checkpoint_result(
            _compute_repeated_spans(
                classified.join(unique_windows, "key", "left"), window
            ),
            "repeats",
        )

    return _remove_spans(
        skew_safe_join(texts, spans.hint("shuffle_hash"), "digest", "left")
    )


def _parse_phrases(texts: DataFrame, parser: PhraseParser) -> DataFrame:
    """Return a surrogate ``key``, the minimum ``doc_id`` and the phrases of each distinct text with a full window."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_texts = batch["text"].to_pylist()
            cuts = [parser.cuts(text) for text in batch_texts]
            symbols = pa.array(
                map(parser.symbols, batch_texts, cuts), pa.list_(pa.int64())
            )
            with_cuts = batch.drop_columns("text").append_column(
                "cuts", pa.array(cuts, pa.list_(pa.int32()))
            )
            yield with_cuts.append_column("symbols", symbols)

    eligible_texts = texts.filter(length("text") >= parser.window)
    parsed = map_batches(
        eligible_texts,
        parse_batches,
        "doc_id long, digest binary, cuts array<int>, symbols array<long>",
    )
    phrase_aggs = (first(name).alias(name) for name in ("cuts", "symbols"))
    distinct = parsed.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *phrase_aggs
    )
    return distinct.withColumn("key", monotonically_increasing_id())


def _find_repeated_runs(parsed: DataFrame, parser: PhraseParser) -> DataFrame:
    """Find the suffix array's input strings: maximal runs of repeated phrases long enough to form a window's core."""
    phrases = parsed.select(
        "key", posexplode("symbols").alias("index", "symbol")
    ).filter("index > 0")
    repeated = skew_safe_join(
        phrases,
        phrases.groupBy("symbol").count().filter("count > 1"),
        "symbol",
        "left_semi",
    )
    per_text = (
        repeated.groupBy("key")
        .agg(collect_list("index").alias("repeated"))
        .join(parsed, "key")
    )

    def split_into_runs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, cuts, symbols, indexes in rows:
            starts, ends = mask_to_ranges(
                np.bincount(indexes, minlength=len(symbols)) > 0
            )
            covers_core = cuts[starts - 1] + 1 < parser.cored_by(cuts, ends)
            for start, end in zip(
                starts[covers_core].tolist(), ends[covers_core].tolist(), strict=True
            ):
                yield key, start, int(symbols[start - 1]), symbols[start:end].copy()

    run_inputs = per_text.select("key", "cuts", "symbols", "repeated")
    runs = map_partitions(
        run_inputs,
        split_into_runs,
        "key long, first int, before long, symbols array<long>",
    )
    return runs.withColumn("string", monotonically_increasing_id())


def _compare_adjacent_suffixes(
    runs: DataFrame, suffix_array: DataFrame, depth: int
) -> DataFrame:
    """Compare each suffix with both neighbours: common prefix length (``shared``) and preceding phrase equality."""
    offset = col("at")
    suffixes = runs.select("*", posexplode("symbols").alias("at", "symbol")).select(
        "string",
        "at",
        struct("key", (col("first") + offset).alias("index")).alias("cut"),
        when(offset == 0, col("before"))
        .otherwise(get("symbols", offset - 1))
        .alias("before"),
        F.slice("symbols", offset + 1, depth).alias("prefix"),
    )
    ranked = suffixes.join(suffix_array, ["string", "at"]).select(
        "place", struct("cut", "before", "prefix").alias("own")
    )
    pairs = ranked.join(
        ranked.select((col("place") - 1).alias("place"), col("own").alias("next")),
        "place",
    )
    compared = pairs.select(
        inline(array("own.cut", "next.cut")),
        _common_prefix_length(col("own.prefix"), col("next.prefix")).alias("shared"),
        (col("own.before") == col("next.before")).alias("same_before"),
    )
    return compared.filter("shared > 0")


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = zip_with(left, right, lambda x, y: coalesce(x == y, lit(False)))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _classify_windows(
    parsed: DataFrame, matches: DataFrame, parser: PhraseParser, depth: int
) -> DataFrame:
    """Return the ranges of confirmed duplicate windows (``sure``) and edge windows (``edges``) for texts that have any.

    Each array contains all range starts followed by all range ends.
    """
    text_matches = matches.groupBy("key").agg(
        collect_list(struct("index", "shared", "same_before")).alias("found")
    )
    columns = (
        "key",
        "digest",
        "doc_id",
        "copies",
        "cuts",
        "found.index",
        "found.shared",
        "found.same_before",
    )

    def classify_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *ids, copies, cuts, index, prefix_len, same_before in rows:
            starts = cuts[index - 1] + 1
            ends = cuts[index] + 1
            confirmed_ends = np.where(
                same_before,
                np.clip(parser.ending_by(cuts, index + prefix_len), starts, ends),
                starts,
            )
            edge_ends = np.where(
                prefix_len < depth,
                np.minimum(parser.cored_by(cuts, index + prefix_len), ends),
                ends,
            )
            # Windows without a core (e.g. in periodic text) have no suffix to compare, so always verify them.
            coreless_ends = np.minimum(
                parser.cored_by(cuts, np.arange(1, len(cuts))), cuts[1:] + 1
            )
            if copies > 1 or len(index) or (coreless_ends > cuts[:-1] + 1).any():
                num_windows = parser.windows(cuts)
                confirmed = ranges_to_mask(starts, confirmed_ends, num_windows) | (
                    copies > 1
                )
                edges = ranges_to_mask(
                    np.append(confirmed_ends, cuts[:-1] + 1),
                    np.append(edge_ends, coreless_ends),
                    num_windows,
                )
                yield *ids, np.concatenate(mask_to_ranges(confirmed)), np.concatenate(
                    mask_to_ranges(edges)
                )

    schema = "key long, digest binary, doc_id long, sure array<long>, edges array<long>"
    return map_partitions(
        parsed.join(text_matches, "key", "left").select(*columns),
        classify_partition,
        schema,
    )


def _find_unique_windows(edges: DataFrame, window: int) -> DataFrame:
    """For each text, return the start offsets of edge windows with a unique 128-bit fingerprint."""

    def hash_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text, ranges in rows:
            starts = np.flatnonzero(_flat_ranges_to_mask(ranges, len(text)))
            for offset in range(0, len(starts), _WINDOWS_PER_ROW):
                start_by_digest: dict[bytes, int | None] = {}
                for start in starts[offset : offset + _WINDOWS_PER_ROW].tolist():
                    digest = xxhash.xxh3_128_digest(text[start : start + window])
                    start_by_digest[digest] = (
                        None if digest in start_by_digest else start
                    )
                yield key, *np.frombuffer(b"".join(start_by_digest), np.int64).reshape(
                    -1, 2
                ).T.copy(), list(start_by_digest.values())

    schema = "key long, high array<long>, low array<long>, start array<int>"
    hashed = map_partitions(edges, hash_windows, schema, _WINDOW_ROWS_PER_BATCH)
    windows = hashed.select("key", inline(arrays_zip("high", "low", "start"))).groupBy(
        "high", "low"
    )
    hash_counts = windows.agg(
        count("*").alias("count"),
        F.min("key").alias("key"),
        F.min("start").alias("start"),
    )
    return (
        hash_counts.filter("count = 1")
        .groupBy("key")
        .agg(collect_list("start").alias("lone"))
    )


def _compute_repeated_spans(classified: DataFrame, window: int) -> DataFrame:
    def merge_windows(
        digest: bytes,
        confirmed: np.ndarray,
        edges: np.ndarray,
        unique_starts: np.ndarray,
    ) -> tuple:
        size = int(max(confirmed.max(initial=0), edges.max(initial=0))) + window
        is_duplicate_edge = _flat_ranges_to_mask(edges, size)
        is_duplicate_edge[unique_starts] = False
        starts, ends = mask_to_ranges(
            is_duplicate_edge | _flat_ranges_to_mask(confirmed, size)
        )
        return digest, *mask_to_ranges(ranges_to_mask(starts, ends + window - 1, size))

    schema = "digest binary, starts array<long>, ends array<long>"
    return map_rows(
        classified.select("digest", "sure", "edges", "lone"), merge_windows, schema
    ).filter(F.size("starts") > 0)


def _flat_ranges_to_mask(ranges: np.ndarray, size: int) -> np.ndarray:
    return ranges_to_mask(*ranges.reshape(2, -1), size)


def _remove_spans(df: DataFrame) -> DataFrame:
    """Remove the byte ranges given by ``starts`` and ``ends`` from ``text``. Both are null if there are no ranges."""
    n_bytes = length("text").cast("long")
    spans = zip_with(
        "starts",
        "ends",
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    gaps = array_prepend("ends", lit(0).cast("long")), array_append("starts", n_bytes)

    def concat_gaps(text: Column) -> Column:
        segments = zip_with(
            *gaps,
            lambda start, end: decode(
                substring(text, start + 1, end - start), _SINGLE_BYTE_CHARSET
            ),
        )
        return encode(array_join(segments, ""), _SINGLE_BYTE_CHARSET)

    # Bind the text to a lambda argument to read it once. A column reference would copy it from the row per segment.
    deduplicated = when(isnull("starts"), col("text")).otherwise(
        transform(array("text"), concat_gaps)[0]
    )
    return df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        coalesce(spans, array()).alias("spans"),
        deduplicated.alias("kept"),
    )
