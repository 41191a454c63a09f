"""Extract the main text of web pages by removing boilerplate shared across pages of the same host.

The token streams of a host's pages are concatenated, and a suffix array groups identical n-grams ("runs"). N-grams
found in enough distinct pages are removed as the host's template; unique ones are kept. The threshold depends on the
markup, since two articles may quote the same passage. Markup also identifies boilerplate that does not repeat, such as
reader comments and one-off adverts.

Large hosts are split into shards, and their n-gram and slot counts are aggregated before any text is extracted. Tokens
are compressed for storage and shuffles, and each step needs disk space for at most two copies of them.
"""

import functools
import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from forgelake.llm.html_blocks import Block, Zone, blocks_of
from forgelake.llm.ranges import ranges_to_mask, mask_to_ranges
from forgelake.llm.tasks import (
    ScratchTables,
    checkpoint_result,
    map_partitions,
    map_rows,
)
from forgelake.session import task_count

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
)
_PAGE_SCHEMA = (
    "identity long, content_zone int, zones binary, slots binary, tokens binary"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ZSTD_LEVEL = 6
# Each stored row is a whole shard, so the writer must check its size after every row to keep row groups small.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
_PROBES_PER_SHARD = 16
_COUNTS_PER_BATCH = 1 << 19
# Bloom filter sizing. A saturated filter lets extra n-grams through to be counted, but has no false negatives.
_TOKENS_PER_FILTER_WORD = 32
_MOST_FILTER_WORDS = 1 << 23


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying a repeated token sequence as boilerplate.

    Attributes:
        tokens: Minimum sequence length. Block boundaries count as tokens, so a row of short labels can qualify.
        pages: Minimum number of distinct pages containing the sequence.
        share: Minimum fraction of the host's distinct pages containing the sequence.
        slot_share: ``share`` is waived for a slot filled with repeated text on this fraction of the pages that have it.
            This catches rotating adverts and teasers, which individually appear on few pages.
        article_pages: Replaces ``pages`` inside an element marked up as the article or main content.
        article_share: Replaces ``share`` inside such an element, where only text on nearly every page is boilerplate.
    """

    tokens: int = 6
    pages: int = 2
    share: float = 0.3
    slot_share: float = 0.6
    article_pages: int = 6
    article_share: float = 0.85


class _Page(NamedTuple):
    """Compact encoding of a page's blocks. Pages with the same ``identity`` are duplicates and are counted once.

    ``tokens`` is space-delimited. An empty token marks the start and end of each block, and one more ends the page.
    """

    identity: int
    content_zone: int
    zones: bytes
    slots: bytes
    tokens: bytes

    @classmethod
    def of(cls, blocks: list[Block]) -> Self:
        content_zone = max([Zone.UNMARKED, *(block.zone for block in blocks)])
        lines = [
            (zone, slot, " ".join(words).encode())
            for zone, slot, words in blocks
            if words
        ]
        return cls(
            xxhash.xxh3_64_intdigest(
                b" ".join(line for zone, _, line in lines if zone == content_zone)
            )
            >> 1,
            int(content_zone),
            bytes(zone for zone, _, _ in lines),
            np.array([slot for _, slot, _ in lines], np.int64).tobytes(),
            b"".join(b" %b " % line for _, _, line in lines) + b" ",
        )


class _TokenCoverage(NamedTuple):
    """Token masks for n-grams found in multiple pages, in many pages, and in nearly all pages."""

    repeated: np.ndarray
    common: np.ndarray
    everywhere: np.ndarray


class _TokenStream:
    """The concatenated tokens of a set of pages from one host."""

    def __init__(self, pages: Sequence[_Page], rule: TemplateRule):
        identities, content_zones, zones, slots, page_tokens = zip(*pages)
        distinct_ids, self._identities = np.unique(identities, return_inverse=True)
        self.rule = rule
        self.n_pages = len(distinct_ids)
        self._content_zones = np.array(content_zones)
        tokens = pc.split_pattern(pa.array(page_tokens, pa.large_binary()), " ")
        self._tokens = tokens.flatten()
        self._offsets = tokens.offsets.to_numpy()
        self._sizes, self._is_word = (
            np.diff(self._offsets),
            pc.binary_length(self._tokens).to_numpy() > 0,
        )
        # The remaining arrays have one entry per block.
        self._starts, self._ends = mask_to_ranges(self._is_word)
        self._zones = np.frombuffer(b"".join(zones), np.uint8)
        self._slots = np.frombuffer(b"".join(slots), np.int64)
        self._owners = np.repeat(np.arange(len(pages)), list(map(len, zones)))

    def holders(self) -> np.ndarray:
        """Count the distinct pages in this stream that contain the n-gram starting at each position."""
        symbols = self._coded.indices.to_numpy().astype(np.int64) + len(self._sizes)
        # End each page with a unique sentinel so that n-grams cannot match across page boundaries.
        symbols[self._offsets[1:] - 1] = np.arange(len(self._sizes))
        return count_pages_per_ngram(
            symbols, np.repeat(self._identities, self._sizes), self.rule.tokens
        )

    def fingerprints(self, host: str) -> np.ndarray:
        """Return a 63-bit hash of the host and n-gram at each position, or -1 if it crosses a page boundary."""
        seed = xxhash.xxh3_64_intdigest(host.encode())
        vocabulary = self._coded.dictionary.to_numpy(False)
        word_hashes = np.fromiter(
            (xxhash.xxh3_64_intdigest(word, seed) for word in vocabulary), np.uint64
        )
        token_hashes = word_hashes[self._coded.indices.to_numpy()]
        ngram_hashes = np.zeros_like(token_hashes)
        for shift in range(min(self.rule.tokens, len(token_hashes))):
            ngram_hashes[: len(token_hashes) - shift] ^= token_hashes[shift:]
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes ^= ngram_hashes >> 32
        ngram_hashes = (ngram_hashes >> 1).astype(np.int64)
        for end in self._offsets[1:].tolist():
            ngram_hashes[max(0, end - self.rule.tokens) : end] = -1
        return ngram_hashes

    def leaves_main_part(self) -> np.ndarray:
        """Return a mask of positions whose n-gram includes a word outside any article or main element."""
        is_outside = self._zones < Zone.MAIN
        return ranges_to_mask(
            self._starts[is_outside] - self.rule.tokens + 1,
            self._ends[is_outside],
            len(self._tokens),
        )

    def covered(self, page_counts: np.ndarray, min_pages: float) -> np.ndarray:
        """Return a mask of tokens covered by an n-gram found in at least ``min_pages`` pages."""
        starts, ends = mask_to_ranges(page_counts >= min_pages)
        return ranges_to_mask(starts, ends + self.rule.tokens - 1, len(page_counts))

    def cover(self, page_counts: np.ndarray, n_pages: int) -> _TokenCoverage:
        """Compute the coverage masks from each n-gram's page count among the host's ``n_pages`` distinct pages."""
        rule = self.rule
        min_common = max(rule.pages, rule.share * n_pages)
        min_article = max(rule.article_pages, rule.article_share * n_pages)
        return _TokenCoverage(
            *(
                self.covered(page_counts, min_pages)
                for min_pages in (rule.pages, min_common, min_article)
            )
        )

    def slot_counts(self, is_repeated: np.ndarray) -> list[tuple[int, int, int]]:
        """Return each slot with the number of distinct pages that have it and the number where it is mostly repeated.

        A page counts if any of its duplicates qualifies.
        """
        margins = 2 * np.add.reduceat(is_repeated & self._is_word, self._starts) - (
            self._ends - self._starts
        )
        blocks = np.stack(
            [self._slots, self._identities[self._owners], self._owners, margins], axis=1
        )
        slot_margins = Counter()
        for slot, identity, page, margin in blocks[self._zones < Zone.MAIN].tolist():
            slot_margins[slot, identity, page] += margin
        present, filled = (
            {key[:2] for key in keys} for keys in (slot_margins, +slot_margins)
        )
        n_present, n_filled = (
            Counter(slot for slot, _ in pairs) for pairs in (present, filled)
        )
        return [(slot, count, n_filled[slot]) for slot, count in n_present.items()]

    def texts(
        self, coverage: _TokenCoverage, rotating_slots: Sequence[int]
    ) -> list[tuple[str, int, int]]:
        """Return each page's main text and the numbers of words removed by repetition and by markup."""
        is_unique = self._is_word & ~self._template(coverage, rotating_slots)
        is_content = self._in_blocks(self._zones == self._content_zones[self._owners])
        # Treat a mostly repeated article as a near-duplicate rather than a template.
        is_near_duplicate = (self._content_zones >= Zone.MAIN) & (
            3 * self._count(is_unique & is_content) < self._count(is_content)
        )
        keep_mask = is_content & (is_unique | np.repeat(is_near_duplicate, self._sizes))
        n_kept = self._count(keep_mask)
        n_marked = self._count(is_unique & ~is_content)
        n_repeated = self._count(self._is_word) - n_kept - n_marked
        words = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(n_kept)), self._tokens.filter(keep_mask)
        )
        texts = pc.binary_join(words, pa.scalar(b" ", pa.large_binary())).cast(
            pa.large_string()
        )
        return list(
            zip(texts.to_pylist(), n_repeated.tolist(), n_marked.tolist(), strict=True)
        )

    @functools.cached_property
    def _coded(self) -> pa.DictionaryArray:
        return self._tokens.dictionary_encode()

    def _template(
        self, coverage: _TokenCoverage, rotating_slots: Sequence[int]
    ) -> np.ndarray:
        """Return a mask of template tokens.

        Short matches covering only part of a block are excluded: they are chance overlaps with an n-gram from the
        adjacent block.
        """
        is_rotating = self._in_blocks(
            np.isin(self._slots, np.array(rotating_slots, np.int64))
        )
        non_article_mask = np.where(is_rotating, coverage.repeated, coverage.common)
        is_covered = np.where(
            self._in_blocks(self._zones >= Zone.MAIN),
            coverage.everywhere,
            non_article_mask,
        )
        starts, ends = mask_to_ranges(is_covered & self._is_word)
        is_template = (ends - starts >= self.rule.tokens) | ~(
            self._is_word[starts - 1] | self._is_word[ends]
        )
        return ranges_to_mask(starts[is_template], ends[is_template], len(is_covered))

    def _in_blocks(self, block_mask: np.ndarray) -> np.ndarray:
        """Return a token mask of the words in the blocks selected by ``block_mask``."""
        mask = np.zeros_like(self._is_word)
        mask[self._is_word] = np.repeat(block_mask, self._ends - self._starts)
        return mask

    def _count(self, mask: np.ndarray) -> np.ndarray:
        """Count the tokens selected by ``mask`` in each page."""
        return np.add.reduceat(mask, self._offsets[:-1])


@dataclass
class _Shard:
    """A subset of a host's pages (all of them unless ``is_split``), with any host-level statistics joined to it.

    Duplicates of a page share a ``group``, so counts can be summed across groups. A page with too many duplicates for
    one shard gets its own group, and only such groups span multiple shards.
    """

    rule: TemplateRule
    number: int
    host: str
    group: int
    is_split: bool
    packed: bytes
    runs: np.ndarray | None = None
    totals: np.ndarray | None = None
    host_pages: int | None = None
    rotating: np.ndarray | None = None

    @functools.cached_property
    def rows(self) -> list[tuple[int | None, str | None, int, _Page]]:
        """The id, URL, occurrence count and parsed page of each distinct row."""
        return [
            (page_id, url, count, _Page(*page))
            for (page_id, url, *page), count in _deserialize(self.packed)
        ]

    @functools.cached_property
    def stream(self) -> _TokenStream:
        """The token stream of this shard's pages."""
        return _TokenStream([page for *_, page in self.rows], self.rule)

    def holders_on_host(self) -> np.ndarray:
        """Look up the host-wide page count of the n-gram at each position, defaulting to 1."""
        indices = pc.index_in(
            pa.array(self.stream.fingerprints(self.host)), pa.array(self.runs)
        ).fill_null(-1)
        return np.append(self.totals, 1)[indices.to_numpy()]


def extract_main_text(
    pages: DataFrame,
    rule: TemplateRule = TemplateRule(),
    shard_pages: int = 256,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Extract the main text of each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text``, ``n_repeated`` (visible words removed by repetition) and ``n_marked``
    (further words removed by markup). Blocks and words are joined by single spaces. Null or empty pages yield empty
    text. Duplicate pages are counted once, so each keeps its article. Pages without a host are processed in isolation.
    Null ids and duplicate rows are preserved, and other columns are ignored.

    Large hosts are hash-partitioned into shards of about ``shard_pages`` pages or ``shard_bytes``, whichever is
    smaller, each with its own suffix array. All ``rule`` thresholds apply to host-wide counts, so shard size does not
    affect the result.
    """
    url, html = (
        make_valid_utf8(col(name).cast("string")).alias(name)
        for name in ("url", "html")
    )
    input_df = pages.select(col("page_id").cast("long"), url, html)
    shards = ScratchTables(pages.sparkSession, "pages").save(
        _build_shards(_assign_shards(input_df, shard_pages, shard_bytes)),
        **_LARGE_ROW_WRITE_OPTIONS,
    )
    split_shards = shards.filter("is_split")
    ngram_totals = checkpoint_result(_aggregate_run_counts(split_shards, rule), "runs")
    host_stats = checkpoint_result(
        _compute_host_stats(split_shards, ngram_totals, rule), "slots"
    )
    schema = "page_id long, url string, text string, n_repeated long, n_marked long"
    return _map_shards(
        [shards, ngram_totals, host_stats], rule, _extract_shard_texts, schema
    )


def extract_host_texts(
    pages: Sequence[list[Block]], rule: TemplateRule
) -> list[tuple[str, int, int]]:
    """Return ``(text, n_repeated, n_marked)`` for each page, given all pages of one host."""
    return _extract_unsplit_host_texts(_TokenStream(list(map(_Page.of, pages)), rule))


def count_pages_per_ngram(
    symbols: np.ndarray, page_ids: np.ndarray, length: int
) -> np.ndarray:
    """Count the distinct pages containing the n-gram of ``length`` symbols that starts at each position."""
    ranks, depth = symbols, 1
    while depth < length:
        step = min(depth, length - depth)
        next_ranks = np.zeros_like(ranks)
        next_ranks[:-step] = ranks[step:] + 1
        _, ranks = np.unique(
            ranks * (ranks.max() + 2) + next_ranks, return_inverse=True
        )
        depth += step
    suffix_array = np.argsort(ranks * (page_ids.max() + 1) + page_ids)
    is_new_ngram = np.diff(ranks[suffix_array], prepend=-1) != 0
    is_new_page = is_new_ngram | (np.diff(page_ids[suffix_array], prepend=-1) != 0)
    return np.bincount(ranks[suffix_array[is_new_page]])[ranks]


def _extract_unsplit_host_texts(stream: _TokenStream) -> list[tuple[str, int, int]]:
    rule = stream.rule
    coverage = stream.cover(stream.holders(), stream.n_pages)
    min_pages = max(rule.article_pages, rule.share * stream.n_pages)
    slots = stream.slot_counts(coverage.repeated)
    rotating_slots = [
        slot
        for slot, present, filled in slots
        if filled >= max(min_pages, rule.slot_share * present)
    ]
    return stream.texts(coverage, rotating_slots)


def _estimate_shard_loads(
    pages: DataFrame, shard_pages: int, shard_bytes: int
) -> DataFrame:
    """Estimate ``load``, the number of shards filled by the pages of each ``host`` and ``identity``.

    The estimate is only used to balance shard sizes, so a few samples per shard are enough. Larger pages are more
    likely to be sampled.
    """

    def compute_identity(host: str, load: float, html: str | None) -> tuple:
        return host, load, _Page.of(blocks_of(html or "")).identity

    load = greatest(lit(1 / shard_pages), octet_length("html") / shard_bytes)
    hash_fraction = pmod(xxhash64(*pages.columns), lit(1 << 30)) / (1 << 30)
    sample_weight = greatest(load, lit(1 / _PROBES_PER_SHARD)).alias("load")
    sample = pages.filter(hash_fraction < load * _PROBES_PER_SHARD).select(
        _extract_host(), sample_weight, "html"
    )
    with_identity = map_rows(
        sample, compute_identity, "host string, load double, identity long"
    )
    return with_identity.groupBy("host", "identity").agg(F.sum("load").alias("load"))


def _assign_shards(pages: DataFrame, shard_pages: int, shard_bytes: int) -> DataFrame:
    """Parse each page, compress its tokens and add its shard key (``host``, ``group``, ``part``)."""

    def parse_page(
        host: str, page_id: int | None, url: str | None, html: str | None
    ) -> tuple:
        *layout, tokens = _Page.of(blocks_of(html or ""))
        return host, page_id, url, *layout, _serialize(tokens)

    with ScratchTables(pages.sparkSession, "loads") as scratch:
        loads = scratch.save(_estimate_shard_loads(pages, shard_pages, shard_bytes))
        is_hot_key = col("load") > 1
        hot_keys = checkpoint_result(
            loads.filter(is_hot_key).select(
                "host", "identity", ceil("load").alias("parts")
            ),
            "hosts",
        )
        n_groups = greatest(lit(1), ceil(F.sum(when(~is_hot_key, col("load")))))
        hosts = loads.groupBy("host").agg(
            n_groups.alias("groups"), F.sum("load").alias("load")
        )
        large_hosts = checkpoint_result(hosts.filter("load > 1").drop("load"), "hosts")
    parsed = map_rows(
        pages.select(_extract_host(), "*"),
        parse_page,
        f"host string, page_id long, url string, {_PAGE_SCHEMA}",
    )
    with_shard_counts = parsed.join(large_hosts, "host", "left").join(
        hot_keys, ["host", "identity"], "left"
    )
    group = when(col("parts") > 1, -1 - col("identity")).otherwise(
        zeroifnull(pmod("identity", "groups"))
    )
    part = zeroifnull(pmod(xxhash64("page_id", "url", "tokens"), "parts"))
    is_split = col("groups").isNotNull() & (col("host") != "")
    return with_shard_counts.withColumns(
        {"group": group, "part": part, "is_split": is_split}
    )


def _build_shards(assigned_pages: DataFrame) -> DataFrame:
    """Pack pages into one row per shard, with ``n_pages`` (distinct pages) and ``n_tokens``.

    Materialize the result to keep each shard's ``number`` stable.
    """

    def pack_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (host, group, _, is_split), shard_rows in groupby(
            rows, key=lambda row: row[:4]
        ):
            row_counts = Counter(row[4:] for row in shard_rows)
            pages = [
                ((*row, _deserialize(tokens)), count)
                for (*row, tokens), count in row_counts.items()
            ]
            n_pages = len({identity for _, _, identity, *_ in row_counts})
            yield host, group, is_split, n_pages, sum(
                row[-1].count(b" ") for row, _ in pages
            ), _serialize(pages)

    keys = "host", "group", "part"
    rows = assigned_pages.select(*keys, "is_split", "page_id", "url", *_Page._fields)
    schema = "host string, group long, is_split boolean, n_pages long, n_tokens long, packed binary"
    shards = map_partitions(
        rows.repartition(*keys).sortWithinPartitions(*keys),
        pack_shards,
        schema,
        batch_rows=8,
    )
    return shards.withColumn("number", monotonically_increasing_id())


def _map_shards(
    tables: list[DataFrame],
    rule: TemplateRule,
    transform: Callable[[Iterator[_Shard]], Iterable[tuple]],
    schema: str,
    **options: int,
) -> DataFrame:
    """Left-join the shards in the first table to the remaining ``tables`` and apply ``transform``."""
    joined = tables[0].drop("n_pages", "n_tokens")
    for stats in tables[1:]:
        # Shards of one host have similar statistics, so a table that is small on disk may be too large to broadcast.
        joined = joined.join(stats.hint("merge"), "number", "left")
    columns = joined.columns

    def transform_partition(rows: Iterator[tuple]) -> Iterable[tuple]:
        return transform(
            _Shard(rule, **dict(zip(columns, row, strict=True))) for row in rows
        )

    return map_partitions(joined, transform_partition, schema, **options)


def _build_run_bloom_filter(
    split_shards: DataFrame, rule: TemplateRule, size: int
) -> np.ndarray:
    """Build a Bloom filter of n-grams whose totals can affect the output, to avoid shuffling most article n-grams.

    Inside an article, an n-gram only matters if it appears in ``article_share`` of the host's pages, in which case it
    also reaches that fraction in at least one shard.
    """

    def get_candidate_positions(shards: Iterator[_Shard]) -> Iterator[tuple]:
        for shard in shards:
            ngrams = shard.stream.fingerprints(shard.host)
            distinct, counts = np.unique(ngrams, return_counts=True)
            frequent = distinct[
                counts >= int(rule.article_share * shard.stream.n_pages)
            ]
            yield _get_bloom_positions(
                np.union1d(frequent, ngrams[shard.stream.leaves_main_part()]), size
            )

    positions = _map_shards(
        [split_shards],
        rule,
        get_candidate_positions,
        "word array<int>, bits array<long>",
        batch_rows=8,
    )
    merged = (
        positions.select(inline(arrays_zip("word", "bits")))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    with ScratchTables(split_shards.sparkSession, "filter") as scratch:
        word_indices, bits = (
            column.to_numpy() for column in scratch.save(merged).toArrow().columns
        )
    bloom = np.zeros(size, np.int64)
    bloom[word_indices] = bits
    return bloom


def _get_bloom_positions(
    hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask of each hash in a Bloom filter of ``size`` 64-bit words."""
    return ((hashes >> 12) % size).astype(np.int32), 1 << (hashes & 63) | 1 << (
        hashes >> 6 & 63
    )


def _aggregate_run_counts(split_shards: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return each shard's repeated n-grams (``runs``) and their host-wide distinct page counts (``totals``).

    Counts are shuffled as arrays, partitioned by n-gram hash into buckets of bounded size, so no task processes a whole
    host. Counts from several shards are batched together to keep the arrays long when there are many buckets.
    """
    spark = split_shards.sparkSession
    n_tokens = split_shards.agg(F.sum("n_tokens")).first()[0] or 0
    serialized_bloom = _serialize(
        _build_run_bloom_filter(
            split_shards,
            rule,
            min(_MOST_FILTER_WORDS, n_tokens // _TOKENS_PER_FILTER_WORD + 1),
        )
    )
    n_buckets = max(
        task_count(spark, n_tokens), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def count_ngrams(shard: _Shard, bloom: np.ndarray) -> np.ndarray:
        ngrams = shard.stream.fingerprints(shard.host)
        word_indices, bits = _get_bloom_positions(ngrams, len(bloom))
        is_candidate = (ngrams >= 0) & (bloom[word_indices] & bits == bits)
        ngrams, first_indices = np.unique(ngrams[is_candidate], return_index=True)
        return np.stack(
            np.broadcast_arrays(
                shard.number,
                shard.group,
                ngrams,
                shard.stream.holders()[is_candidate][first_indices],
            )
        )

    def partition_counts(shards: Iterator[_Shard]) -> Iterator[tuple]:
        bloom = _deserialize(serialized_bloom)
        for shard_ids, groups, ngrams, page_counts in _batch_counts(
            count_ngrams(shard, bloom) for shard in shards
        ):
            order = np.argsort(ngrams % n_buckets, kind="stable")
            buckets, starts = np.unique(ngrams[order] % n_buckets, return_index=True)
            for bucket, indices in zip(
                buckets.tolist(), np.split(order, starts)[1:], strict=True
            ):
                yield bucket, shard_ids[indices], groups[indices], ngrams[
                    indices
                ], page_counts[indices]

    def sum_counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, bucket_rows in groupby(rows, key=lambda row: row[0]):
            counts = np.hstack([row[1:] for row in bucket_rows])
            shard_ids, groups, ngrams, page_counts = counts[:, np.lexsort(counts[1:3])]
            is_new_ngram = np.diff(ngrams, prepend=-1) != 0
            is_new_group = is_new_ngram | (groups != np.roll(groups, 1))
            totals = np.add.reduceat(
                page_counts * is_new_group, np.flatnonzero(is_new_ngram)
            )[np.cumsum(is_new_ngram) - 1]
            yield tuple(column[totals > 1] for column in (shard_ids, ngrams, totals))

    schema = "bucket long, number array<long>, group array<long>, run array<long>, holders array<long>"
    bucketed = (
        _map_shards([split_shards], rule, partition_counts, schema)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    summed = map_partitions(
        bucketed,
        sum_counts,
        "number array<long>, run array<long>, total array<long>",
        batch_rows=1,
    )
    by_shard = summed.select(inline(arrays_zip(*summed.columns))).groupBy("number")
    shard_totals = by_shard.agg(collect_list(struct("run", "total")).alias("found"))
    return shard_totals.select(
        "number", col("found.run").alias("runs"), col("found.total").alias("totals")
    )


def _batch_counts(counts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate count matrices horizontally, flushing each batch once it reaches ``_COUNTS_PER_BATCH`` columns."""
    batch, width = [], 0
    for matrix in counts:
        batch.append(matrix)
        width += matrix.shape[1]
        if width >= _COUNTS_PER_BATCH:
            yield np.hstack(batch)
            batch, width = [], 0
    if batch:
        yield np.hstack(batch)


def _compute_host_stats(
    split_shards: DataFrame, ngram_totals: DataFrame, rule: TemplateRule
) -> DataFrame:
    """Return the host-wide distinct page count (``host_pages``) and ``rotating`` slots for each shard."""

    def count_slots(shards: Iterator[_Shard]) -> Iterator[tuple]:
        for shard in shards:
            is_repeated = shard.stream.covered(shard.holders_on_host(), rule.pages)
            yield from (
                (shard.host, shard.group, *counts)
                for counts in shard.stream.slot_counts(is_repeated)
            )

    def sum_group_maxima(df: DataFrame, keys: list[str], *columns: str) -> DataFrame:
        by_group = df.groupBy(*keys, "group").agg(
            *(F.max(name).alias(name) for name in columns)
        )
        return by_group.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in columns)
        )

    hosts = sum_group_maxima(split_shards, ["host"], "n_pages").withColumnRenamed(
        "n_pages", "host_pages"
    )
    counts = _map_shards(
        [split_shards, ngram_totals],
        rule,
        count_slots,
        "host string, group long, slot long, present long, filled long",
    )
    slots = sum_group_maxima(counts, ["host", "slot"], "present", "filled")
    filled_slots = slots.filter(
        col("filled")
        >= greatest(lit(rule.article_pages), rule.slot_share * col("present"))
    )
    common_slots = filled_slots.join(hosts, "host").filter(
        col("filled") >= rule.share * col("host_pages")
    )
    rotating_slots = common_slots.groupBy("host").agg(
        collect_list("slot").alias("rotating")
    )
    return (
        split_shards.select("number", "host")
        .join(hosts.join(rotating_slots, "host", "left"), "host")
        .drop("host")
    )


def _extract_shard_texts(shards: Iterator[_Shard]) -> Iterator[tuple]:
    for shard in shards:
        if shard.is_split:
            results = shard.stream.texts(
                shard.stream.cover(shard.holders_on_host(), shard.host_pages),
                shard.rotating,
            )
        elif shard.host:
            results = _extract_unsplit_host_texts(shard.stream)
        else:
            results = [
                _extract_unsplit_host_texts(_TokenStream([page], shard.rule))[0]
                for *_, page in shard.rows
            ]
        for (page_id, url, count, _), result in zip(shard.rows, results, strict=True):
            yield from ((page_id, url, *result) for _ in range(count))


def _serialize(value: Any) -> bytes:
    """Pickle and zstd-compress a plain value. Spark's shuffle codec only reduces prose to two thirds of its size."""
    raw = pickle.dumps(value)
    return len(raw).to_bytes(8) + pa.Codec("zstd", _ZSTD_LEVEL).compress(
        raw, asbytes=True
    )


def _deserialize(payload: bytes) -> Any:
    return pickle.loads(pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd"))


def _extract_host() -> Column:
    return coalesce(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit("")).alias(
        "host"
    )
