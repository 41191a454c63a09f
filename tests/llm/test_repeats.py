"""Tests for the suffix array against a naive sort, and for repeated-span removal against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from forgelake.llm.difference_cover import build_suffix_array
from forgelake.llm.phrases import PhraseParser
from forgelake.llm.queries import repeated_spans
from forgelake.llm.repeats import remove_repeats
from forgelake.llm.tasks import ScratchTables, map_batches
from forgelake.session import temporary_settings
from tests.comparing import collect_rows
from tests.llm.corpus import make_documents_df, generate_text, stored, table


def brute_force_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
    hashes_per_doc = [
        [
            hash(text[offset : offset + window])
            for offset in range(len(text) - window + 1)
        ]
        for _, text in texts
    ]
    counts = Counter(window_hash for hashes in hashes_per_doc for window_hash in hashes)
    results = []
    for (doc_id, text), hashes in zip(texts, hashes_per_doc, strict=True):
        spans = []
        for start in (
            offset
            for offset, window_hash in enumerate(hashes)
            if counts[window_hash] > 1
        ):
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start,
                    start + window,
                )
            )
        remaining_bytes = bytearray(text)
        for start, end in reversed(spans):
            del remaining_bytes[start:end]
        results.append((doc_id, len(text), spans, bytes(remaining_bytes)))
    return sorted(results)


def run_repeat_removal(spark, rows: list[tuple], **options: int) -> list[tuple]:
    result = remove_repeats(make_documents_df(spark, rows), **options).collect()
    return sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    )


@pytest.mark.parametrize("depth", [9, 27])
def test_suffix_array_is_sorted_up_to_depth(spark, depth):
    rng = random.Random(depth)
    strings = [
        [rng.randrange(2) for _ in range(length)] for length in (1, 2, 3, 4, 50, 200)
    ]
    strings += [[1] * 40, [1] * 41, [0, 1, 0] * 15, strings[-1][20:90]]
    rows = [
        (string_id, offset, symbol)
        for string_id, symbols in enumerate(strings)
        for offset, symbol in enumerate(symbols)
    ]
    with ScratchTables(spark, "test") as scratch_tables:
        symbols_df = table(spark, rows, string="int64", at="int32", symbol="int64")
        suffix_array = collect_rows(
            build_suffix_array(symbols_df, depth, scratch_tables),
            "place",
            "string",
            "at",
        )
    assert [rank for rank, _, _ in suffix_array] == list(range(len(rows)))
    prefixes = [
        strings[string_id][offset : offset + depth]
        for _, string_id, offset in suffix_array
    ]
    assert prefixes == sorted(
        strings[string_id][offset : offset + depth] for string_id, offset, _ in rows
    )


def test_phrase_boundaries_are_content_defined_with_bounded_gaps():
    parser = PhraseParser(400)
    text = generate_text(1, 30_000).encode()
    boundaries = parser.cuts(text)[1:-1]
    suffix_boundaries = parser.cuts(text[1_234:])[1:-1]
    assert (suffix_boundaries + 1_234).tolist() == boundaries[
        boundaries >= 1_234
    ].tolist()
    assert np.diff(boundaries).max() < parser.context


def test_window_threshold_is_exact_and_edge_cases_match_brute_force(spark):
    at_threshold = generate_text(1, 99)[:400]
    below_threshold = generate_text(2, 99)[:399]
    in_doc_repeat = generate_text(3, 80)
    long_text = generate_text(4, 40_000)
    rows = [
        *(
            (1, f"1{at_threshold}1"),
            (2, f"22{at_threshold}2"),
            (3, f"3{below_threshold}3"),
            (4, f"4{below_threshold}4"),
        ),
        *(
            (5, f"{in_doc_repeat}é{in_doc_repeat}"),
            (6, "a" * 401),
            (7, "b" * 400),
            (8, None),
            (9, ""),
            (None, long_text),
        ),
        *(
            (10, generate_text(5, 90)),
            (10, generate_text(5, 90)),
            (11, long_text),
            (12, long_text[150_000:151_000]),
            (12, generate_text(6, 90)),
        ),
        *(
            (13, "x" + generate_text(7, 99)[:250]),
            (14, generate_text(7, 99)[250:500] + "y"),
            (15, generate_text(7, 99)),
        ),
    ]
    result = run_repeat_removal(spark, rows)
    assert result == brute_force_remove_repeats(rows, 400)
    spans_by_id = {doc_id: spans for doc_id, _, spans, _ in result}
    assert [spans_by_id[doc_id] for doc_id in (1, 3, 6, 7, 11, 15)] == [
        [(1, 401)],
        [],
        [(0, 401)],
        [],
        [(150_000, 151_000)],
        [],
    ]


@pytest.mark.parametrize(("window", "depth"), [(60, 3), (120, 9), (400, 9)])
def test_shared_and_periodic_fragments_match_brute_force(spark, window, depth):
    rng = random.Random(window)
    sources = [
        generate_text(1, window),
        "".join(rng.choices("ab", k=4 * window)),
        "ab " * window,
        generate_text(2, 9) * 40,
    ]

    def sample_fragment() -> str:
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(2 * window)] + rng.choice(
            ["", "", "é", "a", "b", "c"]
        )

    rows = [
        (doc_id, "".join(sample_fragment() for _ in range(rng.randrange(5))))
        for doc_id in range(150)
    ]
    assert run_repeat_removal(
        spark, rows, window=window, depth=depth
    ) == brute_force_remove_repeats(rows, window)


def test_arrow_batch_size_is_bounded_for_long_texts(spark, monkeypatch):
    small_batch_bytes = spark.sparkContext.accumulator(0)
    oversized_batch_bytes = spark.sparkContext.accumulator(0)

    def track_batch_sizes(batches):
        for batch in batches:
            (
                small_batch_bytes if batch.nbytes < 4_000_000 else oversized_batch_bytes
            ).add(batch.nbytes)
            yield batch

    def map_batches_spy(df, transform, schema):
        return map_batches(
            df,
            lambda batches: track_batch_sizes(transform(track_batch_sizes(batches))),
            schema,
        )

    monkeypatch.setattr("forgelake.llm.tasks.map_batches", map_batches_spy)
    unique_texts = [
        random.Random(seed).randbytes(250_000).hex() + chr(65 + seed)
        for seed in range(48)
    ]
    shared_text = generate_text(1, 99)
    docs_df = make_documents_df(
        spark,
        [(doc_id, text + shared_text) for doc_id, text in enumerate(unique_texts)],
    ).coalesce(1)
    original_conf = spark.conf.getAll
    assert {
        row.doc_id: row.kept.decode() for row in remove_repeats(docs_df).collect()
    } == dict(enumerate(unique_texts))
    assert oversized_batch_bytes.value == 0
    assert small_batch_bytes.value > sum(map(len, unique_texts))
    assert spark.conf.getAll == original_conf


def test_span_removal_splits_multibyte_characters_without_sort_or_python_udf(
    spark, capsys
):
    shared_text = generate_text(1, 99)
    # In UTF-8, é and © end with the same byte, and € and ₭ begin with the same two.
    rows = [
        (1, f"é{shared_text}€ ÿ\0😀 ©{shared_text}₭"),
        (2, shared_text),
        (3, "é"),
        (4, None),
    ]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = remove_repeats(make_documents_df(spark, rows))
        result_df.explain()
        actual = sorted(
            (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
            for row in result_df.collect()
        )
    assert actual == brute_force_remove_repeats(rows, 400)
    assert actual[0][-1] == b"\xc3\xac" + " ÿ\0😀 ".encode() + b"\xc2\xad"
    assert not re.search("Sort|Arrow|Python", capsys.readouterr().out)


def test_empty_input_returns_empty_result(spark):
    assert run_repeat_removal(spark, []) == []


def test_sample_export_matches_brute_force(spark, sample_export):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining_bytes in brute_force_remove_repeats(
            stored(sample_export, "documents", "doc_id", "text"), 400
        )
    ]
    assert collect_rows(repeated_spans(spark, sample_export)) == expected
