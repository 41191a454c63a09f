"""Tests for near-duplicate clustering against brute force, and for MinHash and parity sketch guarantees."""

import itertools
import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from forgelake.llm import minhash
from forgelake.llm import near_duplicates as grouping
from forgelake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from forgelake.llm.queries import near_duplicates
from tests.comparing import collect_rows, collect_values
from tests.llm.corpus import make_documents_df, generate_text, stored


def brute_force_clusters(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            " ".join(words[start : start + 5])
            for start in range(max(1, len(words) - 4))
            if words
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        passes_size_filter = (
            100 * min(len(left), len(right))
            >= threshold_percent * max(len(left), len(right))
            > 0
        )
        if passes_size_filter and 100 * (
            overlap := len(left & right)
        ) >= threshold_percent * (len(left) + len(right) - overlap):
            clusters |= dict.fromkeys(
                merged := clusters[left_id] | clusters[right_id], merged
            )
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id, _ in rows
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_minhash_signatures_estimate_jaccard_similarity():
    words = generate_text(1, 904).encode().split()
    left, right = (
        minhash.hash_shingles(b" ".join(part), 5) for part in (words[:604], words[300:])
    )
    assert (
        abs(
            np.mean(
                minhash.compute_signature(left, 2_000, 0)
                == minhash.compute_signature(right, 2_000, 0)
            )
            - 1 / 3
        )
        < 0.04
    )


@given(
    st.sets(st.integers(0, 5_000), min_size=1),
    st.sets(st.integers(0, 5_000)),
    st.integers(0, 900),
)
def test_sketch_hamming_distance_is_bounded_by_symmetric_difference(
    common, extra, range_size
):
    left = common
    right = common | extra | set(range(range_size))
    sketches = (
        minhash.build_parity_sketch(np.array(list(elements), np.uint64))
        for elements in (left, right)
    )
    left_sketch, right_sketch = (
        minhash.fold_sketch(sketch, minhash.sketch_words(len(left)))
        for sketch in sketches
    )
    assert np.bitwise_count((left_sketch ^ right_sketch).view(np.uint64)).sum() <= len(
        left ^ right
    )


def test_threshold_is_inclusive_and_edge_cases_match_brute_force(spark):
    at_threshold = generate_text(1, 104).split()
    below_threshold = generate_text(2, 104).split()
    long_text = generate_text(3, 60_000)
    rows = [
        *(
            (1, " ".join(at_threshold)),
            (2, " ".join(at_threshold[:89])),
            (3, " ".join(below_threshold)),
            (4, " ".join(below_threshold[:88])),
        ),
        *(
            (5, "Two  WORDS"),
            (6, "two\twords\n"),
            (7, "Été chaud"),
            (8, "été chaud"),
            (9, "two words"),
        ),
        *(
            (10, None),
            (11, ""),
            (12, " \n"),
            (-13, long_text),
            (14, f"{long_text} more"),
            (15, "twice"),
            (15, "twice"),
        ),
    ]
    result = collect_rows(
        find_near_duplicate_groups(
            make_documents_df(spark, [*rows, (None, "twice")]), percent=85
        )
    )
    assert result == brute_force_clusters(rows, 85)
    assert {
        doc_id: cluster_id
        for doc_id, _, cluster_id, is_canonical in result
        if not is_canonical
    } == {2: 1, 6: 5, 9: 5, 14: -13}


def test_dense_and_chained_clusters_match_brute_force_with_small_blocks(spark):
    rng = random.Random(0)
    base_text = generate_text(1, 150)
    texts = [
        apply_random_edits(centre, rng.randrange(5), rng)
        for centre in (base_text, apply_random_edits(base_text, 3, rng)) * 90
    ]
    texts += itertools.accumulate(
        range(40),
        lambda text, _: apply_random_edits(text, 2, rng),
        initial=generate_text(2, 150),
    )
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts, strict=True))
    assert collect_rows(
        find_near_duplicate_groups(
            make_documents_df(spark, rows), percent=85, block_size=8
        )
    ) == brute_force_clusters(rows, 85)


def test_shared_passage_alone_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    rows = [
        (doc_id, f"{generate_text(999, 100)} {generate_text(doc_id, 20)}")
        for doc_id in range(400)
    ]
    rows.append((400, f"{rows[7][1]} more"))
    member_counts = []
    original_best_partners = grouping._best_partners

    def best_partners_spy(tiles_df, *args):
        member_counts.append(tiles_df.selectExpr("explode(members)").count())
        return original_best_partners(tiles_df, *args)

    monkeypatch.setattr(grouping, "_best_partners", best_partners_spy)
    assert collect_rows(
        find_near_duplicate_groups(
            make_documents_df(spark, rows), percent=85, block_size=8
        )
    ) == brute_force_clusters(rows, 85)
    assert sum(member_counts) < len(rows)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs_df = make_documents_df(
        spark,
        [
            (2, generate_text(1, 99)),
            (1, generate_text(1, 100)),
            (3, "again"),
            (3, "again"),
            (4, None),
            (5, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_values(deduplicated_df, "doc_id") == [1, 3, 4, 5]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_sample_export_matches_brute_force(spark, sample_export):
    expected = brute_force_clusters(
        stored(sample_export, "documents", "doc_id", "text"), 85
    )
    assert collect_rows(near_duplicates(spark, sample_export)) == expected
