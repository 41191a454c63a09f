"""Tests for detecting benchmark contamination: verbatim, partial, and with substituted numbers, names and units."""

import random
import re

import pytest

from forgelake.llm import decontamination
from forgelake.llm.decontamination import drop_contaminated, find_contamination
from forgelake.llm.queries import benchmark_contamination
from forgelake.llm.templates import (
    NAME,
    NUMBER,
    UNIT,
    find_seeded_windows,
    build_template_windows,
    build_templates,
    compute_window_seeds,
)
from tests.comparing import collect_rows, collect_values
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    stored,
    table,
    with_conflicting_columns,
)

# All questions are synthetic test data.
QUESTION_TEMPLATE = "{} walks {} {} to the lake while {} rides {} {} along the river. How much farther than {} does {} travel?"
QUESTION = QUESTION_TEMPLATE.format(
    "Mara", "3.5", "miles", "Otto", "12", "miles", "Mara", "Otto"
)
ARITHMETIC_QUESTION = "Add 12, 47, 95, 31, 8, 66, 70, 23 and 54."
PASSAGE = generate_text(1, 60)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, PASSAGE),
    (2, PASSAGE),
    (3, "Which moth drinks from turtle tears?"),
    (4, ARITHMETIC_QUESTION),
    (5, "Yes"),
]


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, item_id="int64", text="string"))


def test_numbers_names_and_units_become_typed_placeholders(spark):
    docs_df = make_documents_df(
        spark, [(1, "The price: Émile paid $1,200.50 for two kg.")]
    )
    ((_, words, template),) = build_templates(docs_df, "doc_id").collect()
    assert words == [
        "the",
        "price",
        "émile",
        "paid",
        "$",
        "1,200.50",
        "for",
        "two",
        "kg",
    ]
    assert [code if 0 < code <= 3 else 0 for code in template] == [
        0,
        0,
        NAME,
        0,
        UNIT,
        NUMBER,
        0,
        NUMBER,
        UNIT,
    ]


@pytest.mark.parametrize("widths", [[8], [5, 8], [1]])
def test_seed_filter_keeps_all_matching_windows(spark, widths):
    # Use a tiny vocabulary so that every kind of window recurs at every offset, in both letter cases.
    rng = random.Random(7)
    texts = [
        " ".join(rng.choices(["sum", "Sum", "of", "7", "km"], k=size))
        for size in (*range(14), 150, 40_000)
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    benchmark_df = make_documents_df(spark, list(enumerate(texts[:-1])))
    benchmark_windows_df = build_template_windows(
        build_templates(benchmark_df, "doc_id"), widths
    )

    def collect_matches(windows_df):
        return set(
            collect_rows(
                windows_df.join(benchmark_windows_df, "fingerprint", "left_semi"),
                "doc_id",
                "start",
                "fingerprint",
            )
        )

    expected = collect_matches(
        build_template_windows(build_templates(docs_df, "doc_id"), widths)
    )
    assert any(doc_id == len(texts) - 1 for doc_id, _, _ in expected)
    assert (
        collect_matches(
            find_seeded_windows(
                docs_df,
                "doc_id",
                widths,
                compute_window_seeds(benchmark_windows_df, widths),
            )
        )
        == expected
    )


def test_flags_only_verbatim_and_consistently_reparameterised_copies(
    spark, monkeypatch
):
    cases = [
        (f"{generate_text(2, 30_000)} {QUESTION}", 1, "verbatim"),
        (QUESTION.upper().replace(" ", " \n"), 1, "verbatim"),
        (
            QUESTION_TEMPLATE.format(
                "Ines", "nine", "km", "Ravi", "40", "km", "Ines", "Ravi"
            ),
            1,
            "reparameterised",
        ),
        (
            QUESTION_TEMPLATE.format(
                "Ines", "9", "km", "Ravi", "9", "hours", "Kofi", "Lena"
            ),
            None,
            None,
        ),
        (" ".join(PASSAGE.split()[20:33]), 2, "verbatim"),
        (" ".join(PASSAGE.split()[20:32]), None, None),
        (
            " ".join([*PASSAGE.split()[:9], "inserted", *PASSAGE.split()[9:18]]),
            2,
            "verbatim",
        ),
        (f"{PASSAGE} {QUESTION}", 1, "verbatim"),
        ("We asked which moth drinks from turtle tears.", 3, "verbatim"),
        (ARITHMETIC_QUESTION, 4, "verbatim"),
        ("Add 1, 2, 3, 4, 5, 6, 7, 8 and 9.", None, None),
        *(
            (text, None, None)
            for text in ("Yes", generate_text(3, 500), "", " .", None)
        ),
    ]
    docs_df = make_documents_df(
        spark,
        [*((doc_id, case[0]) for doc_id, case in enumerate(cases)), (None, QUESTION)],
    )
    benchmark_df = make_benchmark_df(spark, [*BENCHMARK_ITEMS, (6, None), (7, "")])
    expected = [
        (doc_id, item_id is not None, item_id, match_type)
        for doc_id, (_, item_id, match_type) in enumerate(cases)
    ]
    assert (
        collect_rows(
            find_contamination(docs_df, benchmark_df),
            "doc_id",
            "contaminated",
            "item_id",
            "match",
        )
        == expected
    )
    monkeypatch.setattr(decontamination, "MOST_BROADCAST_BYTES", 0)
    assert (
        collect_rows(
            find_contamination(docs_df, benchmark_df),
            "doc_id",
            "contaminated",
            "item_id",
            "match",
        )
        == expected
    )


def test_flags_number_heavy_questions_with_substituted_values(spark):
    speed_template = (
        "{} drives {} km in {} hours and {} {} in {} {}. What is his average speed?"
    )
    median_template = "Find the median of {}."
    items = [
        speed_template.format("Tom", 120, 2, 90, "km", 3, "hours"),
        median_template.format([*range(20)]),
        "What is 15% of 80 kg?",
    ]
    variant = speed_template.format("Ben", 150, 4, 60, "km", 5, "hours")
    cases = [
        *(
            (f"{generate_text(offset, offset)} {variant} {generate_text(9, offset)}", 0)
            for offset in range(6)
        ),
        (median_template.format([*range(50, 70)]), 1),
        ("What is 20% of 35 lbs?", 2),
        (speed_template.format("Ben", 7, 7, 7, "miles", 7, "days"), None),
        (f"Ticket numbers of {[*range(100, 400)]}", None),
    ]
    docs_df = make_documents_df(spark, enumerate(text for text, _ in cases))
    result_df = find_contamination(docs_df, make_benchmark_df(spark, enumerate(items)))
    expected = [
        (None, 0.0, None) if item_id is None else (item_id, 1.0, "reparameterised")
        for _, item_id in cases
    ]
    assert [
        row[1:]
        for row in collect_rows(result_df, "doc_id", "item_id", "coverage", "match")
    ] == expected


def test_shared_passage_does_not_cause_join_explosion(spark, monkeypatch):
    instruction = generate_text(7, 14)
    match_counts = []
    original_covered_words = decontamination._covered_words
    items = [
        (item_id, f"{instruction} {generate_text(1_000 + item_id, 14)}")
        for item_id in range(200)
    ]
    doc_rows = [
        (doc_id, f"{generate_text(2_000 + doc_id, doc_id)} {instruction}")
        for doc_id in range(200)
    ]

    def covered_words_spy(matches_df, *args):
        match_counts.append(matches_df.count())
        return original_covered_words(matches_df, *args)

    monkeypatch.setattr(decontamination, "_covered_words", covered_words_spy)
    result_df = find_contamination(
        make_documents_df(spark, [*doc_rows, (200, items[50][1])]),
        make_benchmark_df(spark, items),
    )
    expected = [*((doc_id, 200, 0, 0.5) for doc_id, _ in doc_rows), (200, 200, 50, 1.0)]
    assert (
        collect_rows(result_df, "doc_id", "n_items", "item_id", "coverage") == expected
    )
    assert sum(match_counts) < len(items) * len(doc_rows) / 10


def test_drop_contaminated_preserves_clean_rows_and_accepts_null_item_id(spark):
    docs_df = make_documents_df(
        spark, [(1, QUESTION), (1, QUESTION), (2, "clean"), (2, "clean"), (3, None)]
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(None, QUESTION)]))
    assert clean_df.columns == docs_df.columns
    assert collect_values(clean_df, "doc_id") == [2, 2, 3]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    )
    assert collect_rows(result_df) == [(1, False, 0, None, 0.0, None)]


def test_sample_export_matches_substring_search(spark, sample_export):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize_text(text) for (text,) in stored(sample_export, "benchmark", "text")
    ]
    texts = [
        (doc_id, normalize_text(text))
        for doc_id, text in stored(sample_export, "documents", "doc_id", "text")
    ]
    expected = sorted(
        (doc_id, sum(item in text for item in items)) for doc_id, text in texts
    )
    assert (
        collect_rows(benchmark_contamination(spark, sample_export), "doc_id", "n_items")
        == expected
    )
