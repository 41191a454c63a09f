"""Tests for soft domain assignment and for fitting bounded sampling rates to a target mixture."""

from collections import Counter

import numpy as np
import pytest

from forgelake.llm.domains import compute_domain_posteriors
from forgelake.llm.mixing import fit_mixture
from forgelake.llm.queries import JUNK, JUNK_SHARE, language_mixture, read_table
from tests.comparing import collect_rows, collect_values
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    generate_text,
    stored,
    table,
)


def generate_mixed_text(seed: int, n_north_words: int, n_south_words: int) -> str:
    return f"{generate_text(seed, n_north_words, 'k')} {generate_text(seed, n_south_words, 'm')}"


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a 3:1 north/south corpus with mixed texts and edge cases, plus labels for 50 documents per domain."""
    single_domain_rows = [
        (
            doc_id,
            (
                generate_mixed_text(doc_id, 100, 0)
                if doc_id < 300
                else generate_mixed_text(doc_id, 0, 100)
            ),
        )
        for doc_id in range(400)
    ]
    mixed_rows = [
        (doc_id, generate_mixed_text(doc_id, 50, 50)) for doc_id in range(400, 440)
    ]
    edge_case_rows = [
        (500, None),
        (501, " "),
        (502, "unseen"),
        (502, "unseen"),
        (503, generate_mixed_text(1, 20_000, 0)),
        (None, "no id"),
    ]
    labels = [
        (doc_id, "north" if doc_id < 300 else "south") for doc_id in range(250, 350)
    ]
    labels += [(250, "north"), (1, None), (None, "south"), (999, "west")]
    return make_documents_df(
        spark, single_domain_rows + mixed_rows + edge_case_rows
    ), table(spark, labels, doc_id="int64", domain="string")


def test_infers_posteriors_for_single_and_mixed_domain_documents(corpus):
    domains, posteriors_df = compute_domain_posteriors(*corpus)
    rows = collect_by_id(posteriors_df)
    assert domains == ["north", "south"]
    assert all(rows[doc_id].posterior[doc_id >= 300] > 0.99 for doc_id in range(400))
    assert (
        0.3 < np.median([rows[doc_id].posterior[0] for doc_id in range(400, 440)]) < 0.7
    )
    assert [rows[doc_id].n_tokens for doc_id in (500, 501, 502, 503)] == [
        0,
        0,
        2,
        20_000,
    ]
    assert rows[500].posterior == pytest.approx([0.5, 0.5])


def test_learns_rare_domain_from_small_sample_and_preserves_prior(spark):
    rows = [
        (
            doc_id,
            (
                generate_mixed_text(doc_id, 100, 0)
                if doc_id < 1_000
                else generate_mixed_text(doc_id, 0, 100)
            ),
        )
        for doc_id in range(1_003)
    ]
    labels = [
        (doc_id, "north" if doc_id < 1_000 else "south") for doc_id in range(1_002)
    ]
    docs_df = make_documents_df(spark, [*rows, (2_000, None)])
    labels_df = table(spark, labels, doc_id="int64", domain="string")
    domains, posteriors_df = compute_domain_posteriors(
        docs_df, labels_df, most_documents=10
    )
    result = collect_by_id(posteriors_df)
    assert domains == ["north", "south"]
    assert result[1_002].posterior[1] > 0.5
    assert result[2_000].posterior == pytest.approx([1_000 / 1_002, 2 / 1_002])


def test_expected_tokens_match_targets_and_copies_match_sampling_rates(corpus):
    mixture = fit_mixture(*corpus, {"north": 1, "south": 1, "west": 5})
    rows = collect_by_id(mixture.rates)
    total_tokens = sum(row.n_tokens for row in rows.values())
    for domain in ("north", "south"):
        expected = sum(
            row.rate * row.n_tokens * row.posterior[domain] for row in rows.values()
        )
        assert (
            expected
            == pytest.approx(total_tokens / 2, rel=0.005)
            == mixture.expected_tokens[domain]
        )
    assert all(
        0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows.values()
    )
    assert sum(row.copies for row in rows.values()) == pytest.approx(
        sum(row.rate for row in rows.values()), rel=0.06
    )
    assert rows[500].rate == rows[501].rate == 0

    sampled_df = mixture.draw(corpus[0])
    assert sampled_df.columns == corpus[0].columns
    expected_counts = Counter(
        {
            doc_id: row.copies * (2 if doc_id == 502 else 1)
            for doc_id, row in rows.items()
        }
    )
    assert Counter(collect_values(sampled_df, "doc_id")) == expected_counts


def test_infeasible_target_clamps_rates_to_bounds(corpus):
    rows = collect_by_id(fit_mixture(*corpus, {"south": 1}, max_rate=1.5).rates)
    assert all(
        rows[doc_id].rate == pytest.approx(1.5 if doc_id >= 300 else 0, abs=1e-3)
        for doc_id in range(400)
    )


def test_rates_are_uniform_without_labels_and_empty_for_empty_input(spark):
    empty_labels_df = table(spark, [], doc_id="int64", domain="string")
    rates_df = fit_mixture(
        make_documents_df(spark, [(1, "one"), (2, "two words")]),
        empty_labels_df,
        {"north": 1},
        budget=2,
    ).rates
    assert collect_rows(rates_df, "doc_id", "rate", "copies") == [
        (1, 2.0, 2),
        (2, 2.0, 2),
    ]
    assert (
        fit_mixture(make_documents_df(spark, []), empty_labels_df, {}).rates.collect()
        == []
    )


def test_sample_export_meets_junk_share_and_classifies_unlabelled_documents(
    spark, sample_export
):
    mixture = language_mixture(
        spark, read_table(spark, sample_export, "documents"), sample_export
    )
    assert mixture.expected_tokens == pytest.approx(mixture.target_tokens, rel=0.02)
    assert mixture.target_tokens[JUNK] == pytest.approx(
        JUNK_SHARE * sum(mixture.target_tokens.values())
    )
    labelled_ids = {doc_id for (doc_id,) in stored(sample_export, "labels", "doc_id")}
    languages = dict(stored(sample_export, "documents", "doc_id", "lang"))
    predictions = {
        row.doc_id: max(row.posterior, key=row.posterior.get)
        for row in mixture.rates.collect()
    }
    assert (
        np.mean(
            [
                predictions[doc_id] in (languages[doc_id], JUNK)
                for doc_id in predictions.keys() - labelled_ids
            ]
        )
        > 0.95
    )
