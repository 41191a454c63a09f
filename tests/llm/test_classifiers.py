"""Tests for the quality and toxicity models: components against exact values, and scores against held-out labels."""

import random
import zlib

import numpy as np
import pytest

from forgelake.llm.noisy_or import LOGIT_OFFSET
from forgelake.llm.quality import FourierMap, fit_isotonic_curve, score_quality
from forgelake.llm.queries import quality_scores, toxicity_scores, training_labels
from forgelake.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity_model
from tests.comparing import collect_rows, collect_values
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    labels,
    generate_text,
    stored,
)

# Synthetic placeholders for real insults.
INSULTS = ("zorchwit", "quaffox", "vexhump")
INVALID_LABELS = [(0, None), (1, 7), (None, 1), (10**6, 1)]


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((20, 3))
    features = FourierMap.draw(np.zeros(3), np.full(3, 2.0), features=20_000, seed=0)(
        points
    )
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8), abs=0.03
    )


def test_isotonic_calibration_pools_decreasing_bins_by_weight():
    counts = np.array([2, 1, 0, 3, 4])
    label_sums = np.array([0, 1, 0, 1, 3])
    knots, probabilities = fit_isotonic_curve(counts, counts * np.arange(5), label_sums)
    assert (knots.tolist(), probabilities.tolist()) == (
        [0, 1, 3, 4],
        [0, 0.5, 0.5, 0.75],
    )


def test_quality_model_learns_nonlinear_decision_boundary(spark):
    lengths = [(8, 120, 120, 2_000)[i % 4] * (100 + i) // 100 for i in range(160)]
    rows = [
        (doc_id, generate_text(doc_id, length)) for doc_id, length in enumerate(lengths)
    ]
    edge_cases = [
        (200, None),
        (201, ""),
        (202, generate_text(1, 100_000)),
        (203, rows[1][1]),
        (203, rows[1][1]),
        (None, "no id"),
    ]
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id % 4 in (1, 2))) for doc_id in range(160) if doc_id % 5]
        + INVALID_LABELS,
    )
    scores = collect_rows(
        score_quality(make_documents_df(spark, rows + edge_cases), labels_df)
    )
    assert all(
        score > 0.7 if doc_id % 4 in (1, 2) else score < 0.3
        for doc_id, score in scores[:160:5]
    )
    assert [doc_id for doc_id, _ in scores[160:]] == [200, 201, 202, 203, 203]
    assert all(0 <= score <= 1 for _, score in scores)
    assert (scores[160][1], scores[-1][1]) == pytest.approx(
        (scores[161][1], scores[1][1])
    )


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    model = ToxicityModel({"zor-": LOGIT_OFFSET - 1, "zorch": 1.0})
    docs_df = make_documents_df(
        spark,
        [
            (1, "Fine. ZORCH!\nzorch zorch"),
            (2, None),
            (3, " ?"),
            (3, " ?"),
            (None, "zorch"),
        ],
    )
    toxic_row, *blank_rows = sorted(model.score(docs_df).collect())
    approx_half = pytest.approx(0.5, abs=1e-3)
    assert [tuple(sentence) for sentence in toxic_row.offending] == [
        (6, 12, approx_half),
        (13, 24, approx_half),
    ]
    assert toxic_row.score == pytest.approx(1 - (1 - toxic_row.offending[0].score) ** 2)
    assert blank_rows == [(2, 0, []), (3, 0, []), (3, 0, [])]


def test_learns_toxic_sentences_from_document_labels(spark):
    rng, rows, injected_sentences = random.Random(0), [], {}
    for doc_id in range(200):
        prefix, suffix = (
            generate_text(doc_id + seed_offset, 9 * rng.randint(1, 20))
            for seed_offset in (0, 1_000)
        )
        if doc_id % 4 == 0:
            injected_sentences[doc_id] = (
                f"{generate_text(2_000 + doc_id, 3)} {rng.choice(INSULTS)}!"
            )
        rows.append((doc_id, f"{prefix} {injected_sentences.get(doc_id, '')} {suffix}"))
    injected_sentences[301] = f"{INSULTS[0]}."
    rows += [
        (300, generate_text(5_000, 90_000)),
        (301, f"{generate_text(5_001, 90_000)} {injected_sentences[301]}"),
        (302, None),
    ]
    docs_df = make_documents_df(spark, rows)
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id in injected_sentences)) for doc_id in range(150)]
        + [(302, 1), *INVALID_LABELS],
    )

    scores_by_id = collect_by_id(fit_toxicity_model(docs_df, labels_df).score(docs_df))
    flagged_sentences = {
        doc_id: [text[start:end] for start, end, _ in scores_by_id[doc_id].offending]
        for doc_id, text in rows[150:]
    }
    assert flagged_sentences == {
        doc_id: [injected_sentences[doc_id]] if doc_id in injected_sentences else []
        for doc_id, _ in rows[150:]
    }
    non_toxic_df = drop_toxic(docs_df, labels_df)
    assert non_toxic_df.columns == docs_df.columns
    assert collect_values(non_toxic_df, "doc_id") == [
        doc_id for doc_id, _ in rows if doc_id not in injected_sentences
    ]


def test_learns_insult_that_only_cooccurs_with_another(spark):
    common_insult, cooccurring_insult, _ = INSULTS
    suffixes = [
        "",
        "",
        f"{common_insult}!",
        f"{common_insult}! {{}} {cooccurring_insult}!",
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 36)} {suffixes[doc_id % 4].format(generate_text(-doc_id, 2))}",
        )
        for doc_id in range(400)
    ]
    rows += [(doc_id, generate_text(doc_id, 36)) for doc_id in range(400, 1_600)]
    model = fit_toxicity_model(
        make_documents_df(spark, rows),
        labels(spark, [(doc_id, int("!" in text)) for doc_id, text in rows]),
    )
    ((_, _, toxic_spans),) = model.score(
        make_documents_df(spark, [(1, f"Fine. {cooccurring_insult}.")])
    ).collect()
    assert [(start, end) for start, end, _ in toxic_spans] == [
        (6, 7 + len(cooccurring_insult))
    ]


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark):
    benign_text = generate_text(0, 45, letters="fhjwz")
    toxic_texts = [f"{generate_text(seed, 40)} {INSULTS[0]}!" for seed in range(60)]
    toxic_texts += [f"{benign_text} {INSULTS[0]}! {i}" for i in range(200)]
    rows = list(
        enumerate(
            [*toxic_texts, *(generate_text(seed, 40) for seed in range(1_000, 2_000))]
        )
    )
    model = fit_toxicity_model(
        make_documents_df(spark, rows),
        labels(spark, [(doc_id, int("!" in text)) for doc_id, text in rows]),
    )
    assert collect_values(
        model.harmless(make_documents_df(spark, [(1, benign_text), (2, INSULTS[0])])),
        "doc_id",
    ) == [1]


def test_long_toxic_near_duplicates_do_not_prevent_learning_other_insults(spark):
    benign_text = generate_text(0, 5_000, letters="cfhjwy")
    toxic_texts = [
        f"{generate_text(seed, 40)} {INSULTS[seed % 3]}!" for seed in range(120)
    ]
    toxic_texts += [f"{benign_text} {INSULTS[0]}! {i}" for i in range(200)]
    rows = list(
        enumerate(
            [*toxic_texts, *(generate_text(seed, 40) for seed in range(1_000, 2_000))]
        )
    )
    model = fit_toxicity_model(
        make_documents_df(spark, rows),
        labels(spark, [(doc_id, int("!" in text)) for doc_id, text in rows]),
    )
    unseen_texts = [
        generate_text(3_000, 40),
        *(f"{generate_text(3_001, 40)} {insult}!" for insult in INSULTS),
    ]
    assert collect_values(
        model.harmless(make_documents_df(spark, enumerate(unseen_texts))), "doc_id"
    ) == [0]


def test_empty_labels_give_zero_toxicity_and_neutral_quality(spark):
    empty_labels_df = labels(spark, [])
    for rows in ([], [(1, "some text")]):
        docs_df = make_documents_df(spark, rows)
        assert collect_values(score_quality(docs_df, empty_labels_df), "score") == [
            0.5
        ] * len(rows)
        assert collect_values(
            fit_toxicity_model(docs_df, empty_labels_df).score(docs_df), "score"
        ) == [0] * len(rows)


@pytest.mark.parametrize(
    ("query", "label", "least_f1"),
    [(quality_scores, "quality", 0.99), (toxicity_scores, "toxic", 0.9)],
)
def test_meets_minimum_f1_on_held_out_labels(
    spark, large_export, query, label, least_f1
):
    scores_by_id = collect_by_id(query(spark, large_export))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scores_by_id.items()
    )
    assert not any(
        scores_by_id[doc_id].held_out
        for doc_id in collect_values(
            training_labels(spark, large_export, label), "doc_id"
        )
    )
    ground_truth = stored(large_export, "labels", "doc_id", label)
    held_out_pairs = [
        (value, scores_by_id[doc_id].predicted)
        for doc_id, value in ground_truth
        if scores_by_id[doc_id].held_out
    ]
    actual, predicted = np.transpose(held_out_pairs)
    assert 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum()) >= least_f1
