"""Toxicity detection with multiple-instance learning: a document is toxic if any of its sentences is.

Sentences are scored by a logistic model over words and stems, and a document's score is the noisy-or of its sentences.
The model can therefore identify toxic sentences despite being trained only on document labels.
"""

import functools
import itertools
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, xxhash64

from forgelake.llm.inputs import (
    clean_binary_labels,
    sample_labelled_texts,
    select_texts,
    sanitized_text,
)
from forgelake.llm.noisy_or import (
    Bags,
    fit_noisy_or,
    compute_hazard,
    hazard_to_probability,
)
from forgelake.llm.tasks import (
    ScratchTables,
    map_partitions,
    map_rows,
    ship_library,
    iter_tuples,
)

TOXICITY_THRESHOLD = 0.3

_SENTENCE = re.compile(r"\w[^.!?\n。！？]*[.!?。！？]*")
_WORD = re.compile(r"\w+")
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_WORD_CACHE_SIZE = 1 << 17
# A term is a candidate if it is at least this many times as frequent in toxic documents as in clean ones.
_MIN_LIFT = 4.0
# Standard errors for the lower confidence bound on lift. Set high because many terms are tested.
_WILSON_Z_SCORE = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for words and for stems such as ``idio-``. A sentence with no weighted terms scores 0."""

    weights: Mapping[str, float]

    def score(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and the ``offending`` sentences for each row, without a shuffle.

        A sentence (``start``, ``end`` in code points, ``score``) is listed if it reaches ``threshold`` or has the top
        score, including ties, in a document that does. A null or empty text has no sentences and scores 0. Duplicate
        rows give duplicate results, rows with a null id are dropped, and other columns are ignored.
        """

        def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            score_text = self._judge(threshold)
            return ((doc_id, *score_text(text)) for doc_id, text in rows)

        schema = "doc_id long, score double, offending array<struct<start int, end int, score double>>"
        return map_partitions(select_texts(docs), score_partition, schema)

    def harmless(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Filter ``docs`` to rows with a non-null id and a score below ``threshold``, without a shuffle."""

        @arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            score_text = self._judge(threshold)
            for texts in batches:
                yield pa.array(
                    [
                        score_text(text)[0]
                        for (text,) in iter_tuples([pa.record_batch({"text": texts})])
                    ],
                    "double",
                )

        ship_library(docs.sparkSession)
        return docs.filter(
            col("doc_id").isNotNull() & (score(sanitized_text()) < threshold)
        )

    def _judge(self, threshold: float) -> Callable[[str], tuple[float, list[tuple]]]:
        @functools.lru_cache(_WORD_CACHE_SIZE)
        def get_weight(word: str) -> float:
            return sum(self.weights.get(term, 0.0) for term in _extract_terms(word))

        # Prefilter: most texts and sentences contain no term even as a substring, so they need no further splitting.
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in self.weights:
            automaton.add_word(term.removesuffix("-").casefold())
        automaton.make_automaton()

        def contains_term(text: str) -> bool:
            return bool(self.weights) and any(automaton.iter(text.casefold()))

        def score_text(text: str) -> tuple[float, list[tuple]]:
            if not contains_term(text):
                return 0.0, []
            sentences = [
                sentence
                for sentence in _SENTENCE.finditer(text)
                if contains_term(sentence[0])
            ]
            hazards = compute_hazard(
                np.array(
                    [
                        sum(map(get_weight, _words(sentence[0])))
                        for sentence in sentences
                    ]
                )
            )
            scores = hazard_to_probability(hazards)
            doc_score = float(hazard_to_probability(hazards.sum()))
            offending_indices = (
                np.flatnonzero(scores >= min(threshold, scores.max(initial=0)))
                if doc_score >= threshold
                else ()
            )
            return doc_score, [
                (*sentences[index].span(), scores[index]) for index in offending_indices
            ]

        return score_text


def drop_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Fit a model on the labelled subset of ``docs`` and return the rows that it scores as non-toxic."""
    return fit_toxicity_model(docs, labels).harmless(docs, threshold)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 40_000,
    sparsity: float = 0.6,
) -> ToxicityModel:
    """Learn sentence scores from document ``labels`` (``doc_id``, ``label``). Null labels are ignored.

    Spark selects the terms associated with toxic documents and reduces each document to the sentences containing them,
    which is small enough to fit on the driver. Toxic documents tend to contain several insults, so a few terms could
    explain every label. To learn the others too, each weight is regularized towards the lower confidence bound of its
    term's log lift rather than towards zero. With no toxic examples, the model scores every document 0.

    Args:
        max_documents: The maximum number of labelled documents to sample. Documents are not truncated.
        sparsity: The strength of the L1 penalty on each weight's distance from its regularization target.
    """
    with ScratchTables(docs.sparkSession, "toxicity") as scratch:
        sample = sample_labelled_texts(
            select_texts(docs), clean_binary_labels(labels), max_documents
        )
        examples = scratch.save(sample.select("label", "text").distinct())
        label_counts = dict(examples.groupBy("label").count().collect())
        base_odds = label_counts.get(1, 0) / (label_counts.get(0, 0) + 1)
        if not (
            base_odds and (candidates := _select_candidate_terms(examples, base_odds))
        ):
            return ToxicityModel({})
        terms, *counts = zip(*candidates, strict=True)
        toxic_counts, clean_counts = np.array(counts)
        effective_counts = np.minimum(
            toxic_counts, _count_distinct_contexts(examples.filter("label = 1"), terms)
        )
        bags = _build_bags(examples, terms)
    lift = toxic_counts / (clean_counts + 1) / base_odds
    lift_lower_bound = _wilson_lower_odds(effective_counts, clean_counts) / base_odds
    weights = fit_noisy_or(
        bags, np.log(lift), np.log(np.maximum(lift_lower_bound, 1)), sparsity
    ).tolist()
    return ToxicityModel(
        {
            term: weight
            for term, weight in zip(terms, weights, strict=True)
            if weight > 0
        }
    )


def _words(text: str) -> dict[str, None]:
    return dict.fromkeys(_WORD.findall(text.lower()))


def _extract_terms(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}-" for length in _STEM_LENGTHS if length <= len(word)),
    ]


def _make_feature_lookup(terms: Sequence[str]) -> Callable[[str], list[int]]:
    """Return a cached function that maps a word to the indices of its terms in ``terms``."""
    term_indices = {term: index for index, term in enumerate(terms)}
    return functools.lru_cache(_WORD_CACHE_SIZE)(
        lambda word: [
            term_indices[term] for term in _extract_terms(word) if term in term_indices
        ]
    )


def _select_candidate_terms(
    examples: DataFrame, base_odds: float
) -> list[tuple[str, int, int]]:
    """Return all terms associated with toxic documents, sorted by term, with their toxic and clean document counts.

    The counts are unsuitable for ranking: near-duplicates of one long toxic text would rank its words above any insult.
    """

    def extract_document_terms(label: int, text: str) -> tuple[int, list[str]]:
        return label, list(
            {term for word in _words(text) for term in _extract_terms(word)}
        )

    doc_terms = map_rows(
        examples, extract_document_terms, "label int, terms array<string>"
    ).withColumn("term", explode("terms"))
    counts = doc_terms.groupBy("term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    lift = col("toxic") / (col("clean") + 1) / base_odds
    return sorted(counts.filter((col("toxic") >= 2) & (lift >= _MIN_LIFT)).collect())


def _count_distinct_contexts(examples: DataFrame, terms: Sequence[str]) -> list[int]:
    """Count the distinct words that precede each term. Near-duplicate texts barely affect this count."""

    def extract_contexts(rows: Iterator[tuple]) -> Iterator[tuple]:
        get_features = _make_feature_lookup(terms)
        for (text,) in rows:
            bigrams = itertools.pairwise(["", *_WORD.findall(text.lower())])
            yield from {
                (feature, prev_word)
                for prev_word, word in bigrams
                for feature in get_features(word)
            }

    contexts = map_partitions(
        examples.select("text"),
        extract_contexts,
        "feature int, before string",
        batch_rows=8_192,
    )
    counts = dict(contexts.distinct().groupBy("feature").count().collect())
    return [counts[feature] for feature in range(len(terms))]


def _wilson_lower_odds(successes: np.ndarray, failures: np.ndarray) -> np.ndarray:
    """Return the odds of success at the lower bound of the Wilson score interval."""
    trials = successes + failures
    z_squared = _WILSON_Z_SCORE**2
    lower_bound = (
        successes
        + z_squared / 2
        - np.sqrt(z_squared * (successes * failures / trials + z_squared / 4))
    ) / (trials + z_squared)
    return lower_bound / (1 - lower_bound)


def _build_bags(examples: DataFrame, terms: Sequence[str]) -> Bags:
    def featurize(rows: Iterator[tuple]) -> Iterator[tuple]:
        get_features = _make_feature_lookup(terms)
        for sort_key, label, text in rows:
            sentences = [
                [feature for word in _words(sentence) for feature in get_features(word)]
                for sentence in _SENTENCE.findall(text)
            ]
            yield sort_key, label, list(filter(None, sentences))

    # A fixed summation order makes the model deterministic regardless of partitioning.
    keyed = examples.select(xxhash64("label", "text").alias("order"), "label", "text")
    schema = "order long, label int, sentences array<array<int>>"
    featurized = map_partitions(keyed, featurize, schema).toArrow().sort_by("order")
    documents = featurized["sentences"].combine_chunks()
    sentences = documents.flatten()
    columns = (
        featurized["label"],
        *map(pc.list_parent_indices, (documents, sentences)),
        sentences.flatten(),
    )
    return Bags(*(column.to_numpy() for column in columns))
