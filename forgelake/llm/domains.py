"""Soft membership of documents in domains, by naive Bayes over hashed words. All of it is SQL functions."""

import functools
import math
import operator
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    pmod,
    row_number,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.window import Window

from forgelake.llm.inputs import select_texts
from forgelake.llm.tasks import ScratchTables, checkpoint_result

# The model has one row per bucket, and at most this many numbers in all, so it is safe to broadcast.
_BUCKETS, _MOST_WEIGHTS = 1 << 16, 1 << 23
_SMOOTHING = 0.2


def compute_domain_posteriors(
    docs: DataFrame,
    labelled: DataFrame,
    most_documents: int = 20_000,
    evidence: float = 8.0,
) -> tuple[list[str], DataFrame]:
    """The sorted domains of ``labelled`` (``doc_id``, ``domain``), and how far each document belongs to each.

    The table has one row per ``doc_id`` with its ``n_tokens``, which are its words, and a ``posterior`` per domain. A
    null or blank text has no tokens and gets the prior. Rows that share an id count as one text. Null domains are
    ignored, and of several for one id the first by name holds. The domains and their priors come from all labelled ids
    that are among the documents.

    Args:
        most_documents: The bound on the sample of labelled documents that the classifier learns its words from. It is
            drawn per domain, and holds at least one document of each.
        evidence: The number of independent words that a long text is worth. Naive Bayes takes all words to be
            independent, and would put even a text of two halves wholly in one domain.
    """
    texts = select_texts(docs)
    given = labelled.select(
        col("doc_id").cast("long"), col("domain").cast("string")
    ).dropna()
    labels = given.groupBy("doc_id").agg(F.min("domain").alias("domain"))
    with ScratchTables(docs.sparkSession, "domains") as steps:
        present = steps.save(labels.join(texts.select("doc_id"), "doc_id", "left_semi"))
        sizes = dict(sorted(present.groupBy("domain").count().collect()))
        chosen = _sample_by_domain(
            present, _compute_domain_quota(sizes.values(), most_documents)
        )
        examples = steps.save(texts.join(broadcast(chosen), "doc_id"))
        buckets = min(_BUCKETS, _MOST_WEIGHTS // max(1, len(sizes)))
        model = steps.save(
            _compute_word_log_probs(_words(examples, "domain", buckets), list(sizes))
        )
        weights = model.columns[1:]
        words = _words(texts, "doc_id", buckets).join(
            broadcast(model), "bucket", "left"
        )
        sums = words.groupBy("doc_id").agg(
            count("bucket").alias("n_tokens"), *(F.sum(w).alias(w) for w in weights)
        )

        discount = evidence / greatest("n_tokens", lit(evidence))
        logits = [
            math.log(size) + discount * zeroifnull(w)
            for w, size in zip(weights, sizes.values(), strict=True)
        ]
        scored = sums.select(
            "doc_id", "n_tokens", array(*logits).cast("array<double>").alias("logits")
        )
        odds = scored.withColumn(
            "odds", transform("logits", lambda logit: exp(logit - array_max("logits")))
        )
        posterior = transform(
            "odds", lambda each: each / aggregate("odds", lit(0.0), lambda a, b: a + b)
        )
        return list(sizes), checkpoint_result(
            odds.select("doc_id", "n_tokens", posterior.alias("posterior")), "domains"
        )


def _compute_domain_quota(sizes: Collection[int], total: int) -> int:
    """The most documents that one domain gives to a sample of ``total``. Large ones share what small ones leave."""
    for place, size in enumerate(sorted(sizes)):
        if size > (even := total // (len(sizes) - place)):
            return max(1, even)
        total -= size
    return max(sizes, default=1)


def _sample_by_domain(labels: DataFrame, quota: int) -> DataFrame:
    """At most ``quota`` rows of each domain, the same in every run. Tasks thin theirs first, to about twice that."""
    sized = labels.join(broadcast(labels.groupBy("domain").count()), "domain")
    lot = pmod(xxhash64("doc_id"), col("count"))
    place = row_number().over(Window.partitionBy("domain").orderBy(lot, "doc_id"))
    ranked = sized.filter(lot < 2 * quota + 64).withColumn("place", place)
    return ranked.filter(col("place") <= quota).select("doc_id", "domain")


def _words(texts: DataFrame, key: str, buckets: int) -> DataFrame:
    """The bucket of each word. The empty pieces at a text's ends have none, and keep a blank text in the result."""
    words = texts.select(key, explode(split("text", r"\s+")).alias("word"))
    return words.select(
        key, when(col("word") != "", pmod(F.hash("word"), lit(buckets))).alias("bucket")
    )


def _compute_word_log_probs(words: DataFrame, domains: list[str]) -> DataFrame:
    """Per bucket and domain, the log of its frequency there, smoothed towards its mean frequency in all domains."""
    if not domains:
        return words.select("bucket").limit(0)
    names = [f"domain_{index}" for index in range(len(domains))]
    tallies = (
        count_if(col("domain") == domain).alias(name)
        for name, domain in zip(names, domains, strict=True)
    )
    counts = words.dropna().groupBy("bucket").agg(*tallies)
    totals = counts.agg(*map(F.sum, names)).first()
    shares = [
        col(name) / (total or 1) for name, total in zip(names, totals, strict=True)
    ]
    background = _SMOOTHING * functools.reduce(operator.add, shares) / len(domains)
    return counts.select(
        "bucket",
        *(log(share + background).alias(name) for name, share in zip(names, shares)),
    )
