"""Mix a corpus to target weights of domains, where a document may belong to several. All of it is SQL functions.

A document of ``n`` tokens, drawn at rate ``r``, gives ``r * n * posterior`` tokens to each domain in expectation. The
rates minimise the squared gaps between those totals and the targets, each divided by its domain's natural total. With
that scaling a gradient step of 1 is always safe: it moves each rate by the relative gaps of its document's domains.
"""

import functools
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from forgelake.llm.domains import compute_domain_posteriors
from forgelake.llm.tasks import ScratchTables, checkpoint_result

_CHECKPOINT_INTERVAL = 6


@dataclass(frozen=True)
class Mixture:
    """Fitted rates, and what they achieve.

    Attributes:
        rates: Per ``doc_id``: ``n_tokens``, the ``posterior`` by domain, the ``rate``, and the ``copies`` drawn at it.
        target_tokens: The tokens wanted of each domain.
        expected_tokens: The tokens that the rates give. They miss the targets where no rates within bounds can do.
    """

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    def draw(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs``, unchanged, each as many times as it has copies."""
        drawn = self.rates.select("doc_id", "copies").filter("copies > 0")
        rows = docs.select("doc_id", struct("*").alias("row")).join(drawn, "doc_id")
        return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def fit_mixture(
    docs: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    most_steps: int = 60,
    seed: int = 0,
) -> Mixture:
    """Fit a rate per document, so that the domains of ``labelled`` (``doc_id``, ``domain``) get their ``weights``.

    Weights are scaled to sum to 1 over the domains that have labelled documents; a domain without a weight has 0. If
    that leaves no weight, as without labels, all documents get the same rate. Null and blank texts get rate 0, and
    equal texts equal rates. Rows that share an id are drawn together, rows without one are left out, and other columns
    are ignored.

    Args:
        budget: The tokens wanted in all, as a multiple of the corpus's.
        max_rate: The most times that a document may be drawn.
        tolerance: The fit ends when a step changes the rates by less than this, in the mean over all tokens,
        most_steps: or after so many steps. Each is one aggregate over the rates, and reads no text.
    """
    if min(weights.values(), default=0) < 0 or budget < 0 or max_rate < 0:
        raise ValueError("Weights, the budget and the highest rate cannot be negative")
    domains, members = compute_domain_posteriors(docs, labelled)
    natural, _ = _compute_token_totals(
        members.withColumns({"rate": lit(1.0), "before": lit(1.0)}), len(domains)
    )
    shares = [weights.get(domain, 0.0) for domain in domains]
    shares = shares if any(shares) else natural
    targets = [budget * sum(natural) * share / (sum(shares) or 1) for share in shares]

    even = float(min(budget, max_rate))
    state = members.withColumns({"rate": lit(even), "before": lit(even)})
    totals = earlier = [even * total for total in natural]
    with ScratchTables(docs.sparkSession, "mixture") as steps:
        run = 0
        for step in range(1, most_steps + 1 if any(natural) else 0):
            momentum = run / (run + 3)
            ahead = [
                now + momentum * (now - then)
                for now, then in zip(totals, earlier, strict=True)
            ]
            state = _apply_gradient_step(
                state, momentum, _compute_residuals(ahead, targets, natural), max_rate
            )
            state = state if step % _CHECKPOINT_INTERVAL else steps.save(state)
            earlier, (totals, moved) = totals, _compute_token_totals(
                state, len(domains)
            )
            if moved <= tolerance * sum(natural):
                break
            run = (
                run + 1
                if _compute_loss(totals, targets, natural)
                < _compute_loss(earlier, targets, natural)
                else 0
            )
        rates = checkpoint_result(_sample_copy_counts(state, domains, seed), "mixture")
    return Mixture(
        rates,
        dict(zip(domains, targets, strict=True)),
        dict(zip(domains, totals, strict=True)),
    )


def compute_tempered_weights(
    labelled: DataFrame, power: float = 0.5
) -> dict[str, float]:
    """Weights that lift the small domains: each one's number of labelled rows to a ``power`` below 1."""
    sizes = (
        labelled.filter(col("domain").isNotNull())
        .groupBy(col("domain").cast("string"))
        .count()
    )
    return {domain: size**power for domain, size in sizes.collect()}


def _apply_gradient_step(
    state: DataFrame, momentum: float, gaps: Sequence[float], max_rate: float
) -> DataFrame:
    """One accelerated gradient step of every rate, projected back into its bounds."""
    gradient = functools.reduce(
        operator.add, (col("posterior")[index] * gap for index, gap in enumerate(gaps))
    )
    stepped = col("rate") + momentum * (col("rate") - col("before")) - gradient
    rate = least(greatest(stepped, lit(0.0)), lit(float(max_rate)))
    return state.withColumns({"rate": rate, "before": col("rate")})


def _compute_token_totals(
    state: DataFrame, n_domains: int
) -> tuple[list[float], float]:
    """The expected tokens of each domain, and the tokens that the last step moved."""
    tokens = (
        F.sum(col("n_tokens") * col("rate") * col("posterior")[index])
        for index in range(n_domains)
    )
    *totals, moved = state.agg(
        *tokens, F.sum(col("n_tokens") * F.abs(col("rate") - col("before")))
    ).first()
    return [total or 0.0 for total in totals], moved or 0.0


def _compute_residuals(
    totals: Sequence[float], targets: Sequence[float], natural: Sequence[float]
) -> list[float]:
    return [
        (total - target) / (mass or 1)
        for total, target, mass in zip(totals, targets, natural, strict=True)
    ]


def _compute_loss(
    totals: Sequence[float], targets: Sequence[float], natural: Sequence[float]
) -> float:
    return sum(
        mass * gap**2
        for gap, mass in zip(
            _compute_residuals(totals, targets, natural), natural, strict=True
        )
    )


def _sample_copy_counts(state: DataFrame, domains: list[str], seed: int) -> DataFrame:
    """Round each rate up or down by a lot that depends on the id alone, so that a retried task draws the same."""
    rate = when(col("n_tokens") > 0, col("rate")).otherwise(0.0)
    lot = pmod(xxhash64(lit(seed), "doc_id"), lit(1 << 40)) / (1 << 40)
    posterior = map_from_arrays(lit(domains).cast("array<string>"), "posterior").alias(
        "posterior"
    )
    copies = floor(rate + lot).cast("int").alias("copies")
    return state.select("doc_id", "n_tokens", posterior, rate.alias("rate"), copies)
