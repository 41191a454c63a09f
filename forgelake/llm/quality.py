"""A quality classifier: kernel ridge regression over document statistics, calibrated to a probability.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random features for large-scale kernel
machines", 2007). Training then needs only the normal equations, whose size is independent of the number of documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, std

from forgelake.llm.inputs import clean_binary_labels
from forgelake.llm.tasks import ScratchTables, checkpoint_result, map_batches
from forgelake.llm.text_statistics import NUM_STATISTICS, compute_document_statistics
from forgelake.session import task_count

# Calibration bins for ridge scores, which cluster near 0 and 1. The first and last bins are unbounded.
_BIN_EDGES = np.linspace(-0.5, 1.5, 1_001)


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier features whose inner products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, features: int, seed: int
    ) -> "FourierMap":
        """Sample a feature map for the kernel ``exp(-|(x - y) / bandwidths|^2 / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(centre), features)) / bandwidths[:, None]
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            (statistics - self.centre) @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with the positive label rate as its intercept, and an isotonic probability calibration curve."""

    features: FourierMap
    base_rate: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each row from ``compute_document_statistics``, without a shuffle."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                raw_scores = (
                    self.base_rate
                    + self.features(_to_feature_matrix(batch)) @ self.weights
                )
                scores = np.interp(raw_scores, self.knots, self.probabilities)
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return map_batches(
            statistics.select("doc_id", "statistics"),
            score_batches,
            "doc_id long, score double",
        )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and return ``doc_id`` and a ``score`` in [0, 1] for each document.

    Each text is read once. Null and empty texts are scored normally, and identical texts get identical scores. Rows
    with a null ID are dropped; null labels and other columns are ignored. With no labels, every score is 0.5.
    """
    statistics = checkpoint_result(compute_document_statistics(docs), "statistics")
    return fit_quality_model(statistics, labels).score(statistics)


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    features: int = 384,
    bandwidth: float = 1.0,
    l2_penalty: float = 0.02,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on all labelled rows from ``compute_document_statistics``.

    Calibration uses leave-one-out scores, which have a closed form for ridge regression. Every label can therefore be
    used for both training and calibration without leaking into the score it calibrates.

    Args:
        features: The number of random Fourier features.
        bandwidth: The kernel bandwidth, as a multiple of a document's typical distance from the mean.
        l2_penalty: The L2 regularisation strength.
    """
    spark = statistics.sparkSession
    with ScratchTables(spark, "quality") as scratch:
        examples = scratch.save(
            statistics.select("doc_id", "statistics").join(
                clean_binary_labels(labels), "doc_id"
            )
        )
        count, base_rate, means, scales = _compute_moments(examples)
        feature_map = FourierMap.draw(
            means, scales * bandwidth * np.sqrt(NUM_STATISTICS), features, seed
        )
        if not count:
            return QualityModel(
                feature_map, 0.5, np.zeros(features), np.array([0.5]), np.array([0.5])
            )
        examples = examples.coalesce(task_count(spark, count))

        def build_normal_equations(values: np.ndarray, label: np.ndarray) -> np.ndarray:
            design_matrix = feature_map(values)
            return design_matrix.T @ np.column_stack([design_matrix, label - base_rate])

        sums = _sum_over_partitions(
            examples, build_normal_equations, (features, features + 1)
        )
        inverse = np.linalg.inv(sums[:, :-1] + l2_penalty * np.eye(features))
        weights = inverse @ sums[:, -1]

        def build_histogram(values: np.ndarray, label: np.ndarray) -> np.ndarray:
            design_matrix = feature_map(values)
            leverage = (design_matrix @ inverse * design_matrix).sum(axis=1)
            loo_scores = label - (label - base_rate - design_matrix @ weights) / (
                1 - leverage
            )
            bins = np.searchsorted(_BIN_EDGES, loo_scores)
            return np.array(
                [
                    np.bincount(bins, weight, len(_BIN_EDGES) + 1)
                    for weight in (None, loo_scores, label)
                ]
            )

        curve = fit_isotonic_curve(
            *_sum_over_partitions(examples, build_histogram, (3, len(_BIN_EDGES) + 1))
        )
    return QualityModel(feature_map, base_rate, weights, *curve)


def fit_isotonic_curve(
    counts: np.ndarray, score_sums: np.ndarray, label_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean scores of the non-empty bins and the isotonic regression fit to their mean labels."""
    non_empty = counts > 0
    pools: list[np.ndarray] = []
    for pool in np.column_stack([label_sums, counts, np.ones(len(counts))])[non_empty]:
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    positive_counts, row_counts, bin_counts = np.transpose(pools)
    return score_sums[non_empty] / counts[non_empty], np.repeat(
        positive_counts / row_counts, bin_counts.astype(int)
    )


def _compute_moments(examples: DataFrame) -> tuple[int, float, np.ndarray, np.ndarray]:
    values = [col("statistics")[index] for index in range(NUM_STATISTICS)]
    summary = examples.agg(
        F.count("*"), avg("label"), array(*map(avg, values)), array(*map(std, values))
    )
    count, base_rate, means, stddevs = summary.first()
    scales = [stddev if stddev and stddev > 1e-6 else 1.0 for stddev in stddevs]
    return count, base_rate, np.array([mean or 0.0 for mean in means]), np.array(scales)


def _sum_over_partitions(
    examples: DataFrame,
    aggregate_batch: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum per-batch matrices element-wise within and across partitions. Only the total is collected to the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (
                aggregate_batch(_to_feature_matrix(batch), batch["label"].to_numpy())
                for batch in batches
            ),
            np.zeros(shape),
        ).ravel()
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total[cells]})

    partial_sums = map_batches(examples, sum_partition, "cell long, value double")
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return total


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["statistics"]
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_STATISTICS)
        .astype(np.float64)
    )
