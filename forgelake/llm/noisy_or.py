"""Noisy-OR multiple-instance logistic regression. Only bags are labelled; a bag is positive if any instance is."""

from dataclasses import dataclass

import numpy as np

# The sum of feature weights at which an instance has a 50% probability of being positive.
LOGIT_OFFSET = 8.0

_STEPS, _STEP_SIZE = 400, 0.25
_MIN_LEAK = 0.01


@dataclass(frozen=True)
class Bags:
    """Labelled bags of sparse instances. Instances with no features contribute nothing and can be omitted.

    Attributes:
        labels: The binary label (0 or 1) of each bag.
        bag_of_instance: The bag index of each instance.
        instance_of_entry: The instance index of each feature occurrence.
        feature_of_entry: The feature index of each feature occurrence.
    """

    labels: np.ndarray
    bag_of_instance: np.ndarray
    instance_of_entry: np.ndarray
    feature_of_entry: np.ndarray


def compute_hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Compute each instance's hazard, ``-log(1 - p)``. Summing the hazards in a bag gives the noisy-OR.

    The curve is shifted to be exactly 0 at a weight sum of 0; otherwise any sufficiently large bag would be positive.
    """
    return np.logaddexp(0, weight_sums - LOGIT_OFFSET) - np.logaddexp(0, -LOGIT_OFFSET)


def hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    """Convert instance or bag hazards to probabilities."""
    return -np.expm1(-hazards)


def fit_noisy_or(
    bags: Bags, initial_weights: np.ndarray, prior: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Fit non-negative feature weights using projected Adam.

    ``l1_penalty`` applies to each weight's distance from its ``prior``. With a prior of 0, a feature is eliminated when
    other features explain its bags; with a higher prior, only negative bags containing it can eliminate it. During
    training, each bag has an extra leak instance that accounts for labels no feature explains.
    """
    parameters = np.append(initial_weights, LOGIT_OFFSET / 2)
    lower_bounds = np.append(np.zeros(len(initial_weights)), _MIN_LEAK)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        gradient = _compute_gradient(bags, parameters[:-1], parameters[-1])
        gradient[:-1] += np.where(parameters[:-1] < prior, -l1_penalty, l1_penalty)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.02 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-8)
        )
        parameters = np.maximum(
            lower_bounds,
            parameters - _STEP_SIZE * min(1, 2 - 2 * step / _STEPS) * direction,
        )
    return parameters[:-1]


def _compute_gradient(bags: Bags, weights: np.ndarray, leak: float) -> np.ndarray:
    """Compute the gradient of the bags' negative log-likelihood with respect to the weights and the leak."""
    weight_sums = np.bincount(
        bags.instance_of_entry,
        weights[bags.feature_of_entry],
        len(bags.bag_of_instance),
    )
    hazards = np.bincount(
        bags.bag_of_instance, compute_hazard(weight_sums), len(bags.labels)
    ) + compute_hazard(leak)
    bag_grad = 1 - bags.labels / hazard_to_probability(hazards)
    instance_grad = bag_grad[bags.bag_of_instance] * _hazard_derivative(weight_sums)
    weight_grad = np.bincount(
        bags.feature_of_entry, instance_grad[bags.instance_of_entry], len(weights)
    )
    return np.append(weight_grad, bag_grad.sum() * _hazard_derivative(leak))


def _hazard_derivative(weight_sums: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(LOGIT_OFFSET - weight_sums))
