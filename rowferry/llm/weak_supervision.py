"""Train a classifier from the votes of noisy labelers, without ground-truth labels.

Spark counts each combination of kind, votes and features over the full dataset. Both models are fitted from these
counts alone, and the number of combinations is bounded by the declared cardinalities rather than the data size.
Expectation-maximisation (Dawid and Skene, 1979) estimates each labeler's vote distribution for true and false
candidates. Its posteriors become the soft labels of a logistic regression that also uses the features and is
evaluated as a native Spark expression.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AGAINST, ABSTAIN, FOR = 0, 1, 2

# Weight of the prior accuracies: a fixed pseudo-count plus a fraction of the row count. Votes alone cannot
# identify which of the two clusters is the positive class, so the prior must scale with the corpus.
_ASSUMED_ROWS, _ASSUMED_SHARE = 1000.0, 0.15
# Prior probability that a labeler votes rather than abstains.
_ASSUMED_COVERAGE = 0.25
_L2_PENALTY = 0.02
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """Fitted model parameters for each kind of candidate.

    Attributes:
        inputs: Cardinality of each input column, with labeler columns first and then feature columns.
        reliabilities: Vote probabilities, indexed by kind, labeler, true class and vote.
        weights: Classifier weights per kind: the bias, followed by one weight for each value of each input.
    """

    inputs: Mapping[str, int]
    reliabilities: np.ndarray
    weights: np.ndarray

    def probability(self) -> Column:
        """Return the probability that a row is true, given its ``kind`` and input columns."""
        flat_weights = F.from_json(
            F.lit(str(self.weights.ravel().tolist())), "array<double>"
        )
        bias_index = F.col("kind") * self.weights.shape[1]
        terms = (
            F.get(flat_weights, bias_index + offset + F.col(name))
            for name, offset in _compute_input_offsets(self.inputs).items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.get(flat_weights, bias_index))))


def vote(supports: Column, opposes: Column) -> Column:
    """Build a labeler's vote column. ``opposes`` takes precedence, and null conditions are treated as false."""
    return F.when(opposes, AGAINST).when(supports, FOR).otherwise(ABSTAIN)


def fit_label_model(
    df: DataFrame,
    num_kinds: int,
    accuracies: Mapping[str, float],
    features: Mapping[str, int],
) -> LabelModel:
    """Fit a label model on all rows of ``df``.

    ``df`` needs a ``kind`` below ``num_kinds``, one vote column per labeler, and zero-indexed categorical features.
    ``accuracies`` maps each labeler's column to its prior accuracy.
    """
    inputs = dict.fromkeys(accuracies, 3) | dict(features)
    count_rows = sorted(df.groupBy("kind", *inputs).count().collect())
    table = np.array(count_rows, np.int64).reshape(-1, len(inputs) + 2)
    reliabilities, weights = [], []
    for kind in range(num_kinds):
        values = table[table[:, 0] == kind, 1:-1]
        counts = table[table[:, 0] == kind, -1]
        vote_probs, posterior = estimate_reliabilities(
            values[:, : len(accuracies)], counts, list(accuracies.values())
        )
        design = np.zeros((len(counts), 1 + sum(inputs.values())))
        design[:, 0] = 1
        np.put_along_axis(
            design, values + list(_compute_input_offsets(inputs).values()), 1, axis=1
        )
        reliabilities.append(vote_probs)
        weights.append(_fit_logistic_regression(design, posterior, counts))
    return LabelModel(inputs, np.stack(reliabilities), np.stack(weights))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, accuracies: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's vote distribution per true class, and the posterior of each pattern in ``votes``.

    A pattern with no supporting vote is false by definition, which prevents label switching between the classes.
    """
    prior = _ASSUMED_COVERAGE * np.array(
        [[[p, 0, 1 - p], [1 - p, 0, p]] for p in accuracies]
    )
    prior[..., ABSTAIN] = 1 - _ASSUMED_COVERAGE
    pseudo_count = (_ASSUMED_ROWS + _ASSUMED_SHARE * counts.sum()) / 2
    one_hot_votes = np.eye(3)[votes]
    has_support = (votes == FOR).any(axis=1)
    vote_probs = prior
    class_sizes = np.ones(2)
    posterior = np.zeros(len(counts))
    for _ in range(_MAX_ITERATIONS):
        likelihood = class_sizes * np.exp(
            np.einsum("plv,lcv->pc", one_hot_votes, np.log(vote_probs))
        )
        previous = posterior
        posterior = has_support * likelihood[:, 1] / likelihood.sum(axis=1)
        expected_counts = np.stack([1 - posterior, posterior], axis=1) * counts[:, None]
        class_sizes = expected_counts.sum(axis=0) + pseudo_count
        vote_probs = (
            np.einsum("plv,pc->lcv", one_hot_votes, expected_counts)
            + pseudo_count * prior
        ) / class_sizes[:, None]
        if np.allclose(posterior, previous, rtol=0, atol=1e-7):
            break
    return vote_probs, posterior


def _fit_logistic_regression(
    design: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton's method with a bounded step size."""
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = (
            design.T @ (counts * (predicted - soft_labels)) + _L2_PENALTY * weights
        )
        hessian = design.T * (
            counts * predicted * (1 - predicted)
        ) @ design + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(design @ step).max(initial=0))
        if np.abs(step).max() < 1e-7:
            break
    return weights


def _compute_input_offsets(inputs: Mapping[str, int]) -> dict[str, int]:
    return dict(zip(inputs, np.cumsum([1, *inputs.values()]).tolist()))
