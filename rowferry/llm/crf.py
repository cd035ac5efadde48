"""A linear-chain conditional random field (CRF) for BIO tagging.

Each token has one feature index per template into a shared weight table. OUTSIDE always scores 0, so each weight is a
pair of scores for BEGIN and INSIDE. Sequences are implicitly padded with an OUTSIDE token at both ends.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = (0, 1, 2)

_ROW_TOKENS, _BATCH_ROWS = 32, 128


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters: ``weights`` by feature and tag (BEGIN, INSIDE), and ``transitions`` by previous and next tag."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return the BEGIN and INSIDE emission scores of each token."""
        return sum(self.weights.take(indices, axis=0) for indices in features)

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Return the best tag sequence, running Viterbi only on segments that could contain a non-OUTSIDE tag."""
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        for start, end in self._open_stretches(emissions):
            tags[start:end] = viterbi(emissions[start:end], self.transitions)
        return tags

    def settled(self, emissions: np.ndarray) -> int:
        """Return the length of the prefix that later tokens cannot affect: up to the last guaranteed OUTSIDE token."""
        transitions = self.transitions
        two_step_scores = transitions[:, :, None] + transitions[None]
        max_gain = (two_step_scores[:, BEGIN:] - two_step_scores[:, [OUTSIDE]]).max(
            axis=(0, 2)
        )
        return (
            int(np.flatnonzero((emissions + max_gain).max(axis=1) < 0).max(initial=-1))
            + 1
        )

    def _open_stretches(self, emissions: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return the (start, end) segments that could score higher than tagging every token OUTSIDE.

        Each token's score gain has an upper bound, so tokens that lie in no span with a possible gain must be OUTSIDE.
        """
        relative_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_incoming = relative_transitions[:, BEGIN:].max(axis=0)
        gains = np.maximum(
            emissions[:, 0] + max_incoming[0], emissions[:, 1] + max_incoming[1]
        )
        prefix_sums = np.concatenate([[0], np.cumsum(gains, dtype=np.float64)])
        max_span_gain = (
            np.maximum.accumulate(prefix_sums[::-1])[::-1][1:]
            - np.minimum.accumulate(prefix_sums)[:-1]
        )
        boundaries = np.flatnonzero(
            np.diff(
                max_span_gain + relative_transitions[BEGIN:, OUTSIDE].max() > -1e-3,
                prepend=False,
                append=False,
            )
        )
        return zip(boundaries[::2], boundaries[1::2])


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> list[int]:
    best_scores = np.array([0, -np.inf, -np.inf])
    backpointers = []
    for scores in _prepend_outside_tag(emissions):
        candidate_scores = best_scores[:, None] + transitions
        backpointers.append(candidate_scores.argmax(axis=0))
        best_scores = candidate_scores.max(axis=0) + scores
    tags = [int((best_scores + transitions[:, OUTSIDE]).argmax())]
    for prev_tags in backpointers[:0:-1]:
        tags.append(int(prev_tags[tags[-1]]))
    return tags[::-1]


def train_crf(
    features: np.ndarray,
    tags: np.ndarray,
    num_features: int,
    seed: int,
    steps: int = 600,
    learning_rate: float = 0.4,
    weight_decay: float = 0.01,
) -> ChainCrf:
    """Maximise the likelihood of ``tags`` with AdaGrad. ``features`` holds ids below ``num_features``, by template and token.

    Training samples short fixed-length windows, each conditioned on the preceding true tag, so a batch is one array.
    """
    rng = np.random.default_rng(seed)
    model = ChainCrf(
        np.zeros((num_features, 2), np.float32),
        np.zeros((len(TAGS), len(TAGS)), np.float32),
    )
    accumulators = [np.ones_like(model.weights), np.ones_like(model.transitions)]
    for _ in range(steps):
        token_indices = rng.integers(
            1, len(tags) - _ROW_TOKENS, (_BATCH_ROWS, 1)
        ) + np.arange(_ROW_TOKENS)
        gradients = likelihood_gradient(
            model,
            features[:, token_indices],
            tags[token_indices],
            tags[token_indices[:, 0] - 1],
        )
        for params, gradient, accumulator in zip(
            (model.weights, model.transitions), gradients, accumulators
        ):
            gradient -= weight_decay * params
            accumulator += gradient**2
            params += learning_rate * gradient / np.sqrt(accumulator)
    return model


def likelihood_gradient(
    model: ChainCrf, features: np.ndarray, tags: np.ndarray, initial_tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight and transition gradients (observed minus expected counts) using forward-backward."""
    scores = (
        _prepend_outside_tag(model.emissions(features))
        .astype(np.float64)
        .swapaxes(0, 1)
    )
    emission_potentials = np.exp(scores - scores.max(axis=2, keepdims=True))
    transition_potentials = np.exp(model.transitions)
    one_hot = np.eye(len(TAGS))
    forward = [one_hot[initial_tags]]
    for emission in emission_potentials:
        forward.append(_normalise_rows(forward[-1] @ transition_potentials * emission))

    backward = np.ones_like(forward[0])
    expected_tags = []
    expected_transitions = 0
    for emission, prev_forward in zip(emission_potentials[::-1], forward[-2::-1]):
        pair_marginals = (
            prev_forward[:, :, None]
            * transition_potentials
            * (emission * backward)[:, None, :]
        )
        pair_marginals /= pair_marginals.sum(axis=(1, 2), keepdims=True)
        expected_tags.append(pair_marginals.sum(axis=1))
        expected_transitions += pair_marginals.sum(axis=0)
        backward = _normalise_rows((emission * backward) @ transition_potentials.T)

    residuals = (one_hot[tags] - np.stack(expected_tags[::-1], axis=1)).reshape(
        -1, len(TAGS)
    )
    weight_gradients = [
        np.bincount(
            features.ravel(),
            np.tile(residuals[:, tag], len(features)),
            len(model.weights),
        )
        for tag in TAGS[1:]
    ]
    prev_tags = np.column_stack([initial_tags, tags[:, :-1]])
    return (
        np.column_stack(weight_gradients),
        one_hot[prev_tags.ravel()].T @ one_hot[tags.ravel()] - expected_transitions,
    )


def tags_to_spans(tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and inclusive end token indices of each span."""
    prev_tags = np.concatenate([[OUTSIDE], tags[:-1]])
    next_tags = np.concatenate([tags[1:], [OUTSIDE]])
    starts = np.flatnonzero((tags == BEGIN) | (tags == INSIDE) & (prev_tags == OUTSIDE))
    return starts, np.flatnonzero((tags != OUTSIDE) & (next_tags != INSIDE))


def _prepend_outside_tag(emissions: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros_like(emissions[..., :1]), emissions], axis=-1)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
