"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging.

Each token has one feature index per feature template, and each feature has one weight per tag.
Every sequence is implicitly padded with an outside token at both ends.
"""

from typing import NamedTuple

import numpy as np

from stratolake.llm.batches import Ragged, offsets_to_row_indices, ranges
from stratolake.llm.words import find_runs

OUTSIDE, BEGIN, INSIDE = range(3)
NUM_TAGS = 3
FORBIDDEN_SCORE = -1e4


class Crf(NamedTuple):
    """CRF parameters: ``weights[feature, tag]`` and ``transitions[tag, next tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute each token's emission score per tag from ``features[template, token]``."""
        return sum(self.weights.take(template, axis=0) for template in features)

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the tags on the highest-scoring path through each sequence.

        If a token favours the outside tag by more than its neighbours could compensate for, it is
        outside on every optimal path. Splitting the chain at these tokens is exact, so Viterbi only
        runs on the segments between them.
        """
        scores = self.emissions(features)
        segments = find_runs(self._best_gain(scores) >= 0, offsets)
        return viterbi(scores, self.transitions, segments.starts, segments.ends)

    def _best_gain(self, scores: np.ndarray) -> np.ndarray:
        """Return, per token, an upper bound on the score gained by not tagging it outside.

        If the next tag is inside, tagging this token outside also forces that tag to become begin.
        """
        transitions = self.transitions
        restart_cost = np.roll(scores[:, INSIDE] - scores[:, BEGIN], -1)
        restart_cost += (transitions[INSIDE] - transitions[BEGIN]).max() - transitions[
            OUTSIDE, BEGIN
        ]

        def max_gain(tag: int) -> np.ndarray:
            incoming = (transitions[:, tag] - transitions[:, OUTSIDE]).max()
            outgoing = (transitions[tag] - transitions[OUTSIDE])[[OUTSIDE, BEGIN]].max()
            return (
                scores[:, tag]
                + incoming
                + np.maximum(outgoing, transitions[tag, INSIDE] + restart_cost)
            )

        return np.maximum(max_gain(BEGIN), max_gain(INSIDE)) - scores[:, OUTSIDE]


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Find the highest-scoring tags for the given token segments, vectorised across segments."""
    tags = np.full(len(scores), OUTSIDE, np.int8)
    longest_first = np.argsort(starts - ends)
    starts, lengths = starts[longest_first], (ends - starts)[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    best_scores = transitions[OUTSIDE] + scores[starts]
    backpointers = []
    for step, count in enumerate(active_counts[1:], 1):
        path_scores = best_scores[:count, :, None] + transitions
        backpointers.append(path_scores.argmax(axis=1))
        best_scores[:count] = path_scores.max(axis=1) + scores[starts[:count] + step]

    current_tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        tags[starts[:count] + step] = current_tags[:count]
        if step:
            current_tags[:count] = backpointers[step - 1][
                np.arange(count), current_tags[:count]
            ]
    return tags


def fit(
    features: np.ndarray,
    tags: Ragged,
    num_features: int,
    steps: int = 120,
    l2: float = 0.02,
) -> Crf:
    """Train a CRF with AdaGrad, maximising the L2-regularised likelihood of the tag sequences."""
    model = Crf(np.zeros((num_features, NUM_TAGS)), np.zeros((NUM_TAGS, NUM_TAGS)))
    model.transitions[OUTSIDE, INSIDE] = FORBIDDEN_SCORE
    allowed_mask = model.transitions > FORBIDDEN_SCORE

    # Build a matrix with one column per sequence, padded with outside tags.
    token_indices = 1 + ranges(0, tags.sizes), offsets_to_row_indices(tags.bounds)
    labels = np.full((tags.sizes.max() + 2, len(tags.sizes)), OUTSIDE)
    labels[token_indices] = tags.values
    observed_counts = np.bincount(
        (labels[:-1] * NUM_TAGS + labels[1:]).ravel(), minlength=NUM_TAGS * NUM_TAGS
    )
    one_hot_tags = np.eye(NUM_TAGS)[tags.values]
    potentials = np.eye(NUM_TAGS)[labels]

    grad_sq_sums = [np.full_like(param, 1e-8) for param in model]
    for _ in range(steps):
        potentials[token_indices] = np.exp(model.emissions(features))
        marginals, expected_counts = forward_backward(
            potentials, np.exp(model.transitions)
        )
        weight_grad = [
            sum(np.bincount(template, errors, num_features) for template in features)
            for errors in np.ascontiguousarray(
                (marginals[token_indices] - one_hot_tags).T
            )
        ]
        transition_grad = expected_counts - observed_counts.reshape(NUM_TAGS, NUM_TAGS)
        gradients = (
            np.transpose(weight_grad) + l2 * model.weights,
            (transition_grad + l2 * model.transitions) * allowed_mask,
        )
        for param, grad_sq_sum, gradient in zip(model, grad_sq_sums, gradients):
            grad_sq_sum += gradient * gradient
            param -= 0.5 * gradient / np.sqrt(grad_sq_sum)
    return Crf(model.weights.astype(np.float32), model.transitions)


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginal tag probabilities at each position and the expected transition counts.

    ``potentials[position, sequence, tag]`` and ``transitions[tag, next tag]`` are exponentiated
    scores.
    """
    forward = potentials.copy()
    scaled = potentials.copy()
    for position in range(1, len(potentials)):
        incoming = forward[position - 1] @ transitions
        scaled[position] /= np.einsum("st,st->s", incoming, potentials[position])[
            :, None
        ]
        forward[position] = incoming * scaled[position]

    backward = np.ones_like(potentials)
    pair_sums = np.zeros_like(transitions)
    for position in range(len(potentials) - 1, 0, -1):
        outgoing = scaled[position] * backward[position]
        pair_sums += forward[position - 1].T @ outgoing
        backward[position - 1] = outgoing @ transitions.T
    return forward * backward, pair_sums * transitions
