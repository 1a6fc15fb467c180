"""A linear-chain conditional random field over hashed features (Lafferty et al., 2001).

Tag 0 is the background tag. It also serves as the implicit start and end state of every sequence.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from offerchef.llm.arrays import Ragged, concat_ranges
from offerchef.llm.training import Adam, Weights, linear_decay_schedule


@dataclass(frozen=True)
class Crf:
    """CRF weights. ``emissions`` scores each hash bucket for tags 1 and up, relative to tag 0."""

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Iterable[np.ndarray],
        tags: Ragged,
        n_tags: int,
        n_buckets: int = 2**18,
        n_steps: int = 70,
        l2_penalty: float = 0.3,
    ) -> "Crf":
        """Maximise the likelihood of ``tags``. Each feature array holds one hash per token."""
        used_buckets, feature_indices = np.unique(
            np.stack(list(features)) % n_buckets, return_inverse=True
        )
        feature_indices = feature_indices.reshape(-1, len(tags.values))
        weights = {
            "emissions": np.zeros((n_tags - 1, len(used_buckets))),
            "transitions": np.zeros((n_tags, n_tags)),
        }
        optimizer = Adam(weights)
        for learning_rate in linear_decay_schedule(0.3, n_steps):
            gradients = loss_gradients(weights, feature_indices, tags)
            for name, value in weights.items():
                gradients[name] += l2_penalty * value
            optimizer.step(gradients, learning_rate)
        emissions = np.zeros((n_buckets, n_tags - 1), np.float32)
        emissions[used_buckets] = weights["emissions"].T
        return cls(emissions, weights["transitions"])

    def decode(self, features: Iterable[np.ndarray], lengths: np.ndarray) -> np.ndarray:
        """Return each token's tag on the most likely path, for sequences of the given lengths."""
        scores = sum(
            self.emissions.take(hashes % len(self.emissions), 0) for hashes in features
        )
        # Bound the score each token can add to a path. A sequence with no positive gain is tagged
        # all 0, so it can skip Viterbi decoding.
        relative_transitions = self.transitions - self.transitions[0, 0]
        max_gains = scores + (
            relative_transitions[:, 1:].max(axis=0)
            + np.maximum(relative_transitions[1:, 0], 0)
        )
        has_gain = Ragged(
            np.logical_or.reduce([gain > 0 for gain in max_gains.T]), lengths
        )
        candidate_rows = np.flatnonzero(has_gain.reduce(np.logical_or))

        token_indices = concat_ranges(
            has_gain.starts[candidate_rows], lengths[candidate_rows]
        )
        tags = np.zeros(len(scores), np.int8)
        candidate_scores = Ragged(
            np.pad(scores[token_indices], ((0, 0), (1, 0))), lengths[candidate_rows]
        )
        tags[token_indices] = viterbi(candidate_scores, self.transitions)
        return tags


def viterbi(scores: Ragged, transitions: np.ndarray) -> np.ndarray:
    """Return the tags on the highest-scoring path through each sequence of tag scores."""
    path_scores = np.zeros(scores.values.shape)
    incoming = np.broadcast_to(transitions[0], (len(scores), len(transitions)))
    for indices in scores.steps():
        path_scores[indices] = current = (
            incoming[: len(indices)] + scores.values[indices]
        )
        incoming = (current[:, :, None] + transitions).max(axis=1)

    tags = np.zeros(len(path_scores), np.int64)
    next_tags = np.zeros(len(scores), np.int64)
    for indices in scores.steps(backward=True):
        tags[indices] = next_tags = (
            path_scores[indices] + transitions.T[next_tags[: len(indices)]]
        ).argmax(axis=1)
    return tags


def loss_gradients(
    weights: Weights, feature_indices: np.ndarray, tags: Ragged
) -> Weights:
    """Compute expected minus observed feature counts with the forward-backward algorithm."""
    scores = np.stack(
        [row[feature_indices].sum(axis=0) for row in weights["emissions"]], axis=1
    )
    exp_emissions = np.exp(np.pad(scores, ((0, 0), (1, 0))))
    exp_transitions = np.exp(weights["transitions"])
    one_hot = np.eye(len(exp_transitions))

    def propagate_messages(
        steps: Iterable[np.ndarray], potentials: np.ndarray
    ) -> np.ndarray:
        messages = np.zeros_like(exp_emissions)
        state = np.tile(one_hot[0], (len(tags), 1))
        for indices in steps:
            messages[indices] = state = state[: len(indices)]
            state = (state @ potentials) * exp_emissions[indices]
            state /= state.sum(axis=1, keepdims=True)
        return messages

    forward = propagate_messages(tags.steps(), exp_transitions)
    backward = exp_emissions * (
        propagate_messages(tags.steps(backward=True), exp_transitions.T)
        @ exp_transitions.T
    )
    backward /= ((forward @ exp_transitions) * backward).sum(axis=1, keepdims=True)
    errors = (forward @ exp_transitions) * backward - one_hot[tags.values]

    is_non_empty = tags.sizes > 0
    previous_tags = np.roll(tags.values, 1)
    previous_tags[tags.starts[is_non_empty]] = 0
    transition_grads = (
        exp_transitions * (forward.T @ backward)
        - one_hot[previous_tags].T @ one_hot[tags.values]
    )
    transition_grads[:, 0] += errors[tags.offsets[1:][is_non_empty] - 1].sum(axis=0)

    n_features = weights["emissions"].shape[1]
    emission_grads = [
        sum(np.bincount(row, error, n_features) for row in feature_indices)
        for error in errors.T[1:]
    ]
    return {"emissions": np.stack(emission_grads), "transitions": transition_grads}
