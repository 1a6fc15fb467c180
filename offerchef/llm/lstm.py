"""A bidirectional LSTM for binary sequence labelling."""

from dataclasses import dataclass

import numpy as np

from offerchef.llm.arrays import Ragged
from offerchef.llm.training import Weights, init_layer_weights, sigmoid

_DIRECTIONS = ("forward", "backward")


@dataclass(frozen=True)
class BiLstm:
    """A ReLU layer, one LSTM per direction, and a logistic output over both hidden states."""

    weights: Weights

    @classmethod
    def untrained(
        cls, n_inputs: int, size: int, random: np.random.Generator
    ) -> "BiLstm":
        weights = {
            "dense": init_layer_weights(random, n_inputs, size),
            "dense_bias": np.full(size, 0.1, np.float32),
            "output_bias": np.zeros(1, np.float32),
        }
        for direction in _DIRECTIONS:
            weights[f"{direction}_input"] = init_layer_weights(random, size, 4 * size)
            weights[f"{direction}_state"] = 0.5 * init_layer_weights(
                random, size, 4 * size
            )
            weights[f"{direction}_bias"] = np.zeros(4 * size, np.float32)
            weights[f"{direction}_output"] = init_layer_weights(random, size, 1)[:, 0]
        return cls(weights)

    def logits(self, sequences: Ragged) -> np.ndarray:
        """Return the positive-class logit for each input vector in ``sequences``."""
        dense = sequences.like(self._dense(sequences.values))
        return self._output(
            [self._states(dense, direction) for direction in _DIRECTIONS]
        )

    def gradients(self, sequences: Ragged, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean log loss by backpropagation through time."""
        dense = sequences.like(self._dense(sequences.values))
        caches = [[] for _ in _DIRECTIONS]
        states = [self._states(dense, *pair) for pair in zip(_DIRECTIONS, caches)]
        d_logits = (sigmoid(self._output(states)) - labels) / len(labels)

        gradients = {"output_bias": d_logits.sum(keepdims=True)}
        d_dense = 0
        for direction, cache, state in zip(_DIRECTIONS, caches, states):
            d_preacts, prev_states = self._gate_errors(direction, cache, d_logits)
            gradients[f"{direction}_output"] = d_logits @ state
            gradients[f"{direction}_input"] = dense.values.T @ d_preacts
            gradients[f"{direction}_state"] = prev_states.T @ d_preacts
            gradients[f"{direction}_bias"] = d_preacts.sum(axis=0)
            d_dense = d_dense + d_preacts @ self.weights[f"{direction}_input"].T
        d_dense *= dense.values > 0
        gradients["dense"] = sequences.values.T @ d_dense
        return gradients | {"dense_bias": d_dense.sum(axis=0)}

    def _dense(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(
            inputs @ self.weights["dense"] + self.weights["dense_bias"], 0
        )

    def _output(self, states: list[np.ndarray]) -> np.ndarray:
        terms = (
            h @ self.weights[f"{direction}_output"]
            for direction, h in zip(_DIRECTIONS, states)
        )
        return sum(terms, self.weights["output_bias"])

    def _states(
        self, dense: Ragged, direction: str, cache: list | None = None
    ) -> np.ndarray:
        """Run all sequences as one batch, saving activations in ``cache`` for backpropagation."""
        input_weights, state_weights, bias = (
            self.weights[f"{direction}_{suffix}"]
            for suffix in ("input", "state", "bias")
        )
        size = len(state_weights)
        states = np.zeros_like(dense.values)
        state = cell = np.zeros((len(dense), size), states.dtype)
        for idx in dense.steps(backward=direction == "backward"):
            state = state[: len(idx)]
            prev_cell = cell[: len(idx)]
            preacts = dense.values[idx] @ input_weights + state @ state_weights + bias
            gates = sigmoid(preacts[:, size:])
            candidate = np.tanh(preacts[:, :size])
            cell = gates[:, :size] * candidate + gates[:, size:-size] * prev_cell
            cell_tanh = np.tanh(cell)
            if cache is not None:
                cache.append((idx, state, prev_cell, gates, candidate, cell_tanh))
            states[idx] = state = gates[:, -size:] * cell_tanh
        return states

    def _gate_errors(self, direction: str, cache: list, d_logits: np.ndarray):
        """Return each element's four pre-activation gradients and its previous hidden state."""
        state_weights = self.weights[f"{direction}_state"]
        size = len(state_weights)
        d_output = np.outer(d_logits, self.weights[f"{direction}_output"])
        d_preacts = np.zeros((len(d_logits), 4 * size), d_logits.dtype)
        prev_states = np.zeros_like(d_output)
        d_next_state, d_next_cell = np.zeros(
            (2, len(cache[0][0]), size), d_logits.dtype
        )
        for idx, state, prev_cell, gates, candidate, cell_tanh in reversed(cache):
            active = slice(len(idx))
            d_state = d_output[idx] + d_next_state[active]
            d_cell = (
                d_state * gates[:, -size:] * (1 - cell_tanh**2) + d_next_cell[active]
            )
            d_gates = np.hstack(
                [d_cell * candidate, d_cell * prev_cell, d_state * cell_tanh]
            )
            d_candidate = d_cell * gates[:, :size] * (1 - candidate**2)
            d_preacts[idx] = d_step = np.hstack(
                [d_candidate, d_gates * gates * (1 - gates)]
            )
            prev_states[idx] = state
            d_next_state[active] = d_step @ state_weights.T
            d_next_cell[active] = d_cell * gates[:, size:-size]
        return d_preacts, prev_states
