"""Check analytic gradients against finite differences, and Viterbi against exhaustive search."""

from itertools import pairwise, product

import numpy as np
import pytest

from offerchef.llm.arrays import Ragged
from offerchef.llm.crf import Crf, loss_gradients
from offerchef.llm.likelihood import Vocabulary, WindowNetwork
from offerchef.llm.lstm import BiLstm


@pytest.fixture
def random():
    return np.random.default_rng(7)


def assert_gradients(loss_fn, weights, gradients, rng):
    assert gradients.keys() == weights.keys()
    for name, value in weights.items():
        step = 1e-6 * rng.standard_normal(value.shape)
        value += step
        loss_plus = loss_fn()
        value -= 2 * step
        loss_minus = loss_fn()
        value += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-4
        ), name


def randomize_weights(weights, rng):
    weights.update(
        {name: rng.normal(0, 0.4, value.shape) for name, value in weights.items()}
    )


def path_scores(emissions, transitions):
    """Return the score of every possible tag path for one sequence."""
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(transitions[step] for step in pairwise([0, *path, 0]))
        for path in product(range(3), repeat=len(emissions))
    }


def test_lstm_gradients(random):
    network = BiLstm.untrained(n_inputs=5, size=4, random=random)
    randomize_weights(network.weights, random)
    sequences = Ragged(random.standard_normal((11, 5)), np.array([3, 0, 7, 1]))
    labels = random.integers(2, size=11).astype(float)

    def compute_loss():
        logits = network.logits(sequences)
        return (np.logaddexp(0, logits) - labels * logits).mean()

    assert_gradients(
        compute_loss, network.weights, network.gradients(sequences, labels), random
    )


def test_lstm_context_is_bidirectional_and_isolated_per_sequence(random):
    network = BiLstm.untrained(n_inputs=5, size=8, random=random)
    inputs = random.standard_normal((9, 5))
    lengths = np.array([2, 5, 2])
    baseline_logits = network.logits(Ragged(inputs, lengths))
    inputs[4] += 3
    changed = network.logits(Ragged(inputs, lengths)) != baseline_logits
    assert changed.tolist() == [False] * 2 + [True] * 5 + [False] * 2


def test_window_network_gradients(random):
    vocabulary = Vocabulary(np.arange(300), np.arange(301, 0, -1))
    network = WindowNetwork.untrained(vocabulary.cell_counts, seed=0)
    randomize_weights(network.weights, random)
    batch = random.integers(9, size=(20, 4)), random.choice(vocabulary.cells, 20)

    def compute_loss():
        return -network.log_probabilities(*batch).mean()

    assert_gradients(compute_loss, network.weights, network.gradients(*batch), random)


def test_crf_gradients(random):
    weights = {"emissions": np.zeros((2, 6)), "transitions": np.zeros((3, 3))}
    randomize_weights(weights, random)
    feature_ids = random.integers(6, size=(2, 8))
    tags = Ragged(random.integers(3, size=8), np.array([3, 1, 4]))

    def compute_loss():
        scores = np.pad(
            weights["emissions"].T[feature_ids].sum(axis=0), ((0, 0), (1, 0))
        )
        all_path_scores = [
            path_scores(emissions, weights["transitions"])
            for emissions in tags.like(scores)
        ]
        return sum(
            np.logaddexp.reduce([*s.values()]) - s[(*gold_tags,)]
            for s, gold_tags in zip(all_path_scores, tags)
        )

    assert_gradients(
        compute_loss, weights, loss_gradients(weights, feature_ids, tags), random
    )


@pytest.mark.parametrize("usual_lead", [0, 2, 5])
def test_viterbi_finds_best_path_even_when_sequences_are_skipped(random, usual_lead):
    crf = Crf(random.normal(-usual_lead, 2, (50, 2)), random.standard_normal((3, 3)))
    lengths = random.integers(1, 6, size=80)
    feature_ids = random.integers(50, size=lengths.sum())
    scores = Ragged(np.pad(crf.emissions[feature_ids], ((0, 0), (1, 0))), lengths)
    all_path_scores = [path_scores(emissions, crf.transitions) for emissions in scores]
    assert crf.decode([feature_ids], lengths).tolist() == [
        tag for s in all_path_scores for tag in max(s, key=s.get)
    ]
