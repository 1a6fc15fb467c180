"""A quality classifier: pooled word vectors, a two-layer network and a calibrated probability."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from offerchef.llm.arrays import pack_rows, unpack_rows
from offerchef.llm.frames import bounded_sample
from offerchef.llm.tasks import frees_shuffles, apply_arrow_udf
from offerchef.llm.training import (
    Adam,
    Weights,
    linear_decay_schedule,
    init_layer_weights,
    sigmoid,
)
from offerchef.llm.word_vectors import WordVectors
from offerchef.sources.scratch import stage

ACCEPTANCE_THRESHOLD = 0.7

_HIDDEN_SIZE = 48
_STEPS = 2500
_BATCH_SIZE = 128
_INPUT_NOISE = 0.3
_CALIBRATE_EVERY = 5
# Keeps the logits of both classes finite and similar in magnitude, so one temperature fits both.
_LABEL_SMOOTHING = 0.005
# Downweights the mean vector so that its many noisy dimensions do not dominate the other features.
_MEAN_VECTOR_DAMPING = 3


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one hidden ReLU layer and a temperature-scaled logit.

    Inputs are clipped to the ``bounds`` seen in training, so length alone cannot skew a score.
    """

    weights: Weights
    centre: np.ndarray
    spread: np.ndarray
    bounds: tuple[np.ndarray, np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, n_damped: int, seed: int
    ) -> "Network":
        rng = np.random.default_rng(seed)
        weights = {
            "hidden": 0.1 * init_layer_weights(rng, features.shape[1], _HIDDEN_SIZE),
            "hidden_bias": np.zeros(_HIDDEN_SIZE, np.float32),
            "output": init_layer_weights(rng, _HIDDEN_SIZE, 1)[:, 0],
            "output_bias": np.zeros(1, np.float32),
        }
        bounds = features.min(axis=0), features.max(axis=0)
        network = cls(
            weights, features.mean(axis=0), features.std(axis=0) + 1e-3, bounds
        )
        network.spread[:n_damped] *= _MEAN_VECTOR_DAMPING
        targets = labels.clip(_LABEL_SMOOTHING, 1 - _LABEL_SMOOTHING)
        optimizer = Adam(weights, decay=0.05)
        for learning_rate in linear_decay_schedule(0.01, _STEPS):
            batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
            inputs = network._standardised(features[batch_indices])
            inputs += _INPUT_NOISE * rng.standard_normal(inputs.shape, np.float32)
            optimizer.step(
                network._gradients(inputs, targets[batch_indices]), learning_rate
            )
        return network

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Return the network with the temperature that minimises log loss on held-out data.

        Uses Platt's target smoothing; otherwise perfect accuracy would drive the temperature to 0.
        """
        if not len(labels):
            return self
        smoothing = 1 / (len(labels) + 2)
        targets = np.where(labels == 1, 1 - smoothing, smoothing)
        temperatures = np.geomspace(0.25, 4, 81)
        logits = self._layers(self._standardised(features))[1] / temperatures[:, None]
        losses = (np.logaddexp(0, logits) - targets * logits).mean(axis=1)
        return replace(self, temperature=float(temperatures[losses.argmin()]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        _, logits = self._layers(self._standardised(features.astype(np.float64)))
        return sigmoid(logits / self.temperature)

    def _standardised(self, features: np.ndarray) -> np.ndarray:
        return (features.clip(*self.bounds) - self.centre) / self.spread

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(
            inputs @ self.weights["hidden"] + self.weights["hidden_bias"], 0
        )
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]

    def _gradients(self, inputs: np.ndarray, labels: np.ndarray) -> Weights:
        hidden, logits = self._layers(inputs)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, self.weights["output"]) * (hidden > 0)
        return {
            "hidden": inputs.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ hidden,
            "output_bias": grad_logits.sum(keepdims=True),
        }


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a document's ``quality`` label is 1, using only its full text.

    Null or blank texts score 0. If the labels contain only one class, ``network`` is None and all
    other texts score ``prior``. With no labels the prior is 1, so that documents are not rejected
    for lack of training data.
    """

    vectors: WordVectors
    network: Network | None
    prior: float

    @classmethod
    @frees_shuffles
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train word vectors on all documents, and the network on at most ``max_examples``.

        ``labels`` has ``doc_id`` and ``quality``. Labels that are null, not 0 or 1, conflicting or
        without a matching document are ignored. A fifth of each class is held out for calibration.
        """
        vectors = WordVectors.fit(documents, seed=seed)
        features, targets = _collect_examples(
            documents, labels, vectors, max_examples, seed
        )
        prior = float(targets.mean()) if len(targets) else 1.0
        if prior in (0.0, 1.0):
            return cls(vectors, None, prior)
        rank_in_class = np.where(
            targets == 1, np.cumsum(targets == 1), np.cumsum(targets == 0)
        )
        is_calibration = rank_in_class % _CALIBRATE_EVERY == 0
        network = Network.fit(
            features[~is_calibration],
            targets[~is_calibration],
            vectors.table.shape[1],
            seed,
        )
        return cls(
            vectors,
            network.calibrated(features[is_calibration], targets[is_calibration]),
            prior,
        )

    def score(self, text: Column | str) -> Column:
        return apply_arrow_udf(self._scores, "score double", text)["score"]

    def classify(
        self, documents: DataFrame, threshold: float = ACCEPTANCE_THRESHOLD
    ) -> DataFrame:
        """Add ``score`` and ``predicted`` (0 or 1) columns, replacing them if they exist."""
        scored = documents.withColumn("score", self.score("text"))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def accepted(
        self, documents: DataFrame, threshold: float = ACCEPTANCE_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return documents.where(self.score("text") >= threshold)

    def _scores(self, texts: pa.Array) -> dict[str, np.ndarray]:
        features = self.vectors.pool(texts)
        scores = self.network.probabilities(features) if self.network else self.prior
        # Matmul floating-point error varies by batch; round so identical texts get the same score.
        return {"score": np.where(features.any(axis=1), scores, 0.0).round(10)}


def _collect_examples(
    documents: DataFrame,
    labels: DataFrame,
    vectors: WordVectors,
    max_examples: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect pooled vectors and labels to the driver, in an order independent of partitioning."""
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .where(col("label").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = broadcast(
        bounded_sample(valid_labels, ["doc_id"], max_examples, seed)
    )
    pooled = apply_arrow_udf(
        lambda texts: {"row": pack_rows(vectors.pool(texts))}, "row binary", "text"
    )
    labelled = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = stage(
        labelled.select("label", pooled["row"].alias("row")).distinct(), "examples"
    )
    table = examples.orderBy(xxhash64("row", "label")).limit(max_examples).toArrow()
    if not table.num_rows:
        return np.zeros((0, vectors.pooled_size), np.float32), np.zeros(0, np.float32)
    features = unpack_rows(table["row"].combine_chunks(), np.float32)
    has_words = features.any(axis=1)
    return features[has_words], table["label"].to_numpy().astype(np.float32)[has_words]
