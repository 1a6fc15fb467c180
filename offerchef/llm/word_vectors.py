"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000).

Each word has a fixed sparse *index vector* with a few random +1/-1 entries. Its *context vector* is
the corpus-wide sum of its neighbours' index vectors, each rotated by its relative position.
Words are hashed into a fixed number of slots, so the table size is independent of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerchef.llm.arrays import Ragged
from offerchef.llm.tasks import sum_over_tasks
from offerchef.llm.words import SPLIT_PUNCTUATION, Words

_SIGNS = 4
_DISTANCES = (1, 2)
_WORDS_PER_BATCH = 2048


@dataclass(frozen=True)
class WordVectors:
    """One unit vector per hash slot. Tokens are case-sensitive; each punctuation mark is a token."""

    table: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        slots: int = 2**15,
        dimensions: int = 96,
        seed: int = 0,
    ) -> "WordVectors":
        """Fit word vectors on ``text``. Contexts are summed as integers to be order-independent."""
        rng = np.random.default_rng(seed)
        axes = rng.integers(dimensions, size=(_SIGNS, slots), dtype=np.int16)
        signs = rng.choice(np.array([-1, 1], np.int8), size=(_SIGNS, slots))
        rotated_axes = {
            offset: (axes + offset) % dimensions
            for d in _DISTANCES
            for offset in (d, -d)
        }

        def sum_contexts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros(slots * dimensions, np.int64)
            for batch in batches:
                words = _hash_to_slots(batch["text"], slots)
                for distance in _DISTANCES:
                    same_text = words.owners[distance:] == words.owners[:-distance]
                    pair = (
                        words.values[:-distance][same_text],
                        words.values[distance:][same_text],
                    )
                    for offset, word, neighbour in (
                        (distance, *pair),
                        (-distance, *pair[::-1]),
                    ):
                        row_start = word * dimensions
                        for axis, sign in zip(rotated_axes[offset], signs):
                            np.add.at(
                                total,
                                row_start + axis[neighbour],
                                np.int64(sign[neighbour]),
                            )
            return total

        sums = sum_over_tasks(
            documents.select("text"), sum_contexts, slots * dimensions, np.int64
        )
        index_vectors = np.zeros((slots, dimensions), np.float32)
        np.add.at(index_vectors, (np.arange(slots), axes), signs)
        # Mean-centre the context vectors to remove their shared bias towards frequent words.
        # Add each word's own index vector so that words with similar contexts stay distinct.
        context_vectors = _l2_normalize(
            sums.reshape(slots, dimensions).astype(np.float32)
        )
        is_used = context_vectors.any(axis=1)
        context_vectors[is_used] -= context_vectors.sum(axis=0) / max(is_used.sum(), 1)
        return cls(
            _l2_normalize(_l2_normalize(context_vectors) + _l2_normalize(index_vectors))
        )

    @property
    def pooled_size(self) -> int:
        return self.table.shape[1] + len(_DISTANCES) + 2

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one pooled feature vector per text, all zeros if the text has no words.

        The features are the mean word vector, the mean cosine similarity of nearby words, the norm
        of the mean (similarity and norm are high for repetitive text) and ``log1p`` of the word count.
        """
        pooled = np.zeros((len(texts), self.pooled_size), np.float32)
        means, cosines, _ = np.split(pooled, [self.table.shape[1], -2], axis=1)
        slots = _hash_to_slots(texts, len(self.table))
        for mean, cosine, words in zip(means, cosines, slots):
            for start in range(0, len(words), _WORDS_PER_BATCH):
                vectors = self.table.take(
                    words[start : start + _WORDS_PER_BATCH + _DISTANCES[-1]], 0
                )
                mean += vectors[:_WORDS_PER_BATCH].sum(axis=0)
                for i, distance in enumerate(_DISTANCES):
                    neighbours = vectors[distance : distance + _WORDS_PER_BATCH]
                    cosine[i] += np.vdot(vectors[: len(neighbours)], neighbours)
        pooled /= np.maximum(slots.sizes, 1)[:, None]
        pooled[:, -2] = np.linalg.norm(means, axis=1)
        pooled[:, -1] = np.log1p(slots.sizes)
        return pooled


def _hash_to_slots(texts: pa.Array, n_slots: int) -> Ragged:
    hashes = Words.of(texts, SPLIT_PUNCTUATION).hashes()
    return hashes.like(hashes.values % n_slots)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
