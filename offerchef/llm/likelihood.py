"""Document scoring by masked language model pseudo-likelihood (Salazar et al., 2020).

A small network predicts each word from its left and right context. The sum of these conditional
log-probabilities over all words is the document's pseudo-log-likelihood.

A full softmax over the vocabulary would be too expensive per word, so the softmax is factorized:
words are assigned to a grid by corpus frequency, and the network predicts a word's row and then its
column. Frequent words get their own cell; rarer words share a cell in proportion to their counts.

Only the most frequent words, the *head*, are sent to executors with the network. The counts of all
other repeated words, the *tail*, stay in a table that is joined to the words being scored.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    exp,
    log,
    md5,
    try_divide,
    unhex,
    zeroifnull,
)

from offerchef.llm.arrays import (
    Ragged,
    combine,
    concat_ranges,
    run_lengths,
    is_run_start,
)
from offerchef.llm.frames import bloom_join
from offerchef.llm.tasks import (
    Columns,
    frees_shuffles,
    map_pieces,
    apply_arrow_udf,
    sum_over_tasks,
)
from offerchef.llm.training import Adam, Weights, init_layer_weights
from offerchef.llm.words import Words
from offerchef.sources.scratch import stage

_ROWS, _COLUMNS = 40, 24
_CONTEXT_OFFSETS = np.array([-2, -1, 1, 2])
_CONTEXT_RADIUS = 2
_EMBEDDING, _HIDDEN = 12, 32
_OWN_INPUTS, _SHARED_INPUTS = 3072, 1023
_PADDING_INDEX = _OWN_INPUTS + _SHARED_INPUTS
_BATCH_SIZE = 1000
_MASKED_LOGIT = -50.0
_HASH_RANGE = 2**32


@dataclass(frozen=True)
class Vocabulary:
    """The top ``words`` by descending count, with a final entry for out-of-vocabulary words."""

    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def count(
        cls, documents: DataFrame, size: int
    ) -> tuple["Vocabulary", DataFrame | None]:
        """Count all words and return the ``size`` most frequent, plus the tail if there is one.

        The tail holds the count ``n`` of every other ``word`` that occurs more than once.
        """

        def count_words(piece: pa.RecordBatch) -> Columns:
            words, counts = np.unique(_words(piece["text"]).values, return_counts=True)
            return {"word": words, "n": counts}

        counts_df = map_pieces(
            documents.select("text"), count_words, "word long, n long"
        )
        counts_df = stage(
            counts_df.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
        )
        is_repeated = col("n") > 1
        n_repeated, total = counts_df.agg(
            count_if(is_repeated), zeroifnull(F.sum("n"))
        ).first()
        tail = counts_df.where(is_repeated)
        top_words = tail.orderBy(desc("n"), "word").limit(size).toArrow()
        words = top_words["word"].to_numpy()
        counts = top_words["n"].to_numpy()
        if len(words):
            n, word = int(counts[-1]), int(words[-1])
            tail = tail.where((col("n") < n) | (col("n") == n) & (col("word") > word))
        # Reserve one extra count for words not seen in the corpus.
        head = cls(words, np.append(counts, total - counts.sum() + 1))
        return head, tail if n_repeated > len(words) else None

    def entries(self, words: np.ndarray) -> np.ndarray:
        indices = self._index.get_indexer(words)
        return np.where(indices < 0, len(self.words), indices)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)

    @cached_property
    def cells(self) -> np.ndarray:
        """The grid cell index of each entry. Rows are roughly balanced by in-vocabulary counts."""
        counts = self.counts[:-1]
        new_row = is_run_start(
            (np.cumsum(counts) - counts) * (_ROWS - 1) // max(counts.sum(), 1)
        )
        rows = np.cumsum(new_row) - 1
        columns = concat_ranges(0, run_lengths(new_row))
        return np.append(rows * _COLUMNS + columns % _COLUMNS, (_ROWS - 1) * _COLUMNS)

    @cached_property
    def cell_counts(self) -> np.ndarray:
        return np.bincount(self.cells, self.counts, _ROWS * _COLUMNS).reshape(
            _ROWS, _COLUMNS
        )

    @cached_property
    def log_shares(self) -> np.ndarray:
        """Each entry's log-probability within its cell, using a count of 1 for the final entry."""
        return np.log(
            np.append(self.counts[:-1], 1) / self.cell_counts.ravel()[self.cells]
        )


@dataclass(frozen=True)
class WindowNetwork:
    """Embeds the context window, applies a ReLU layer, and adjusts the row and column log priors.

    Activations are stored with one column per example, as a small softmax is fast in that layout.
    """

    weights: Weights
    row_odds: np.ndarray
    column_odds: np.ndarray

    @classmethod
    def untrained(cls, cell_counts: np.ndarray, seed: int) -> "WindowNetwork":
        """Initialize a network that predicts from corpus frequencies alone."""
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": 0.1
            * rng.standard_normal((_PADDING_INDEX + 1, _EMBEDDING), np.float32),
            "hidden": init_layer_weights(
                rng, len(_CONTEXT_OFFSETS) * _EMBEDDING, _HIDDEN
            ).T.copy(),
            "hidden_bias": np.full((_HIDDEN, 1), 0.1, np.float32),
            "output": np.zeros((_ROWS + _COLUMNS, _HIDDEN), np.float32),
        }

        def log_prior(counts: np.ndarray) -> np.ndarray:
            probs = np.maximum(counts, 1) / np.maximum(counts.sum(axis=0), 1)
            return np.where(counts > 0, np.log(probs), _MASKED_LOGIT).astype(
                np.float32, order="C"
            )

        return cls(
            weights,
            log_prior(cell_counts.sum(axis=1)[:, None]),
            log_prior(cell_counts.T),
        )

    def log_probabilities(self, windows: np.ndarray, cells: np.ndarray) -> np.ndarray:
        _, _, heads = self._forward(windows, cells)
        idx = np.arange(len(cells))
        return sum(
            logits[labels, idx] - np.log(np.exp(logits).sum(0))
            for logits, labels in heads
        )

    def gradients(self, windows: np.ndarray, cells: np.ndarray) -> Weights:
        """Compute the gradients of the mean negative log-likelihood."""
        embedded, hidden, heads = self._forward(windows, cells)
        head_grads = []
        for logits, labels in heads:
            head_grads.append(np.exp(logits))
            head_grads[-1] /= head_grads[-1].sum(axis=0)
            head_grads[-1][labels, np.arange(len(cells))] -= 1
        d_logits = np.vstack(head_grads) / len(cells)
        d_hidden = (self.weights["output"].T @ d_logits) * (hidden > 0)

        d_embedding = np.zeros_like(self.weights["embedding"])
        flat_indices = (
            windows.reshape(-1, 1) * _EMBEDDING + np.arange(_EMBEDDING)
        ).ravel()
        np.add.at(
            d_embedding.ravel(),
            flat_indices,
            (d_hidden.T @ self.weights["hidden"]).ravel(),
        )
        return {
            "embedding": d_embedding,
            "hidden": d_hidden @ embedded,
            "hidden_bias": d_hidden.sum(axis=1, keepdims=True),
            "output": d_logits @ hidden.T,
        }

    def flat(self) -> np.ndarray:
        return np.concatenate([value.ravel() for value in self.weights.values()])

    def with_flat(self, flat_weights: np.ndarray) -> "WindowNetwork":
        ends = np.cumsum([value.size for value in self.weights.values()])
        parts = zip(
            self.weights.items(), np.split(flat_weights.astype(np.float32), ends[:-1])
        )
        return replace(
            self, weights={name: new.reshape(old.shape) for (name, old), new in parts}
        )

    def _forward(self, windows: np.ndarray, cells: np.ndarray):
        rows, columns = np.divmod(cells, _COLUMNS)
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        hidden = np.maximum(
            self.weights["hidden"] @ embedded.T + self.weights["hidden_bias"], 0
        )
        row_logits, column_logits = np.split(self.weights["output"] @ hidden, [_ROWS])
        row_logits += self.row_odds
        column_logits += self.column_odds.take(rows, axis=1)
        for logits in (row_logits, column_logits):
            logits -= logits.max(axis=0)
        return embedded, hidden, ((row_logits, rows), (column_logits, columns))


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A masked language model over whitespace-separated words, with ASCII letters lowercased.

    ``tail`` is a staged table, so it is only valid within the application that fitted the model.
    """

    vocabulary: Vocabulary
    network: WindowNetwork
    tail: DataFrame | None = None

    @classmethod
    @frees_shuffles
    def fit(
        cls,
        documents: DataFrame,
        rounds: int = 3,
        masked_share: float | None = None,
        vocabulary_size: int = 200_000,
        seed: int = 0,
    ) -> "MaskedLanguageModel":
        """Train on every ``text``, masking each word in exactly one of the ``rounds``.

        If ``masked_share`` is set, each round masks that fraction of the words instead, and no word
        is masked again until all words have been masked.

        In each round, every task trains a copy of the network on its own rows, and the copies are
        averaged, weighted by masked word count. The model therefore depends slightly on the
        partitioning. ``vocabulary_size`` limits the head; the remaining counts go in the tail.
        """
        texts = documents.select("text")
        vocabulary, tail = Vocabulary.count(texts, vocabulary_size)
        model = cls(vocabulary, WindowNetwork.untrained(vocabulary.cell_counts, seed))
        for round_idx in range(rounds):
            share = 1 / rounds if masked_share is None else masked_share
            train = partial(model._train, share=share, number=round_idx, seed=seed)
            total = sum_over_tasks(
                texts, train, len(model.network.flat()) + 1, np.float64
            )
            if total[-1]:
                model = cls(vocabulary, model.network.with_flat(total[:-1] / total[-1]))
        return replace(model, tail=tail)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``n_words``, ``log_likelihood`` and ``perplexity``, computed over each full text.

        Existing columns with these names are overwritten. Null or blank text has 0 words, a
        log-likelihood of 0 and a null perplexity. Rows are scored independently.
        """
        head_model = replace(self, tail=None)
        scores = apply_arrow_udf(
            head_model._scores, "n_words long, log_likelihood double", "text"
        )
        scored = documents.withColumns(
            {name: scores[name] for name in ("n_words", "log_likelihood")}
        )
        if self.tail is not None:
            scored = (
                scored.withColumn("_text_key", _text_key())
                .join(self._tail_sums(documents), "_text_key", "left")
                .withColumn(
                    "log_likelihood", col("log_likelihood") + zeroifnull("_tail_sum")
                )
                .drop("_text_key", "_tail_sum")
            )
        return scored.withColumn(
            "perplexity", exp(-try_divide("log_likelihood", "n_words"))
        )

    def word_log_probabilities(self, texts: pa.Array) -> Ragged:
        """Return the log-probability of each word in each text, given its surrounding context."""
        words = _words(texts)
        log_probs = self._log_probabilities(words)
        if self.tail is None:
            return log_probs
        keys = self.tail.sparkSession.createDataFrame(
            pa.table({"word": np.unique(words.values)})
        )
        matched = self.tail.join(broadcast(keys), "word", "left_semi").toArrow()
        indices = pd.Index(matched["word"].to_numpy()).get_indexer(words.values)
        return words.like(
            log_probs.values + np.log(np.append(matched["n"].to_numpy(), 1))[indices]
        )

    @frees_shuffles
    def _tail_sums(self, documents: DataFrame) -> DataFrame:
        """Sum the log corpus counts of the tail words in each distinct text that contains any."""
        texts = documents.select(_text_key().alias("_text_key"), "text")
        count_tail = partial(_count_tail_words, vocabulary=self.vocabulary)
        term_counts = map_pieces(
            texts, count_tail, "_text_key binary, word long, uses long"
        )
        terms = bloom_join(term_counts, self.tail, ["word"]).distinct()
        tail_sum = F.sum(col("uses") * log("n")).alias("_tail_sum")
        return stage(terms.groupBy("_text_key").agg(tail_sum), "tail-sums")

    def _log_probabilities(self, words: Ragged) -> Ragged:
        """Compute log-probabilities, assuming a count of 1 for each word outside the head."""
        word_ids = self.vocabulary.entries(words.values)
        log_probs = self.vocabulary.log_shares[word_ids]
        for idx, windows, cells in self._batches(
            words, word_ids, np.arange(len(word_ids))
        ):
            log_probs[idx] += self.network.log_probabilities(windows, cells)
        return words.like(log_probs)

    def _scores(self, texts: pa.Array) -> Columns:
        log_probs = self._log_probabilities(_words(texts))
        return {"n_words": log_probs.sizes, "log_likelihood": log_probs.reduce(np.add)}

    def _train(
        self, pieces: Iterator[pa.RecordBatch], share: float, number: int, seed: int
    ):
        """Train on one task's rows; return the weights scaled by masked count, then that count."""
        network = self.network.with_flat(self.network.flat())
        rng = np.random.default_rng([seed, number])
        optimizer, n_masked = Adam(network.weights), 0
        for piece in pieces:
            words = _words(piece["text"])
            word_ids = self.vocabulary.entries(words.values)
            masked = rng.permutation(
                _select_masked_positions(words, share, number, seed)
            )
            for _, windows, cells in self._batches(words, word_ids, masked):
                optimizer.step(network.gradients(windows, cells), rate=0.01)
            n_masked += len(masked)
        return n_masked * np.append(network.flat(), 1.0)

    def _batches(
        self, words: Ragged, word_ids: np.ndarray, masked: np.ndarray
    ) -> Iterator[tuple]:
        """Yield mini-batches of masked positions with their context windows and target cells."""
        is_frequent = word_ids < min(_OWN_INPUTS, len(self.vocabulary.words))
        offsets = np.arange(len(word_ids)) + _CONTEXT_RADIUS * (words.owners + 1)
        inputs = np.full(
            len(word_ids) + _CONTEXT_RADIUS * (len(words) + 1), _PADDING_INDEX
        )
        inputs[offsets] = np.where(
            is_frequent, word_ids, _OWN_INPUTS + words.values % _SHARED_INPUTS
        )
        for start in range(0, len(masked), _BATCH_SIZE):
            idx = masked[start : start + _BATCH_SIZE]
            yield idx, inputs[
                offsets[idx, None] + _CONTEXT_OFFSETS
            ], self.vocabulary.cells[word_ids[idx]]


def _select_masked_positions(
    words: Ragged, share: float, number: int, seed: int
) -> np.ndarray:
    """Select the positions to mask in round ``number`` by hashing the text and word offset."""
    text_hashes = combine(words.reduce(np.add), seed)
    position_hashes = combine(text_hashes[words.owners], concat_ranges(0, words.sizes))
    start, end = (round(n * share * _HASH_RANGE) for n in (number, number + 1))
    return np.flatnonzero(((position_hashes - start) & (_HASH_RANGE - 1)) < end - start)


def _text_key() -> Column:
    """Hash the text for use as a join key, since IDs may be missing or duplicated."""
    return unhex(md5("text"))


def _count_tail_words(piece: pa.RecordBatch, vocabulary: Vocabulary) -> Columns:
    """Count the occurrences (``uses``) per text of each ``word`` outside the head."""
    words = _words(piece["text"])
    tail_words = words.where(vocabulary.entries(words.values) == len(vocabulary.words))
    sorted_words = tail_words.values[np.lexsort([tail_words.values, tail_words.owners])]
    is_first = is_run_start(tail_words.owners, sorted_words)
    return {
        "_text_key": piece["_text_key"].take(tail_words.owners[is_first]),
        "word": sorted_words[is_first],
        "uses": run_lengths(is_first),
    }


def _words(texts: pa.Array) -> Ragged:
    return Words.of(texts).hashes(fold_case=True)
