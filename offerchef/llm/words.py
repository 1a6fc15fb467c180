"""Vectorised tokenisation and 64-bit word and shingle hashing, without a Python object per word.

The operators treat words with equal hashes as equal. Whitespace means the space character and
U+0009 to U+000D, and case folding applies only to A to Z. Null texts are treated as empty strings.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerchef.llm.arrays import (
    Ragged,
    combine,
    concat_bytes,
    concat_ranges,
    run_lengths,
    is_run_start,
)

SHINGLE_WORDS = 5

_GAP, _LETTER, _MARK = 0, 1, 2
_BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64).view(np.int64)


def _byte_classes(punct_class: int) -> bytes:
    classes = dict.fromkeys(string.whitespace, _GAP) | dict.fromkeys(
        string.punctuation, punct_class
    )
    return bytes(classes.get(chr(byte), _LETTER) for byte in range(256))


# Tokenisation modes: punctuation stays attached to its word, becomes its own token, or is dropped.
SPLIT_ON_WHITESPACE = _byte_classes(_LETTER)
SPLIT_PUNCTUATION = _byte_classes(_MARK)
DROP_PUNCTUATION = _byte_classes(_GAP)


@dataclass(frozen=True)
class Words:
    """Word byte offsets (``starts``, ``ends``) into ``data``, the concatenated UTF-8 texts."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split_mode: bytes = SPLIT_ON_WHITESPACE) -> "Words":
        lines = pc.binary_join_element_wise(
            "", texts.cast(pa.string()).fill_null(""), "\n"
        )
        # Pad the buffer so that an eight-byte read from the start of any word stays in bounds.
        data = concat_bytes(lines).to_pybytes() + b"\n" * 8
        offsets = np.concatenate([[0], np.cumsum(pc.binary_length(lines).to_numpy())])

        classes = np.frombuffer(data.translate(split_mode), np.uint8)
        before, after = classes[:-1], classes[1:]
        splits = np.flatnonzero((before != after) | (after == _MARK))
        starts = splits[after[splits] != _GAP] + 1
        ends = splits[before[splits] != _GAP] + 1
        return cls(
            data,
            offsets[:-1] + 1,
            starts,
            ends,
            np.diff(np.searchsorted(starts, offsets)),
        )

    def hashes(self, fold_case: bool = False) -> Ragged:
        """Return the word hashes of each text."""
        data = self.data.lower() if fold_case else self.data
        int64_view = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return combine(
                remaining,
                int64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)],
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_words] += Ragged(tail_hashes, n_tail_chunks).reduce(np.add)
        return Ragged(hashes, self.counts)

    def starts_line(self) -> np.ndarray:
        """Return a boolean mask of the words that start a line."""
        newlines = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        is_first = np.zeros(len(self.starts) + 1, bool)
        is_first[np.searchsorted(self.starts, newlines)] = True
        return is_first[:-1]

    def locate(self, word_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map batch-level word indices to text indices and word positions within each text."""
        ends = np.cumsum(self.counts)
        text_idx = np.searchsorted(ends, word_idx, side="right")
        return text_idx, word_idx - (ends - self.counts)[text_idx]

    def spans(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the text index and start/end code point offsets of words ``first`` to ``last``."""
        continuations = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80
        )
        text_idx, _ = self.locate(first)
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuations, byte_offsets)
            for byte_offsets in (
                self.text_starts[text_idx],
                self.starts[first],
                self.ends[last],
            )
        )
        return text_idx, starts - text_starts, ends - text_starts


def sliding_reduce(values: np.ndarray, width: int, merge=combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = merge(values[:-step], values[step:])
        covered = covered + step
    return values


def shingles(words: Ragged, width: int = SHINGLE_WORDS) -> Ragged:
    """Hash each row's ``width``-word shingles in order. Shorter non-empty rows yield one shingle."""
    padded_starts = words.starts + (width - 1) * np.arange(len(words))
    padded = np.zeros(len(words.values) + (width - 1) * len(words), np.int64)
    padded[concat_ranges(padded_starts, words.sizes)] = words.values
    counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return Ragged(
        sliding_reduce(padded, width)[concat_ranges(padded_starts, counts)], counts
    )


@dataclass(frozen=True)
class Minimisers:
    """Word n-grams with the minimum hash in at least one window, by ``position`` in the batch.

    The windows that selected an n-gram extend ``left`` words before it and ``right`` words after.
    """

    position: np.ndarray
    digest: np.ndarray
    left: np.ndarray
    right: np.ndarray


def select_minimisers(words: Ragged, run_words: int, window_words: int) -> Minimisers:
    """Select one n-gram per window by content alone, so identical windows select the same n-gram.

    This is winnowing (Schleimer, Wilkerson and Aiken, 2003). Ties go to the leftmost n-gram.
    """
    max_offset = window_words - run_words
    position_mask = 2**32 - 1
    digests = sliding_reduce(words.values, run_words)
    sort_keys = digests & ~position_mask | np.arange(len(digests))
    window_starts = concat_ranges(
        words.starts, np.maximum(words.sizes - window_words + 1, 0)
    )
    selected = (
        sliding_reduce(sort_keys, max_offset + 1, np.minimum)[window_starts]
        & position_mask
    )

    is_new = is_run_start(selected)
    position = selected[is_new]
    left = position - window_starts[is_new]
    return Minimisers(
        position, digests[position], left, max_offset - left + run_lengths(is_new) - 1
    )
