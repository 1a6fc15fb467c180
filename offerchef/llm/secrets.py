"""Secret scanning with regex patterns, plus a conditional random field (CRF) for what they miss.

The CRF assigns a BIO (begin, inside, outside) tag to each token, line by line. Its features are the
token's shape, the surrounding words and shapes, and the file kind.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from offerchef.llm.arrays import Ragged, run_lengths
from offerchef.llm.crf import Crf
from offerchef.llm.frames import bounded_sample
from offerchef.llm.minhash import permutations
from offerchef.llm.secret_examples import (
    Example,
    extract_excerpt,
    generate_synthetic_examples,
)
from offerchef.llm.secret_patterns import (
    PATTERN_KINDS,
    Secret,
    find_candidate_rows,
    find_pattern_secrets,
)
from offerchef.llm.spans import replace_spans
from offerchef.llm.tasks import Columns, apply_arrow_udf
from offerchef.llm.words import SPLIT_PUNCTUATION, Words

TAGGED = "tagged"
KINDS = (*PATTERN_KINDS, TAGGED)

_OUTSIDE, _BEGIN, _INSIDE = 0, 1, 2
_SECRETS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int>>"
_MIN_EXAMPLES = 3000

# One bit flag per character class; all remaining bytes share the next bit.
_CHARACTER_CLASSES = (
    "abcdef",
    string.ascii_lowercase[6:],
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    string.whitespace,
)
_LOWER, _MARK, _GAP = 0b11, 1 << 4, 1 << 5
_CLASS_BITS = bytes(
    1
    << next((n for n, chars in enumerate(_CHARACTER_CLASSES) if chr(byte) in chars), 6)
    for byte in range(256)
)
_LENGTH_BINS = np.digitize(np.arange(33), [2, 4, 6, 9, 12, 16, 20, 26, 32])
_CHANGE_BINS = np.digitize(np.arange(12), [1, 2, 3, 5, 8, 11])


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts secrets in each row's full text independently. Null texts have none."""

    tagger: Crf

    @classmethod
    def fit(
        cls, documents: DataFrame, max_excerpts: int = 3000, seed: int = 0
    ) -> "SecretScanner":
        """Train without labels by inserting synthetic secrets into up to ``max_excerpts`` excerpts."""

        def extract_excerpts(texts: pa.Array) -> Columns:
            kinds = _Tokens(texts).file_kinds()
            return {
                "text": [extract_excerpt(text or "") for text in texts.to_pylist()],
                "file_kind": kinds,
            }

        sample = bounded_sample(documents.select("text"), ["text"], max_excerpts, seed)
        rows = sample.select(
            apply_arrow_udf(extract_excerpts, "text string, file_kind long", "text")
        ).collect()
        excerpts = sorted({tuple(row[0]) for row in rows})
        return cls.from_examples(
            generate_synthetic_examples(excerpts, _MIN_EXAMPLES, seed)
        )

    @classmethod
    def from_examples(cls, examples: Sequence[Example]) -> "SecretScanner":
        tokens = _Tokens(pa.array([example.text for example in examples], pa.string()))
        token_indices = np.arange(len(tokens.words.starts))
        _, starts, ends = tokens.words.spans(token_indices, token_indices)
        tags = np.full(len(token_indices), _OUTSIDE)
        for example, indices in zip(
            examples, Ragged(token_indices, tokens.words.counts)
        ):
            for start, end in example.spans:
                span_indices = indices[
                    (starts[indices] < end) & (ends[indices] > start)
                ]
                tags[span_indices] = _INSIDE
                tags[span_indices[:1]] = _BEGIN
        features = tokens.features(
            np.array([example.file_kind for example in examples])
        )
        return cls(
            Crf.fit(features, Ragged(tags, run_lengths(tokens.opens_line)), n_tags=3)
        )

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add a ``secrets`` array column, replacing any existing column of that name.

        The ``Secret`` entries are sorted by start offset, then in ``KINDS`` order. All regex
        matches are included; a CRF span is included unless a regex match covers it.
        """
        result = apply_arrow_udf(
            lambda texts: {"all": self.find(texts)}, f"all {_SECRETS_SCHEMA}", "text"
        )
        return documents.withColumn("secrets", result["all"])

    def redact(self, documents: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Replace each secret value in the ``text`` column with ``mask``."""

        def redact_batch(texts: pa.Array) -> Columns:
            value_spans = [
                [(s.value_start, s.end) for s in secrets]
                for secrets in self.find(texts)
            ]
            rows = zip(texts, value_spans)
            return {
                "text": [
                    replace_spans(text.as_py(), spans, mask) if spans else None
                    for text, spans in rows
                ]
            }

        redacted_text = apply_arrow_udf(redact_batch, "text string", "text")["text"]
        return documents.withColumn("text", coalesce(redacted_text, "text"))

    def find(self, texts: pa.Array) -> list[list[Secret]]:
        secrets_by_row = [[] for _ in range(len(texts))]
        for row in find_candidate_rows(texts):
            secrets_by_row[row] = find_pattern_secrets(texts[row].as_py())
        for row, start, end in self._tagged_spans(_Tokens(texts)):
            secrets_by_row[row].append(Secret(TAGGED, start, end, start))
        return [_sort_secrets(secrets) for secrets in secrets_by_row]

    def _tagged_spans(self, tokens: "_Tokens") -> Iterator[tuple[int, int, int]]:
        features = tokens.features(tokens.file_kinds())
        tags = self.tagger.decode(features, run_lengths(tokens.opens_line))
        continues_span = (
            (tags == _INSIDE) & (np.roll(tags, 1) != _OUTSIDE) & ~tokens.opens_line
        )
        first = np.flatnonzero((tags != _OUTSIDE) & ~continues_span)
        last = np.flatnonzero((tags != _OUTSIDE) & ~np.roll(continues_span, -1))
        return zip(*(column.tolist() for column in tokens.words.spans(first, last)))


def _sort_secrets(secrets: list[Secret]) -> list[Secret]:
    result, max_end = [], 0
    for secret in sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind))
    ):
        if secret.kind != TAGGED or secret.end > max_end:
            result.append(secret)
            max_end = max(max_end, secret.end)
    return result


class _Tokens:
    """Tokens (alphanumeric runs and single punctuation marks) and their CRF features."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words.of(texts, SPLIT_PUNCTUATION)
        self.opens_line = self.words.starts_line()
        self._bytes = np.frombuffer(self.words.data, np.uint8)
        self._byte_classes = np.frombuffer(
            self.words.data.translate(_CLASS_BITS), np.uint8
        )
        classes_with_whitespace = np.bitwise_or.reduceat(
            self._byte_classes, self.words.starts
        )
        self._classes = classes_with_whitespace.astype(np.int64) & ~_GAP

    def file_kinds(self) -> np.ndarray:
        """Bin texts by punctuation ratio and line length to separate prose from code and config."""
        counts = self.words.counts
        punct_ratio = Ragged(self._classes == _MARK, counts).reduce(
            np.add
        ) / np.maximum(counts, 1)
        tokens_per_line = counts / np.maximum(
            Ragged(self.opens_line, counts).reduce(np.add), 1
        )
        return 3 * np.digitize(punct_ratio, [0.25, 0.5]) + np.digitize(
            tokens_per_line, [8, 24]
        )

    def features(self, file_kinds: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one hash array per feature, computed lazily to save memory."""
        word_hashes = self.words.hashes(fold_case=True).values
        shapes = self._shapes()
        line_ids = np.cumsum(self.opens_line, dtype=np.int32)

        def shift_within_line(values: np.ndarray, offset: int) -> np.ndarray:
            """Return the value ``offset`` tokens ahead of each token, or 0 if outside its line."""
            target = slice(None, -abs(offset))
            source = slice(abs(offset), None)
            target, source = (target, source) if offset > 0 else (source, target)
            shifted = np.zeros_like(values)
            shifted[target] = values[source] * (line_ids[target] == line_ids[source])
            return shifted

        def iter_raw_features() -> Iterator[np.ndarray]:
            yield shapes >> 2
            yield self._classes
            yield (shapes >> 2) * 16 + np.repeat(file_kinds, self.words.counts)
            yield word_hashes
            yield from (
                shift_within_line(word_hashes, offset) for offset in (-4, -3, -2, -1, 1)
            )
            yield from (
                shift_within_line(shapes, offset) for offset in (-2, -1, 1, 2, 4)
            )
            yield self._classes << 24 | shift_within_line(shapes, -1)

        for multiplier, feature in zip(permutations(32), iter_raw_features()):
            yield ((feature + 1) * multiplier) >> 40

    def _shapes(self) -> np.ndarray:
        """Encode each token's character classes, length, class transitions and adjacent whitespace."""
        starts = self.words.starts
        ends = self.words.ends
        classes = self._byte_classes
        coarse = np.maximum(classes, _LOWER)
        transitions = np.flatnonzero(
            (coarse[1:] != coarse[:-1]) & (coarse[1:] | coarse[:-1] < _MARK)
        )
        token_indices = np.searchsorted(starts, transitions, side="right") - 1
        n_transitions = np.bincount(token_indices, minlength=len(starts))
        bins = 8 * _LENGTH_BINS.take(ends - starts, mode="clip")
        bins += _CHANGE_BINS.take(n_transitions, mode="clip")

        shapes = self._classes << 8 | np.where(
            self._classes == _MARK, self._bytes[starts], bins
        )
        return (
            shapes << 2 | (classes[starts - 1] != _GAP) << 1 | (classes[ends] != _GAP)
        )
