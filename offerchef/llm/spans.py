"""Utilities for replacing and removing text spans."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, struct, when

from offerchef.llm.arrays import Ragged
from offerchef.llm.frames import DOCUMENT_KEY, select_keyed_text, bloom_join
from offerchef.llm.tasks import Columns, apply_arrow_udf
from offerchef.llm.words import Words
from offerchef.sources.scratch import stage

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def replace_spans(
    text: str, spans: Iterable[tuple[int, int]], replacement: str = ""
) -> str:
    """Replace each span with ``replacement``, merging adjacent or overlapping spans."""
    segments, position = [], 0
    for start, end in sorted(spans):
        if start > position or not segments:
            segments.append(text[position:start])
        position = max(position, end)
    return replacement.join([*segments, text[position:]])


def remove_words(documents: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove each word range ``[first, end)`` in ``removals`` from its document.

    Returns one row per row of ``documents``, with ``doc_id``, ``n_removed_words``, ``spans`` (the
    merged removed spans as code point offsets into the original text, end exclusive) and the
    remaining ``text``. Whitespace around each span is preserved.
    """
    ranges = removals.groupBy(DOCUMENT_KEY).agg(
        collect_list(struct("first", "end")).alias("cuts")
    )
    affected_text = when(col("cuts").isNotNull(), col("text"))
    schema = f"n_words long, spans {_SPANS_SCHEMA}, text string"
    return (
        bloom_join(
            select_keyed_text(documents), stage(ranges, "cuts"), DOCUMENT_KEY, "left"
        )
        .withColumn(
            "cut",
            apply_arrow_udf(
                _remove_word_ranges, schema, affected_text, "cuts.first", "cuts.end"
            ),
        )
        .select(
            "doc_id",
            col("cut.n_words").alias("n_removed_words"),
            "cut.spans",
            coalesce("cut.text", "text").alias("text"),
        )
    )


def _remove_word_ranges(texts: pa.Array, firsts: pa.Array, ends: pa.Array) -> Columns:
    words = Words.of(texts)
    by_text = Ragged(words.starts, words.counts)
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    for bounds, delta in (
        (Ragged.from_arrow(firsts), 1),
        (Ragged.from_arrow(ends), -1),
    ):
        np.add.at(coverage_deltas, by_text.starts[bounds.owners] + bounds.values, delta)
    is_removed = np.cumsum(coverage_deltas)[:-1] > 0

    continues_span = np.zeros(len(is_removed) + 1, bool)
    continues_span[1:-1] = (
        is_removed[1:] & is_removed[:-1] & (by_text.owners[1:] == by_text.owners[:-1])
    )
    first, last = (
        np.flatnonzero(is_removed & ~mask)
        for mask in (continues_span[:-1], continues_span[1:])
    )
    row_spans = [[] for _ in range(len(texts))]
    for row, start, end in zip(
        *(column.tolist() for column in words.spans(first, last))
    ):
        row_spans[row].append((start, end))
    return {
        "n_words": by_text.where(is_removed).sizes,
        "spans": row_spans,
        "text": [
            replace_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, row_spans)
        ],
    }
