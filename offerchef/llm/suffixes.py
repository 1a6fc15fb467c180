"""Exact substring deduplication with a sparse suffix array.

A full suffix array has an entry for every word. This one indexes only suffixes that start at a
minimiser, about one in sixteen. Identical passages select the same minimiser, so no duplicate is
missed. Suffixes are bucketed by their leading words, the *seed*, and sorted within each bucket.
Comparing adjacent suffixes extends matches to the right; sorting and comparing their reversed left
contexts extends them to the left.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, posexplode, struct, xxhash64

from offerchef.llm.arrays import Ragged, combine, pack_rows, is_run_start, unpack_rows
from offerchef.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    document_columns,
    deterministic_salt,
    bloom_join,
    select_non_null_id_documents,
)
from offerchef.llm.minhash import permutations
from offerchef.llm.spans import remove_words
from offerchef.llm.tasks import Columns, frees_shuffles, map_groups, map_pieces, numbers
from offerchef.llm.words import Words, select_minimisers
from offerchef.sources.scratch import stage

_SUFFIX_SCHEMA = (
    f"{DOCUMENT_KEY_SCHEMA}, position int, seed long, n_slices long,"
    " n_left int, n_right int, left binary, right binary"
)


@frees_shuffles
def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, slice_rows: int = 2000
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that duplicates an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start position. Words are compared exactly,
    ignoring the whitespace between them. Skewed seeds are salted into buckets of about
    ``slice_rows`` suffixes, which does not affect the result.

    The output schema is that of ``remove_words``; other columns are ignored. Null texts, short
    texts and rows with a null id are returned unchanged. Rows with the same id and text count as
    one document and get the same result; different texts with the same id are ordered by hash.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    suffix_array = _SparseSuffixes(min_words, seed_words=max(1, 2 * min_words // 5))
    texts = select_non_null_id_documents(documents)
    candidates = bloom_join(
        texts, _find_shared_seeds(texts, suffix_array, slice_rows), DOCUMENT_KEY
    )
    bucket = xxhash64("seed", deterministic_salt("n_slices", "doc_id", "position"))
    suffixes = map_pieces(candidates, suffix_array.suffixes, _SUFFIX_SCHEMA).withColumn(
        "bucket", bucket
    )

    schema = f"{DOCUMENT_KEY_SCHEMA}, first int, end int, passage long"
    matches = stage(
        map_groups(suffixes, "bucket", suffix_array.compare, schema, ["right"]),
        "repeats",
    )
    # Each salted bucket emits its first occurrence of a passage; keep only the earliest overall.
    rank = F.rank().over(Window.partitionBy("passage").orderBy(*DOCUMENT_KEY, "first"))
    first_occurrences = matches.where(col("passage").isNotNull()).withColumn(
        "place", rank
    )
    duplicates = first_occurrences.where(col("place") > 1).drop("place")
    return remove_words(
        documents, matches.where(col("passage").isNull()).unionByName(duplicates)
    )


def _find_shared_seeds(
    texts: DataFrame, suffix_array: "_SparseSuffixes", slice_rows: int
) -> DataFrame:
    """Find each document's suffixes with a non-unique seed, so only their contexts are shuffled."""
    seeds = stage(
        map_pieces(
            texts, suffix_array.seeds, f"{DOCUMENT_KEY_SCHEMA}, seeds array<long>"
        ),
        "seeds",
    )
    seeds = seeds.select(*DOCUMENT_KEY, posexplode("seeds").alias("number", "seed"))
    counts = seeds.groupBy("seed").count().where(col("count") > 1)
    shared_seeds = counts.select(
        "seed", ceil(col("count") / slice_rows).alias("n_slices")
    )
    return stage(
        bloom_join(seeds, stage(shared_seeds, "shared-seeds"), ["seed"])
        .groupBy(DOCUMENT_KEY)
        .agg(collect_set(struct("number", "n_slices")).alias("wanted"))
        .select(*DOCUMENT_KEY, "wanted.number", "wanted.n_slices"),
        "wanted-suffixes",
    )


@dataclass(frozen=True)
class _SparseSuffixes:
    """Seed-and-extend matching. A passage is a seed plus ``slack`` words split across both sides."""

    min_words: int
    seed_words: int

    @property
    def slack(self) -> int:
        return self.min_words - self.seed_words

    def seeds(self, batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"]).hashes()
        minimisers = select_minimisers(words, self.seed_words, self.min_words)
        counts = np.diff(np.searchsorted(minimisers.position, words.offsets))
        return {name: batch[name] for name in DOCUMENT_KEY} | {
            "seeds": Ragged(minimisers.digest, counts)
        }

    def suffixes(self, batch: pa.RecordBatch) -> Columns:
        """Return candidate suffixes with left and right context, ordered outwards from the seed."""
        words = Words.of(batch["text"]).hashes()
        minimisers = select_minimisers(words, self.seed_words, self.min_words)
        candidates = Ragged.from_arrow(batch["number"])
        idx = (
            np.searchsorted(minimisers.position, words.starts)[candidates.owners]
            + candidates.values
        )
        seed_starts = minimisers.position[idx]
        n_left = minimisers.left[idx]
        n_right = minimisers.right[idx]
        short_hashes = words.values.astype(np.uint32) | 1
        offsets = np.arange(self.slack)

        def pack_context(positions: np.ndarray, n_words: np.ndarray) -> pa.Array:
            in_bounds = offsets < n_words[:, None]
            return pack_rows(short_hashes.take(positions, mode="clip") * in_bounds)

        return document_columns(batch, candidates.owners) | {
            "position": seed_starts - words.starts[candidates.owners],
            "seed": minimisers.digest[idx],
            "n_slices": batch["n_slices"].flatten(),
            "n_left": n_left,
            "n_right": n_right,
            "left": pack_context(seed_starts[:, None] - 1 - offsets, n_left),
            "right": pack_context(
                seed_starts[:, None] + self.seed_words + offsets, n_right
            ),
        }

    def compare(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield duplicate spans from sorted buckets.

        Salted buckets also yield their first occurrences, keyed by ``passage`` hash.
        """
        bucket, position, seed = numbers(batch, "bucket", "position", "seed")
        n_left, n_right, n_slices = numbers(batch, "n_left", "n_right", "n_slices")
        left = unpack_rows(batch["left"], np.uint32)
        right = unpack_rows(batch["right"], np.uint32)
        left_order = pc.sort_indices(
            batch, [("bucket", "ascending"), ("left", "ascending")]
        )
        left_order = left_order.to_numpy().astype(np.int64)
        left_rank = np.argsort(left_order)
        right_lcp = _common_prefix_lengths(bucket, right)
        left_lcp = _common_prefix_lengths(bucket[left_order], left[left_order])
        corpus_rank = _dense_rank(*numbers(batch, *DOCUMENT_KEY), position)

        first, end = position.copy(), position.copy()
        for n_before in range(self.slack + 1):
            n_after = self.slack - n_before
            rows = np.flatnonzero((n_left >= n_before) & (n_right >= n_after))
            right_group = np.cumsum(right_lcp < n_after)[rows]
            left_group = np.cumsum(left_lcp < n_before)[left_rank[rows]]
            is_duplicate = _has_older(
                right_group * (len(corpus_rank) + 1) + left_group, corpus_rank[rows]
            )

            start = position - n_before
            duplicates = rows[is_duplicate]
            originals = rows[~is_duplicate]
            first[duplicates] = start[duplicates]
            end[duplicates] = np.maximum(
                end[duplicates], start[duplicates] + self.min_words
            )
            if len(originals := originals[n_slices[originals] > 1]):
                context = np.hstack(
                    [left[originals, :n_before], right[originals, :n_after]]
                )
                yield document_columns(batch, originals) | {
                    "first": start[originals],
                    "end": start[originals] + self.min_words,
                    "passage": combine(
                        seed[originals] + n_before, context @ permutations(self.slack)
                    ),
                }
        duplicates = np.flatnonzero(end > first)
        spans = {
            "first": first[duplicates],
            "end": end[duplicates],
            "passage": pa.nulls(len(duplicates)),
        }
        yield document_columns(batch, duplicates) | spans


def _common_prefix_lengths(bucket: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length with the previous row; -1 at bucket starts."""
    in_prefix = np.logical_and.accumulate(words == np.roll(words, 1, axis=0), axis=1)
    return np.where(is_run_start(bucket), -1, in_prefix.sum(axis=1))


def _dense_rank(*columns: np.ndarray) -> np.ndarray:
    order = np.lexsort(columns[::-1])
    return np.cumsum(is_run_start(*(column[order] for column in columns)))[
        np.argsort(order)
    ]


def _has_older(group_keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    unique_keys, group_indices = np.unique(group_keys, return_inverse=True)
    min_ranks = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, group_indices, ranks)
    return ranks > min_ranks[group_indices]
