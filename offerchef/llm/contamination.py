"""Benchmark decontamination: detect short test items inside long documents.

MinHash estimates Jaccard similarity, which is close to zero between a short item and a long
document that contains it. As in LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), the items are
therefore partitioned by size, which turns a containment threshold into a Jaccard threshold. Each
partition is compared with overlapping windows of twice its maximum item size, so the threshold
and the recall are independent of document length. Candidates are then verified by computing their
exact containment.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    explode,
    expr,
    shiftright,
    size,
    try_divide,
    xxhash64,
)

from offerchef.llm.arrays import Ragged, concat_ranges
from offerchef.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    document_columns,
    bloom_join,
    select_non_null_id_documents,
    exclude_documents,
)
from offerchef.llm.minhash import Banding, permutations
from offerchef.llm.tasks import Columns, frees_shuffles, map_pieces, apply_arrow_udf
from offerchef.llm.words import DROP_PUNCTUATION, SHINGLE_WORDS, Words, shingles
from offerchef.operators.joins import lookup_join
from offerchef.sources.scratch import stage

_BITS_PER_KEY = 256
_MAX_FILTER_BITS = 2**27
_PROBE_SHIFTS = (0, 27)


@frees_shuffles
def contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = 0.9999,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for pairs at or above ``threshold``.

    Containment is the fraction of the item's distinct shingles found anywhere in the document,
    ignoring punctuation and ASCII case. An item quoted contiguously is detected with probability at
    least ``recall``. An item shorter than a shingle matches only a document of exactly those words.

    Null or blank texts and documents without an ID never match. Duplicate rows count once, and
    an ID with several texts gets their maximum containment. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    # In the worst case, an item is half its partition's maximum size, or a quarter of a window.
    banding = Banding.with_rows(1, threshold / (5 - threshold), recall)
    sketcher = _Sketcher(shingle_words, permutations(banding.bands))

    items = _sketch_items(benchmark, sketcher)
    index = items.select("item", explode("keys").alias("key"))
    partitions = sorted(
        row.partition for row in items.select("partition").distinct().collect()
    )
    find_hits = partial(
        sketcher.window_keys, partitions=partitions, wanted=_KeyFilter.of(index)
    )

    documents = select_non_null_id_documents(documents)
    hits = stage(
        map_pieces(documents, find_hits, f"{DOCUMENT_KEY_SCHEMA}, key long"), "hits"
    )
    candidates = (
        lookup_join(hits, index, on=["key"]).select(*DOCUMENT_KEY, "item").distinct()
    )
    verified = _with_containment(
        stage(candidates, "candidates"), documents, items, sketcher
    )
    return stage(
        verified.where(col("containment") >= threshold)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment")),
        "contained",
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by ``contained_items`` and return the rest unchanged."""
    return exclude_documents(
        documents, contained_items(documents, benchmark, **options)
    )


@dataclass(frozen=True)
class _KeyFilter:
    """A Bloom filter of at most 16 MB, used to drop keys that match no item before the shuffle."""

    words: np.ndarray

    @classmethod
    def of(cls, index: DataFrame) -> "_KeyFilter":
        n_bits = min(
            2 ** (_BITS_PER_KEY * (index.count() + 1)).bit_length(), _MAX_FILTER_BITS
        )
        probes = [
            shiftright("key", shift).bitwiseAND(n_bits - 1) for shift in _PROBE_SHIFTS
        ]
        nonzero_words = (
            index.select(explode(array(probes)).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
            .toArrow()
        )
        words = np.zeros(n_bits // 64, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def positions_in(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may belong to a benchmark item."""
        first_probe_hits = np.flatnonzero(self._is_set(keys))
        return first_probe_hits[
            self._is_set(keys[first_probe_hits] >> _PROBE_SHIFTS[1])
        ]

    def _is_set(self, bits: np.ndarray) -> np.ndarray:
        return (self.words[(bits >> 6) & (len(self.words) - 1)] >> (bits & 63)) & 1 == 1


@dataclass(frozen=True)
class _Sketcher:
    """Computes MinHash keys for benchmark items and document windows.

    Partition ``p`` holds items with more than ``2 ** (p - 1)`` and at most ``2 ** p`` shingles.
    """

    shingle_words: int
    factors: np.ndarray

    def shingles(self, texts: pa.Array) -> Ragged:
        return shingles(
            Words.of(texts, DROP_PUNCTUATION).hashes(fold_case=True), self.shingle_words
        )

    def sets(self, texts: pa.Array) -> Columns:
        return {"shingles": self.shingles(texts).distinct()}

    def item_keys(self, texts: pa.Array) -> Columns:
        sets = self.shingles(texts).distinct()
        partition = np.ceil(np.log2(np.maximum(sets.sizes, 1))).astype(np.int64)
        minhashes = [
            sets.like(sets.values * factor).reduce(np.minimum)
            for factor in self.factors
        ]
        keys = Ragged(
            (np.stack(minhashes) + partition).T.ravel(),
            np.full(len(sets), len(minhashes)),
        )
        return {"shingles": sets, "partition": partition, "keys": keys}

    def window_keys(
        self, batch: pa.RecordBatch, partitions: list[int], wanted: _KeyFilter
    ):
        """Compute the MinHash keys of all windows and return those that pass the ``wanted`` filter.

        A window spans two blocks, each of a partition's maximum item size.
        """
        doc_shingles = self.shingles(batch["text"])
        levels, chunks, chunk_size = [], doc_shingles, 1
        for partition in partitions:
            fan_in = 2**partition // chunk_size
            counts = -(-chunks.sizes // fan_in)
            chunks = Ragged(
                np.repeat(chunks.starts, counts) + fan_in * concat_ranges(0, counts),
                counts,
            )
            chunk_size = 2**partition
            levels.append((partition, chunks, chunks.offsets[1:][counts > 0] - 1))

        matches = [np.zeros((2, 0), np.int64)]
        for factor in self.factors:
            minhashes = doc_shingles.values * factor
            for partition, blocks, last_blocks in levels:
                minhashes = np.minimum.reduceat(minhashes, blocks.values)
                keys = np.minimum(minhashes, np.roll(minhashes, -1))
                keys[last_blocks] = minhashes[last_blocks]
                keys += partition
                hits = wanted.positions_in(keys)
                matches.append(np.stack([blocks.owners[hits], keys[hits]]))
        row_indices, keys = np.unique(np.hstack(matches), axis=1)
        return document_columns(batch, row_indices) | {"key": keys}


def _sketch_items(benchmark: DataFrame, sketcher: _Sketcher) -> DataFrame:
    schema = "shingles array<long>, partition long, keys array<long>"
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("sketch", apply_arrow_udf(sketcher.item_keys, schema, "text"))
        .select(xxhash64("item_id", "text").alias("item"), "item_id", "sketch.*")
    )
    return stage(items, "items").where(size("shingles") > 0)


def _with_containment(
    candidates: DataFrame, documents: DataFrame, items: DataFrame, sketcher: _Sketcher
) -> DataFrame:
    doc_shingles = apply_arrow_udf(sketcher.sets, "shingles array<long>", "text")[
        "shingles"
    ].alias("held")
    candidate_docs = bloom_join(
        documents, candidates.select(DOCUMENT_KEY), DOCUMENT_KEY, "left_semi"
    )
    pairs = lookup_join(
        candidates, items.select("item", "item_id", "shingles"), on=["item"]
    )
    intersection_size = size(array_intersect("held", "shingles"))
    return pairs.join(
        candidate_docs.select(*DOCUMENT_KEY, doc_shingles), DOCUMENT_KEY
    ).select(
        "doc_id",
        "item_id",
        try_divide(intersection_size, size("shingles")).alias("containment"),
    )
