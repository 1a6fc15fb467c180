"""Paragraph-level near-duplicate removal using MinHash LSH.

1. Each sufficiently long line is a paragraph, represented by its set of word shingles. Paragraphs
   with identical sets share a graph node. A short text with no such line is a single paragraph.
2. Nodes that collide in a MinHash band go into the same bucket, where exact Jaccard similarity
   determines the edges between them.
3. The earliest paragraph in each connected component is kept and the rest are removed.

Whole-paragraph similarity misses a passage pasted into otherwise different paragraphs, so the text
is also covered with *excerpts*: overlapping windows of the minimum paragraph length, selected by
content (minimisers) so that copies of a passage yield the same ones. At that length, changing one
interior word already drops similarity below 0.8, so excerpts are matched exactly, without LSH.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    struct,
    xxhash64,
)

from offerchef.llm.arrays import Ragged, run_lengths
from offerchef.llm.families import FamilyLinker, Threshold
from offerchef.llm.frames import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    document_columns,
    bloom_join,
    select_non_null_id_documents,
)
from offerchef.llm.minhash import Banding
from offerchef.llm.spans import remove_words
from offerchef.llm.tasks import Columns, frees_shuffles, map_pieces
from offerchef.llm.words import SHINGLE_WORDS, Words, select_minimisers, shingles
from offerchef.operators.components import connected_components
from offerchef.sources.scratch import stage

_UNIT_SCHEMA = (
    f"{DOCUMENT_KEY_SCHEMA}, first int, n_words int, id long, bands array<long>"
)


@dataclass(frozen=True)
class ParagraphDeduplicator:
    """Removes paragraphs and passages that are near duplicates of earlier ones in the corpus.

    Spans shorter than ``min_words`` are never removed from a longer text. A text too short to
    contain a paragraph or passage is compared as a whole, regardless of its word count.

    Two paragraphs exactly at the ``similarity`` threshold collide with probability ``recall``, and
    more similar ones with higher probability. A repeated passage of at least ``passage_words``
    always has an excerpt removed, regardless of position; at most ``passage_words - min_words``
    words remain at each end. Text is tokenised on whitespace, with ASCII letters lowercased.

    ``block_rows`` limits how many rows of one bucket a task holds; it does not affect the result.
    """

    similarity: float = 0.8
    recall: float = 0.995
    min_words: int = 32
    passage_words: int = 50
    shingle_words: int = SHINGLE_WORDS
    block_rows: int = 400

    def __post_init__(self) -> None:
        if not self.shingle_words <= self.min_words <= self.passage_words:
            raise ValueError(
                "min_words must lie between shingle_words and passage_words"
            )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Return every row with duplicate spans removed, in the output schema of ``remove_words``.

        Other columns are ignored. Null or blank texts and rows with a null id are returned
        unchanged. Rows with the same id and text count as one document and get the same result.
        """
        return remove_words(documents, self.removals(documents))

    @frees_shuffles
    def removals(self, documents: DataFrame) -> DataFrame:
        """Return the word spans ``[first, end)`` to remove, with ``cluster`` and ``keeper_id``.

        Each cluster keeps its first occurrence in the document with the smallest id.
        """
        texts = select_non_null_id_documents(documents)
        units = stage(map_pieces(texts, self._units, _UNIT_SCHEMA), "paragraphs")
        buckets = _build_lsh_buckets(units)
        members = buckets.join(self._sets_in(buckets, units, texts), "id")

        linker = FamilyLinker(
            Threshold.of(self.similarity), block_members=self.block_rows
        )
        _, blocks = linker.relate(members, keep_together=True)
        edges = linker.links(blocks).select(col("id").alias("a"), col("hub").alias("b"))
        components = connected_components(edges).withColumnRenamed("node", "id")

        return stage(_find_duplicate_units(units.drop("bands"), components), "removals")

    def _units(self, batch: pa.RecordBatch) -> Columns:
        """Extract the paragraphs with their LSH band keys, followed by the excerpts."""
        words = Words.of(batch["text"])
        hashes = words.hashes(fold_case=True)
        starts, sizes = self._paragraphs(hashes, words.starts_line())
        shingle_sets = self._sets(hashes.slices(starts, sizes))
        band_keys = Banding.tuned(self.similarity, self.recall).keys(shingle_sets)

        excerpts = select_minimisers(hashes, self.min_words, self.passage_words)
        n_excerpts = len(excerpts.position)
        row_indices, word_offsets = words.locate(
            np.concatenate([starts, excerpts.position])
        )
        return document_columns(batch, row_indices) | {
            "first": word_offsets,
            "n_words": np.pad(sizes, (0, n_excerpts), constant_values=self.min_words),
            "id": np.concatenate([shingle_sets.reduce(np.add), excerpts.digest]),
            "bands": Ragged(band_keys.values, np.pad(band_keys.sizes, (0, n_excerpts))),
        }

    def _paragraphs(
        self, texts: Ragged, is_line_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and lengths of long lines, and of short texts with no other unit."""
        starts = np.flatnonzero(is_line_start)
        sizes = run_lengths(is_line_start)
        starts = starts[sizes >= self.min_words]
        sizes = sizes[sizes >= self.min_words]
        use_whole_text = (texts.sizes > 0) & (texts.sizes < self.passage_words)
        use_whole_text[texts.owners[starts]] = False
        return np.append(starts, texts.starts[use_whole_text]), np.append(
            sizes, texts.sizes[use_whole_text]
        )

    def _sets(self, paragraphs: Ragged) -> Ragged:
        return shingles(paragraphs, self.shingle_words).distinct()

    def _sets_in(
        self, buckets: DataFrame, units: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Recompute shingle sets for LSH candidates only, using one occurrence of each."""
        candidate_ids = stage(buckets.select("id").distinct(), "colliding")
        spans_by_document = (
            bloom_join(units.drop("bands"), candidate_ids, ["id"], "left_semi")
            .groupBy("id")
            .agg(F.min(struct(*DOCUMENT_KEY, "first", "n_words")).alias("place"))
            .select("id", "place.*")
            .groupBy(DOCUMENT_KEY)
            .agg(collect_list(struct("id", "first", "n_words")).alias("wanted"))
            .select(*DOCUMENT_KEY, "wanted.id", "wanted.first", "wanted.n_words")
        )

        def extract_shingle_sets(batch: pa.RecordBatch) -> Columns:
            hashes = Words.of(batch["text"]).hashes(fold_case=True)
            word_offsets, n_words = (
                Ragged.from_arrow(batch[name]) for name in ("first", "n_words")
            )
            starts = hashes.starts[word_offsets.owners] + word_offsets.values
            shingle_sets = self._sets(hashes.slices(starts, n_words.values))
            return {
                "id": batch["id"].flatten(),
                "size": shingle_sets.sizes,
                "tokens": shingle_sets,
            }

        candidate_texts = bloom_join(
            texts, stage(spans_by_document, "places"), DOCUMENT_KEY
        )
        shingle_sets = map_pieces(
            candidate_texts,
            extract_shingle_sets,
            "id long, size long, tokens array<long>",
        )
        return stage(
            shingle_sets.dropDuplicates(["id"]).withColumn("copies", lit(1)),
            "paragraph-sets",
        )


def _build_lsh_buckets(units: DataFrame) -> DataFrame:
    """Return the nodes (``id``) of each distinct bucket (``family``) with more than one node."""
    band_keys = units.select("id", explode("bands").alias("family"))
    shared_keys = (
        band_keys.groupBy("family")
        .agg((F.min("id") < F.max("id")).alias("is_shared"))
        .where("is_shared")
        .select("family")
    )
    members = bloom_join(
        band_keys, stage(shared_keys, "shared-bands"), ["family"], "left_semi"
    )
    members = stage(members.distinct(), "band-members")
    distinct_buckets = (
        members.groupBy("family")
        .agg(bit_xor(xxhash64("id")).alias("membership"))
        .groupBy("membership")
        .agg(F.min("family").alias("family"))
        .select("family")
    )
    return stage(
        members.join(stage(distinct_buckets, "distinct-bands"), "family", "left_semi"),
        "buckets",
    )


def _find_duplicate_units(units: DataFrame, components: DataFrame) -> DataFrame:
    """Return all but the earliest unit of each cluster (a connected component or isolated node)."""
    position = xxhash64(*DOCUMENT_KEY, "first")
    node_clusters = (
        units.groupBy("id")
        .agg((F.min(position) < F.max(position)).alias("is_repeated"))
        .where("is_repeated")
        .join(components, "id", "full")
        .select("id", coalesce("component", "id").alias("cluster"))
    )
    occurrences = stage(
        bloom_join(units, stage(node_clusters, "repeated"), ["id"]), "copies"
    )

    position = struct(*DOCUMENT_KEY, "first")
    first_occurrences = stage(
        occurrences.groupBy("cluster").agg(F.min(position).alias("keeper")), "keepers"
    )
    return (
        occurrences.join(first_occurrences, "cluster")
        .where(position != col("keeper"))
        .select(
            *DOCUMENT_KEY,
            "first",
            (col("first") + col("n_words")).alias("end"),
            "cluster",
            col("keeper.doc_id").alias("keeper_id"),
        )
    )
