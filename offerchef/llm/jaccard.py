"""An exact Jaccard self-join of documents on word shingles, using set-relation skipping.

1. Deduplicate identical shingle sets, keeping a count of copies.
2. Prune sets that overlap too little with all other sets combined to have any link.
3. Sort each remaining set's shingles by ascending frequency. Linked sets share a prefix shingle.
4. Build an inverted index on the prefixes. Each posting list is split into blocks by set size and
   ordered by position, so a probe can skip whole blocks and the tails of the others.
5. Index very similar sets as one family, and derive their results from the family's anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from offerchef.llm.arrays import Ragged, split_by_weight, concat_ranges, is_run_start
from offerchef.llm.families import FamilyLinker, Threshold
from offerchef.llm.frames import (
    DOCUMENT_KEY,
    deterministic_salt,
    bloom_join,
    select_non_null_id_documents,
    exclude_documents,
)
from offerchef.llm.tasks import (
    Columns,
    frees_shuffles,
    map_groups,
    map_pieces,
    numbers,
    apply_arrow_udf,
)
from offerchef.llm.words import SHINGLE_WORDS, Words, shingles
from offerchef.operators.components import connected_components
from offerchef.sources.scratch import stage

_PAIRS_PER_BATCH = 500_000


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Text is split on whitespace and ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle; null or blank text has no shingles and no links.
    Rows with a null id are skipped. Rows that share an id count as one document, represented by
    the text with the lowest hash. Other columns are ignored.

    ``block_rows`` limits how much of one posting list or family a task holds. It does not affect
    the results.
    """

    similarity: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    block_rows: int = 400

    @frees_shuffles
    def classes(self, documents: DataFrame, count_links: bool = True) -> DataFrame:
        """Return ``n_shingles`` and ``component_id`` for each ``doc_id``.

        ``component_id`` is the smallest id in the document's connected component. With
        ``count_links``, also return ``n_links``, the number of other documents it links with.
        """
        texts = select_non_null_id_documents(documents)
        fingerprints, sets = self._distinct_sets(texts)
        candidates = self._ranked_tokens(texts, self._contenders(texts, sets))

        linker = FamilyLinker(self._threshold, count_links, self.block_rows)
        members, blocks = linker.relate(candidates, keep_together=False)
        links = stage(linker.links(blocks, self._family_pairs(members)), "links")

        labelled_sets = stage(
            sets.join(_label_linked_sets(links), "id", "left"), "classes"
        )
        has_shingles = col("size") > 0
        component_id = coalesce(
            when(has_shingles, coalesce("smallest", "id")), "doc_id"
        )
        n_links = when(
            has_shingles, col("copies") - 1 + zeroifnull("n_links")
        ).otherwise(0)
        return fingerprints.join(labelled_sets, ["digest", "size"]).select(
            "doc_id",
            col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            *([n_links.alias("n_links")] if count_links else []),
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Return, unchanged, the rows with each component's smallest id or with a null id."""
        components = self.classes(documents, count_links=False)
        duplicate_ids = components.where(col("doc_id") != col("component_id")).select(
            "doc_id"
        )
        return exclude_documents(documents, stage(duplicate_ids, "surplus"))

    @property
    def _threshold(self) -> Threshold:
        return Threshold.of(self.similarity)

    def _sets(self, texts: pa.Array) -> Ragged:
        return shingles(
            Words.of(texts).hashes(fold_case=True), self.shingle_words
        ).distinct()

    def _distinct_sets(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's set fingerprint (``digest``, ``size``) and the distinct sets.

        Each distinct set has its smallest document ``id`` and its number of ``copies``.
        """

        def compute_fingerprints(batch: pa.Array) -> Columns:
            sets = self._sets(batch)
            return {"digest": sets.reduce(np.add), "size": sets.sizes}

        fingerprinted_texts = texts.withColumn(
            "set",
            apply_arrow_udf(compute_fingerprints, "digest long, size long", "text"),
        )
        fingerprints = fingerprinted_texts.groupBy("doc_id").agg(
            F.min("text_hash").alias("text_hash"),
            min_by("set.digest", "text_hash").alias("digest"),
            min_by("set.size", "text_hash").alias("size"),
        )
        fingerprints = stage(fingerprints, "profiles")
        sets = fingerprints.groupBy("digest", "size").agg(
            F.min("doc_id").alias("id"),
            min_by("text_hash", "doc_id").alias("text_hash"),
            count("*").alias("copies"),
        )
        return fingerprints.drop("text_hash"), stage(sets, "sets")

    def _contenders(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Select the sets that may have a link, using a prefix filter on hash-ordered shingles.

        A set's prefix length is the number of shingles a matching set can lack plus a margin, about
        a quarter of the set by default. The prefixes of two linked sets then share at least as many
        shingles as the smaller of their margins.
        """
        min_overlap = self._threshold.least_overlap

        def compute_margin(size: np.ndarray) -> np.ndarray:
            return -(-min_overlap(size) // 16)

        def compute_prefix_length(size: np.ndarray) -> np.ndarray:
            return size - min_overlap(size) + compute_margin(size)

        def extract_prefixes(piece: pa.RecordBatch) -> Columns:
            sets = self._sets(piece["text"])
            prefix = sets.slices(sets.starts, compute_prefix_length(sets.sizes))
            return {"digest": sets.reduce(np.add), "prefix": prefix}

        def compute_max_unshared(sizes: pa.Array) -> Columns:
            size = sizes.to_numpy()
            return {
                "n_private": compute_prefix_length(size)
                - compute_margin(min_overlap(size))
            }

        unshared_counts = (
            map_pieces(
                texts.select("text"),
                extract_prefixes,
                "digest long, prefix array<long>",
            )
            .select("digest", explode("prefix").alias("token"))
            .groupBy("token")
            .agg(F.min("digest").alias("digest"), F.max("digest").alias("last_digest"))
            .where(col("digest") == col("last_digest"))
            .groupBy("digest")
            .agg(count("*").alias("n_private"))
        )
        max_unshared = apply_arrow_udf(compute_max_unshared, "n_private long", "size")[
            "n_private"
        ]
        return stage(
            sets.where(col("size") > 0)
            .join(unshared_counts, "digest", "left")
            .where(zeroifnull("n_private") <= max_unshared)
            .select(col("id").alias("doc_id"), "text_hash", "size", "copies"),
            "contenders",
        )

    def _ranked_tokens(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return each candidate's family and its shared shingles, sorted rarest first."""
        tokens = apply_arrow_udf(
            lambda batch: {"all": self._sets(batch)}, "all array<long>", "text"
        )
        candidate_texts = bloom_join(
            texts, candidates.select(DOCUMENT_KEY), DOCUMENT_KEY, "left_semi"
        )
        shingle_sets = candidate_texts.select(
            col("doc_id").alias("id"), tokens["all"].alias("tokens")
        )
        shingle_sets = stage(shingle_sets.dropDuplicates(["id"]), "shingles")

        postings = shingle_sets.select("id", explode("tokens").alias("token"))
        shared_tokens = stage(
            postings.groupBy("token").count().where(col("count") > 1), "frequencies"
        )
        ranked = (
            postings.join(shared_tokens, "token")
            .groupBy("id")
            .agg(sort_array(collect_list(struct("count", "token"))).alias("ranked"))
            .join(candidates.withColumnRenamed("doc_id", "id"), "id")
        )
        threshold = self._threshold
        n_shared = F.size("ranked").cast("long")
        overlap_slack = n_shared - ceil(
            col("size") * threshold.shared / threshold.total
        )
        return stage(
            ranked.where(overlap_slack >= 0).select(
                _family_key(col("ranked")).alias("family"),
                "id",
                "copies",
                "size",
                col("ranked.token").alias("tokens"),
                n_shared.alias("n_shared"),
                F.slice("ranked.token", 1, (overlap_slack + 1).cast("int")).alias(
                    "prefix"
                ),
            ),
            "ranked-shingles",
        )

    def _family_pairs(self, members: DataFrame) -> DataFrame:
        """Generate candidate family pairs from the inverted index.

        Each prefix position is stored as ``reach``: the size of the largest set that could still
        match using only the shingles from that position on. Long posting lists are salted into
        slices, and each pair of slices is compared in one task.
        """
        threshold = self._threshold
        n_remaining = col("n_shared") - col("position")
        max_combined_size = floor(
            n_remaining * (threshold.total + threshold.shared) / threshold.shared
        )
        postings = stage(
            members.select("*", posexplode("prefix").alias("position", "token"))
            .groupBy("token", "family")
            .agg(
                F.min("member.size").alias("size"),
                F.max(max_combined_size - col("member.size")).alias("reach"),
            ),
            "index",
        )
        list_stats = postings.groupBy("token").count().where(col("count") > 1)
        list_stats = list_stats.select(
            "token", ceil(col("count") / self.block_rows).alias("n_slices")
        )
        salt = deterministic_salt("n_slices", "family")
        other_salt = col("met")
        tiles = (
            postings.join(stage(list_stats, "index-lists"), "token")
            .withColumn("met", explode(sequence(lit(0), col("n_slices") - 1)))
            .withColumn(
                "list",
                xxhash64("token", least(salt, other_salt), greatest(salt, other_salt)),
            )
            .select("list", "family", "size", "reach")
        )
        order = ["size", desc("reach")]
        return map_groups(
            tiles, "list", probe_lists, "family long, other long", order
        ).distinct()


def probe_lists(piece: pa.RecordBatch) -> Iterator[Columns]:
    """Yield family pairs from each posting list where neither size exceeds the other's ``reach``.

    Lists must be sorted by size, then by descending ``reach`` (the maximum matching set size).
    Entries of equal size form a block. Each entry probes only the blocks from its own size up to
    its ``reach``, and stops scanning a block at the first non-matching entry.
    """
    list_id, family, size, max_match_size = numbers(
        piece, "list", "family", "size", "reach"
    )
    stride = max(size.max(), max_match_size.max()) + 1
    list_offset = np.cumsum(is_run_start(list_id)) * stride
    is_block_start = is_run_start(list_id, size)
    block_ids = np.cumsum(is_block_start) - 1
    block_starts = np.flatnonzero(is_block_start)
    block_keys = (list_offset + size)[block_starts]
    entry_keys = block_ids * stride - max_match_size

    end_block = np.searchsorted(block_keys, list_offset + max_match_size, side="right")
    n_blocks = np.maximum(end_block - block_ids, 0)
    max_pairs = (
        np.append(block_starts, len(size))[block_ids + n_blocks]
        - block_starts[block_ids]
    )
    for chunk in split_by_weight(max_pairs, _PAIRS_PER_BATCH):
        probe_rows = np.repeat(np.arange(chunk.start, chunk.stop), n_blocks[chunk])
        target_blocks = concat_ranges(block_ids[chunk], n_blocks[chunk])
        starts = np.maximum(block_starts[target_blocks], probe_rows + 1)
        ends = np.searchsorted(
            entry_keys, target_blocks * stride - size[probe_rows], side="right"
        )
        n_hits = np.maximum(ends - starts, 0)
        pair = (
            family[np.repeat(probe_rows, n_hits)],
            family[concat_ranges(starts, n_hits)],
        )
        yield {"family": np.minimum(*pair), "other": np.maximum(*pair)}


def _family_key(ranked: Column) -> Column:
    """Return the lowest shingle hash of near-median frequency, which very similar sets share."""
    median = get(ranked, floor(F.size(ranked) / 2).cast("int"))["count"]
    near_median = F.filter(
        ranked, lambda entry: entry["count"].between(median / 2, median * 2)
    )
    return array_min(near_median["token"])


def _label_linked_sets(links: DataFrame) -> DataFrame:
    """Return ``n_links`` and the ``smallest`` id in the component for each linked ``id``."""
    edges = links.select(col("id").alias("a"), col("hub").alias("b"))
    labels = connected_components(edges).withColumnRenamed("node", "id")
    min_ids = stage(
        labels.groupBy("component").agg(F.min("id").alias("smallest")), "smallest"
    )
    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return labels.join(min_ids, "component").join(link_counts, "id").drop("component")
