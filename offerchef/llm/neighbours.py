"""Approximate nearest neighbours by greedy search on an NN-descent graph.

Each query maintains a *beam* of the nearest nodes found so far. Every iteration expands the nodes
newly added to the beam, and the query converges once its top entries stop changing. All queries
iterate in lockstep. Vectors are partitioned into blocks, and each query is routed to the blocks
that hold its candidate nodes; one such (query, block) request is a *visit*.

The required beam width depends on the data, so a search measures recall against brute force on a
sample of its queries and retries with a wider beam until it reaches the target.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from offerchef.llm.arrays import (
    Ragged,
    pack_rows,
    split_by_weight,
    run_lengths,
    is_run_start,
    unpack_rows,
)
from offerchef.llm.descent import NO_THRESHOLD, SMALL_GRAPH_THRESHOLD, NNDescent
from offerchef.llm.frames import bounded_sample, deterministic_salt
from offerchef.llm.tasks import (
    Columns,
    arrow_schema,
    to_record_batch,
    frees_shuffles,
    map_pieces,
    numbers,
    apply_arrow_udf,
)
from offerchef.llm.vectors import (
    cosine_similarity,
    exact_neighbours,
    ranked,
    normalize_rows,
    select_valid_vectors,
)
from offerchef.operators.joins import union_all
from offerchef.operators.ordering import top_per_group
from offerchef.operators.skew import hot_keys
from offerchef.session import hot_key_rows
from offerchef.sources.scratch import stage

_VISITS_SCHEMA = "block long, query long, unit binary, bar double, wanted array<long>"
_RESULTS_SCHEMA = "query long, neighbours array<long>, scores array<float>"

_BLOCK_NODES = 4096
_MIN_BLOCKS = 32
_ENTRY_POINTS = 8
_FRONTIER_FRACTION = 1 / 8
_SCORES_PER_BATCH = 20_000
_MIN_BEAM_WIDTH = 256
_PROBE_QUERIES = 500
# A beam holding this fraction of the nodes links to most of the table, so brute force is cheaper.
_EXACT_SEARCH_MIN_FRACTION = 1 / 32
# Nodes whose float32 score is within this tolerance of the top-k cutoff are re-ranked exactly.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class NeighbourIndex:
    """A cosine similarity index over ``vec_id`` and ``embedding``; other columns are ignored.

    Both candidates and queries are filtered by ``select_valid_vectors``, and must have the table's
    most common vector dimension. Identical vectors are deduplicated into a single node.
    """

    rows: DataFrame
    nodes: DataFrame
    links: DataFrame
    dimensions: int

    @classmethod
    @frees_shuffles
    def build(
        cls, embeddings: DataFrame, descent: NNDescent = NNDescent()
    ) -> "NeighbourIndex":
        vectors = stage(select_valid_vectors(embeddings), "vectors")
        dimension_counts = vectors.groupBy(size("vector").alias("length")).count()
        dimensions, _ = dimension_counts.orderBy(desc("count"), "length").first() or (
            0,
            0,
        )
        vectors = vectors.where(size("vector") == dimensions)
        nodes = stage(_build_nodes(vectors), "nodes")
        return cls(vectors, nodes, stage(descent.graph(nodes), "links"), dimensions)

    @frees_shuffles
    def search(
        self,
        queries: DataFrame,
        count: int,
        beam: int | None = None,
        min_recall: float = 0.9,
    ) -> DataFrame:
        """Return the ``count`` approximate nearest neighbours of each query.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. ``queries`` has the
        schema of the indexed table and may contain unindexed vectors. A query never matches its own
        id. Scores are exact cosine similarities, with ties broken by the smaller id.

        A wider ``beam`` improves recall at a proportional cost; the default scales with table size.
        The width is doubled until a sample of the queries reaches ``min_recall``. If graph search
        cannot reach it, all queries fall back to brute force.
        """
        queries = self._usable(queries)
        n_nodes = self.nodes.count()
        probe_queries = stage(
            bounded_sample(queries, ["vec_id"], _PROBE_QUERIES, seed=0), "probe"
        )
        ground_truth = exact_neighbours(self.rows, probe_queries, count)
        target_recall = _probe_target(
            min_recall, probe_queries.count(), queries.count()
        )
        beam_width = max(beam or beam_for(n_nodes), count + 1)
        while True:
            results = stage(self._found(queries, count, beam_width), "found")
            if _compute_recall(ground_truth, results) >= target_recall:
                return results
            beam_width *= 2
            if beam_width >= n_nodes * _EXACT_SEARCH_MIN_FRACTION:
                return exact_neighbours(self.rows, queries, count)

    def recall(self, queries: DataFrame, results: DataFrame, count: int) -> float:
        """Return the recall of ``results`` against the brute-force nearest neighbours."""
        return _compute_recall(
            exact_neighbours(self.rows, self._usable(queries), count), results
        )

    def _found(self, queries: DataFrame, count: int, beam_width: int) -> DataFrame:
        """Run one graph search at ``beam_width`` and re-rank the candidates exactly."""
        beams = self._beams(
            _build_nodes(queries),
            beam_width,
            max(int(beam_width * _FRONTIER_FRACTION), count + 1),
        )
        cutoff = (
            coalesce(get("beam", count)["score"], lit(NO_THRESHOLD))
            - _ROUNDING_TOLERANCE
        )
        top_nodes = F.filter("beam", lambda entry: entry["score"] >= cutoff)["node"]
        top_nodes = beams.select("query", explode(top_nodes).alias("node"))

        smallest_ids = top_per_group(self.rows, ["node"], ["vec_id"], count + 1)
        candidates = top_nodes.join(stage(smallest_ids, "answerable"), "node")
        pairs = queries.toDF("query_id", "asked", "query").join(candidates, "query")
        return ranked(
            pairs.withColumn("score", cosine_similarity("asked", "vector")), count
        )

    def _usable(self, queries: DataFrame) -> DataFrame:
        return stage(
            select_valid_vectors(queries).where(size("vector") == self.dimensions),
            "queries",
        )

    def _beams(
        self, queries: DataFrame, beam_width: int, frontier_size: int
    ) -> DataFrame:
        """Return each ``query``'s converged ``beam``: ``score``, ``node`` entries, best first."""
        n_blocks = _block_count(self.nodes.count())
        blocks = self.nodes.select(
            pmod("node", lit(n_blocks)).alias("block"), "node", "unit"
        )
        empty_beam = (
            array().cast("array<struct<score: float, node: long>>").alias("beam")
        )
        beams = queries.select(col("node").alias("query"), "unit", empty_beam)
        visits = beams.drop("beam").withColumns(
            {
                "block": pmod("query", lit(n_blocks)),
                "bar": lit(NO_THRESHOLD),
                "wanted": lit(None).cast("array<long>"),
            }
        )
        is_active = exists(
            F.slice("beam", 1, frontier_size), lambda entry: entry["is_new"]
        )
        group_by_block = partial(_group_visits_by_block, n_blocks=n_blocks)
        converged = []
        n_active = 0
        while n_active or not converged:
            handle_skew = n_active > hot_key_rows(queries.sparkSession)
            beams = stage(
                _merge_beams(
                    beams, _score_visits(blocks, visits, handle_skew), beam_width
                ),
                "beams",
            )
            converged.append(beams.where(~is_active))
            beams = beams.where(is_active)
            visits = map_pieces(self._reached(beams), group_by_block, _VISITS_SCHEMA)
            n_active = beams.count()
        return union_all(converged)

    def _reached(self, beams: DataFrame) -> DataFrame:
        """Return each query's next candidate nodes (``wanted``) and score threshold (``bar``)."""
        new_nodes = F.filter("beam", lambda entry: entry["is_new"])["node"]
        return (
            beams.select("query", explode(new_nodes).alias("node"))
            .join(self.links, "node")
            .groupBy("query")
            .agg(flatten(collect_list("links")).alias("linked"))
            .join(beams, "query")
            .select(
                "query",
                "unit",
                "bar",
                array_except("linked", "beam.node").alias("wanted"),
            )
        )


def beam_for(n_nodes: int) -> int:
    return round(_MIN_BEAM_WIDTH * math.sqrt(max(n_nodes / SMALL_GRAPH_THRESHOLD, 1)))


def _probe_target(min_recall: float, n_sampled: int, n_queries: int) -> float:
    """Return the probe's target recall, adding two standard errors unless it covers all queries."""
    variance = min_recall * (1 - min_recall) / n_sampled if n_sampled < n_queries else 0
    return min(min_recall + 2 * math.sqrt(variance), 1)


def _compute_recall(ground_truth: DataFrame, results: DataFrame) -> float:
    n_missed = ground_truth.join(results, ["query_id", "vec_id"], "left_anti").count()
    return 1 - n_missed / max(ground_truth.count(), 1)


def _build_nodes(df: DataFrame) -> DataFrame:
    """Deduplicate and L2-normalise vectors, packed as float32 and, for NN-descent, as float16."""

    def pack_unit_vectors(vectors: pa.ListArray) -> Columns:
        unit_vectors = normalize_rows(vectors)
        return {
            "unit": pack_rows(np.float32(unit_vectors)),
            "coarse": pack_rows(np.float16(unit_vectors)),
        }

    packed = df.withColumn(
        "both",
        apply_arrow_udf(pack_unit_vectors, "unit binary, coarse binary", "vector"),
    )
    return packed.select("node", "both.*").dropDuplicates(["node"])


def _block_count(n_nodes: int) -> int:
    """Choose enough blocks for parallelism, but few enough that hashing leaves none empty."""
    return max(1, n_nodes // _BLOCK_NODES, min(n_nodes // 128, _MIN_BLOCKS))


def _score_visits(blocks: DataFrame, visits: DataFrame, handle_skew: bool) -> DataFrame:
    """Score candidate nodes. With ``handle_skew``, replicate hot blocks and salt their visits."""
    group_keys = ["block"]
    if handle_skew:
        [hot_blocks], group_keys = hot_keys(visits, ["block"]), ["block", "copy"]
        n_salts = coalesce(ceil(col("n") / hot_key_rows(visits.sparkSession)), lit(1))
        all_salts = explode(sequence(lit(0), n_salts - 1))
        blocks = hot_blocks.with_estimate(blocks, "n").withColumn("copy", all_salts)
        visits = hot_blocks.with_estimate(visits, "n").withColumn(
            "copy", deterministic_salt(n_salts, "query")
        )
    schema = arrow_schema(_RESULTS_SCHEMA)

    def score_cogroup(block_visits: pa.Table, block: pa.Table) -> pa.Table:
        has_both_sides = block_visits.num_rows and block.num_rows
        batches = (
            [
                to_record_batch(cols, schema)
                for cols in _score_block(block_visits, block)
            ]
            if has_both_sides
            else []
        )
        return pa.Table.from_batches(batches, schema)

    return (
        visits.groupBy(group_keys)
        .cogroup(blocks.groupBy(group_keys))
        .applyInArrow(score_cogroup, _RESULTS_SCHEMA)
    )


def _score_block(visits: pa.Table, block: pa.Table) -> Iterator[Columns]:
    """Yield the candidate nodes that score above each query's threshold.

    A query with no candidates yet starts from the nodes that follow its own hash in sort order.
    These act as random entry points and include the query's own node if it is indexed.
    """
    [visits] = visits.combine_chunks().to_batches()
    [block] = block.sort_by("node").combine_chunks().to_batches()
    query_ids, thresholds, node_ids = (
        *numbers(visits, "query", "bar"),
        block["node"].to_numpy(),
    )
    query_vectors = unpack_rows(visits["unit"], np.float32)
    node_vectors = unpack_rows(block["unit"], np.float32)

    if visits["wanted"].null_count:
        entry_points = np.searchsorted(node_ids, query_ids)[:, None] + np.arange(
            min(_ENTRY_POINTS, len(node_ids))
        )
        node_indices = Ragged(
            entry_points.ravel() % len(node_ids), np.full(*entry_points.shape)
        )
    else:
        candidates = Ragged.from_arrow(visits["wanted"])
        node_indices = candidates.like(np.searchsorted(node_ids, candidates.values))

    for batch_rows in split_by_weight(node_indices.sizes, _SCORES_PER_BATCH):
        batch = node_indices.take(batch_rows)
        scores = np.einsum(
            "ij,ij->i",
            query_vectors[batch_rows][batch.owners],
            node_vectors[batch.values],
        )
        above_threshold = scores > thresholds[batch_rows][batch.owners]
        matches = batch.where(above_threshold)
        sizes = matches.sizes[matches.sizes > 0]
        yield {
            "query": query_ids[batch_rows][matches.sizes > 0],
            "neighbours": Ragged(node_ids[matches.values], sizes),
            "scores": Ragged(scores[above_threshold], sizes),
        }


def _group_visits_by_block(piece: pa.RecordBatch, n_blocks: int) -> Columns:
    """Group each query's candidate nodes by block, returning one row per (query, block) pair."""
    candidates = Ragged.from_arrow(piece["wanted"])
    order = np.argsort(
        candidates.owners * n_blocks + candidates.values % n_blocks, kind="stable"
    )
    node_ids = candidates.values[order]
    is_group_start = is_run_start(candidates.owners, node_ids % n_blocks)
    return {
        **{
            name: piece[name].take(candidates.owners[is_group_start])
            for name in ("query", "unit", "bar")
        },
        "block": node_ids[is_group_start] % n_blocks,
        "wanted": Ragged(node_ids, run_lengths(is_group_start)),
    }


def _merge_beams(beams: DataFrame, candidates: DataFrame, beam_width: int) -> DataFrame:
    def make_entry(score: Column, node: Column, is_new: bool) -> Column:
        return struct(
            score.alias("score"), node.alias("node"), lit(is_new).alias("is_new")
        )

    new_entries = zip_with(
        "scores", "neighbours", lambda score, node: make_entry(score, node, True)
    )
    existing_entries = transform(
        "beam", lambda entry: make_entry(entry["score"], entry["node"], False)
    )
    top_entries = F.slice(
        sort_array(flatten(collect_list("beam")), asc=False), 1, beam_width
    )
    return (
        union_all(
            [
                candidates.withColumn("beam", new_entries),
                beams.withColumn("beam", existing_entries),
            ]
        )
        .groupBy("query")
        .agg(F.max("unit").alias("unit"), top_entries.alias("beam"))
        .withColumn(
            "bar", coalesce(get("beam", beam_width - 1)["score"], lit(NO_THRESHOLD))
        )
    )
