"""Nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

A neighbour's neighbour is likely to be a neighbour. Starting from random neighbour lists, each
round joins every node's forward and reverse neighbours to their vectors and compares them pairwise
(the local join). Each node keeps its top-scoring candidates. Every round samples a bounded number
of incoming edges per node, so a high in-degree causes neither a large neighbourhood nor a hot key.
"""

import itertools
import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    avg,
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    inline,
    lit,
    reverse,
    size,
    struct,
    xxhash64,
)

from offerchef.llm.arrays import (
    Ragged,
    concat_ranges,
    run_lengths,
    is_run_start,
    unpack_rows,
)
from offerchef.llm.frames import deterministic_salt
from offerchef.llm.tasks import Columns, map_groups, numbers
from offerchef.operators.ordering import top_per_group
from offerchef.sources.scratch import stage

NO_THRESHOLD = -2.0
# Above this node count, the graph degree and search beam width grow with the table.
SMALL_GRAPH_THRESHOLD = 50_000

_CANDIDATES_SCHEMA = "node long, neighbours array<long>, scores array<float>"
_NEIGHBOUR_LISTS_SCHEMA = f"{_CANDIDATES_SCHEMA}, fresh array<boolean>, bar float"
_CANDIDATES_PER_LOCAL_JOIN = 4
_RANDOM_LINKS = 3
_LEAST_DEGREE, _DEGREE_PER_DOUBLING = 24, 4


def degree_for(n_nodes: int) -> int:
    doublings = math.log2(max(n_nodes / SMALL_GRAPH_THRESHOLD, 1))
    return _LEAST_DEGREE + round(_DEGREE_PER_DOUBLING * doublings)


@dataclass(frozen=True)
class NNDescent:
    """Builds an approximate nearest-neighbour graph.

    Iteration stops when the fraction of edges changed in a round is at most ``settled``, or after
    ``max_rounds`` if set. By default, ``degree`` grows with the number of nodes.
    """

    degree: int | None = None
    max_rounds: int | None = None
    settled: float = 0.05
    seed: int = 0

    def graph(self, nodes: DataFrame) -> DataFrame:
        """Return each node's adjacency list as ``links``.

        ``nodes`` is a materialised table of ``node`` ids and ``coarse`` unit vectors. Each list
        holds the node's nearest neighbours, its nearest reverse neighbours, and a few nodes from
        its random initial list, which let a search escape a tight cluster.
        """
        if self.degree is None:
            return replace(self, degree=degree_for(nodes.count())).graph(nodes)
        n_groups = lit(max(1, nodes.count() // (self.degree + 1)))
        group_keys = [
            xxhash64(lit(n), deterministic_salt(n_groups, lit(self.seed + n), "node"))
            for n in (0, 1)
        ]
        members = nodes.select(
            "node", "coarse", explode(array(group_keys)).alias("pivot")
        )
        members = members.withColumns({"fresh": lit(True), "bar": lit(NO_THRESHOLD)})
        neighbour_lists = initial_lists = self._merge(self._meet(members, self.degree))

        for round_number in itertools.islice(itertools.count(), self.max_rounds):
            candidates = self._meet(
                self._neighbourhoods(nodes, neighbour_lists, round_number),
                _CANDIDATES_PER_LOCAL_JOIN,
            )
            existing = neighbour_lists.select(
                "node", "neighbours", "scores", lit(False).alias("offered")
            )
            neighbour_lists = self._merge(candidates.unionByName(existing))
            n_new_edges = size(array_remove("fresh", False))
            if (
                neighbour_lists.agg(avg(n_new_edges)).first()[0] or 0
            ) <= self.settled * self.degree:
                break

        reverse_links = top_per_group(
            _explode_edges(neighbour_lists),
            ["neighbour"],
            [desc("score"), "node"],
            self.degree,
        )
        reverse_links = reverse_links.select(
            col("neighbour").alias("node"), array("node").alias("neighbours")
        )
        random_links = initial_lists.select(
            "node", F.slice(reverse("neighbours"), 1, _RANDOM_LINKS)
        )
        links = (
            neighbour_lists.select("node", "neighbours")
            .union(reverse_links)
            .union(random_links)
            .groupBy("node")
        )
        return links.agg(
            array_distinct(flatten(collect_list("neighbours"))).alias("links")
        )

    def _neighbourhoods(
        self, nodes: DataFrame, neighbour_lists: DataFrame, number: int
    ) -> DataFrame:
        """Return each node and its vector once per ``pivot`` it shares a sampled edge with."""
        sample_key = xxhash64(lit(self.seed), lit(number), "node", "neighbour")
        edges = top_per_group(
            _explode_edges(neighbour_lists), ["neighbour"], [sample_key], self.degree
        )
        both_directions = array(
            struct(col("node"), col("neighbour").alias("pivot")),
            struct(col("neighbour").alias("node"), col("node").alias("pivot")),
        )
        return (
            edges.select(inline(both_directions), "fresh")
            .repartition("node")
            .groupBy("node", "pivot")
            .agg(bool_or("fresh").alias("fresh"))
            .join(
                nodes.select("node", "coarse").join(
                    neighbour_lists.select("node", "bar"), "node"
                ),
                "node",
            )
        )

    def _meet(self, members: DataFrame, n_offers: int) -> DataFrame:
        local_join = partial(_propose_candidates, n_offers=n_offers)
        candidates = map_groups(
            members, "pivot", local_join, _CANDIDATES_SCHEMA, order=["node"]
        )
        return candidates.withColumn("offered", lit(True))

    def _merge(self, candidates: DataFrame) -> DataFrame:
        merge_lists = partial(_merge_neighbour_lists, length=self.degree)
        return stage(
            map_groups(
                candidates,
                "node",
                merge_lists,
                _NEIGHBOUR_LISTS_SCHEMA,
                order=["offered"],
            ),
            "neighbour-lists",
        )


def _merge_neighbour_lists(piece: pa.RecordBatch, length: int) -> Columns:
    """Merge each node's existing neighbours and ``offered`` candidates, keeping the top ``length``.

    The existing list must come first. ``fresh`` flags newly added neighbours, and ``bar`` is the
    score threshold that a new candidate must exceed.
    """
    node_ids, is_candidate = numbers(piece, "node", "offered")
    is_group_start = is_run_start(node_ids)
    neighbours = Ragged.from_arrow(piece["neighbours"])
    scores = piece["scores"].flatten().to_numpy()
    group_ids = (np.cumsum(is_group_start) - 1)[neighbours.owners]

    order = np.lexsort([neighbours.values, group_ids])
    order = order[is_run_start(group_ids[order], neighbours.values[order])]
    order = order[np.lexsort([-scores[order], group_ids[order]])]
    by_score = Ragged(
        order, np.bincount(group_ids[order], minlength=is_group_start.sum())
    )
    top_k = by_score.slices(by_score.starts, np.minimum(by_score.sizes, length))
    top_scores = top_k.like(scores[top_k.values])
    return {
        "node": node_ids[is_group_start],
        "neighbours": top_k.like(neighbours.values[top_k.values]),
        "scores": top_scores,
        "fresh": top_k.like(is_candidate[neighbours.owners[top_k.values]]),
        "bar": np.where(
            top_k.sizes == length,
            top_scores.reduce(np.minimum),
            np.float32(NO_THRESHOLD),
        ),
    }


def _explode_edges(neighbour_lists: DataFrame) -> DataFrame:
    entries = inline(arrays_zip("neighbours", "scores", "fresh"))
    return neighbour_lists.select("node", entries.alias("neighbour", "score", "fresh"))


def _propose_candidates(piece: pa.RecordBatch, n_offers: int) -> Columns:
    """Return each node's nearest candidates in its pivot group that exceed its score threshold.

    Pairs in which neither node is ``fresh`` are skipped as already compared.
    """
    pivots, node_ids, is_new, thresholds = numbers(
        piece, "pivot", "node", "fresh", "bar"
    )
    groups = Ragged(node_ids, run_lengths(is_run_start(pivots)))
    positions = np.arange(groups.sizes.max())
    padded_indices = np.minimum(groups.starts[:, None] + positions, len(node_ids) - 1)
    is_valid = positions < groups.sizes[:, None]

    vectors = unpack_rows(piece["coarse"], np.float16).astype(np.float32)[
        padded_indices
    ]
    scores = (vectors @ vectors.transpose(0, 2, 1))[is_valid]
    peer_indices = padded_indices[groups.owners]
    is_candidate = (
        is_valid[groups.owners]
        & (scores > thresholds[:, None])
        & (is_new[:, None] | is_new[peer_indices])
    )
    is_candidate[np.arange(len(node_ids)), concat_ranges(0, groups.sizes)] = False

    rows = np.flatnonzero(is_candidate.any(axis=1))[:, None]
    top_k = np.argsort(np.where(is_candidate, -scores, np.inf)[rows[:, 0]], axis=1)[
        :, :n_offers
    ]
    is_selected = is_candidate[rows, top_k]
    candidates = Ragged(
        node_ids[peer_indices[rows, top_k][is_selected]], is_selected.sum(axis=1)
    )
    return {
        "node": node_ids[rows[:, 0]],
        "neighbours": candidates,
        "scores": candidates.like(scores[rows, top_k][is_selected]),
    }
