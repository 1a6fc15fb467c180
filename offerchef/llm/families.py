"""Exact Jaccard links among many similar sets, without listing their pairs.

Similar sets form a *family*. One of them is its *anchor*, and every member is kept as the few
tokens that it adds to the anchor or lacks. The overlap of two members then follows from the overlap
of their anchors, which is computed once, and from those differences alone. This is the answer-level
skipping of Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join"
(2017).

The members closest to the anchor are its *core* and need no comparison with each other at all. The
other comparisons run in tiles of two bounded blocks, so a huge family is spread over the cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    inline,
    sort_array,
    struct,
    when,
)

from offerchef.llm.arrays import Ragged
from offerchef.llm.frames import deterministic_salt
from offerchef.llm.tasks import Columns, map_pieces
from offerchef.sources.scratch import stage

_BLOCK_TOKENS = 100_000
_TOKENS_PER_BATCH = 4096


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold as the fraction ``shared / total``, so that rounding plays no part."""

    shared: int
    total: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        fraction = Fraction(similarity).limit_denominator(10_000)
        if not 0 < fraction <= 1:
            raise ValueError("similarity must be in (0, 1]")
        return cls(fraction.numerator, fraction.denominator)

    def is_met(self, overlap, size, other_size):
        """Whether two sets link, for columns and arrays alike."""
        return overlap * (self.total + self.shared) >= self.shared * (size + other_size)

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.shared // self.total)


@dataclass(frozen=True)
class FamilyLinker:
    """Finds links within and between families.

    With ``count_links`` the core holds only members that are sure to link with one another, and
    link counts are exact. Without it the core holds all that link with the anchor, which is enough
    for exact components and leaves far fewer comparisons.
    """

    threshold: Threshold
    count_links: bool = False
    block_members: int = 400

    def relate(
        self, sets: DataFrame, keep_together: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Choose the anchors, and store the members one by one and in blocks.

        ``sets`` has ``family``, ``id``, ``copies``, ``size`` and ``tokens``, which may leave out
        the tokens that no other set has. Unless families must ``keep_together``, a set that lacks
        most of its anchor's tokens becomes a family of its own.
        """
        n_private = (col("size") - F.size("tokens")).alias("n_private")
        typical = struct(n_private, "id", "size", "tokens")
        anchors = stage(
            sets.groupBy("family").agg(F.min(typical).alias("anchor")), "anchors"
        )
        members = sets.join(anchors, "family")
        if not keep_together:
            common = F.size(array_intersect("tokens", "anchor.tokens"))
            stays = 2 * common >= F.size("anchor.tokens")
            anchor = when(stays, col("anchor")).otherwise(typical)
            members = members.withColumn("anchor", anchor).withColumn(
                "family", col("anchor.id")
            )

        is_anchor = col("id") == col("anchor.id")
        members = members.withColumn(
            "removed", array_except("anchor.tokens", "tokens")
        ).select(
            "family",
            self._is_core(is_anchor).alias("core"),
            when(is_anchor, sort_array("tokens")).alias("anchor_tokens"),
            struct(
                "id",
                "copies",
                "size",
                array_except("tokens", "anchor.tokens").alias("added"),
                "removed",
            ).alias("member"),
            *sets.drop("family", "id", "copies", "size", "tokens").columns,
        )
        members = stage(members, "members")
        return members, self._blocks(members)

    def links(self, blocks: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
        """Compare within every family, and between the ``pairs`` (``family``, ``other``).

        A result row says that set ``id`` is connected with set ``hub``. The sum of ``n_links`` over
        the rows of a set is the number of copies of all sets that it links with.
        """
        core = blocks.where(col("core") & (col("n_members") > 1)).select(
            "hub", "n_copies", inline("members")
        )
        sure = core.select(
            "id", "hub", (col("n_copies") - col("copies")).alias("n_links")
        )

        open_families = blocks.where(~col("core") & (col("n_in_family") > 1))
        within = open_families.select("family", col("family").alias("other")).distinct()
        pairs = stage(
            within if pairs is None else within.unionByName(pairs), "family-pairs"
        )
        block = struct("core", "block", "anchor", "members")
        one_family = col("family") == col("other")
        left_first = col("right.core") | (col("left.block") <= col("right.block"))
        same_number = col("left.block") == col("right.block")
        one_block = one_family & ~col("right.core") & same_number
        tiles = (
            pairs.join(blocks.select("family", block.alias("left")), "family")
            .join(
                blocks.select(col("family").alias("other"), block.alias("right")),
                "other",
            )
            .where(~one_family | (~col("left.core") & left_first))
            .repartition("family", "other", "left.block", "right.block")
            .select(one_block.alias("one_block"), "left", "right")
        )
        return sure.unionByName(
            map_pieces(tiles, self._compare, "id long, hub long, n_links long")
        )

    def _is_core(self, is_anchor: Column) -> Column:
        n_anchor = F.size("anchor.tokens")
        n_removed = F.size("removed")
        size = col("size")
        if self.count_links:
            # Two members overlap in at least the anchor's tokens less those that either lacks.
            return self.threshold.is_met(
                (n_anchor - 2 * n_removed).cast("long"), size, size
            )
        overlap = (n_anchor - n_removed).cast("long")
        return is_anchor | self.threshold.is_met(overlap, size, col("anchor.size"))

    def _blocks(self, members: DataFrame) -> DataFrame:
        """The core and the rest of each family, cut into rows of bounded size."""
        n_changes = F.size("member.added") + F.size("member.removed")
        fill = greatest(
            count("*") / self.block_members, F.sum(n_changes) / _BLOCK_TOKENS
        )
        part = struct("core", "hub", "n_members", "n_copies", "n_blocks")
        parts = stage(
            members.groupBy("family", "core")
            .agg(
                F.min("member.id").alias("hub"),
                count("*").alias("n_members"),
                F.sum("member.copies").alias("n_copies"),
                ceil(fill).alias("n_blocks"),
                F.max("anchor_tokens").alias("anchor"),
            )
            .groupBy("family")
            .agg(
                F.max("anchor").alias("anchor"),
                F.sum("n_members").alias("n_in_family"),
                inline(collect_list(part)),
            ),
            "family-parts",
        )
        block = ["family", "core", "block"]
        blocks = (
            members.join(parts, ["family", "core"])
            .select(
                "family",
                "core",
                deterministic_salt("n_blocks", "member.id").alias("block"),
                "member",
            )
            .repartition(*block)
            .groupBy(block)
            .agg(collect_list("member").alias("members"))
        )
        return stage(blocks.join(parts, ["family", "core"]), "family-blocks")

    def _compare(self, piece: pa.RecordBatch) -> Columns:
        found = []
        sides = _read_blocks(piece["left"]), _read_blocks(piece["right"])
        for one_block, left, right in zip(piece["one_block"].to_pylist(), *sides):
            linked = self.threshold.is_met(
                _compute_overlaps(left, right), left.sizes[:, None], right.sizes
            )
            if one_block:
                np.fill_diagonal(linked, False)
                ids, n_links = left.ids, linked @ left.copies
            else:
                ids = np.concatenate([left.ids, right.ids])
                n_links = np.concatenate([linked @ right.copies, left.copies @ linked])
            rows, columns = np.nonzero(linked)
            hubs = ids[
                _find_component_roots(
                    len(ids), rows, columns + len(ids) - len(right.ids)
                )
            ]
            found.append(np.stack([ids, hubs, n_links])[:, n_links > 0])
        return dict(zip(("id", "hub", "n_links"), np.hstack(found)))


class _Block(NamedTuple):
    """Members as signed differences: ``signs`` is 1 for an added token and -1 for a missing one."""

    anchor: np.ndarray
    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    tokens: np.ndarray
    signs: np.ndarray

    def change_in_overlap(self, other_anchor: np.ndarray) -> np.ndarray:
        counted = self.signs * _isin_sorted(self.tokens, other_anchor)
        return np.bincount(self.owners, counted, len(self.ids)).astype(np.int64)

    def differences(self, tokens: np.ndarray) -> np.ndarray:
        """The signs as a matrix of members by the sorted ``tokens``."""
        matrix = np.zeros((len(self.ids), len(tokens)), np.float32)
        among = _isin_sorted(self.tokens, tokens)
        matrix[self.owners[among], np.searchsorted(tokens, self.tokens[among])] = (
            self.signs[among]
        )
        return matrix


def _read_blocks(blocks: pa.StructArray) -> Iterator[_Block]:
    members = blocks.field("members").flatten()
    ids, copies, sizes = (
        members.field(name).to_numpy() for name in ("id", "copies", "size")
    )
    changes = [Ragged.from_arrow(members.field(name)) for name in ("added", "removed")]
    ends = np.cumsum(blocks.field("members").value_lengths().to_numpy()).tolist()
    for anchor, start, end in zip(
        Ragged.from_arrow(blocks.field("anchor")), [0, *ends], ends
    ):
        parts = [
            (kind, slice(kind.offsets[start], kind.offsets[end])) for kind in changes
        ]
        yield _Block(
            anchor,
            ids[start:end],
            copies[start:end],
            sizes[start:end],
            owners=np.concatenate([kind.owners[part] for kind, part in parts]) - start,
            tokens=np.concatenate([kind.values[part] for kind, part in parts]),
            signs=np.repeat([1, -1], [part.stop - part.start for _, part in parts]),
        )


def _compute_overlaps(left: _Block, right: _Block) -> np.ndarray:
    """Expand (anchor + difference) · (anchor + difference) for every two members."""
    overlaps = (
        _isin_sorted(left.anchor, right.anchor).sum()
        + left.change_in_overlap(right.anchor)[:, None]
        + right.change_in_overlap(left.anchor)
    )
    in_both = np.intersect1d(left.tokens, right.tokens)
    for start in range(0, len(in_both), _TOKENS_PER_BATCH):
        tokens = in_both[start : start + _TOKENS_PER_BATCH]
        overlaps += (left.differences(tokens) @ right.differences(tokens).T).astype(
            np.int64
        )
    return overlaps


def _isin_sorted(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    return ordered.take(np.searchsorted(ordered, values), mode="clip") == values


def _find_component_roots(
    n_nodes: int, one_end: np.ndarray, other_end: np.ndarray
) -> np.ndarray:
    """The lowest connected node for each node of a tile, so that only a forest leaves the task."""
    root = np.arange(n_nodes)
    ends = np.stack([one_end, other_end])
    while (ends[0] != ends[1]).any():
        np.minimum.at(root, ends.max(axis=0), ends.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        ends = root[ends]
    return root
