"""Weighted source mixing using Sainte-Lague apportionment.

The word budget is split into equal blocks, which are apportioned as seats: first to sources by
target, then to each source's shards by size. Each shard arranges its documents in a ring, in seeded
order, and takes its quota of consecutive blocks from a seeded starting block. Wrapping around more
than once repeats documents evenly, and at most two documents per shard are split.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from offerchef.llm.frames import deterministic_salt
from offerchef.llm.tasks import frees_shuffles, apply_arrow_udf
from offerchef.llm.words import Words
from offerchef.operators.joins import lookup_join
from offerchef.operators.ordering import with_row_number
from offerchef.sources.scratch import stage

_WORD_AND_GAP = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
_MIN_BLOCKS_PER_SOURCE = 500


def allocate_sainte_lague(parties: DataFrame) -> DataFrame:
    """Add each row's ``quota`` of the ``seats`` in its ``house``, allocated by highest quotient.

    A party's quotients are its ``votes`` divided by 1, 3, 5 and so on, and ties go to the smaller
    ``party``. Each party's quota can be bounded in advance to within a few seats, so only the
    quotients within those bounds are generated and ranked, regardless of the total seat count.
    """
    totals = parties.groupBy("house").agg(
        F.sum("votes").alias("_all"), count("*").alias("_n")
    )
    joined = lookup_join(parties, stage(totals, "houses"), on=["house"])
    vote_share = zeroifnull(try_divide("votes", "_all"))
    margin = col("_n") / 2
    lower = greatest(lit(0), floor(vote_share * (col("seats") - margin) - 0.5))
    upper = ceil(vote_share * (col("seats") + margin) + 0.5)
    guaranteed = stage(
        joined.groupBy("house").agg(F.sum(lower).alias("_settled")), "settled-seats"
    )

    candidates = joined.withColumn("_seat", explode(sequence(lower, upper - 1)))
    order = struct(-col("votes") / (2 * col("_seat") + 1), "party", "_seat")
    ranked = with_row_number(
        candidates.withColumn("_order", order), ["house"], "_order", "_place"
    )
    is_allocated = (col("_place") <= col("seats") - col("_settled")) & (
        col("votes") > 0
    )
    return (
        lookup_join(ranked, guaranteed, on=["house"])
        .groupBy(parties.columns)
        .agg((F.min("_seat") + count_if(is_allocated)).alias("quota"))
    )


@dataclass(frozen=True)
class SourceMixer:
    """Samples ``budget`` times the corpus word count, using no word over ``max_repeats`` times.

    ``weights`` maps sources to weights, and missing sources default to 0. If it is a sequence, the
    weights are assigned round-robin to the sources in code point order, nulls last. Any shortfall
    in a source is redistributed among the others by weight. The block size is ``block_words``,
    reduced if the smallest target would otherwise be missed by more than about 0.1%.

    Null is treated as a regular source. Null and blank texts have size 0 and are never sampled.
    All rows count, including duplicates and rows without an ID. The output is deterministic for
    the same rows and seed.
    """

    weights: dict[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 1
    block_words: int = 1024
    shard_documents: int = 1000
    seed: int = 0

    @frees_shuffles
    def plan(self, documents: DataFrame) -> DataFrame:
        """Build the sampling plan, with one row per input row.

        The columns are ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken``,
        ``source``, ``shard``, ``pieces`` and ``row_hash``. Each piece is one sampled span of
        ``n_words`` words starting at word ``first``. ``row_hash`` is the join key to the input.
        """
        size = apply_arrow_udf(
            lambda texts: {"n": Words.of(texts).counts}, "n long", "text"
        )["n"]
        source_key = xxhash64("source", col("source").isNull()).alias("house")
        sizes = documents.select(
            "doc_id", "source", source_key, _row_hash(), size.alias("size")
        )
        sizes = stage(sizes, "sizes")

        sources, block_size = self._source_quotas(sizes)
        shard = deterministic_salt("n_shards", lit(self.seed), "row_hash")
        sizes = lookup_join(sizes, sources, on=["house"]).withColumn("party", shard)
        shards = sizes.groupBy("house", "party", "seats").agg(
            F.sum("size").alias("votes")
        )
        shards = stage(
            allocate_sainte_lague(stage(shards, "shards")).drop("seats"), "shard-quotas"
        )

        sort_key = xxhash64("row_hash", lit(self.seed))
        window = Window.partitionBy("house", "party").orderBy(sort_key)
        end = F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        n_sampled = aggregate(
            "pieces.n_words", lit(0).cast("long"), lambda acc, n: acc + n
        )
        plan_df = (
            sizes.join(shards, ["house", "party"])
            .withColumn("offset", end - col("size"))
            .withColumn("pieces", self._pieces(block_size))
            .withColumns({"taken": n_sampled, "shard": col("party")})
        )
        summary_columns = ["doc_id", "size", "source_size", "target", "taken"]
        return plan_df.select(*summary_columns, "source", "shard", "pieces", "row_hash")

    def mix(self, documents: DataFrame) -> DataFrame:
        """Return one row per planned piece, with its ``text`` and zero-based index ``copy``.

        An existing ``copy`` column is overwritten. All other columns are preserved.
        """
        plan_counts = self.plan(documents).groupBy("row_hash", "size", "pieces").count()
        pieces = (
            documents.select(_row_hash(), struct("*").alias("row"))
            .dropDuplicates(["row_hash"])
            .join(stage(plan_counts, "uses"), "row_hash")
            .withColumn("nth", explode(sequence(lit(1), "count")))
            .select("row", "size", posexplode("pieces").alias("copy", "piece"))
        )
        text = col("row.text")
        first = col("piece.first")
        n_words = col("piece.n_words")
        words = regexp_extract_all(text, lit(_WORD_AND_GAP), 0)
        span = array_join(
            F.slice(words, (first + 1).cast("int"), n_words.cast("int")), ""
        )
        row = col("row").withField(
            "text", when(n_words == col("size"), text).otherwise(span)
        )
        return pieces.select(row.withField("copy", col("copy")).alias("row")).select(
            "row.*"
        )

    def _source_quotas(self, sizes: DataFrame) -> tuple[DataFrame, int]:
        """Return per-source ``target``, ``n_shards`` and ``seats`` (blocks), and the block size."""
        sources = sizes.groupBy("house", "source").agg(
            F.sum("size").alias("source_size"),
            ceil(count("*") / self.shard_documents).alias("n_shards"),
        )
        sources = self._with_targets(stage(self._with_weights(sources), "sources"))
        positive_target = when(col("target") > 0, col("target"))
        total_target, min_target = sources.agg(
            F.sum("target"), F.min(positive_target)
        ).first()
        block_size = max(
            1, min(self.block_words, int((min_target or 0) / _MIN_BLOCKS_PER_SOURCE))
        )

        parties = sources.select(
            lit(0).alias("house"),
            col("house").alias("party"),
            col("target").alias("votes"),
            lit(round(round(total_target or 0, 3) / block_size))
            .cast("long")
            .alias("seats"),
            "source_size",
            "n_shards",
        )
        quotas = allocate_sainte_lague(stage(parties, "source-votes")).drop(
            "house", "seats"
        )
        renamed = quotas.withColumnsRenamed(
            {"party": "house", "votes": "target", "quota": "seats"}
        )
        return stage(renamed, "source-quotas"), block_size

    def _with_weights(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, dict):
            named = {
                name: float(value)
                for name, value in self.weights.items()
                if name is not None
            }
            names = lit(list(named)).cast("array<string>")
            lookup = map_from_arrays(
                names, lit(list(named.values())).cast("array<double>")
            )
            null_weight = when(col("source").isNull(), float(self.weights.get(None, 0)))
            weight = coalesce(
                null_weight, try_element_at(lookup, col("source")), lit(0.0)
            )
            return sources.withColumn("weight", weight)

        order = struct(col("source").isNull().alias("is_null"), "source")
        sources = sources.withColumns({"all": lit(0), "order": order})
        weight_idx = ((col("place") - 1) % len(self.weights)).cast("int")
        weight = get(lit([float(weight) for weight in self.weights]), weight_idx)
        return with_row_number(sources, ["all"], "order", "place").withColumn(
            "weight", weight
        )

    def _with_targets(self, sources: DataFrame) -> DataFrame:
        """Add ``target`` by raising the words per unit weight until no more sources are capped."""
        limit = self.max_repeats * col("source_size")
        weight = col("weight")
        scale, prev_n_capped = 0.0, -1
        while True:
            is_capped = limit <= weight * scale
            n_words, n_capped, capped_words, uncapped_weight = sources.agg(
                F.sum("source_size"),
                count_if(is_capped),
                F.sum(when(is_capped, limit).otherwise(0)),
                F.sum(when(~is_capped, weight.cast("decimal(28, 12)"))),
            ).first()
            if n_capped <= prev_n_capped or not uncapped_weight:
                return sources.withColumn("target", least(limit, weight * scale))
            scale = (self.budget * n_words - capped_words) / float(uncapped_weight)
            prev_n_capped = n_capped

    def _pieces(self, block_size: int) -> Column:
        """Intersect a document with its shard's selected blocks on each pass over the shard."""
        shard_size = col("votes")
        doc_size = col("size")
        n_blocks = greatest(ceil(shard_size / block_size), lit(1))
        start = block_size * deterministic_salt(
            n_blocks, lit(self.seed), "house", "party"
        )
        length = least(col("quota") * block_size, self.max_repeats * shard_size)

        def compute_overlap(pass_idx: Column) -> Column:
            doc_start = col("offset") + pass_idx * shard_size
            first = greatest(start - doc_start, lit(0))
            n_words = least(start + length - doc_start, doc_size) - first
            return struct(first.alias("first"), n_words.alias("n_words"))

        overlaps = transform(sequence(lit(0), lit(self.max_repeats)), compute_overlap)
        return F.filter(overlaps, lambda piece: piece["n_words"] > 0)


def _row_hash() -> Column:
    """Build a null-safe hash of the row's content, wide enough to make collisions negligible."""
    content_hash = xxhash64(xxhash64("source"), "text").alias("content")
    return struct(xxhash64("doc_id").alias("id"), content_hash).alias("row_hash")
