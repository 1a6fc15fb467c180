"""Exact top-k co-occurring articles (companions) for each article.

A short basket produces a bounded number of pairs per material, which are aggregated before the
shuffle. A long basket, such as a trade card's, is never exploded into pairs. Instead, short-basket
counts give each material a threshold (``bar``) that its top companions must reach, and a pair's
long-basket count is bounded by that of either material. That leaves two small jobs:

* add long-basket counts to the short-basket pairs that could still reach the threshold;
* search long baskets for companions of materials that could reach their threshold there alone.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    size,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from offerchef.baskets.food import (
    explode_baskets,
    build_food_baskets,
    with_basket_total,
)
from offerchef.baskets.tile_search import find_tile_companions
from offerchef.dataset import Dataset
from offerchef.keys import ARTICLE
from offerchef.operators.joins import (
    fits_broadcast,
    lookup_join,
    many_to_many_join,
    union_all,
)
from offerchef.operators.ordering import top_per_group
from offerchef.operators.packing import packed_lookup
from offerchef.session import get_shuffle_partitions, run_concurrently
from offerchef.sources.scratch import distribute_package, stage

MAX_SHORT_BASKET_SIZE = 32
MIN_COOCCURRENCES = 2

_MEMBERS_PER_BAND = 200_000
# Tile capacity as a multiple of the band size.
_TILE_FACTOR = 10
_PAIR_KEY = ["material_number", "companion", "opco"]
_COMPANION_KEY = ["companion", "opco"]
_TILE_KEY = ["opco", "band"]


def find_top_companions(
    baskets: DataFrame,
    count: int,
    short: int = MAX_SHORT_BASKET_SIZE,
    band_size: int = _MEMBERS_PER_BAND,
) -> DataFrame:
    """Return each material's top ``count`` companions, with ``n_together`` and rank ``place``."""
    is_short = size("materials") <= short
    order = [desc("n_together"), "companion"]
    pairs = stage(_count_short_basket_pairs(baskets.where(is_short)), "short-pairs")
    frequent_pairs = pairs.where(col("n_together") >= MIN_COOCCURRENCES)
    top_short_pairs = stage(
        top_per_group(frequent_pairs, ARTICLE, order, count), "leaders"
    )
    thresholds = top_short_pairs.where(col("place") == count).select(
        *ARTICLE, col("n_together").alias("bar")
    )

    long_items = explode_baskets(
        baskets.where(~is_short).withColumn("size", size("materials"))
    )
    long_stats = long_items.groupBy(ARTICLE).agg(
        F.sum("weight").alias("n_long"),
        F.sum("size").alias("load"),
        bit_xor(xxhash64("basket_id")).alias("holders"),
    )
    bounds = stage(
        long_stats.join(thresholds, ARTICLE, "left").fillna({"bar": MIN_COOCCURRENCES}),
        "limits",
    )
    can_broadcast = fits_broadcast(bounds)

    long_candidates = run_concurrently(
        baskets.sparkSession,
        lambda: _add_long_basket_counts(pairs, long_items, bounds, can_broadcast),
        lambda: _find_long_basket_companions(
            long_items, bounds, can_broadcast, count, band_size
        ),
    )
    # Taking the max is exact: no candidate overcounts, and every top pair appears with its true count.
    candidates = union_all([top_short_pairs, *long_candidates])
    pair_counts = candidates.groupBy(_PAIR_KEY).agg(
        F.max("n_together").alias("n_together")
    )
    return top_per_group(pair_counts, ARTICLE, order, count)


def _count_short_basket_pairs(baskets: DataFrame) -> DataFrame:
    suffix = F.slice("materials", col("index") + 2, size("materials"))
    symmetric_pairs = stack(
        lit(2), "material_number", "companion", "companion", "material_number"
    )
    return (
        baskets.select("*", posexplode("materials").alias("index", "material_number"))
        .withColumn("companion", explode(suffix))
        .groupBy(_PAIR_KEY)
        .agg(F.sum("weight").alias("n_together"))
        .select(
            symmetric_pairs.alias("material_number", "companion"), "opco", "n_together"
        )
    )


def _add_long_basket_counts(
    pairs: DataFrame, long_items: DataFrame, bounds: DataFrame, small: bool
) -> DataFrame:
    """Return total counts for short pairs that also occur in long baskets and meet the threshold."""
    companion_bounds = bounds.select(*ARTICLE, "n_long").toDF(
        *_COMPANION_KEY, "other_n_long"
    )
    rarer_first = when(
        col("n_long") <= col("other_n_long"), array("material_number", "companion")
    ).otherwise(array("companion", "material_number"))
    pairs = packed_lookup(
        pairs, bounds.select(*ARTICLE, "n_long", "bar"), on=ARTICLE, small=small
    )
    candidates = (
        packed_lookup(pairs, companion_bounds, on=_COMPANION_KEY, small=small)
        .where(col("n_together") + least("n_long", "other_n_long") >= col("bar"))
        .withColumns({"rarer": rarer_first[0], "other": rarer_first[1]})
    )
    baskets_with_rarer = long_items.withColumnRenamed("material_number", "rarer")
    baskets_with_other = long_items.select(
        "basket_id", col("material_number").alias("other")
    )
    return (
        many_to_many_join(candidates, baskets_with_rarer, on=["rarer", "opco"])
        .join(baskets_with_other, ["other", "basket_id"], "left_semi")
        .groupBy(*_PAIR_KEY, "bar")
        .agg((F.max("n_together") + F.sum("weight")).alias("n_together"))
        .where(col("n_together") >= col("bar"))
    )


def _find_long_basket_companions(
    long_items: DataFrame, bounds: DataFrame, small: bool, count: int, band_size: int
) -> DataFrame:
    """Find top companions in long baskets for materials that could meet their threshold there alone.

    These query materials (``seekers``) are hashed into bands. Each task processes a *tile*: one band
    and all its baskets. A basket is therefore replicated to at most one tile per item. A query
    material whose baskets exceed the tile capacity uses a distributed aggregation instead; its high
    threshold leaves few candidate companions.
    """
    tile_size = _TILE_FACTOR * band_size
    is_query = col("n_long") >= col("bar")
    fits_tile = is_query & (col("load") <= tile_size)
    total_load = bounds.agg(zeroifnull(F.sum(when(fits_tile, col("load"))))).first()[0]
    n_items = long_items.count()
    n_bands = (
        math.ceil(
            n_items / band_size if n_items <= tile_size else total_load / tile_size
        )
        or 1
    )

    # Query materials that occur in the same baskets hash to the same band and share one search.
    band = when(fits_tile, pmod("holders", lit(n_bands))).alias("band")
    frequent_items = lookup_join(
        long_items,
        bounds.where(col("n_long") >= MIN_COOCCURRENCES),
        on=ARTICLE,
        small=small,
    )
    basket_queries = (
        frequent_items.where(is_query)
        .groupBy("basket_id", "opco", "weight", band)
        .agg(
            collect_list(struct("material_number", "holders", "bar")).alias("seekers"),
            F.min("bar").alias("least_bar"),
        )
    )
    item_list = collect_list(struct("material_number", "n_long")).alias("held")
    banded_baskets = basket_queries.join(
        frequent_items.groupBy("basket_id").agg(item_list), "basket_id"
    )

    def filter_candidates(threshold: Column) -> Column:
        return F.filter("held", lambda item: item["n_long"] >= threshold)[
            "material_number"
        ]

    oversized_counts = (
        banded_baskets.where(col("band").isNull())
        .select("*", inline("seekers"))
        .withColumn("companion", explode(filter_candidates(col("bar"))))
        .where(col("companion") != col("material_number"))
        .groupBy(_PAIR_KEY)
        .agg(F.sum("weight").alias("n_together"))
    )
    tiled = banded_baskets.where(col("band").isNotNull())
    tiled = tiled.select(
        *_TILE_KEY,
        "weight",
        "seekers",
        filter_candidates(col("least_bar")).alias("held"),
    )
    return union_all([oversized_counts, _search_tiles(tiled, count)])


def _search_tiles(rows: DataFrame, count: int) -> DataFrame:
    distribute_package(rows.sparkSession)
    schema = "material_number string, companion string, opco string, n_together long"
    # Tiles are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    tiles = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *_TILE_KEY
    ).groupBy(_TILE_KEY)
    companions = tiles.applyInArrow(
        lambda tile: find_tile_companions(tile, count), schema
    )
    return companions.where(col("n_together") >= MIN_COOCCURRENCES)


def companion_articles(spark: SparkSession, data_dir: str, count: int = 2) -> DataFrame:
    """Return the articles most often offered with each food article, and each pair's lift."""
    data = Dataset(spark, data_dir)
    baskets = build_food_baskets(data.offers, data.catalog)
    by_material = explode_baskets(baskets).groupBy(ARTICLE)
    counts, ranked = run_concurrently(
        spark,
        lambda: stage(
            by_material.agg(F.sum("weight").alias("n_material")), "material-counts"
        ),
        lambda: stage(find_top_companions(baskets, count), "companions"),
    )
    ranked = lookup_join(
        ranked, counts.toDF(*_COMPANION_KEY, "n_companion"), on=_COMPANION_KEY
    )
    lift = col("n_together") / col("n_material") * col("total") / col("n_companion")
    return with_basket_total(ranked.join(counts, ARTICLE), baskets).select(
        "opco",
        "material_number",
        "place",
        "companion",
        "n_together",
        lift.alias("lift"),
    )
