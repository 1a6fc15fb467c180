"""Recommend food articles that a customer has not been offered yet.

An article's score is the customer's affinity for its department (the number of their articles in
it) times the article's share of that department's reach. A *shelf* is a department's articles
ranked by reach, so a customer's best candidates on a shelf are the top-ranked articles they have
not been offered. This gives the exact top N without scoring customers against the full assortment.
An extra shelf ranks all of a company's articles, as a fallback for customers with no candidates
left in their own departments.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    broadcast,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    inline,
    lit,
    sequence,
    size,
    struct,
    when,
)

from offerchef.baskets.food import explode_baskets
from offerchef.dataset import DEFAULT_DAY, Dataset
from offerchef.functions.dates import parse_day
from offerchef.keys import ARTICLE, CUSTOMER_KEY
from offerchef.operators.catalog import Catalog
from offerchef.operators.joins import (
    BLOCK_COLUMN,
    block_join,
    fits_broadcast,
    with_block_key,
    lookup_join,
)
from offerchef.operators.ordering import top_per_group, with_row_number
from offerchef.operators.prompts import MAX_EXTRA_INGREDIENTS
from offerchef.operators.skew import hot_keys
from offerchef.sources.scratch import stage

_SHELF_KEY = ["opco", "shelf"]
_ALL_ARTICLES = "*"
_DEFAULT_DEPTH = 64


def rank_articles_by_shelf(offered_articles: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each offered food article's ``position`` and reach ``share`` on both its shelves."""
    food = catalog.hierarchy.where("is_food")
    reach = (
        catalog.food_offers(stage(offered_articles.groupBy(ARTICLE).count(), "reach"))
        .join(
            food.groupBy(ARTICLE).agg(F.min("department").alias("department")), ARTICLE
        )
        .withColumn("shelf", explode(array("department", lit(_ALL_ARTICLES))))
        .withColumn("order", struct((-col("count")).alias("rarity"), "material_number"))
    )
    ranked = with_row_number(reach, _SHELF_KEY, "order", "position")
    # Safe to broadcast: the number of shelves is bounded by the configured food departments.
    totals = broadcast(ranked.groupBy(_SHELF_KEY).agg(F.sum("count").alias("total")))
    share = col("count") / col("total")
    return ranked.join(totals, _SHELF_KEY).select(
        *ARTICLE, "shelf", "position", share.alias("share")
    )


def suggest_articles(offers: DataFrame, catalog: Catalog, count: int) -> DataFrame:
    """Return each customer's top ``count`` food articles among those offered only to others."""
    offers = offers.where(col("customer_hash").isNotNull())
    baskets = stage(_materials_per_customer(offers), "holdings")
    # Shelves contain only food, so the food filter runs once per article instead of once per offer.
    shelves = stage(
        rank_articles_by_shelf(explode_baskets(baskets), catalog), "shelves"
    )
    can_broadcast = fits_broadcast(shelves)
    # Shuffle the offered articles once and reuse the partitioning in all the steps below.
    if can_broadcast:
        offered = explode_baskets(baskets.repartition(*CUSTOMER_KEY))
        offered_ranks = lookup_join(offered, shelves, on=ARTICLE, small=True)
    else:
        offered = explode_baskets(baskets)
        ranks = collect_list(struct("shelf", "position")).alias("places")
        ranks = shelves.groupBy(ARTICLE).agg(ranks)
        skewed_keys = [None, *hot_keys(offered, ARTICLE)]
        offered_ranks = block_join(
            offered, ranks, on=ARTICLE, owner=CUSTOMER_KEY, hot=skewed_keys
        )
        offered_ranks = offered_ranks.select(
            *CUSTOMER_KEY, BLOCK_COLUMN, inline("places")
        )

    affinity = size("held")
    top_positions = sequence(lit(1).cast("long"), affinity + count)
    candidate_positions = F.slice(array_except(top_positions, "held"), 1, count)
    group_key = with_block_key(offered_ranks, CUSTOMER_KEY)
    candidates = (
        offered_ranks.groupBy(*group_key, "shelf")
        .agg(collect_list("position").alias("held"))
        .withColumn(
            "liking", when(col("shelf") == _ALL_ARTICLES, 1).otherwise(affinity)
        )
        .select(
            *group_key,
            "shelf",
            "liking",
            explode(candidate_positions).alias("position")
        )
    )
    top_articles = (
        shelves if can_broadcast else _truncate_shelves(shelves, baskets, count)
    )
    scored = (
        lookup_join(
            candidates,
            top_articles,
            on=["position", *_SHELF_KEY],
            small=can_broadcast or None,
        )
        .groupBy(*group_key, "material_number")
        .agg(F.max(col("liking") * col("share")).alias("score"))
    )
    return top_per_group(
        scored, group_key, [desc("score"), "material_number"], count
    ).drop(BLOCK_COLUMN)


def _truncate_shelves(shelves: DataFrame, baskets: DataFrame, count: int) -> DataFrame:
    """Truncate the shelves to a depth that retains every customer's top ``count`` candidates."""
    depth = _DEFAULT_DEPTH
    while True:
        top_articles = shelves.where(col("position") <= depth + count)
        large_basket_items = explode_baskets(baskets.where(size("materials") > depth))
        overlap = (
            lookup_join(large_basket_items, top_articles, on=ARTICLE)
            .groupBy(*CUSTOMER_KEY, "shelf")
            .count()
        )
        if overlap.where(col("count") > depth).isEmpty():
            return top_articles
        depth *= 4


def _materials_per_customer(offers: DataFrame) -> DataFrame:
    """Collect each customer's distinct ``materials``; the offered assortment bounds the size."""
    return offers.groupBy(CUSTOMER_KEY).agg(
        collect_set("material_number").alias("materials")
    )


def suggest_extra_ingredients(
    spark: SparkSession, data_dir: str, day: date | str = DEFAULT_DAY
) -> DataFrame:
    """Suggest two extra ingredients per customer, based on offers before ``day``.

    ``hit`` indicates whether the customer was offered the article on or after that day.
    """
    dataset = Dataset(spark, data_dir)
    is_training = col("offer_date") < parse_day(day)
    holdout = _materials_per_customer(
        dataset.offers.where(~is_training).dropna(subset="customer_hash")
    )
    return (
        suggest_articles(
            dataset.offers.where(is_training), dataset.catalog, MAX_EXTRA_INGREDIENTS
        )
        .join(holdout, CUSTOMER_KEY, "left")
        .withColumn(
            "hit", array_contains("materials", col("material_number")).eqNullSafe(True)
        )
        .select("opco", "customer_hash", "place", "material_number", "hit")
    )
