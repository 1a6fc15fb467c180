"""Frequent itemset mining over baskets.

Itemsets grow one material at a time, and infrequent itemsets and materials are pruned from each
basket at every level. Spark ML's FP-growth has no limit on itemset size: one frequent basket of 30
materials would make it enumerate a billion itemsets.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    posexplode,
)

from offerchef.baskets.food import format_basket, build_food_baskets, with_basket_total
from offerchef.dataset import Dataset
from offerchef.operators.joins import lookup_join, union_all
from offerchef.sources.scratch import stage


def frequent_sets(
    baskets: DataFrame, min_support: Fraction, min_baskets: int, max_size: int
) -> DataFrame:
    """Return frequent itemsets of up to ``max_size`` ``materials``, with ``n_baskets`` and ``support``.

    Each intermediate row is a basket projected on one frequent prefix (``stem``). Its ``materials``
    are the basket's items after the prefix that could still extend it.
    """
    prefix_key = ["opco", "stem"]
    n_baskets = col("n_baskets")
    is_frequent = (n_baskets >= min_baskets) & (
        n_baskets * min_support.denominator >= col("total") * min_support.numerator
    )
    empty_prefix = array().cast("array<string>")
    projected = with_basket_total(baskets.withColumn("stem", empty_prefix), baskets)
    levels = []
    for size in range(1, max_size + 1):
        if levels:
            extensions = (
                levels[-1]
                .groupBy(prefix_key)
                .agg(collect_list("last").alias("endings"))
            )
            projected = _extend_prefixes(
                lookup_join(projected, extensions, on=prefix_key)
            )
        if 1 < size < max_size:
            projected = stage(projected, "stems")
        frequent = (
            projected.withColumn("last", explode("materials"))
            .groupBy("last", *prefix_key, "total")
            .agg(F.sum("weight").alias("n_baskets"))
            .where(is_frequent)
        )
        levels.append(stage(frequent, "frequent-sets"))
    return union_all(levels).select(
        "opco",
        array_append("stem", col("last")).alias("materials"),
        "n_baskets",
        (n_baskets / col("total")).alias("support"),
    )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Emit one row per frequent prefix extension in each basket, summing the weights of duplicates."""
    return (
        projected.withColumn("materials", array_intersect("materials", "endings"))
        .select("*", posexplode("materials").alias("index", "last"))
        .where(col("index") + 1 < F.size("materials"))
        .groupBy(
            "opco",
            "total",
            array_append("stem", col("last")).alias("stem"),
            F.slice("materials", col("index") + 2, F.size("materials")).alias(
                "materials"
            ),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def frequent_ingredient_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four food articles with at least 1% support, for pregenerating recipes."""
    data = Dataset(spark, data_dir)
    baskets = build_food_baskets(data.offers, data.catalog)
    itemsets = frequent_sets(
        baskets, min_support=Fraction(1, 100), min_baskets=5, max_size=4
    )
    return itemsets.where(F.size("materials") >= 2).select(
        "opco",
        format_basket("materials").alias("materials"),
        F.size("materials").alias("n_materials"),
        "n_baskets",
        "support",
    )
