"""Build food baskets from offers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    monotonically_increasing_id,
    sort_array,
)

from offerchef.keys import CUSTOMER_DAY_KEY
from offerchef.operators.catalog import Catalog
from offerchef.operators.joins import with_block_key
from offerchef.sources.scratch import stage


def build_food_baskets(offers: DataFrame, catalog: Catalog) -> DataFrame:
    """Build each company's distinct baskets and materialize them for reuse across mining passes.

    ``materials`` is a sorted set, so its size is bounded by the food assortment even with duplicate
    offers. ``weight`` is the number of customer-days with exactly this basket, so a basket shared
    by millions of customers is mined once. ``basket_id`` is arbitrary but unique.
    """
    food_offers = catalog.food_offers(
        offers.where(col("customer_hash").isNotNull()), keep_block=True
    )
    baskets = (
        food_offers.groupBy(with_block_key(food_offers, CUSTOMER_DAY_KEY))
        .agg(sort_array(collect_set("material_number")).alias("materials"))
        .groupBy("opco", "materials")
        .agg(count("*").alias("weight"))
    )
    return stage(
        baskets.withColumn("basket_id", monotonically_increasing_id()), "baskets"
    )


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode baskets into one row per basket and ``material_number``."""
    return baskets.withColumn("material_number", explode("materials")).drop("materials")


def with_basket_total(df: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add the company's basket count, including duplicates, as ``total``."""
    company_totals = baskets.groupBy("opco").agg(F.sum("weight").alias("total"))
    return df.join(broadcast(company_totals), "opco")


def format_basket(materials: Column | str) -> Column:
    """Format a sorted array of material numbers as a comma-separated string for output."""
    return array_join(materials, ",")
