"""Enrich offers with departments and article names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from offerchef.dataset import Dataset
from offerchef.keys import ALLOCATION_KEY, CUSTOMER_KEY
from offerchef.operators.catalog import Catalog
from offerchef.operators.joins import lookup_join
from offerchef.operators.ordering import top_per_group
from offerchef.sources.scratch import stage

_MATCH_COLUMNS = [*ALLOCATION_KEY, "department", "article_ft"]


def offers_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each offer to its article's departments, including articles without a name."""
    dataset = Dataset(spark, data_dir)
    return dataset.catalog.with_departments(dataset.offers).select(
        *ALLOCATION_KEY, "department"
    )


def offer_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers with their department and article name for all customers, days and companies."""
    dataset = Dataset(spark, data_dir)
    return dataset.catalog.matches(dataset.offers).select(_MATCH_COLUMNS)


def food_offer_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers for articles in each company's food departments."""
    dataset = Dataset(spark, data_dir)
    return (
        dataset.catalog.matches(dataset.offers).where("is_food").select(_MATCH_COLUMNS)
    )


def get_prompt_matches(offers: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the matches used in prompts, applying the food filter for companies that enable it."""
    return catalog.matches(offers).where("is_listed").select(_MATCH_COLUMNS)


def get_top_customers(offers: DataFrame) -> DataFrame:
    """Return the customer with the most offers per company, breaking ties by smallest hash."""
    offer_counts = (
        offers.where(col("customer_hash").isNotNull()).groupBy(CUSTOMER_KEY).count()
    )
    return top_per_group(
        offer_counts, ["opco"], [desc("count"), "customer_hash"], 1
    ).select(CUSTOMER_KEY)


def offers_for_customer(
    spark: SparkSession, data_dir: str, customer_hash: str | None = None
) -> DataFrame:
    """Return the offers and article names used for a customer's recipes, for support and debugging.

    ``customer_hash`` is compared as a literal, so quotes in it are not parsed as SQL. If it is
    omitted, the customer with the most offers in each company is used.
    """
    dataset = Dataset(spark, data_dir)
    if customer_hash is None:
        top_customers = stage(get_top_customers(dataset.offers), "customers")
        offers = lookup_join(
            dataset.offers, top_customers, on=CUSTOMER_KEY, how="left_semi"
        )
    else:
        offers = dataset.offers.where(col("customer_hash") == customer_hash)
    return get_prompt_matches(offers, dataset.catalog)
