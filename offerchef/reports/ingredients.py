"""Classify ingredients in published recipes as offered articles, pantry staples or extras.

An ingredient is *offered* if it is a substring of an article name on the customer's list for that
day. Ingredients are deduplicated per customer and day before the join to article names, so repeats
across recipes add no comparisons.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    explode_outer,
    transform,
    upper,
    when,
)

from offerchef.dataset import Dataset
from offerchef.functions.recipe_text import ingredients
from offerchef.keys import ARTICLE, CUSTOMER_DAY_KEY, PUBLICATION_KEY
from offerchef.operators.catalog import Catalog
from offerchef.operators.joins import lookup_join, salted_join
from offerchef.operators.prompts import Prompter
from offerchef.sources.dated import collect_distinct_days
from offerchef.sources.scratch import stage

_INGREDIENT_USE_KEY = [*CUSTOMER_DAY_KEY, "ingredient"]


def classify_ingredient_sources(
    publications: DataFrame, offers: DataFrame, catalog: Catalog, prompter: Prompter
) -> DataFrame:
    """Label each ingredient of each publication with its ``source``: offered, pantry or extra.

    ``material_number`` is the smallest among the matching offered articles. A publication without
    ingredients yields one row with null ``ingredient``, ``source`` and ``material_number``.
    """
    recipe_ingredients = _extract_ingredients(publications)
    matched_articles = (
        _join_offers_to_ingredients(recipe_ingredients, offers, catalog)
        .where("is_used")
        .groupBy(_INGREDIENT_USE_KEY)
        .agg(F.min("material_number").alias("material_number"))
    )
    pantry = transform(prompter.pantry(), lambda staple: upper(staple))
    source = (
        when(col("material_number").isNotNull(), "offered")
        .when(array_contains(pantry, col("ingredient")), "pantry")
        .when(col("ingredient").isNotNull(), "extra")
    )
    return salted_join(
        recipe_ingredients, matched_articles, on=_INGREDIENT_USE_KEY, how="left"
    ).select(*PUBLICATION_KEY, "ingredient", source.alias("source"), "material_number")


def compute_promotion_uptake(
    publications: DataFrame, offers: DataFrame, catalog: Catalog
) -> DataFrame:
    """Count the published customer-days that listed each promotion and those whose recipes used it."""
    promotion_key = ["opco", "promotion_header_id"]
    return (
        _join_offers_to_ingredients(_extract_ingredients(publications), offers, catalog)
        .groupBy(*CUSTOMER_DAY_KEY, "promotion_header_id")
        .agg(bool_or("is_used").alias("is_used"))
        .groupBy(promotion_key)
        .agg(count("*").alias("n_lists"), count_if("is_used").alias("n_cooked"))
        .withColumn("uptake", col("n_cooked") / col("n_lists"))
    )


def _extract_ingredients(publications: DataFrame) -> DataFrame:
    ingredient = explode_outer(ingredients("recipe")).alias("ingredient")
    return stage(
        publications.select(*PUBLICATION_KEY, "offer_date", ingredient), "ingredients"
    )


def _join_offers_to_ingredients(
    recipe_ingredients: DataFrame, offers: DataFrame, catalog: Catalog
) -> DataFrame:
    names = catalog.listed_names().select(*ARTICLE, upper("name").alias("name"))
    named_offers = catalog.join(
        offers.where(col("offer_date").isin(collect_distinct_days(recipe_ingredients))),
        names,
    )
    candidates = lookup_join(
        named_offers,
        recipe_ingredients.select(_INGREDIENT_USE_KEY).distinct(),
        on=CUSTOMER_DAY_KEY,
    )
    return candidates.withColumn("is_used", col("name").contains(col("ingredient")))


def recipe_shopping_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe's ingredients and their matching offers, for display with the recipe."""
    dataset = Dataset(spark, data_dir)
    ingredient_sources = classify_ingredient_sources(
        dataset.publications, dataset.offers, dataset.catalog, dataset.prompter
    )
    return ingredient_sources.where(col("ingredient").isNotNull())


def recipe_ingredient_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each recipe's offered, pantry and extra ingredients, and check the limit on extras."""
    dataset = Dataset(spark, data_dir)
    sources = ["offered", "pantry", "extra"]
    return (
        classify_ingredient_sources(
            dataset.publications, dataset.offers, dataset.catalog, dataset.prompter
        )
        .groupBy(PUBLICATION_KEY)
        .agg(
            count("ingredient").alias("n_ingredients"),
            *[
                count_if(col("source") == source).alias(f"n_{source}")
                for source in sources
            ],
        )
        .withColumn(
            "within_limit", col("n_extra") <= dataset.prompter.extra_ingredients
        )
    )


def promotion_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often recipes used each promotion's articles when they were on the customer's list."""
    dataset = Dataset(spark, data_dir)
    return compute_promotion_uptake(
        dataset.publications, dataset.offers, dataset.catalog
    )
