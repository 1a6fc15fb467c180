"""Data quality reports on dropped rows and fan-out when joining offers to article master data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from offerchef.dataset import Dataset
from offerchef.functions.articles import article_key, normalize_material_number
from offerchef.functions.recipe_text import has_text
from offerchef.keys import ARTICLE, COMPANY_DAY_KEY, CUSTOMER_DAY_KEY
from offerchef.operators.catalog import Catalog
from offerchef.operators.joins import (
    with_block_key,
    lookup_join,
    bloom_prefilter,
    union_all,
)
from offerchef.sources.scratch import stage


def compute_match_funnel(offers: DataFrame, catalog: Catalog) -> DataFrame:
    """Count offers per company and day by the first matching step that drops them.

    Offers are pre-aggregated by article and day, so a hot article key is joined only once per day.
    """
    outcome_conditions = {
        "n_no_material": ~has_text("material_number"),
        "n_no_hierarchy": zeroifnull("n_hierarchy_rows") == 0,
        "n_no_article": col("n_article_rows") == 0,
        "n_non_food": col("n_food_matches") == 0,
        "n_food": lit(True),
    }
    outcome = coalesce(
        *[when(condition, name) for name, condition in outcome_conditions.items()]
    )
    n_offers = col("count")
    return (
        offers.groupBy(*ARTICLE, "offer_date")
        .count()
        .join(catalog.profile(), ARTICLE, "left")
        .withColumn("fate", outcome)
        .groupBy(COMPANY_DAY_KEY)
        .agg(
            F.sum(n_offers).alias("n_offers"),
            *[
                F.sum(when(col("fate") == name, n_offers)).alias(name)
                for name in outcome_conditions
            ],
            F.sum(n_offers * col("n_matches")).alias("n_joined_rows"),
        )
        .fillna(0)
    )


def find_unresolved_materials(offers: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per material number missing from either master table, with the ``reason``."""
    # Look up each material number once, and shuffle only the offers with unresolved numbers.
    material_numbers = (
        offers.where(col("material_number").isNotNull()).select(ARTICLE).distinct()
    )
    unresolved = stage(
        catalog.unmatched(stage(material_numbers, "offered")), "unresolved"
    )
    unresolved_stats = (
        lookup_join(
            bloom_prefilter(offers, unresolved, ARTICLE), unresolved, on=ARTICLE
        )
        .groupBy(ARTICLE)
        .agg(
            count("*").alias("n_offers"),
            count_distinct("customer_hash").alias("n_customers"),
            F.min("offer_date").alias("first_date"),
            F.max("offer_date").alias("last_date"),
        )
    )
    profile = catalog.profile()
    valid_keys = profile.where(col("n_matches") > 0).select(
        col("material_number").alias("repaired"),
        "opco",
        lit(True).alias("is_repairable"),
    )
    reason = (
        when(col("n_hierarchy_rows") > 0, "no_article")
        .when(col("n_article_rows") > 0, "no_hierarchy")
        .when(col("is_repairable"), "format")
        .otherwise("unknown")
    )
    return (
        unresolved_stats.join(profile, ARTICLE, "left")
        .withColumn("repaired", normalize_material_number("material_number"))
        .join(valid_keys, ["repaired", "opco"], "left")
        .select(
            "opco",
            "material_number",
            reason.alias("reason"),
            "n_offers",
            "n_customers",
            "first_date",
            "last_date",
        )
    )


def find_master_conflicts(articles: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Find keys in the two raw master tables where any row count or distinct value count is not 1.

    Grouping by value first gives both distinct counts without expanding the rows for each aggregate.
    """
    master_rows = union_all(
        [
            articles.withColumn("n_article_rows", lit(1)),
            hierarchy.withColumn("n_hierarchy_rows", lit(1)),
        ]
    )
    row_counts = [
        F.sum(name).alias(name) for name in ("n_article_rows", "n_hierarchy_rows")
    ]
    count_cols = ["n_article_rows", "n_hierarchy_rows", "n_names", "n_departments"]
    return (
        master_rows.where(col("article_number").isNotNull())
        .withColumn("article_key", article_key("article_number"))
        .groupBy("opco", "article_key", "article_ft", "department")
        .agg(*row_counts)
        .groupBy("opco", "article_key")
        .agg(
            *row_counts,
            count_if(has_text("article_ft")).alias("n_names"),
            count_if(has_text("department")).alias("n_departments"),
        )
        .fillna(0)
        .where((least(*count_cols) != 1) | (greatest(*count_cols) != 1))
        .withColumn("fan_out", col("n_article_rows") * col("n_hierarchy_rows"))
    )


def find_lists_without_names(offers: DataFrame, catalog: Catalog) -> DataFrame:
    """Find customer-days whose list has no article names, with the first ``reason`` that applies."""
    reason = (
        when(col("customer_hash").isNull(), "null_customer")
        .when(col("n_matches") == 0, "no_match")
        .when(col("n_listed_matches") == 0, "no_food")
        .when(col("n_named_offers") == 0, "no_name")
    )
    # Null customers skip the join: their matches are not needed, and the hot key would split the blocks.
    has_customer = col("customer_hash").isNotNull()
    null_customer_counts = (
        offers.where(~has_customer)
        .groupBy(CUSTOMER_DAY_KEY)
        .agg(count("*").alias("n_offers"))
    )
    return (
        union_all(
            [
                _count_matches_per_customer(offers.where(has_customer), catalog),
                null_customer_counts,
            ]
        )
        .select(*COMPANY_DAY_KEY, "customer_hash", reason.alias("reason"), "n_offers")
        .where(col("reason").isNotNull())
    )


def compute_food_filter_impact(offers: DataFrame, catalog: Catalog) -> DataFrame:
    """Compare matches and offer lists with and without a food filter, per company and day."""
    n_all = col("n_matches")
    n_food = col("n_food_matches")
    return (
        _count_matches_per_customer(
            offers.where(col("customer_hash").isNotNull()), catalog
        )
        .groupBy(COMPANY_DAY_KEY)
        .agg(
            count("*").alias("n_customers"),
            F.sum(n_all).alias("n_items_all"),
            F.sum(n_food).alias("n_items_food"),
            count_if(n_food < n_all).alias("n_changed"),
            count_if((n_all > 0) & (n_food == 0)).alias("n_emptied"),
        )
    )


def _count_matches_per_customer(offers: DataFrame, catalog: Catalog) -> DataFrame:
    """Count offers and matches per customer and day, avoiding join fan-out."""
    count_cols = ["n_matches", "n_food_matches", "n_listed_matches"]
    has_listed_name = (col("n_listed_matches") > 0) & col("is_named")
    match_counts = catalog.profile().select(*ARTICLE, *count_cols, "is_named")
    enriched_offers = catalog.join(offers, match_counts, how="left", keep_block=True)
    return enriched_offers.groupBy(
        with_block_key(enriched_offers, CUSTOMER_DAY_KEY)
    ).agg(
        count("*").alias("n_offers"),
        count_if(has_listed_name).alias("n_named_offers"),
        *[F.sum(zeroifnull(name)).alias(name) for name in count_cols],
    )


def offer_match_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offers dropped at each step and the joined row count, per company and day."""
    dataset = Dataset(spark, data_dir)
    return compute_match_funnel(dataset.offers, dataset.catalog)


def unmatched_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offered material numbers that do not match the master data, with reason and impact."""
    dataset = Dataset(spark, data_dir)
    return find_unresolved_materials(dataset.offers, dataset.catalog)


def article_master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report article keys without exactly one row per master table, one name and one department."""
    dataset = Dataset(spark, data_dir)
    return find_master_conflicts(
        dataset.table("articles"), dataset.table("article_hierarchy")
    )


def customers_without_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers whose prompt would list no articles, wasting a model call, with the reason."""
    dataset = Dataset(spark, data_dir)
    return find_lists_without_names(dataset.offers, dataset.catalog)


def food_filter_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many offer lists a food filter shortens or empties, per company and day."""
    dataset = Dataset(spark, data_dir)
    return compute_food_filter_impact(dataset.offers, dataset.catalog)
