"""Reports on offer mix and customer reach."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_set,
    concat,
    count_distinct,
    desc,
    grouping,
    inline,
    lit,
    struct,
    transform,
    when,
)

from offerchef.dataset import Dataset
from offerchef.keys import ARTICLE, COMPANY_DAY_KEY, CUSTOMER_KEY
from offerchef.operators.catalog import Catalog
from offerchef.operators.joins import join_null_safe
from offerchef.operators.ordering import top_per_group


def compute_department_mix(offers: DataFrame, catalog: Catalog) -> DataFrame:
    """Count matched rows, customers and articles at the department, day and company grains.

    Articles and customers are rolled up separately, because a single rollup with two distinct
    counts would shuffle nine copies of every offer. Each customer is shuffled once, with their set
    of days and departments, and then counted once in each group they belong to.
    """
    group_cols = [*COMPANY_DAY_KEY, "department"]
    grain = (
        when(grouping("department") == 0, "department")
        .when(grouping("offer_date") == 0, "day")
        .otherwise("opco")
        .alias("grain")
    )
    grouping_sets = [group_cols, COMPANY_DAY_KEY, ["opco"]]
    article_stats = (
        offers.groupBy(*ARTICLE, "offer_date")
        .count()
        .join(catalog.departments(), ARTICLE)
        .groupingSets(grouping_sets, *group_cols)
        .agg(
            grain,
            F.sum(col("count") * col("copies")).alias("n_rows"),
            count_distinct("material_number").alias("n_materials"),
        )
    )

    def build_group_key(grain_name: str, *values: Column) -> Column:
        nulls = [lit(None).cast(dtype) for dtype in ("date", "string")][len(values) :]
        fields = zip(
            [lit(grain_name), *values, *nulls], ["grain", "offer_date", "department"]
        )
        return struct(*[value.alias(column) for value, column in fields])

    group_keys = concat(
        transform(
            "visits",
            lambda x: build_group_key("department", x["offer_date"], x["department"]),
        ),
        transform(
            array_distinct("visits.offer_date"), lambda day: build_group_key("day", day)
        ),
        array(build_group_key("opco")),
    )
    customer_stats = (
        catalog.join(offers, catalog.departments())
        .groupBy(CUSTOMER_KEY)
        .agg(collect_set(struct("offer_date", "department")).alias("visits"))
        .select(*CUSTOMER_KEY, inline(group_keys))
        .groupBy("grain", *group_cols)
        .agg(F.count("customer_hash").alias("n_customers"))
    )
    joined = join_null_safe(article_stats, customer_stats, ["grain", *group_cols])
    return joined.select("grain", *group_cols, "n_rows", "n_customers", "n_materials")


def get_top_food_articles(offers: DataFrame, catalog: Catalog, count: int) -> DataFrame:
    """Return the top ``count`` food articles by distinct customers for each company and day."""
    reach = (
        offers.where(col("customer_hash").isNotNull())
        .groupBy(*ARTICLE, "offer_date")
        .agg(count_distinct("customer_hash").alias("n_customers"))
        .join(catalog.food_articles(), ARTICLE)
    )
    ranked = top_per_group(
        reach, COMPANY_DAY_KEY, [desc("n_customers"), "material_number"], count
    )
    return ranked.select(
        *COMPANY_DAY_KEY, "place", "material_number", "article_ft", "n_customers"
    )


def compute_promotion_reach(offers: DataFrame, catalog: Catalog) -> DataFrame:
    """Return offer, article and customer counts and the date range for each promotion.

    A null promotion ID is treated as a separate promotion.
    """
    promotion_key = ["opco", "promotion_header_id"]
    article_stats = offers.groupBy(promotion_key).agg(
        F.count("*").alias("n_offers"),
        count_distinct("material_number").alias("n_materials"),
        F.min("offer_date").alias("first_date"),
        F.max("offer_date").alias("last_date"),
    )
    customer_stats = (
        catalog.join(offers, catalog.profile(), how="left")
        .groupBy("customer_hash", *promotion_key)
        .agg(bool_or(col("n_food_matches") > 0).alias("got_food"))
        .groupBy(promotion_key)
        .agg(
            F.count("customer_hash").alias("n_customers"),
            F.count(when(col("got_food"), col("customer_hash"))).alias(
                "n_food_customers"
            ),
        )
    )
    return join_null_safe(article_stats, customer_stats, promotion_key).select(
        *promotion_key,
        "n_offers",
        "n_materials",
        "n_customers",
        "n_food_customers",
        "first_date",
        "last_date",
    )


def department_offer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offer, customer and article counts per department, with day and company totals."""
    dataset = Dataset(spark, data_dir)
    return compute_department_mix(dataset.offers, dataset.catalog)


def top_food_articles(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Report each day's most widely offered food articles, which will dominate the recipes."""
    dataset = Dataset(spark, data_dir)
    return get_top_food_articles(dataset.offers, dataset.catalog, count)


def promotion_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many customers each promotion reached, in total and with food offers."""
    dataset = Dataset(spark, data_dir)
    return compute_promotion_reach(dataset.offers, dataset.catalog)
