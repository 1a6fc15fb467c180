"""Reports on the quality and customer coverage of published recipes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, greatest, lit, when

from offerchef.companies import CompanyRegistry
from offerchef.dataset import Dataset
from offerchef.functions.recipe_text import (
    SCRIPTS,
    defect,
    has_text,
    count_script_letters,
)
from offerchef.keys import CUSTOMER_DAY_KEY, PUBLICATION_KEY
from offerchef.operators.joins import union_all

MAX_RECIPE_CHARS = 3_000


def with_script(recipes: DataFrame, companies: CompanyRegistry) -> DataFrame:
    """Add letter counts per script, the dominant ``script``, and an ``as_expected`` flag."""
    letter_counts = {
        f"n_{script}": count_script_letters("recipe", script) for script in SCRIPTS
    }
    max_count = greatest(*letter_counts)
    dominant_script = when(max_count == 0, "none")
    for script in SCRIPTS:
        dominant_script = dominant_script.when(col(f"n_{script}") == max_count, script)
    return (
        recipes.withColumns(letter_counts)
        .withColumn("script", dominant_script)
        .withColumn("as_expected", col("script").eqNullSafe(companies.script()))
    )


def compute_recipe_coverage(offers: DataFrame, publications: DataFrame) -> DataFrame:
    """Count customers per company and day by whether they had offers and received a recipe."""
    customer_flags = union_all(
        [
            offers.select(*CUSTOMER_DAY_KEY, lit(True).alias("offered")),
            publications.select(*CUSTOMER_DAY_KEY, has_text("recipe").alias("served")),
        ]
    )
    offered = col("offered")
    served = col("served")
    return (
        customer_flags.groupBy(CUSTOMER_DAY_KEY)
        .agg(bool_or(offered).alias("offered"), bool_or(served).alias("served"))
        .groupBy("opco", col("offer_date").alias("run_date"))
        .agg(
            count_if(offered).alias("n_offered"),
            count_if(offered & served).alias("n_served"),
            count_if(offered & ~served).alias("n_blank"),
            count_if(served.isNull()).alias("n_missing"),
            count_if(offered.isNull()).alias("n_unexpected"),
        )
    )


def recipe_script_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recipe's dominant script and whether it matches the company's expected script."""
    dataset = Dataset(spark, data_dir)
    recipes = dataset.publications.select(*PUBLICATION_KEY, "recipe")
    return with_script(recipes, dataset.companies).drop("recipe")


def recipe_defects(
    spark: SparkSession, data_dir: str, max_chars: int = MAX_RECIPE_CHARS
) -> DataFrame:
    """Report unusable published recipes: blank, truncated, a model refusal or too long."""
    defect_col = defect(col("recipe"), max_chars).alias("defect")
    return (
        Dataset(spark, data_dir)
        .publications.select(*PUBLICATION_KEY, defect_col)
        .dropna(subset="defect")
    )


def recipe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts of customers served, missed or served without offers, per company and day."""
    dataset = Dataset(spark, data_dir)
    return compute_recipe_coverage(dataset.offers, dataset.publications)
