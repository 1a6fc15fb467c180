"""List each day's customers and build their article lists and prompts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from offerchef.dataset import Dataset
from offerchef.keys import COMPANY_DAY_KEY
from offerchef.operators.lists import build_article_lists
from offerchef.operators.ordering import top_per_group, with_row_number
from offerchef.plans.daily import TRIAL_CUSTOMERS


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct customers with offers per company and day. Null counts as one customer."""
    return (
        Dataset(spark, data_dir)
        .offers.select(*COMPANY_DAY_KEY, "customer_hash")
        .distinct()
    )


def sample_customers(
    spark: SparkSession, data_dir: str, customers: int = TRIAL_CUSTOMERS
) -> DataFrame:
    """Return the customers a trial run would select for each company and day."""
    all_customers = distinct_customers(spark, data_dir)
    return top_per_group(
        all_customers, COMPANY_DAY_KEY, ["customer_hash"], customers
    ).drop("place")


def number_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive customer IDs from 1 per company and day, stable across reruns."""
    return with_row_number(
        distinct_customers(spark, data_dir), COMPANY_DAY_KEY, "customer_hash", "c_id"
    )


def customer_article_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate article names per customer and day; the string is empty if no articles match."""
    data = Dataset(spark, data_dir)
    article_lists = build_article_lists(
        data.offers,
        data.catalog,
        lambda name: coalesce(name, lit("None")),
        separator=" | ",
    )
    return article_lists.select(
        *COMPANY_DAY_KEY, "customer_hash", "n_items", "n_unnamed", "items"
    )


def recipe_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact messages per customer and day, for review before making paid model calls."""
    prompts = Dataset(spark, data_dir).prompts()
    return prompts.select(*COMPANY_DAY_KEY, "customer_hash", "system_message", "prompt")
