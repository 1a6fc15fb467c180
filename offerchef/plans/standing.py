"""Maintain the current recipes table, where customers without new offers keep their latest recipe."""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from offerchef.dataset import DEFAULT_DAY, Dataset
from offerchef.functions.dates import parse_day
from offerchef.keys import CUSTOMER_KEY
from offerchef.operators.generation import DRY_RUN_GENERATOR, Generator
from offerchef.operators.joins import join_null_safe
from offerchef.sources.keyed_table import KeyedTable
from offerchef.sources.publish import with_run_timestamp
from offerchef.sources.scratch import new_folder

_SCHEMA = "opco string, customer_hash string, recipe string, timestamp timestamp"
_COLUMNS = ["opco", "customer_hash", "recipe", "timestamp"]


def get_current_recipes_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _SCHEMA, CUSTOMER_KEY)


def get_latest_publications(past_recipes: DataFrame) -> DataFrame:
    """Return the latest publication for each customer, without validating the recipe text."""
    latest = F.max(struct(col("published_at").alias("timestamp"), "recipe")).alias(
        "last"
    )
    return (
        past_recipes.groupBy(CUSTOMER_KEY)
        .agg(latest)
        .select(*CUSTOMER_KEY, "last.*")
        .select(_COLUMNS)
    )


def upsert_recipes(table: KeyedTable, recipes: DataFrame) -> DataFrame:
    """Upsert timestamped recipes and return the full table with the ``action`` taken on each row."""
    existing_keys = table.read().select(*CUSTOMER_KEY, lit(True).alias("existed"))
    revision = table.upsert(recipes.select(_COLUMNS))
    action = (
        when(col("revision") < revision, "kept")
        .when(col("existed"), "updated")
        .otherwise("inserted")
    )
    merged_recipes = join_null_safe(table.read(), existing_keys, CUSTOMER_KEY, "left")
    return merged_recipes.select(*_COLUMNS, action.alias("action"))


def recipe_upsert(
    spark: SparkSession,
    data_dir: str,
    day: date | str = DEFAULT_DAY,
    run_time: datetime | None = None,
    folder: str | None = None,
    generator: Generator = DRY_RUN_GENERATOR,
) -> DataFrame:
    """Upsert a day's recipes into the current recipes table, initially seeded from past publications.

    ``run_time`` defaults to noon UTC on ``day``, which makes reruns idempotent. Customers whose
    model call fails keep their existing recipe.
    """
    dataset = Dataset(spark, data_dir)
    day = parse_day(day)
    table = get_current_recipes_table(
        spark, folder or new_folder(spark, "standing-recipes")
    )
    if table.last_revision() < 0:
        table.upsert(get_latest_publications(dataset.table("past_recipes")))
    recipes = generator.generate(dataset.prompts(day)).where(col("error").isNull())
    run_time = run_time or datetime.combine(day, time(12), timezone.utc)
    return upsert_recipes(table, with_run_timestamp(recipes, run_time))
