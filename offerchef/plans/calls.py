"""Model call strategies: prompt deduplication, incremental refresh and retries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from offerchef.dataset import DEFAULT_DAY, Dataset
from offerchef.keys import COMPANY_DAY_KEY, CUSTOMER_KEY
from offerchef.models.stand_in import FlakyStubModel
from offerchef.operators.answer_cache import AnswerCache
from offerchef.operators.generation import DRY_RUN_GENERATOR, Generator
from offerchef.operators.joins import with_block_key
from offerchef.plans.daily import quarantine_failed_calls
from offerchef.sources.scratch import new_folder


def generate_distinct_prompts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    generator: Generator = DRY_RUN_GENERATOR,
) -> DataFrame:
    """Call the model once per distinct prompt across all days and cache answers for later runs."""
    prompts = (
        Dataset(spark, data_dir)
        .prompts()
        .groupBy("prompt", "opco", "system_message")
        .agg(count("*").alias("n_lists"), F.min("offer_date").alias("first_date"))
    )
    cache = AnswerCache(spark, folder or new_folder(spark, "answer-cache"))
    answers = cache.answer(prompts, generator, are_distinct=True)
    return answers.select("opco", "prompt", "recipe", "n_lists", "first_date")


def changed_lists(lists: DataFrame) -> DataFrame:
    """Return each customer's first article list and any that changed since ``previous_date``.

    A customer has at most one list per day, which bounds the window partition size.
    """
    customer_window = Window.partitionBy(with_block_key(lists, CUSTOMER_KEY)).orderBy(
        "offer_date"
    )
    return (
        lists.withColumn("previous_date", lag("offer_date").over(customer_window))
        .withColumn(
            "unchanged", col("items").eqNullSafe(lag("items").over(customer_window))
        )
        .where(~col("unchanged"))
        .drop("unchanged")
    )


def recipe_refresh_changed(
    spark: SparkSession, data_dir: str, generator: Generator = DRY_RUN_GENERATOR
) -> DataFrame:
    """Generate a recipe only where a customer's list differs from their previous one."""
    data = Dataset(spark, data_dir)
    changed = data.prompter.lists(data.offers, data.catalog, per_customer=changed_lists)
    answers = generator.generate(data.prompter.render(changed))
    return answers.select(*COMPANY_DAY_KEY, "customer_hash", "previous_date", "recipe")


def generate_with_failures(
    spark: SparkSession,
    data_dir: str,
    day: date | str = DEFAULT_DAY,
    folder: str | None = None,
    max_in_flight: int | None = None,
) -> DataFrame:
    """Run a day against a flaky stub model: retry transient errors and quarantine persistent ones.

    ``max_in_flight`` defaults to one concurrent call per cluster core.
    """
    concurrency_limit = max_in_flight or spark.sparkContext.defaultParallelism
    generator = Generator(FlakyStubModel(), max_in_flight=concurrency_limit)
    answers = generator.generate(Dataset(spark, data_dir).prompts(day))
    quarantine_failed_calls(answers, folder or new_folder(spark, "failures"))
    return answers.select("opco", "customer_hash", "recipe", "error", "attempts")
