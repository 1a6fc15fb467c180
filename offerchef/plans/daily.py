"""Daily job that reads a company's offer file and publishes one recipe per customer."""

import logging
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from offerchef.dataset import DEFAULT_DAY, Dataset
from offerchef.functions.dates import parse_day
from offerchef.operators.answer_cache import AnswerCache, generate_with_cache
from offerchef.operators.catalog import Catalog
from offerchef.operators.generation import DRY_RUN_GENERATOR, Generator
from offerchef.operators.joins import join_null_safe, union_all
from offerchef.operators.lists import filter_offers_to_sample
from offerchef.operators.prompts import Prompter
from offerchef.plans.inputs import restore_inputs, create_scratch_lake
from offerchef.session import map_concurrently
from offerchef.sources import files
from offerchef.sources.lake import Lake
from offerchef.sources.literals import create_literal_df
from offerchef.sources.publish import (
    RECIPE_SCHEMA,
    PublishError,
    publish,
    with_run_timestamp,
)

TRIAL_CUSTOMERS = 20
ALL_RECIPES_SCHEMA = (
    "opco string, customer_hash string, recipe string, timestamp timestamp"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyJob:
    """Reads from and publishes to ``lake``. Companies differ only by configuration.

    Paid answers are cached in the lake by company and day, so identical prompts are billed once,
    and rerunning an interrupted or failed job requests only the missing answers. Pass ``cache``
    to share answers across days.

    If the call failure rate exceeds ``max_failed_share``, nothing is published. Otherwise,
    customers whose call failed keep their existing recipes.
    """

    lake: Lake
    prompter: Prompter
    generator: Generator
    cache: AnswerCache | None = None
    max_failed_share: float = 0.0

    def run(
        self,
        opco: str,
        day: date | str,
        customers: int | None = None,
        run_time: datetime | None = None,
    ) -> DataFrame:
        """Replace the company's recipes with those for ``day``, and return its table.

        ``customers`` sets the sample size for a trial run. Failed calls are written to the day's
        failure table. If the failure rate exceeds ``max_failed_share``, the recipe table is left
        unchanged and ``PublishError`` is raised.
        """
        day = parse_day(day)
        run_time = run_time or datetime.now(timezone.utc)
        self.prompter.check(opco)
        inputs = self.lake.load(opco, day)
        catalog = Catalog(
            inputs.articles, inputs.article_hierarchy, self.lake.companies
        )
        prompts = self.prompter.prompts(
            filter_offers_to_sample(inputs.offers, customers), catalog
        )
        cache_path = self.cache.path if self.cache else self.lake.answer_path(opco, day)
        answers = with_run_timestamp(
            generate_with_cache(prompts, self.generator, cache_path), run_time
        )

        failure_path = self.lake.failure_path(opco, day)
        recipes, n_failed = quarantine_failed_calls(answers, failure_path)
        if n_failed:
            n_calls = answers.count()
            if n_failed > self.max_failed_share * n_calls:
                failure_summary = f"{n_failed} of {n_calls} calls for {opco} failed"
                raise PublishError(
                    f"{failure_summary}, so nothing is published; see {failure_path}"
                )
            recipes = self._with_old_recipes(
                recipes, answers.where("error IS NOT NULL"), opco
            )
        table = publish(recipes.select(RECIPE_SCHEMA.names), self.lake, opco)
        log.info("Published the recipes of %s in %s", day, self.lake.recipe_table(opco))
        return table

    def run_all(self, day: date | str, customers: int | None = None) -> DataFrame:
        """Run every configured company and return the union of their tables, tagged with ``opco``.

        Companies run concurrently unless they share a cache or a limit on in-flight calls. If one
        company fails, its exception is raised only after the others have run.
        """

        def run_opco(opco: str) -> DataFrame:
            return self.run(opco, day, customers).select(lit(opco).alias("opco"), "*")

        if not self.prompter.opcos:
            return create_literal_df(self.lake.spark, [], ALL_RECIPES_SCHEMA)
        max_workers = 1 if self.generator.max_in_flight or self.cache else None
        return union_all(
            map_concurrently(
                self.lake.spark, run_opco, self.prompter.opcos, max_workers
            )
        )

    def _with_old_recipes(
        self, recipes: DataFrame, failed_calls: DataFrame, opco: str
    ) -> DataFrame:
        spark = self.lake.spark
        path = self.lake.recipe_path(opco)
        if not files.exists(spark, path):
            return recipes
        existing = spark.read.format(self.lake.table_format).load(path)
        return union_all(
            [
                recipes,
                join_null_safe(existing, failed_calls, ["customer_hash"], "left_semi"),
            ]
        )


def quarantine_failed_calls(answers: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Append failed calls to the table at ``path``; return successful rows and the failure count."""
    observation = Observation()
    failed_calls = answers.where(col("error").isNotNull()).drop("recipe")
    failed_calls.observe(observation, count("*").alias("n")).write.mode(
        "append"
    ).parquet(path)
    n_failed = observation.get["n"]
    if n_failed:
        log.warning(
            "%d model calls failed; the customers are listed in %s", n_failed, path
        )
    return answers.where(col("error").isNull()), n_failed


def build_dry_run_job(
    data: Dataset,
    opcos: list[str],
    day: date | str,
    generator: Generator = DRY_RUN_GENERATOR,
    folder: str | None = None,
) -> DailyJob:
    """Build a job on a lake seeded with a stored day's inputs, at ``folder`` or a scratch path."""
    lake, day = create_scratch_lake(
        data, folder, keep=not generator.is_dry_run
    ), parse_day(day)
    for opco in opcos:
        data.prompter.check(opco)
    map_concurrently(
        data.spark, lambda opco: restore_inputs(data, lake, opco, day), opcos
    )
    return DailyJob(lake, data.prompter, generator)


def recipe_job_food(
    spark: SparkSession,
    data_dir: str,
    day: date | str = DEFAULT_DAY,
    folder: str | None = None,
    generator: Generator = DRY_RUN_GENERATOR,
) -> DataFrame:
    """Run the daily job on a stored day for RS, whose prompts include only food articles."""
    return build_dry_run_job(
        Dataset(spark, data_dir), ["RS"], day, generator, folder
    ).run("RS", day)


def recipe_job_all_articles(
    spark: SparkSession,
    data_dir: str,
    day: date | str = DEFAULT_DAY,
    folder: str | None = None,
    generator: Generator = DRY_RUN_GENERATOR,
) -> DataFrame:
    """Run the daily job on a stored day for GR, whose prompts include articles of all departments."""
    return build_dry_run_job(
        Dataset(spark, data_dir), ["GR"], day, generator, folder
    ).run("GR", day)


def recipe_job_by_opco(
    spark: SparkSession,
    data_dir: str,
    day: date | str = DEFAULT_DAY,
    folder: str | None = None,
    generator: Generator = DRY_RUN_GENERATOR,
) -> DataFrame:
    """Run the daily job on a stored day for every company, publishing one table per company."""
    return recipe_job_trial(spark, data_dir, day, None, folder, generator)


def recipe_job_trial(
    spark: SparkSession,
    data_dir: str,
    day: date | str = DEFAULT_DAY,
    customers: int | None = TRIAL_CUSTOMERS,
    folder: str | None = None,
    generator: Generator = DRY_RUN_GENERATOR,
) -> DataFrame:
    """Run the daily job on a small, deterministic sample of customers per company."""
    data = Dataset(spark, data_dir)
    return build_dry_run_job(data, data.prompter.opcos, day, generator, folder).run_all(
        day, customers
    )
