"""Recover recipes from the logs of interrupted or unpublished runs."""

from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerchef.dataset import DEFAULT_DAY, Dataset
from offerchef.functions.dates import parse_day
from offerchef.keys import COMPANY_DAY_KEY, CUSTOMER_DAY_KEY
from offerchef.operators.answer_cache import AnswerCache
from offerchef.operators.generation import COMMIT_EVERY, DRY_RUN_GENERATOR, Generator
from offerchef.operators.joins import join_null_safe, union_all
from offerchef.operators.replies import (
    get_answered_requests,
    get_latest_recipes,
    with_latest_reply,
)
from offerchef.plans.inputs import create_scratch_lake
from offerchef.session import map_concurrently
from offerchef.sources.lake import Lake
from offerchef.sources.publish import PublishError, publish, with_run_timestamp
from offerchef.sources.scratch import stage

_COLUMNS = ["opco", "customer_hash", "recipe", "reused"]


def pair_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged replies to their customers by request position within the run."""
    dataset = Dataset(spark, data_dir)
    return with_latest_reply(dataset.requests, dataset.replies).select(
        "run_id",
        "c_id",
        *COMPANY_DAY_KEY,
        "customer_hash",
        "recipe",
        col("replied_at").alias("timestamp"),
    )


def resume_day(
    dataset: Dataset,
    day: date | str,
    lake: Lake,
    cache: AnswerCache,
    generator: Generator,
) -> DataFrame:
    """Resume and publish a day, calling the model only for customers with no usable logged reply.

    New answers are written to ``cache`` incrementally, so resuming again does not repeat paid calls.
    Raises ``PublishError`` without publishing anything if any customer still has no recipe.
    """
    requests = dataset.requests.where(col("offer_date") == parse_day(day))
    logged_recipes = get_latest_recipes(
        get_answered_requests(requests, dataset.replies), CUSTOMER_DAY_KEY
    )
    offer_lists = dataset.prompter.lists(dataset.offers_of(day), dataset.catalog)
    customers = stage(
        join_null_safe(offer_lists, logged_recipes, CUSTOMER_DAY_KEY, "left").select(
            "opco",
            "customer_hash",
            "items",
            "recipe",
            col("recipe").isNotNull().alias("reused"),
        ),
        "customers",
    )
    pending_prompts = dataset.prompter.render(
        customers.where(~col("reused")).drop("recipe")
    )
    new_recipes = stage(
        cache.answer(pending_prompts, generator).select(_COLUMNS), "answers"
    )
    n_missing = new_recipes.where(col("recipe").isNull()).count()
    if n_missing:
        raise PublishError(
            f"{n_missing} customers still have no recipe; resume the day again"
        )

    recipes = union_all([customers.where("reused").select(_COLUMNS), new_recipes])
    run_time = datetime.now(timezone.utc)

    def publish_company(opco: str) -> None:
        company_recipes = recipes.where(col("opco") == opco).select(
            "customer_hash", "recipe"
        )
        publish(with_run_timestamp(company_recipes, run_time), lake, opco)

    map_concurrently(dataset.spark, publish_company, dataset.prompter.opcos)
    return recipes


def recipe_job_resume(
    spark: SparkSession,
    data_dir: str,
    day: date | str = DEFAULT_DAY,
    folder: str | None = None,
    generator: Generator = DRY_RUN_GENERATOR,
) -> DataFrame:
    """Resume an interrupted daily run; ``reused`` flags recipes recovered from the logs.

    ``folder`` is the root of the target lake, which also stores the cache of new answers.
    """
    dataset = Dataset(spark, data_dir)
    is_live_run = not generator.is_dry_run
    lake = (
        Lake(spark, folder, dataset.companies)
        if folder
        else create_scratch_lake(dataset, keep=is_live_run)
    )
    generator = replace(generator, commit_every=generator.commit_every or COMMIT_EVERY)
    return resume_day(
        dataset, day, lake, AnswerCache(spark, f"{lake.root}/AnswerCache"), generator
    )
