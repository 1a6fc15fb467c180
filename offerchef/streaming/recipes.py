"""Incremental updates to the recipe table from streaming offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    greatest,
    struct,
    when,
    xxhash64,
)

from offerchef.dataset import Dataset
from offerchef.keys import CUSTOMER_KEY, CUSTOMER_DAY_KEY
from offerchef.operators.catalog import Catalog
from offerchef.operators.generation import (
    DRY_RUN_GENERATOR,
    Generator,
    is_retryable_error,
)
from offerchef.operators.joins import join_null_safe, filter_to_batch_keys, union_all
from offerchef.operators.prompts import Prompter
from offerchef.session import run_concurrently
from offerchef.sources.keyed_table import KeyedTable
from offerchef.sources.revisions import hash_bucket
from offerchef.sources.scratch import cached, new_folder, staged
from offerchef.streaming.day_log import DayLog
from offerchef.streaming.job import StreamJob
from offerchef.streaming.source import replay

_CUSTOMER_DAY_SCHEMA = "opco string, customer_hash string, offer_date date"


class RecipePublishing(StreamJob):
    """Upserts a recipe for each customer's latest offer date whenever that date gets new offers.

    Offers for a superseded date trigger no model call. If a call fails, the previous recipe is kept
    and every later batch retries, unless the prompt itself caused the error.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Catalog,
        prompter: Prompter,
        generator: Generator,
    ) -> None:
        super().__init__(spark, folder)
        self.catalog = catalog
        self.prompter = prompter
        self.generator = generator
        offer_schema = f"{_CUSTOMER_DAY_SCHEMA}, material_number string"
        recipe_schema = (
            f"{_CUSTOMER_DAY_SCHEMA}, recipe string, recipe_date date, error string"
        )
        self.offers = DayLog(spark, f"{folder}/offers", offer_schema, CUSTOMER_DAY_KEY)
        self.recipes = KeyedTable(
            spark, f"{folder}/recipes", recipe_schema, CUSTOMER_KEY
        )

    def transform(self, offers: DataFrame) -> DataFrame:
        return self.prompter.served(offers).select(*CUSTOMER_DAY_KEY, "material_number")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.recipes.last_revision() >= batch_id:
            return
        # Run this pass first: until the batch is cached, concurrent jobs would each read its files.
        affected_keys = union_all(
            [
                batch_df.select(CUSTOMER_KEY),
                self.recipes.keys_ever(is_retryable_error()),
            ]
        )
        n_customers, buckets = affected_keys.agg(
            approx_count_distinct(xxhash64(*CUSTOMER_KEY)),
            collect_set(hash_bucket(CUSTOMER_KEY)),
        ).first()
        existing_df = filter_to_batch_keys(
            self.recipes.read(buckets), affected_keys, CUSTOMER_KEY, n_customers
        )
        with staged(self._due(batch_df, existing_df), "due-customers") as pending_df:
            previous_offers, _ = run_concurrently(
                self.spark,
                lambda: self.offers.related(pending_df, before=batch_id).drop(
                    "revision"
                ),
                lambda: self.offers.append(batch_df, batch_id),
            )
            new_offers = filter_to_batch_keys(
                batch_df, pending_df, CUSTOMER_DAY_KEY, n_customers
            )
            # Building article lists takes several passes. Cache to avoid rescanning the offer log.
            with cached(union_all([new_offers, previous_offers])) as offers:
                self.recipes.upsert(self._answered(pending_df, offers), batch_id)

    def read(self) -> DataFrame:
        """Return customers who have a recipe, with the ``offer_date`` it was generated for."""
        published_df = self.recipes.read().where(col("recipe").isNotNull())
        offer_date = col("recipe_date").alias("offer_date")
        return published_df.select("opco", "customer_hash", offer_date, "recipe")

    def failures(self) -> DataFrame:
        """Return customers whose latest call failed, with its ``offer_date`` and ``error``."""
        failed_df = self.recipes.read().where(col("error").isNotNull())
        return failed_df.select("opco", "customer_hash", "offer_date", "error")

    def _answered(self, pending_df: DataFrame, offers: DataFrame) -> DataFrame:
        """Generate a recipe row per pending customer, keeping the previous recipe on failure."""
        prompts = self.prompter.prompts(offers, self.catalog)
        replies = self.generator.calls(
            join_null_safe(prompts, pending_df, CUSTOMER_DAY_KEY)
        )
        new_recipe = struct("recipe", col("offer_date").alias("recipe_date"))
        resolved_recipe = when(col("error").isNull(), new_recipe).otherwise(col("old"))
        return replies.withColumn("kept", resolved_recipe).select(
            *CUSTOMER_DAY_KEY, "kept.*", "error"
        )

    def _due(self, batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return customers whose latest date has new offers or needs a retry.

        The ``old`` column holds their previous recipe.
        """
        state_df = existing_df.select(
            *CUSTOMER_KEY,
            when(is_retryable_error(), col("offer_date")).alias("offer_date"),
            col("offer_date").alias("newest_known"),
            struct("recipe", "recipe_date").alias("old"),
        )
        latest_batch_dates = batch_df.groupBy(CUSTOMER_KEY).agg(
            F.max("offer_date").alias("offer_date")
        )
        return (
            union_all([latest_batch_dates, state_df])
            .groupBy(CUSTOMER_KEY)
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("offer_date", "newest_known", "old")
                ]
            )
            .where(col("offer_date") == greatest("offer_date", "newest_known"))
            .drop("newest_known")
        )


def stream_recipe_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the offers in dry-run mode and return each customer's recipe for their latest date."""
    dataset = Dataset(spark, data_dir)
    folder = new_folder(spark, "recipe-publishing")
    job = RecipePublishing(
        spark, folder, dataset.catalog, dataset.prompter, DRY_RUN_GENERATOR
    )
    return job.catch_up(replay(dataset, "personal_offers"))
