"""Backfill recipes for multiple days into a date-partitioned table."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count_if, lit

from offerchef.dataset import Dataset
from offerchef.keys import COMPANY_DAY_KEY, CUSTOMER_DAY_KEY
from offerchef.operators.answer_cache import generate_with_cache
from offerchef.operators.generation import (
    DRY_RUN_GENERATOR,
    Generator,
    is_retryable_error,
)
from offerchef.operators.joins import join_null_safe
from offerchef.operators.lists import build_article_lists
from offerchef.plans.daily import quarantine_failed_calls
from offerchef.sources.dated import collect_distinct_days, replace_partitions
from offerchef.sources.files import read_or_empty
from offerchef.sources.keyed_table import KeyedTable
from offerchef.sources.scratch import new_folder, stage

_SCHEMA = (
    "opco string, offer_date date, customer_hash string, n_items bigint, recipe string"
)
_COLUMNS = [*COMPANY_DAY_KEY, "customer_hash", "n_items", "recipe"]


@dataclass(frozen=True)
class Backfill:
    """Maintains ``folder/recipes``, partitioned by company and day, and a ledger of finished days.

    A day is written only once every call has succeeded or been rejected because of its prompt.
    Until then its existing rows are unchanged, and the next run retries only the failures. A
    customer whose prompt is rejected keeps any existing recipe. Every failed call is recorded in
    ``folder/failures``.

    A day is marked finished only after it is written, so a partially written day is reprocessed.
    """

    data: Dataset
    folder: str
    generator: Generator

    def run(self, days_per_commit: int = 31) -> DataFrame:
        """Backfill unfinished days and return the table. An interruption loses at most one batch."""
        # The ledger has one row per company and day, which makes it safe to broadcast.
        pending = self.data.prompter.served(self.data.offers).join(
            broadcast(self.finished_days()), COMPANY_DAY_KEY, "left_anti"
        )
        days = collect_distinct_days(pending)
        for start in range(0, len(days), days_per_commit):
            batch_days = days[start : start + days_per_commit]
            self._generate(
                pending.where(col("offer_date").between(batch_days[0], batch_days[-1]))
            )
        return self.read()

    def redo(self, opco: str, day: date | str) -> DataFrame:
        """Reprocess one company and day, e.g. after late-arriving offers, and return the table."""
        self.data.prompter.check(opco)
        offers = self.data.offers_of(day).where(col("opco") == opco)
        unfinished_days = offers.select(
            *COMPANY_DAY_KEY, lit(False).alias("is_finished")
        ).distinct()
        self._ledger.upsert(unfinished_days)
        self._generate(offers)
        return self.read()

    def read(self) -> DataFrame:
        return read_or_empty(self.data.spark, f"{self.folder}/recipes", _SCHEMA).select(
            _COLUMNS
        )

    def finished_days(self) -> DataFrame:
        return self._ledger.read().where("is_finished").select(COMPANY_DAY_KEY)

    @property
    def _ledger(self) -> KeyedTable:
        schema = "opco string, offer_date date, is_finished boolean"
        return KeyedTable(
            self.data.spark, f"{self.folder}/ledger", schema, COMPANY_DAY_KEY
        )

    def _generate(self, offers: DataFrame) -> None:
        article_lists = build_article_lists(offers, self.data.catalog).drop("n_unnamed")
        requests = self.data.prompter.render(article_lists)
        answers = generate_with_cache(
            requests, self.generator, f"{self.folder}/answers"
        )
        _, n_failed = quarantine_failed_calls(answers, f"{self.folder}/failures")

        day_status = answers.groupBy(COMPANY_DAY_KEY).agg(
            (count_if(is_retryable_error()) == 0).alias("is_finished")
        )
        recipes = (
            self._settled(answers, day_status.where("is_finished"))
            if n_failed
            else answers
        )
        replace_partitions(
            recipes.select(_COLUMNS), f"{self.folder}/recipes", COMPANY_DAY_KEY
        )
        self._ledger.upsert(day_status)

    def _settled(self, answers: DataFrame, days: DataFrame) -> DataFrame:
        """Return the answers for ``days``, filling null recipes from the existing table."""
        existing = self.read().where(
            col("offer_date").isin(collect_distinct_days(days))
        )
        existing = existing.select(*CUSTOMER_DAY_KEY, col("recipe").alias("old_recipe"))
        answers = answers.join(broadcast(days), COMPANY_DAY_KEY, "left_semi")
        merged = join_null_safe(answers, existing, CUSTOMER_DAY_KEY, "left")
        return stage(
            merged.withColumn("recipe", coalesce("recipe", "old_recipe")), "settled"
        )


def recipe_backfill(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    generator: Generator = DRY_RUN_GENERATOR,
) -> DataFrame:
    """Backfill all unfinished days for every company into a date-partitioned recipe table."""
    folder = folder or new_folder(spark, "backfill")
    return Backfill(Dataset(spark, data_dir), folder, generator).run()
