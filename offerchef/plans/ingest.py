"""Ingest delivered offer files: audit and load them, and merge late-arriving files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from offerchef.dataset import Dataset
from offerchef.keys import ALLOCATION_KEY, COMPANY_DAY_KEY, CUSTOMER_DAY_KEY
from offerchef.operators.catalog import Catalog
from offerchef.operators.generation import (
    DRY_RUN_GENERATOR,
    Generator,
    is_retryable_error,
)
from offerchef.operators.joins import (
    join_null_safe,
    lookup_join,
    union_all,
    subtract_distinct,
)
from offerchef.operators.prompts import Prompter
from offerchef.session import run_concurrently
from offerchef.sources.dated import collect_distinct_days, partitioned_writer
from offerchef.sources.deliveries import Deliveries
from offerchef.sources.files import read_or_empty
from offerchef.sources.keyed_table import KeyedTable
from offerchef.sources.scratch import new_folder, stage
from offerchef.sources.tables import ALLOCATION_SCHEMA


def offer_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivered file before a run, checking its path, header and malformed lines."""
    return Dataset(spark, data_dir).deliveries.audit()


def offer_files_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that cannot be loaded, with rejection reasons so senders can fix them."""
    return Dataset(spark, data_dir).deliveries.quarantine()


def load_deliveries(deliveries: Deliveries, folder: str) -> DataFrame:
    """Write offers to ``folder/offers``, partitioned by company and day, and return them.

    Rejected lines are written to ``folder/quarantine``.
    """
    offers = deliveries.offers()
    run_concurrently(
        offers.sparkSession,
        lambda: partitioned_writer(offers, COMPANY_DAY_KEY).parquet(f"{folder}/offers"),
        lambda: deliveries.quarantine().write.parquet(f"{folder}/quarantine"),
    )
    stored = offers.sparkSession.read.schema(offers.schema).parquet(f"{folder}/offers")
    return stored.select(offers.columns)


def offer_files_read(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load all delivered files into one offers table, mapping columns by header."""
    deliveries = Dataset(spark, data_dir).deliveries
    return load_deliveries(deliveries, folder or new_folder(spark, "deliveries"))


@dataclass(frozen=True)
class OfferStore:
    """Stores offers by company and day, recipes regenerated for late offers, and rejected lines."""

    spark: SparkSession
    folder: str

    @property
    def redone_recipes(self) -> KeyedTable:
        schema = "opco string, offer_date date, customer_hash string, recipe string, error string"
        return KeyedTable(
            self.spark, f"{self.folder}/redone_recipes", schema, CUSTOMER_DAY_KEY
        )

    @property
    def quarantine(self) -> KeyedTable:
        schema = "file_path string, line_no bigint, line_text string, reason string"
        return KeyedTable(
            self.spark, f"{self.folder}/quarantine", schema, ["line_no", "file_path"]
        )

    def offers(self) -> DataFrame:
        stored = read_or_empty(self.spark, f"{self.folder}/offers", ALLOCATION_SCHEMA)
        return stored.select(ALLOCATION_KEY)

    def append(self, offers: DataFrame) -> None:
        writer = partitioned_writer(offers.select(ALLOCATION_KEY), COMPANY_DAY_KEY)
        writer.mode("append").parquet(f"{self.folder}/offers")

    def merge(
        self,
        deliveries: Deliveries,
        catalog: Catalog,
        prompter: Prompter,
        generator: Generator,
    ) -> DataFrame:
        """Insert new allocations from the deliveries and regenerate the affected recipes.

        Only partitions for the delivered days are read. Offers are written last, so after an
        interruption the allocations still count as new and no recipe is left stale. A customer
        whose call fails keeps any existing recipe and is handled by ``retry``.
        """
        delivered, _ = run_concurrently(
            self.spark,
            lambda: stage(deliveries.offers().select(ALLOCATION_KEY), "delivered"),
            lambda: self.quarantine.upsert(deliveries.quarantine()),
        )
        stored = self.offers().where(
            col("offer_date").isin(collect_distinct_days(delivered))
        )
        merged = stage(_merge_offers(stored, delivered), "merged-offers")
        inserts = merged.where("is_new")

        insert_counts = inserts.groupBy(CUSTOMER_DAY_KEY).agg(
            count("*").alias("n_inserted")
        )
        requests = join_null_safe(
            prompter.prompts(merged, catalog), insert_counts, CUSTOMER_DAY_KEY
        )
        answers = generator.generate(requests)
        self._record(answers)
        self.append(inserts)
        return answers.select(*COMPANY_DAY_KEY, "customer_hash", "n_inserted", "recipe")

    def retry(self, catalog: Catalog, prompter: Prompter, generator: Generator) -> None:
        """Regenerate only the recipes that failed with a retryable error in earlier merges."""
        pending = (
            self.redone_recipes.read()
            .where(is_retryable_error())
            .select(CUSTOMER_DAY_KEY)
        )
        if days := collect_distinct_days(pending):
            stored = self.offers().where(col("offer_date").isin(days))
            offers = lookup_join(
                stored, pending, on=CUSTOMER_DAY_KEY, how="left_semi", null_safe=True
            )
            self._record(generator.generate(prompter.prompts(offers, catalog)))

    def _record(self, answers: DataFrame) -> None:
        existing = self.redone_recipes.read().select(
            *CUSTOMER_DAY_KEY, col("recipe").alias("old_recipe")
        )
        existing = existing.where(
            col("offer_date").isin(
                collect_distinct_days(answers.where("error IS NOT NULL"))
            )
        )
        recipe = coalesce("recipe", "old_recipe").alias("recipe")
        merged = join_null_safe(answers, existing, CUSTOMER_DAY_KEY, "left")
        self.redone_recipes.upsert(merged.select(*CUSTOMER_DAY_KEY, recipe, "error"))


def _merge_offers(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Union stored offers for the delivered customers and days with deduplicated new allocations."""
    customer_days = delivered.select(CUSTOMER_DAY_KEY).distinct()
    existing = lookup_join(
        stored, customer_days, on=CUSTOMER_DAY_KEY, how="left_semi", null_safe=True
    )
    return union_all(
        [
            existing,
            subtract_distinct(delivered, existing).withColumn("is_new", lit(True)),
        ]
    )


def merge_late_files(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    generator: Generator = DRY_RUN_GENERATOR,
) -> DataFrame:
    """Merge the delivered files into a copy of the offers and regenerate the affected recipes."""
    data = Dataset(spark, data_dir)
    store = OfferStore(spark, folder or new_folder(spark, "offer-store"))
    if store.offers().isEmpty():
        store.append(data.offers)
    store.retry(data.catalog, data.prompter, generator)
    return store.merge(data.deliveries, data.catalog, data.prompter, generator)
