"""Streaming enrichment, deduplication and sessionization of offers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, unix_micros

from offerchef.dataset import Dataset
from offerchef.keys import ALLOCATION_KEY, COMPANY_DAY_KEY, CUSTOMER_DAY_KEY
from offerchef.operators.catalog import Catalog
from offerchef.operators.joins import union_all, subtract_distinct
from offerchef.session import run_concurrently
from offerchef.sources.scratch import new_folder
from offerchef.sources.tables import ALLOCATION_SCHEMA
from offerchef.streaming.day_log import DayLog, last_written
from offerchef.streaming.job import StreamJob
from offerchef.streaming.source import replay

BURST_GAP_MINUTES = 30


class OfferEnrichment(StreamJob):
    """Adds department, name and food flag to offers, and quarantines unmatched offers."""

    def __init__(self, spark: SparkSession, folder: str, catalog: Catalog) -> None:
        super().__init__(spark, folder)
        offer_schema = f"{ALLOCATION_SCHEMA}, received_at timestamp"
        enriched_schema = (
            f"{offer_schema}, department string, article_ft string, is_food boolean"
        )
        self.catalog = catalog
        self.matches = DayLog(
            spark, f"{folder}/matches", enriched_schema, CUSTOMER_DAY_KEY
        )
        self.quarantine = DayLog(
            spark, f"{folder}/quarantine", offer_schema, CUSTOMER_DAY_KEY
        )

    def transform(self, offers: DataFrame) -> DataFrame:
        return offers.select(*ALLOCATION_KEY, "received_at")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.catalog.sorted_out(batch_df) as (matched_df, unmatched_df):
            run_concurrently(
                self.spark,
                lambda: self.matches.append(matched_df.drop("is_listed"), batch_id),
                lambda: self.quarantine.append(unmatched_df, batch_id),
            )

    def read(self) -> DataFrame:
        return self.matches.read().select(
            *COMPANY_DAY_KEY,
            "received_at",
            "promotion_header_id",
            "customer_hash",
            "material_number",
            "department",
            "article_ft",
            "is_food",
        )


class OfferDeduplication(StreamJob):
    """Deduplicates allocations with no lateness limit, using the output table as state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.allocations = DayLog(
            spark, f"{folder}/allocations", ALLOCATION_SCHEMA, CUSTOMER_DAY_KEY
        )

    def transform(self, offers: DataFrame) -> DataFrame:
        return offers.select(ALLOCATION_KEY)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = self.allocations.related(batch_df, before=batch_id)
        self.allocations.append(subtract_distinct(batch_df, history_df), batch_id)

    def read(self) -> DataFrame:
        return self.allocations.read().select(ALLOCATION_KEY)


class OfferBursts(StreamJob):
    """Sessionizes offers into bursts per customer and day. A late offer can merge two bursts."""

    def __init__(
        self, spark: SparkSession, folder: str, gap_minutes: int = BURST_GAP_MINUTES
    ) -> None:
        super().__init__(spark, folder)
        schema = (
            "opco string, offer_date date, customer_hash string,"
            " first_at timestamp, last_at timestamp, n_offers bigint"
        )
        self.gap_micros = gap_minutes * 60_000_000
        keep_latest = partial(last_written, key=CUSTOMER_DAY_KEY)
        self.bursts = DayLog(
            spark, f"{folder}/bursts", schema, CUSTOMER_DAY_KEY, fold=keep_latest
        )

    def transform(self, offers: DataFrame) -> DataFrame:
        return offers.where(col("customer_hash").isNotNull()).select(
            *CUSTOMER_DAY_KEY, "received_at"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Offers in the same gap-sized time slot always belong to one burst. Pre-aggregating limits
        # the window input to one row per customer and slot, even for hot keys.
        slot = floor(unix_micros("received_at") / self.gap_micros).alias("slot")
        partial_bursts = batch_df.groupBy(*CUSTOMER_DAY_KEY, slot).agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("n_offers"),
        )
        history_df = self.bursts.related(batch_df, before=batch_id)
        existing_bursts = last_written(history_df, CUSTOMER_DAY_KEY)
        self.bursts.append(
            self._merge(union_all([existing_bursts, partial_bursts])), batch_id
        )

    def read(self) -> DataFrame:
        bursts = last_written(self.bursts.read(), CUSTOMER_DAY_KEY)
        return bursts.select(
            *COMPANY_DAY_KEY, "customer_hash", "first_at", "last_at", "n_offers"
        )

    def _merge(self, partial_bursts: DataFrame) -> DataFrame:
        window = Window.partitionBy(CUSTOMER_DAY_KEY).orderBy("first_at")
        previous_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = unix_micros("first_at") - unix_micros(previous_end)
        return (
            partial_bursts.withColumn("starts", gap > self.gap_micros)
            .withColumn("burst", count_if("starts").over(window))
            .groupBy(*CUSTOMER_DAY_KEY, "burst")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("n_offers").alias("n_offers"),
            )
            .drop("burst")
        )


def stream_offer_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the offers and return them enriched with department, name and food flag."""
    dataset = Dataset(spark, data_dir)
    job = OfferEnrichment(spark, new_folder(spark, "offer-naming"), dataset.catalog)
    return job.catch_up(replay(dataset, "personal_offers"))


def stream_offer_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the offers and deduplicate allocations so resent rows do not repeat article names."""
    job = OfferDeduplication(spark, new_folder(spark, "offer-dedup"))
    return job.catch_up(replay(Dataset(spark, data_dir), "personal_offers"))


def stream_offer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the offers and return their bursts. A recipe can be requested after each burst."""
    job = OfferBursts(spark, new_folder(spark, "offer-bursts"))
    return job.catch_up(replay(Dataset(spark, data_dir), "personal_offers"))
