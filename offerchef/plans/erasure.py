"""Enforce data retention by erasing the personal data of customers who no longer get offers."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from offerchef.dataset import DEFAULT_DAY, Dataset
from offerchef.functions.dates import parse_day
from offerchef.keys import CUSTOMER_KEY
from offerchef.operators.joins import lookup_join, union_all
from offerchef.session import map_concurrently
from offerchef.sources.revisions import RevisionStore
from offerchef.sources.scratch import stage, working_folder

# Maps each table with personal data to its row count column in the erasure report.
PERSONAL_TABLES = {
    "personal_offers": "n_offers",
    "recipe_requests": "n_requests",
    "model_replies": "n_replies",
    "past_recipes": "n_recipes",
}
_OWNER_KEY = ["owner_hash", "owner_opco"]

log = logging.getLogger(__name__)


class ErasureError(Exception):
    """Raised when the cleaned tables fail validation. The store is left unchanged."""


def with_owner(data: Dataset, table: str, requests: DataFrame) -> DataFrame:
    """Read a table and add its owner key columns. Reply owners are looked up in ``requests``."""
    df = data.table(table)
    if table == "model_replies":
        owners = requests.select("c_id", "run_id", *CUSTOMER_KEY).toDF(
            "r_id", "run_id", *_OWNER_KEY
        )
        return lookup_join(df, owners, on=["r_id", "run_id"], how="left")
    customer_col = (
        data.companies.customer()
        if table == "personal_offers"
        else col("customer_hash")
    )
    return df.withColumns(dict(zip(_OWNER_KEY, [customer_col, col("opco")])))


def lapsed_customers(data: Dataset, cut_off: date) -> DataFrame:
    """Return customers with no offers on or after ``cut_off``, with their row counts per table."""
    customer_dfs = [
        with_owner(data, table, data.requests).select(
            col("owner_opco").alias("opco"),
            col("owner_hash").alias("customer_hash"),
            lit(True).alias(count_col),
            *["offer_date"] * (table == "personal_offers"),
        )
        for table, count_col in PERSONAL_TABLES.items()
    ]
    count_exprs = [
        count(count_col).alias(count_col) for count_col in PERSONAL_TABLES.values()
    ]
    return (
        union_all(customer_dfs)
        .where(col("customer_hash").isNotNull())
        .groupBy("opco", "customer_hash")
        .agg(F.max("offer_date").alias("last_offer_date"), *count_exprs)
        .where(col("last_offer_date").isNull() | (col("last_offer_date") < cut_off))
    )


@dataclass(frozen=True)
class PersonalData:
    """Versioned copies of the ``PERSONAL_TABLES``, committed atomically as one folder per revision.

    This keeps requests and their replies consistent even if a run is interrupted.
    """

    revisions: RevisionStore

    @classmethod
    def copied_from(cls, source: Dataset, folder: str) -> "PersonalData":
        """Open the store in ``folder``, initializing it from ``source`` if it is new."""
        store = cls(RevisionStore(source.spark, folder))

        def copy_tables(target_dir: str) -> None:
            def write_table(table: str) -> None:
                source.table(table).write.parquet(f"{target_dir}/{table}.parquet")

            map_concurrently(source.spark, write_table, PERSONAL_TABLES)

        if store.revisions.last() < 0:
            store.revisions.commit(0, 0, copy_tables)
        return store

    @property
    def current(self) -> Dataset:
        return Dataset(self.revisions.spark, self.revisions.live()[-1].folder)

    def erase(self, cut_off: date) -> DataFrame:
        """Erase the ``lapsed_customers``, and return them.

        The superseded revision is deleted if this run created it. A revision from an earlier run
        is logged in a warning, and must be deleted by its owner to complete the erasure.
        """
        before = self.current
        lapsed = stage(lapsed_customers(before, cut_off), "lapsed-customers")

        def write_cleaned(folder: str) -> None:
            after = Dataset(before.spark, folder)
            map_concurrently(
                before.spark,
                lambda t: _clean(t, before, after, lapsed),
                PERSONAL_TABLES,
            )

        if not lapsed.isEmpty():
            self.revisions.commit(0, self.revisions.last() + 1, write_cleaned)
        for folder in self.revisions.expire():
            log.warning(
                "%s is no longer read but may hold erased rows; remove it", folder
            )
        return lapsed


def _clean(table: str, before: Dataset, after: Dataset, lapsed: DataFrame) -> None:
    """Write a table without the rows of lapsed customers, then read it back and validate it."""
    lapsed_keys = lapsed.select(*CUSTOMER_KEY, lit(True)).toDF(*_OWNER_KEY, "is_lapsed")

    def flag_lapsed_rows(data: Dataset) -> DataFrame:
        return lookup_join(
            with_owner(data, table, before.requests),
            lapsed_keys,
            on=_OWNER_KEY,
            how="left",
        )

    source_df = before.table(table)
    retained_df = flag_lapsed_rows(before).where(col("is_lapsed").isNull())
    retained_df.select(source_df.columns).write.parquet(after.path(table))

    n_retained, n_lapsed_remaining = (
        flag_lapsed_rows(after).agg(count("*"), count("is_lapsed")).first()
    )
    n_erased = lapsed.agg(zeroifnull(F.sum(PERSONAL_TABLES[table]))).first()[0]
    if n_lapsed_remaining or n_retained + n_erased != source_df.count():
        raise ErasureError(
            f"{table}: {n_retained} kept, {n_erased} erased, {n_lapsed_remaining} left over"
        )


def erase_lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    day: date | str = DEFAULT_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Erase customers with no offers on or after ``day`` from copies of the tables."""
    folder = folder or working_folder(spark, "personal-data")
    return PersonalData.copied_from(Dataset(spark, data_dir), folder).erase(
        parse_day(day)
    )
