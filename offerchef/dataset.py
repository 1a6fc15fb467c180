"""Load the tables in a data directory and prepare them for jobs and reports."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerchef.companies import CompanyRegistry, load_company_registry
from offerchef.functions.dates import parse_day, utc_date
from offerchef.operators.catalog import Catalog
from offerchef.operators.prompts import Prompter
from offerchef.operators.replies import parse_replies
from offerchef.sources.deliveries import Deliveries
from offerchef.sources.tables import SCHEMAS, with_customer_hash

# Default run date for single-day queries.
DEFAULT_DAY = date(2024, 5, 14)


class Dataset:
    """A directory that stores each table as ``NAME.parquet``. Tables are loaded lazily."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        companies: CompanyRegistry | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.companies = companies or load_company_registry(spark)

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def offers(self) -> DataFrame:
        return with_customer_hash(self.table("personal_offers"), self.companies)

    def offers_of(self, day: date | str | None) -> DataFrame:
        """Return the offers for ``day``, or all offers if ``day`` is None."""
        if day is None:
            return self.offers
        return self.offers.where(col("offer_date") == parse_day(day))

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog(
            self.table("articles"), self.table("article_hierarchy"), self.companies
        )

    @cached_property
    def prompter(self) -> Prompter:
        return Prompter.from_table(self.table("opco_settings"))

    def prompts(self, day: date | str | None = None) -> DataFrame:
        """Build each customer's prompt messages for ``day``, or for all days if it is None."""
        return self.prompter.prompts(self.offers_of(day), self.catalog)

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("recipe_requests")

    @cached_property
    def replies(self) -> DataFrame:
        return parse_replies(self.table("model_replies"))

    @cached_property
    def publications(self) -> DataFrame:
        """Past recipes, with ``offer_date`` set to their UTC publication date."""
        return self.table("past_recipes").withColumn(
            "offer_date", utc_date("published_at")
        )

    @cached_property
    def deliveries(self) -> Deliveries:
        return Deliveries(self.table("offer_file_lines"), self.companies)
