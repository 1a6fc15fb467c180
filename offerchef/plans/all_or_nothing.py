"""Atomically replace a company's current recipes, only after a fully successful run."""

import logging
from dataclasses import dataclass
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from offerchef.dataset import DEFAULT_DAY, Dataset
from offerchef.functions.dates import parse_day
from offerchef.models.stand_in import PartialOutageStubModel
from offerchef.operators.answer_cache import generate_with_cache
from offerchef.operators.generation import DRY_RUN_GENERATOR, Generator
from offerchef.operators.joins import union_all
from offerchef.plans.daily import ALL_RECIPES_SCHEMA, quarantine_failed_calls
from offerchef.plans.inputs import create_scratch_lake
from offerchef.session import map_concurrently
from offerchef.sources.lake import Lake
from offerchef.sources.literals import create_literal_df
from offerchef.sources.publish import (
    RECIPE_SCHEMA,
    with_run_timestamp,
    standing_recipes,
)

# If the caller supplies no generator, the job simulates an outage for one company.
_SIMULATED_OUTAGE_GENERATORS = {"GR": Generator(PartialOutageStubModel())}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AtomicPublisher:
    """Publishes a company's table atomically: readers see either all old rows or all new rows."""

    data: Dataset
    lake: Lake

    def run(
        self, opco: str, day: date, run_time: datetime, generator: Generator
    ) -> bool:
        """Generate the day's recipes and return whether the table was replaced.

        The table is replaced only if the day has customers and all of them get a recipe. Failed
        calls are written to the day's failure table. Successful answers are cached, so the next
        run retries only the failures.
        """
        table = standing_recipes(self.lake, opco)
        if table.last_revision() < 0:
            table.replace(self._last_publication(opco))

        offers = self.data.offers_of(day).where(col("opco") == opco)
        prompts = self.data.prompter.prompts(offers, self.data.catalog)
        answers = with_run_timestamp(
            generate_with_cache(prompts, generator, self.lake.answer_path(opco, day)),
            run_time,
        )
        recipes, n_failed = quarantine_failed_calls(
            answers, self.lake.failure_path(opco, day)
        )
        if n_failed or recipes.isEmpty():
            log.warning(
                "The run of %s for %s is not complete; the old table stays", day, opco
            )
            return False
        table.replace(recipes.select(RECIPE_SCHEMA.names))
        return True

    def read(self, opco: str) -> DataFrame:
        return standing_recipes(self.lake, opco).read().select(RECIPE_SCHEMA.names)

    def _last_publication(self, opco: str) -> DataFrame:
        opco_recipes = self.data.table("past_recipes").where(col("opco") == opco)
        published_micros = unix_micros("published_at")
        latest = opco_recipes.where(
            published_micros
            == lit(opco_recipes.agg(F.max(published_micros)).first()[0])
        )
        return latest.withColumnRenamed("published_at", "timestamp").select(
            RECIPE_SCHEMA.names
        )


def publish_all_or_nothing(
    spark: SparkSession,
    data_dir: str,
    day: date | str = DEFAULT_DAY,
    run_time: datetime | None = None,
    folder: str | None = None,
    generator: Generator | None = None,
) -> DataFrame:
    """Run one day for every company and return their tables with a ``replaced`` flag.

    A missing table is initialized from the company's latest publication. ``run_time`` defaults
    to noon UTC on ``day``.
    """
    data, day = Dataset(spark, data_dir), parse_day(day)
    run_time = run_time or datetime.combine(day, time(12), timezone.utc)
    publisher = AtomicPublisher(
        data, create_scratch_lake(data, folder, keep=generator is not None)
    )

    def run_opco(opco: str) -> DataFrame:
        opco_generator = generator or _SIMULATED_OUTAGE_GENERATORS.get(
            opco, DRY_RUN_GENERATOR
        )
        replaced = lit(publisher.run(opco, day, run_time, opco_generator)).alias(
            "replaced"
        )
        return publisher.read(opco).select(lit(opco).alias("opco"), "*", replaced)

    max_workers = 1 if generator and generator.max_in_flight else None
    empty_df = create_literal_df(spark, [], f"{ALL_RECIPES_SCHEMA}, replaced boolean")
    return union_all(
        map_concurrently(spark, run_opco, data.prompter.opcos, max_workers)
        or [empty_df]
    )
