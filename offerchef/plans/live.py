"""Run the daily job against a hosted chat model configured in the Spark session."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offerchef.dataset import DEFAULT_DAY, Dataset
from offerchef.models.hosted import HostedChatModel
from offerchef.models.stand_in import StubModel
from offerchef.operators.generation import COMMIT_EVERY, DRY_RUN_GENERATOR, Generator
from offerchef.plans.daily import DailyJob, build_dry_run_job
from offerchef.sources.lake import Lake

MODEL_CONF_PREFIX = "spark.offerchef.model"

log = logging.getLogger(__name__)


def build_hosted_generator(spark: SparkSession) -> Generator | None:
    """Build a generator from ``spark.offerchef.model.*``, or return None if ``url`` is not set."""

    def get_model_conf(name: str, default: str | None = None) -> str | None:
        return spark.conf.get(f"{MODEL_CONF_PREFIX}.{name}", default)

    if not get_model_conf("url"):
        return None
    model = HostedChatModel(
        get_model_conf("url"),
        get_model_conf("name"),
        key_variable=get_model_conf("keyVariable", HostedChatModel.key_variable),
        key_header=get_model_conf("keyHeader", HostedChatModel.key_header),
    )
    return Generator(
        model,
        max_attempts=int(get_model_conf("maxAttempts", "5")),
        max_in_flight=int(get_model_conf("maxInFlight", "64")),
        calls_per_task=int(get_model_conf("callsPerTask", "8")),
        commit_every=int(get_model_conf("commitEvery", str(COMMIT_EVERY))),
    )


def recipe_job_live_model(
    spark: SparkSession,
    data_dir: str,
    day: date | str = DEFAULT_DAY,
    folder: str | None = None,
    generator: Generator | None = None,
) -> DataFrame:
    """Run the daily job for every company using the configured hosted model.

    If ``folder`` is given, the job reads from and publishes to that lake, and a real model is
    required. Otherwise it does a dry run of the stored day in a scratch lake, falling back to stub
    responses if no model is configured. The ``model`` column identifies the model that was used.
    """
    dataset = Dataset(spark, data_dir)
    generator = generator or build_hosted_generator(spark) or DRY_RUN_GENERATOR
    if isinstance(generator.model, StubModel):
        if folder:
            raise ValueError(
                f"Digests must not be published in {folder}: set {MODEL_CONF_PREFIX}.url"
            )
        log.warning(
            "%s.url is not set: these are stand-in answers, not recipes",
            MODEL_CONF_PREFIX,
        )
    if folder:
        job = DailyJob(
            Lake(spark, folder, dataset.companies), dataset.prompter, generator
        )
    else:
        job = build_dry_run_job(dataset, dataset.prompter.opcos, day, generator)
    return job.run_all(day).withColumn("model", lit(generator.model.label))
