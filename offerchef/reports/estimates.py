"""Approximate planning metrics computed from bounded-size sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from offerchef.dataset import Dataset
from offerchef.functions.dates import week_start
from offerchef.keys import COMPANY_DAY_KEY
from offerchef.operators.catalog import Catalog
from offerchef.sources.scratch import new_folder

# 2^14 registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def build_daily_reach_sketches(offers: DataFrame, catalog: Catalog) -> DataFrame:
    """Count matches and build a HyperLogLog sketch of customers per company, department and day."""
    # Hash the customer key to a number because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_hash"), _SKETCH_BITS)
    return (
        catalog.join(offers, catalog.departments())
        .where(col("customer_hash").isNotNull() & col("department").isNotNull())
        .groupBy("department", *COMPANY_DAY_KEY)
        .agg(F.sum("copies").alias("n_rows"), sketch.alias("customers"))
    )


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly estimates, plus all-time totals with a null ``week_start``."""
    department_key = ["opco", "department"]
    week_key = ["opco", "department", "week_start"]
    return (
        sketches.withColumn("week_start", week_start("offer_date"))
        .groupingSets([week_key, department_key], *week_key)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("n_customers"),
        )
    )


def approx_department_reach(
    spark: SparkSession,
    data_dir: str,
    day: date | str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Estimate distinct customers per department and week from stored daily sketches.

    If ``day`` is given, only its offers are read; sketches for other days come from ``folder``.
    """
    dataset = Dataset(spark, data_dir)
    folder = folder or new_folder(spark, "reach-sketches")
    sketches = build_daily_reach_sketches(dataset.offers_of(day), dataset.catalog)
    sketches = sketches.withColumn("made_at", current_timestamp())
    sketches.write.mode("append").parquet(folder)
    stored_sketches = spark.read.schema(sketches.schema).parquet(folder)
    latest_versions = stored_sketches.groupBy("offer_date").agg(
        F.max("made_at").alias("made_at")
    )
    return estimate_weekly_reach(
        stored_sketches.join(latest_versions, ["offer_date", "made_at"], "left_semi")
    )


def approx_prompt_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prompt length quantiles per company and day, to size context windows and rate limits."""
    dataset = Dataset(spark, data_dir)
    probabilities = {"p50_chars": 0.5, "p90_chars": 0.9, "p99_chars": 0.99}
    quantiles = percentile_approx(
        "prompt_chars", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        dataset.prompter.prompt_lengths(dataset.offers, dataset.catalog)
        .groupBy(COMPANY_DAY_KEY)
        .agg(
            count("*").alias("n_prompts"),
            F.max("prompt_chars").alias("max_chars"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )
