"""Estimate billed tokens from prompt length and forecast the cost of a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
)

from offerchef.dataset import Dataset
from offerchef.keys import COMPANY_DAY_KEY, REQUEST_KEY
from offerchef.operators.joins import lookup_join
from offerchef.operators.replies import deduplicate_replies

_MILLIS_PER_HOUR = 3_600_000


def fit_token_rates(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Fit a linear regression of ``prompt_tokens`` on ``prompt_chars`` for each company.

    The result also includes the sample size, RMSE and mean completion tokens.
    Spark's regression aggregates merge centred moments, so one pass is accurate at any size.
    """
    x = col("prompt_chars")
    y = col("prompt_tokens")
    billed_replies = replies.where((col("outcome") == "ok") & y.isNotNull())
    billed_replies = deduplicate_replies(
        billed_replies, "prompt_tokens", "completion_tokens"
    )
    prompt_lengths = requests.where(x.isNotNull()).select(
        *REQUEST_KEY, "opco", "prompt_chars"
    )
    squared_error = regr_syy(y, x) - regr_slope(y, x) * regr_sxy(y, x)
    return (
        lookup_join(billed_replies, prompt_lengths, on=REQUEST_KEY)
        .groupBy("opco")
        .agg(
            count("*").alias("n_points"),
            regr_intercept(y, x).alias("intercept"),
            regr_slope(y, x).alias("tokens_per_char"),
            sqrt(greatest(squared_error, lit(0.0)) / count("*")).alias("rmse"),
            avg("completion_tokens").alias("tokens_per_answer"),
            (F.min(x) < F.max(x)).alias("has_slope"),
        )
        .where("has_slope")
        .drop("has_slope")
    )


def compute_call_latency(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute each company's mean ``millis_per_request``, summing all attempts, even failures."""
    attempts = deduplicate_replies(
        replies.where(col("latency_ms").isNotNull()), "latency_ms"
    )
    return (
        attempts.groupBy(REQUEST_KEY)
        .agg(F.sum("latency_ms").alias("millis"))
        .join(requests.select(*REQUEST_KEY, "opco"), REQUEST_KEY)
        .groupBy("opco")
        .agg(avg("millis").alias("millis_per_request"))
    )


def forecast_usage(prompt_lengths: DataFrame, rates: DataFrame) -> DataFrame:
    """Forecast tokens and total call time per company and day; null where rates are missing."""
    n_prompts = col("n_prompts")
    prompt_tokens = n_prompts * col("intercept") + col("n_chars") * col(
        "tokens_per_char"
    )
    return (
        prompt_lengths.groupBy(COMPANY_DAY_KEY)
        .agg(count("*").alias("n_prompts"), F.sum("prompt_chars").alias("n_chars"))
        .join(rates, "opco", "left")
        .select(
            *COMPANY_DAY_KEY,
            "n_prompts",
            prompt_tokens.alias("prompt_tokens"),
            (n_prompts * col("tokens_per_answer")).alias("completion_tokens"),
            (n_prompts * col("millis_per_request") / _MILLIS_PER_HOUR).alias(
                "call_hours"
            ),
        )
    )


def prompt_token_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's tokens per prompt character from its billed calls."""
    dataset = Dataset(spark, data_dir)
    return fit_token_rates(dataset.requests, dataset.replies).drop("tokens_per_answer")


def run_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the tokens and call hours needed to serve all customers on each day."""
    dataset = Dataset(spark, data_dir)
    lengths = dataset.prompter.prompt_lengths(dataset.offers, dataset.catalog)
    logs = dataset.requests, dataset.replies
    return forecast_usage(
        lengths,
        fit_token_rates(*logs).join(compute_call_latency(*logs), "opco", "full"),
    )
