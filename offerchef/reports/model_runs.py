"""Reports on model runs, built from the request and reply logs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    min_by,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from offerchef.dataset import Dataset
from offerchef.functions.dates import utc_date
from offerchef.keys import COMPANY_DAY_KEY, CUSTOMER_DAY_KEY, REQUEST_KEY
from offerchef.operators.joins import lookup_join
from offerchef.operators.ordering import with_preceding_sum
from offerchef.operators.replies import deduplicate_replies, count_replies_per_request


def find_unserved_customers(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Find customer-days whose requests have no usable reply in any run."""
    return (
        requests.join(count_replies_per_request(replies), REQUEST_KEY, "left")
        .groupBy(CUSTOMER_DAY_KEY)
        .agg(
            count("*").alias("n_requests"),
            F.sum(zeroifnull("n_replies")).alias("n_replies"),
            F.sum(zeroifnull("n_usable")).alias("n_usable"),
            F.max("sent_at").alias("last_sent_at"),
            F.max("last_reply")["outcome"].alias("last_outcome"),
        )
        .where(col("n_usable") == 0)
        .select(
            *COMPANY_DAY_KEY,
            "customer_hash",
            "n_requests",
            "n_replies",
            "last_sent_at",
            "last_outcome",
        )
    )


def reconcile_runs(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Count each run's requests by reply status, along with orphaned replies that match no request."""
    was_sent = col("sent_at").isNotNull()
    n_usable = col("n_usable")
    is_one_to_one = (
        (col("n_answered") == col("n_requests"))
        & (col("n_ambiguous") == 0)
        & (col("n_orphans") == 0)
    )
    return (
        requests.join(count_replies_per_request(replies), REQUEST_KEY, "full")
        .groupBy("run_id")
        .agg(
            count_if(was_sent).alias("n_requests"),
            count_if(was_sent & (n_usable > 0)).alias("n_answered"),
            count_if(was_sent & (n_usable == 0)).alias("n_failed"),
            count_if(n_usable.isNull()).alias("n_silent"),
            count_if(was_sent & (n_usable > 1)).alias("n_ambiguous"),
            F.sum(when(was_sent, 0).otherwise(col("n_replies"))).alias("n_orphans"),
        )
        .withColumn("one_to_one", is_one_to_one)
    )


def compute_daily_usage(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute call counts, token usage and exact latency percentiles per company and UTC day.

    The percentiles come from a histogram with one row per millisecond value, so the window does not
    grow with the number of calls.
    """
    day_key = ["opco", "call_date"]
    token_cols = ["prompt_tokens", "completion_tokens"]
    replies = deduplicate_replies(
        replies, "replied_at", "outcome", "latency_ms", *token_cols
    )
    histogram = (
        lookup_join(
            replies, requests.select(*REQUEST_KEY, "opco"), on=REQUEST_KEY, how="left"
        )
        .groupBy("latency_ms", "opco", utc_date("replied_at").alias("call_date"))
        .agg(
            count("*").alias("n_calls"),
            count_if(col("outcome") == "ok").alias("n_ok"),
            count("latency_ms").alias("n_timed"),
            *[F.sum(zeroifnull(name)).alias(name) for name in token_cols],
        )
    )
    day_window = Window.partitionBy(day_key)
    ranked = histogram.withColumns(
        {
            "rank": F.sum("n_timed").over(day_window.orderBy("latency_ms")),
            "last_rank": F.sum("n_timed").over(day_window),
        }
    )

    def latency_percentile(percent: int) -> Column:
        reaches_percentile = col("rank") * 100 >= col("last_rank") * percent
        return F.min(when(reaches_percentile, col("latency_ms"))).alias(
            f"p{percent}_latency_ms"
        )

    totals = [F.sum(name).alias(name) for name in ("n_calls", "n_ok", *token_cols)]
    return ranked.groupBy(day_key).agg(
        *totals, latency_percentile(50), latency_percentile(95)
    )


def compute_call_concurrency(replies: DataFrame) -> DataFrame:
    """Compute each run's peak and mean call concurrency, and when the peak was first reached.

    A call is in flight for the ``latency_ms`` before its reply. A running sum over start and end
    events (a sweep line) gives the concurrency at every instant without a self-join.
    """
    latency_micros = col("latency_ms").cast("long") * 1000
    end_micros = unix_micros("replied_at")
    call_events = stack(
        lit(2), end_micros - latency_micros, lit(1), latency_micros, end_micros, lit(-1)
    )
    deltas = (
        deduplicate_replies(
            replies.where(latency_micros > 0), "replied_at", "latency_ms"
        )
        .select("run_id", call_events.alias("at", "change", "micros"))
        .groupBy("at", "run_id")
        .agg(
            F.sum("change").alias("change"),
            count("micros").alias("n_started"),
            F.sum(col("micros").cast("double")).alias("micros"),
        )
    )
    n_in_flight = col("open_before") + col("change")
    return (
        with_preceding_sum(deltas, ["run_id"], "at", col("change"), "open_before")
        .groupBy("run_id")
        .agg(
            F.sum("n_started").alias("n_calls"),
            F.max(n_in_flight).alias("peak_in_flight"),
            timestamp_micros(min_by("at", struct(-n_in_flight, "at"))).alias("peak_at"),
            (F.sum("micros") / (F.max("at") - F.min("at"))).alias("mean_in_flight"),
        )
    )


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose model requests never produced a usable recipe."""
    dataset = Dataset(spark, data_dir)
    return find_unserved_customers(dataset.requests, dataset.replies)


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's requests and replies match one-to-one, as pairing by position assumes."""
    dataset = Dataset(spark, data_dir)
    return reconcile_runs(dataset.requests, dataset.replies)


def model_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model calls, tokens and latency per company and day for cost allocation."""
    dataset = Dataset(spark, data_dir)
    return compute_daily_usage(dataset.requests, dataset.replies)


def run_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak and mean in-flight calls per run, for tuning the concurrency limit."""
    return compute_call_concurrency(Dataset(spark, data_dir).replies)
