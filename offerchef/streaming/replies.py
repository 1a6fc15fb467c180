"""Streaming jobs that join model replies to requests and compute service health metrics."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    explode,
    lit,
    sequence,
    window,
    zeroifnull,
)

from offerchef.dataset import Dataset
from offerchef.functions.dates import utc_date
from offerchef.keys import REQUEST_KEY
from offerchef.operators.joins import salted_join, union_all, subtract_distinct
from offerchef.session import run_concurrently
from offerchef.sources.scratch import new_folder
from offerchef.streaming.day_log import DayLog
from offerchef.streaming.job import StreamJob
from offerchef.streaming.source import replay

REPLY_DEADLINE = timedelta(minutes=15)

_HEALTH_METRICS = ["n_calls", "n_failed", "n_rate_limited", "tokens"]
_REQUEST_DAY_KEY = [*REQUEST_KEY, "day"]
_PAIR_COLUMNS = [
    "run_id",
    "c_id",
    "opco",
    "customer_hash",
    "reply_id",
    "replied_at",
    "recipe",
]
_PAIR_SCHEMA = (
    "run_id bigint, c_id bigint, opco string, customer_hash string, sent_at timestamp,"
    " reply_id bigint, replied_at timestamp, recipe string, day date"
)


class ReplyPairing(StreamJob):
    """Joins each request to its usable, on-time replies, regardless of arrival order.

    A request has one row with a null reply until a match is logged, with no lateness limit. Both
    sides are partitioned by request date, so a batch reads only the affected days.
    """

    inputs = ("recipe_requests", "model_replies")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = DayLog(
            spark, f"{folder}/events", _PAIR_SCHEMA, _REQUEST_DAY_KEY, "day"
        )
        self.pairs = DayLog(
            spark, f"{folder}/pairs", _PAIR_SCHEMA, _REQUEST_DAY_KEY, "day"
        )

    def transform(self, requests: DataFrame, replies: DataFrame) -> DataFrame:
        request_events = requests.select(
            *REQUEST_KEY,
            "opco",
            "customer_hash",
            "sent_at",
            utc_date("sent_at").alias("day"),
        )
        # Just after midnight, an on-time reply can match a request from the same or previous day.
        candidate_days = sequence(
            utc_date(col("replied_at") - REPLY_DEADLINE), utc_date("replied_at")
        )
        reply_events = replies.where("is_usable").select(
            *REQUEST_KEY,
            "reply_id",
            "replied_at",
            "recipe",
            explode(candidate_days).alias("day"),
        )
        return union_all([request_events, reply_events])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = self.events.related(batch_df, before=batch_id)
        new_rows = union_all(
            [batch_df.where(_is_request()), _find_new_pairs(batch_df, history_df)]
        )
        run_concurrently(
            self.spark,
            lambda: self.events.append(batch_df, batch_id),
            lambda: self.pairs.append(new_rows, batch_id),
        )

    def read(self) -> DataFrame:
        matched_df = self.pairs.read().where(~_is_request())
        return union_all([matched_df, self._waiting()]).select(_PAIR_COLUMNS)

    def overdue(self, now: datetime) -> DataFrame:
        """Return requests whose deadline has passed without a usable reply."""
        overdue_df = self._waiting().where(col("sent_at") < now - REPLY_DEADLINE)
        return overdue_df.select("run_id", "c_id", "opco", "customer_hash", "sent_at")

    def _waiting(self) -> DataFrame:
        pairs = self.pairs.read()
        matched_keys = pairs.where(~_is_request()).select(REQUEST_KEY).distinct()
        return pairs.where(_is_request()).join(matched_keys, REQUEST_KEY, "left_anti")


def _is_request() -> Column:
    return col("reply_id").isNull()


def _find_new_pairs(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return on-time pairs where ``batch_df`` holds the request or the reply's first occurrence."""
    events = union_all([batch_df, history_df]).withColumn(
        "is_new", col("revision").isNull()
    )
    requests = events.where(_is_request()).select(
        *_REQUEST_DAY_KEY, "opco", "customer_hash", "sent_at", "is_new"
    )
    replies = (
        events.where(~_is_request())
        .groupBy("reply_id", *_REQUEST_DAY_KEY, "replied_at", "recipe")
        .agg(bool_and("is_new").alias("is_new_reply"))
    )
    is_on_time = col("replied_at").between(
        col("sent_at"), col("sent_at") + REPLY_DEADLINE
    )
    return (
        salted_join(replies, requests, on=_REQUEST_DAY_KEY)
        .where(is_on_time & (col("is_new") | col("is_new_reply")))
        .drop("is_new", "is_new_reply")
    )


class ReplyHealth(StreamJob):
    """Counts calls, failures, throttled calls and tokens in 10-minute windows sliding by 5 minutes.

    Each reply is counted once, however late it or a duplicate arrives. Processed IDs are
    partitioned by reply date, and each batch appends per-window deltas for its new replies.
    """

    inputs = ("model_replies",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        reply_schema = "reply_id bigint, day date"
        window_schema = ", ".join(
            [
                "window_start timestamp, day date",
                *(f"{name} bigint" for name in _HEALTH_METRICS),
            ]
        )
        self.counted = DayLog(
            spark, f"{folder}/counted", reply_schema, ["reply_id"], "day"
        )
        self.windows = DayLog(
            spark,
            f"{folder}/windows",
            window_schema,
            ["window_start"],
            "day",
            _sum_health_metrics,
        )

    def transform(self, replies: DataFrame) -> DataFrame:
        tokens = zeroifnull("prompt_tokens").cast("long") + zeroifnull(
            "completion_tokens"
        )
        metrics = [lit(1), ~col("is_usable"), col("outcome") == "rate_limited", tokens]
        return replies.select(
            "reply_id",
            "replied_at",
            utc_date("replied_at").alias("day"),
            *[
                metric.cast("long").alias(name)
                for name, metric in zip(_HEALTH_METRICS, metrics)
            ],
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        reply_ids = batch_df.select("reply_id", "day")
        new_ids = subtract_distinct(
            reply_ids, self.counted.related(reply_ids, before=batch_id)
        )
        window_start = window("replied_at", "10 minutes", "5 minutes")["start"].alias(
            "window_start"
        )
        metric_deltas = (
            batch_df.dropDuplicates(["reply_id", "day"])
            .join(new_ids, ["reply_id", "day"], "left_semi")
            .groupBy(window_start)
            .agg(*[F.sum(name).alias(name) for name in _HEALTH_METRICS])
            .withColumn("day", utc_date("window_start"))
        )
        run_concurrently(
            self.spark,
            lambda: self.counted.append(new_ids, batch_id),
            lambda: self.windows.append(metric_deltas, batch_id),
        )

    def read(self) -> DataFrame:
        return _sum_health_metrics(self.windows.read()).select(
            "window_start", *_HEALTH_METRICS
        )


def _sum_health_metrics(additions: DataFrame) -> DataFrame:
    return additions.groupBy("window_start", "day").agg(
        F.max("revision").alias("revision"),
        *[F.sum(name).alias(name) for name in _HEALTH_METRICS],
    )


def stream_pair_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs and return requests left-joined to their usable, on-time replies."""
    dataset = Dataset(spark, data_dir)
    job = ReplyPairing(spark, new_folder(spark, "reply-pairing"))
    return job.catch_up(
        replay(dataset, "recipe_requests"), replay(dataset, "model_replies")
    )


def stream_reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reply log and return model service health metrics per sliding window."""
    job = ReplyHealth(spark, new_folder(spark, "reply-health"))
    return job.catch_up(replay(Dataset(spark, data_dir), "model_replies"))
