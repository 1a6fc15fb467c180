"""A persistent cache of model answers, to avoid paying for the same prompt twice."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
)

from offerchef.operators.generation import MESSAGE_COLUMNS, Generator
from offerchef.operators.joins import salted_join, filter_to_batch_keys
from offerchef.sources.files import read_or_empty
from offerchef.sources.scratch import stage

_SCHEMA = (
    "request_key string, recipe string, error string, attempts int, asked_at timestamp"
)


@dataclass(frozen=True)
class AnswerCache:
    """A log of calls at ``path``, keyed by a digest of model, company, system message and prompt.

    Results are appended one generator batch at a time, so an interruption loses only in-flight
    batches. A prompt with no successful call is retried on the next run. Concurrent jobs must not
    write to the same cache.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, _SCHEMA)

    def answer(
        self, requests: DataFrame, generator: Generator, are_distinct: bool = False
    ) -> DataFrame:
        """Add ``recipe``, ``error`` and ``attempts``, calling the model only for cache misses.

        Set ``are_distinct`` to skip the deduplication shuffle if messages are unique per company.
        """
        key_fields = array(
            lit(generator.model.label), "opco", "system_message", "prompt"
        )
        keyed = stage(
            requests.withColumn("request_key", sha2(to_json(key_fields), 256)), "keyed"
        )
        n_requests = keyed.count()

        def read_cached() -> DataFrame:
            return filter_to_batch_keys(self.read(), keyed, ["request_key"], n_requests)

        messages = keyed.select("request_key", *MESSAGE_COLUMNS)
        self._fill(
            messages if are_distinct else messages.distinct(), read_cached(), generator
        )
        return salted_join(
            keyed, _resolve_outcomes(read_cached()), on=["request_key"]
        ).drop("request_key")

    def _fill(
        self, pending: DataFrame, cached_calls: DataFrame, generator: Generator
    ) -> None:
        if not self.read().isEmpty():
            cache_hits = cached_calls.where(col("error").isNull())
            pending = pending.join(cache_hits, "request_key", "left_anti")
        generator.answer_into(pending, self._append)

    def _append(self, calls: DataFrame) -> None:
        calls.withColumn("asked_at", current_timestamp()).write.mode("append").parquet(
            self.path
        )


def _resolve_outcomes(calls: DataFrame) -> DataFrame:
    """Return the latest successful call per request key, falling back to the latest failure."""
    priority = struct(col("error").isNull(), "asked_at")
    outcome = max_by(struct("recipe", "error", "attempts"), priority).alias("outcome")
    return calls.groupBy("request_key").agg(outcome).select("request_key", "outcome.*")


def generate_with_cache(
    requests: DataFrame, generator: Generator, cache_path: str
) -> DataFrame:
    """Generate answers like ``generate``, but send only new or previously failed requests.

    Dry runs have no API cost, so they bypass the cache.
    """
    if generator.is_dry_run:
        return generator.generate(requests)
    answers = AnswerCache(requests.sparkSession, cache_path).answer(requests, generator)
    return stage(answers.drop(*MESSAGE_COLUMNS), "answers")
