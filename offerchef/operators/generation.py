"""Chat model inference on the executors, producing one answer per row."""

import math
import random
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from offerchef.models.chat import (
    PROMPT_ERROR_CODES,
    ChatModel,
    ChatRequest,
    ModelError,
    TransientModelError,
)
from offerchef.models.stand_in import StubModel
from offerchef.session import run_in_worker_pool
from offerchef.sources.files import list_data_files, read_or_empty
from offerchef.sources.scratch import (
    new_folder,
    distribute_package,
    stage,
    staged,
    working_folder,
)

# About 30 minutes of work per task, assuming eight concurrent calls of six seconds each.
COMMIT_EVERY = 2_000

MESSAGE_COLUMNS = ["system_message", "prompt"]

_MAX_LANES = 16


def is_retryable_error() -> Column:
    """Return whether a row has an ``error`` that can be retried in a later run; never null."""
    return col("error").isNotNull() & ~col("error").isin(*PROMPT_ERROR_CODES)


@dataclass(frozen=True)
class Generator:
    """Runs a chat model with retry, concurrency and commit settings.

    A failed call never fails its task: it produces a row with a null ``recipe`` and an ``error``.
    Transient errors get up to ``max_attempts`` attempts with exponential backoff. Delays are capped
    at ``max_pause_seconds``, even if the service requests a longer one.

    Each task makes ``calls_per_task`` concurrent calls. ``max_in_flight`` caps concurrent calls
    across the cluster by limiting the task count; None uses every task slot and avoids a shuffle.

    With ``commit_every``, answers are committed after about that many calls per task, which bounds
    the work lost to an executor failure or an interruption.
    """

    model: ChatModel
    max_attempts: int = 3
    backoff_seconds: float = 1.0
    max_in_flight: int | None = None
    calls_per_task: int = 1
    commit_every: int | None = None
    max_pause_seconds: float = 60.0

    def __post_init__(self) -> None:
        for field_name in (
            "max_attempts",
            "max_in_flight",
            "calls_per_task",
            "commit_every",
        ):
            value = getattr(self, field_name)
            if value is not None and value < 1:
                raise ValueError(f"{field_name} must be at least 1, not {value}")

    @property
    def is_dry_run(self) -> bool:
        """Whether the model is the stub that returns prompt digests at no cost and never fails."""
        return self.model == StubModel()

    def generate(self, requests: DataFrame) -> DataFrame:
        """Replace ``system_message`` and ``prompt`` with ``recipe``, ``error`` and ``attempts``.

        The result is materialised before it is returned, so reusing it does not repeat paid calls.
        Paid answers are retained in the shared folder after the run, in case a later step fails.
        """
        path = (working_folder if self.is_dry_run else new_folder)(
            requests.sparkSession, "answers"
        )
        self.answer_into(
            requests, lambda answers: answers.write.mode("append").parquet(path)
        )
        return read_or_empty(requests.sparkSession, path, _answer_schema(requests))

    def answer_into(
        self, requests: DataFrame, sink: Callable[[DataFrame], None]
    ) -> None:
        """Pass each batch of answers to ``sink``, one at a time, to be written exactly once.

        The tasks allowed by ``max_in_flight`` are divided among independent workers, so a slow
        call blocks only its own worker.
        """
        if not (self._tasks and self.commit_every):
            for batch in self.instalments(requests):
                sink(self.calls(batch))
            return

        tasks_per_worker = math.ceil(self._tasks / _MAX_LANES)
        write_lock = threading.Lock()
        worker = replace(self, max_in_flight=tasks_per_worker * self._threads)

        def process_batch(batch: DataFrame) -> None:
            # Concurrent appends to the same folder are unsafe, so stage the answers first.
            with staged(worker.calls(batch), "instalment") as answers, write_lock:
                sink(answers)

        n_workers = self._tasks // tasks_per_worker
        run_in_worker_pool(
            requests.sparkSession,
            process_batch,
            worker.instalments(requests),
            n_workers,
        )

    def instalments(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Split the requests into batches whose answers are committed together."""
        if self.commit_every is None:
            yield requests
            return
        spark = requests.sparkSession
        paths = list_data_files(
            stage(requests, "requests", rows_per_file=self.commit_every)
        )
        n_tasks = self._tasks or spark.sparkContext.defaultParallelism
        for start in range(0, len(paths), n_tasks):
            yield spark.read.schema(requests.schema).parquet(
                *paths[start : start + n_tasks]
            )

    def calls(self, requests: DataFrame) -> DataFrame:
        """Return the result of ``generate`` lazily. The caller must write it exactly once."""
        distribute_package(requests.sparkSession)
        if self._tasks:
            requests = requests.repartition(self._tasks)
        return requests.mapInArrow(self._answer_batches, _answer_schema(requests))

    @property
    def _threads(self) -> int:
        return min(self.calls_per_task, self.max_in_flight or self.calls_per_task)

    @property
    def _tasks(self) -> int | None:
        return self.max_in_flight // self._threads if self.max_in_flight else None

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self._threads) as pool:
            map_fn = pool.map if self._threads > 1 else map
            for batch in filter(len, batches):
                messages = [batch.column(name).to_pylist() for name in MESSAGE_COLUMNS]
                recipes, errors, attempts = zip(*map_fn(self._ask, *messages))
                yield (
                    batch.append_column("recipe", pa.array(recipes, pa.string()))
                    .append_column("error", pa.array(errors, pa.string()))
                    .append_column("attempts", pa.array(attempts, pa.int32()))
                    .drop_columns(MESSAGE_COLUMNS)
                )

    def _ask(
        self, system_message: str, prompt: str
    ) -> tuple[str | None, str | None, int]:
        attempt = 1
        while True:
            try:
                recipe = self.model.complete(
                    ChatRequest(system_message, prompt, attempt=attempt)
                )
                return (recipe, None, attempt) if recipe else (None, "empty", attempt)
            except TransientModelError as exc:
                if attempt == self.max_attempts:
                    return None, exc.code, attempt
                time.sleep(min(self._pause(exc, attempt), self.max_pause_seconds))
                attempt += 1
            except ModelError as exc:
                return None, exc.code, attempt
            except Exception as exc:
                # Failing the task would discard answers that have already been paid for.
                return None, type(exc).__name__, attempt

    def _pause(self, error: TransientModelError, attempt: int) -> float:
        if error.retry_after is not None:
            return error.retry_after
        return self.backoff_seconds * 2 ** (attempt - 1) * random.uniform(0.5, 1.5)


def _answer_schema(requests: DataFrame) -> StructType:
    base_schema = StructType(
        [field for field in requests.schema if field.name not in MESSAGE_COLUMNS]
    )
    return (
        base_schema.add("recipe", "string")
        .add("error", "string")
        .add("attempts", "integer")
    )


DRY_RUN_GENERATOR = Generator(StubModel())
