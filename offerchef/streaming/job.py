"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``.

    A job restarted with the same folder resumes from its checkpoint. Spark then replays the last
    uncommitted batch with the same ID, so ``write_batch`` must be idempotent.

    ``inputs`` lists the source tables of the input streams, in argument order.
    """

    inputs = ("personal_offers",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``write_batch``."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with a trigger interval such as ``1 minute``, or with ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.foreachBatch(self._read_once_and_write)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the output."""
        self.start(*streams).awaitTermination()
        return self.read()

    def _read_once_and_write(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            self.write_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()
