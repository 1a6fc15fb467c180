"""Export request files for a batch inference service."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, octet_length

from offerchef.dataset import DEFAULT_DAY, Dataset
from offerchef.models.chat import TEMPERATURE
from offerchef.operators.ordering import with_preceding_sum
from offerchef.sources.scratch import new_folder

BATCH_BYTES = 1_000_000

_BATCH_KEY = ["opco", "batch_no"]
_FILE_SCHEMA = (
    "customer_hash string, system_message string, prompt string, temperature double,"
    " opco string, batch_no bigint"
)


def write_batches(
    prompts: DataFrame, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Write a day's prompts as one JSON Lines file per company and batch; return batch assignments.

    Requests are ordered by customer and assigned to a batch by their starting byte offset.
    A file therefore holds at most ``batch_bytes`` of prompt text plus one request.
    """
    sized = prompts.withColumn("prompt_bytes", octet_length("prompt").cast("long"))
    batched = with_preceding_sum(
        sized, ["opco"], "customer_hash", col("prompt_bytes"), "bytes_before"
    ).withColumn("batch_no", expr(f"bytes_before div {int(batch_bytes)} + 1"))
    (
        batched.select(*_BATCH_KEY, "customer_hash", "system_message", "prompt")
        .withColumn("temperature", lit(TEMPERATURE))
        .repartition(*_BATCH_KEY)
        .sortWithinPartitions(*_BATCH_KEY, "customer_hash")
        .write.partitionBy(_BATCH_KEY)
        .options(ignoreNullFields=False, maxRecordsPerFile=0)
        .json(path)
    )
    return batched.select(
        "opco", "customer_hash", "prompt_bytes", "bytes_before", "batch_no"
    )


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read exported requests, including the company and batch partition columns."""
    return spark.read.schema(_FILE_SCHEMA).json(path)


def export_request_batches(
    spark: SparkSession,
    data_dir: str,
    day: date | str = DEFAULT_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Write a day's chat requests as files of about one megabyte of prompt text each."""
    prompts = Dataset(spark, data_dir).prompts(day)
    return write_batches(prompts, folder or new_folder(spark, "request-batches"))
