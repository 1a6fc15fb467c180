"""Streaming file sources that read a landing directory or replay a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession

from offerchef.companies import COMPANIES, CompanyRegistry
from offerchef.dataset import Dataset
from offerchef.operators.replies import parse_replies
from offerchef.sources.scratch import store, working_folder
from offerchef.sources.tables import SCHEMAS, with_customer_hash

# Each batch is split into one file per core, unless the files would have fewer rows than this.
_MIN_ROWS_PER_FILE = 40_000


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int,
    companies: CompanyRegistry = COMPANIES,
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the table's declared schema.

    Offers and replies are normalized to the same schemas as in ``Dataset``.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    df = reader.parquet(folder)
    if table == "personal_offers":
        return with_customer_hash(df, companies)
    return parse_replies(df) if table == "model_replies" else df


def replay(dataset: Dataset, table: str, batches: int = 3) -> DataFrame:
    """Replay a stored table's rows unchanged as a stream of about ``batches`` micro-batches.

    A table with enough files is streamed in place; otherwise it is first split into more files.
    """
    spark = dataset.spark
    df = dataset.table(table)
    folder = dataset.path(table)
    if len(df.inputFiles()) < max(batches, 2):
        folder = working_folder(spark, "replay")
        rows_per_batch = math.ceil(df.count() / batches)
        n_files = min(
            spark.sparkContext.defaultParallelism, rows_per_batch // _MIN_ROWS_PER_FILE
        )
        df = store(
            df, folder, rows_per_file=math.ceil(rows_per_batch / max(n_files, 1))
        )
    files_per_batch = math.ceil(len(df.inputFiles()) / batches)
    return read_table_stream(spark, folder, table, files_per_batch, dataset.companies)
