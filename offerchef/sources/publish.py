"""Publishing a company's recipes as an external table."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from offerchef.sources import files
from offerchef.sources.keyed_table import KeyedTable
from offerchef.sources.lake import Lake

RECIPE_SCHEMA = (
    StructType()
    .add("customer_hash", "string")
    .add("recipe", "string")
    .add("timestamp", "timestamp")
)

# Non-transactional formats, which Spark overwrites by deleting first. Others commit atomically.
_PLAIN_FORMATS = ("parquet", "orc", "avro", "json", "csv")


class PublishError(Exception):
    """Raised when recipes cannot be published. The table is left unchanged."""


def with_run_timestamp(recipes: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run time as a literal ``timestamp``, so it is identical across rows and reads."""
    return recipes.withColumn("timestamp", lit(run_time))


def publish(recipes: DataFrame, lake: Lake, opco: str) -> DataFrame:
    """Overwrite the company's recipes, create its table if missing, and return the table.

    The schema is validated first, and existing rows are untouched until all new rows are written.
    """
    expected = RECIPE_SCHEMA.simpleString()
    actual = recipes.schema.simpleString()
    if actual != expected:
        raise PublishError(f"Recipes must have the schema {expected}, not {actual}")
    spark, table = lake.spark, lake.recipe_table(opco)
    path = files.qualify_path(spark, lake.recipe_path(opco))
    table_exists = spark.catalog.tableExists(table)
    if table_exists and _get_table_location(lake, table) != path:
        raise PublishError(f"The table {table} exists, but not over {path}")

    if lake.table_format in _PLAIN_FORMATS:
        _write_and_swap(recipes, lake.table_format, path)
    else:
        recipes.write.format(lake.table_format).mode("overwrite").save(path)
    if table_exists:
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path, lake.table_format, RECIPE_SCHEMA)
    return spark.table(table)


def standing_recipes(lake: Lake, opco: str) -> KeyedTable:
    """Return a company's keyed recipe table, which supports atomic writes even in plain Parquet."""
    path = lake.standing_path(opco)
    return KeyedTable(lake.spark, path, RECIPE_SCHEMA.toDDL(), ["customer_hash"])


def _write_and_swap(df: DataFrame, file_format: str, path: str) -> None:
    """Write to a staging folder, then move it to ``path``. Old data is kept in ``PATH.replaced``."""
    spark = df.sparkSession
    write_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{path}.incoming-{write_id}"
    backup_path = f"{path}.replaced/{write_id}"
    df.write.format(file_format).save(staging_path)
    if not files.exists(spark, path):
        files.move(spark, staging_path, path)
        return
    files.move(spark, path, backup_path)
    try:
        files.move(spark, staging_path, path)
    except BaseException:
        files.move(spark, backup_path, path)
        raise


def _get_table_location(lake: Lake, table: str) -> str | None:
    details = lake.spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": table}
    )
    location = details.where(col("col_name") == "Location").first()
    return files.qualify_path(lake.spark, location.data_type) if location else None
