"""Import result files from a batch inference service; the counterpart to ``bulk_export``."""

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    lit,
    md5,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from offerchef.dataset import DEFAULT_DAY, Dataset
from offerchef.functions.dates import parse_day
from offerchef.functions.recipe_text import has_text
from offerchef.keys import CUSTOMER_KEY
from offerchef.operators.joins import lookup_join, union_all, subtract_distinct
from offerchef.plans.inputs import create_scratch_lake
from offerchef.session import map_concurrently, run_concurrently
from offerchef.sources.keyed_table import KeyedTable
from offerchef.sources.lake import Lake
from offerchef.sources.publish import with_run_timestamp, standing_recipes
from offerchef.sources.scratch import stage


def parse_result_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_readable``, and for readable lines ``customer_hash``, ``outcome`` and ``recipe``.

    A line is readable if it is exactly one JSON object with a ``customer_hash`` (a string or null)
    and an integer ``status``. Its outcome is ``ok`` only for a complete answer with status 200.
    """
    # Spark's parser ignores trailing content after a JSON value. To detect it, parse the line as
    # the first element of an array, with its digest as a sentinel a malformed line cannot contain.
    digest = md5("line_text")
    wrapped = concat(lit("["), "line_text", lit(',"'), digest, lit('"]'))

    def get_field(path: str, data_type: str = "string") -> Column:
        return try_variant_get("json", f"$[0].{path}", data_type)

    def get_field_type(path: str) -> Column:
        return schema_of_variant(get_field(path, "variant"))

    is_readable = (
        (try_variant_get("json", "$[1]", "string") == digest)
        & get_field_type("customer_hash").isin("STRING", "VOID")
        & get_field_type("status").rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$")
    )
    finish_reason = get_field("body.choices[0].finish_reason")
    content_path = "body.choices[0].message.content"
    is_finished = (get_field("status", "long") == 200) & (finish_reason == "stop")
    is_usable = (
        is_finished
        & (get_field_type(content_path) == "STRING")
        & has_text(get_field(content_path))
    )
    outcome = (
        when(is_usable, "ok")
        .when(finish_reason == "length", "cut_off")
        .otherwise("failed")
    )
    return lines.withColumn("json", try_parse_json(wrapped)).select(
        *lines.columns,
        coalesce(is_readable, lit(False)).alias("is_readable"),
        get_field("customer_hash").alias("customer_hash"),
        outcome.alias("outcome"),
        when(is_usable, get_field(content_path)).alias("recipe"),
    )


def reconcile_customer_results(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one result per customer with offers (``is_expected``) or readable lines.

    Deduplication prefers lines with a usable recipe, then the most recently delivered.
    """
    is_usable = col("recipe").isNotNull()
    line = struct(is_usable, "delivered_at", "batch_id", "line_no", "outcome", "recipe")
    readable = lines.where("is_readable").select(*CUSTOMER_KEY, line.alias("line"))
    return (
        union_all([readable, customers.select(CUSTOMER_KEY).distinct()])
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.max("line").alias("winner"),
            count("line").alias("n_lines"),
            bool_or(col("line").isNull()).alias("is_expected"),
        )
        .select(
            "opco",
            "customer_hash",
            coalesce("winner.outcome", lit("missing")).alias("outcome"),
            "winner.recipe",
            "winner.batch_id",
            "n_lines",
            "is_expected",
        )
    )


def get_quarantine_table(lake: Lake, day: date) -> KeyedTable:
    schema = (
        "batch_id bigint, line_no bigint, opco string, line_text string, reason string"
    )
    path = f"{lake.root}/BulkAnswers/{day}/quarantine"
    return KeyedTable(lake.spark, path, schema, ["line_no", "batch_id"])


def get_resend_table(lake: Lake, day: date) -> KeyedTable:
    schema = "opco string, customer_hash string, outcome string"
    return KeyedTable(
        lake.spark, f"{lake.root}/BulkAnswers/{day}/resend", schema, CUSTOMER_KEY
    )


def import_day(
    lines: DataFrame, customers: DataFrame, lake: Lake, day: date
) -> DataFrame:
    """Publish a day's complete answers and return the outcome for each expected customer.

    Malformed and unexpected lines are quarantined. Customers without a usable answer keep their
    existing recipes and are listed in the resend table. Unchanged recipes are not rewritten.
    """
    lines = stage(parse_result_lines(lines), "result-lines")
    reconciled = stage(reconcile_customer_results(customers, lines), "accounts")
    outcomes = reconciled.where("is_expected").drop("is_expected")
    is_ok = col("outcome") == "ok"
    run_time = datetime.now(timezone.utc)

    def quarantine_lines() -> None:
        unexpected_customers = reconciled.where(~col("is_expected")).select(
            CUSTOMER_KEY
        )
        readable = lines.where("is_readable")
        unexpected_lines = lookup_join(
            readable,
            unexpected_customers,
            on=CUSTOMER_KEY,
            how="left_semi",
            null_safe=True,
        )
        reason = (
            when(col("is_readable"), "no_offers")
            .otherwise("unreadable")
            .alias("reason")
        )
        rejected_lines = union_all([lines.where(~col("is_readable")), unexpected_lines])
        columns = ["batch_id", "line_no", "opco", "line_text", reason]
        get_quarantine_table(lake, day).replace(rejected_lines.select(columns))

    def publish_recipes(opco: str) -> None:
        table = standing_recipes(lake, opco)
        answers = outcomes.where(is_ok & (col("opco") == opco)).select(
            "customer_hash", "recipe"
        )
        table.upsert(
            with_run_timestamp(subtract_distinct(answers, table.read()), run_time)
        )

    to_resend = outcomes.where(~is_ok).select("opco", "customer_hash", "outcome")
    opcos = [row.opco for row in outcomes.select("opco").distinct().collect()]
    run_concurrently(
        lake.spark,
        quarantine_lines,
        lambda: get_resend_table(lake, day).replace(to_resend),
        lambda: map_concurrently(lake.spark, publish_recipes, opcos),
    )
    return outcomes


def import_batch_answers(
    spark: SparkSession,
    data_dir: str,
    day: date | str = DEFAULT_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Read a day's batch results, publish complete answers, and return each customer's outcome."""
    data = Dataset(spark, data_dir)
    day = parse_day(day)
    lines = data.table("batch_result_lines").where(col("offer_date") == day)
    customers = data.prompter.served(data.offers_of(day))
    return import_day(lines, customers, create_scratch_lake(data, folder), day)
