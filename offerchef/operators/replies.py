"""Parse the model's reply log and match replies to requests.

A reply matches the request at the same position in the same run. The log can contain duplicates
and any number of replies per request, so it is aggregated per request before joining.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from offerchef.functions.recipe_text import has_text
from offerchef.keys import REQUEST_KEY
from offerchef.operators.joins import lookup_join


def parse_replies(model_replies_df: DataFrame) -> DataFrame:
    """Rename ``r_id`` to the request's ``c_id`` and add ``is_usable`` (``ok`` with a recipe)."""
    is_usable = (col("outcome") == "ok") & has_text("recipe")
    return model_replies_df.withColumnRenamed("r_id", "c_id").withColumn(
        "is_usable", is_usable
    )


def deduplicate_replies(replies_df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct replies with their request key and the given columns.

    Rows with the same ``reply_id`` are exact duplicates.
    """
    return replies_df.select("reply_id", *REQUEST_KEY, *columns).distinct()


def count_replies_per_request(replies_df: DataFrame) -> DataFrame:
    """Compute ``n_replies``, ``n_usable`` and ``last_reply`` (time, ID, outcome) per request."""
    return (
        deduplicate_replies(replies_df, "replied_at", "outcome", "is_usable")
        .groupBy(REQUEST_KEY)
        .agg(
            count("*").alias("n_replies"),
            count_if("is_usable").alias("n_usable"),
            F.max(struct("replied_at", "reply_id", "outcome")).alias("last_reply"),
        )
    )


def get_latest_recipes(replies_df: DataFrame, key: list[str]) -> DataFrame:
    """Return ``replied_at``, ``reply_id`` and ``recipe`` from the latest reply for each key."""
    latest = F.max(struct("replied_at", "reply_id", "recipe")).alias("latest")
    return replies_df.groupBy(key).agg(latest).select(*key, "latest.*")


def with_latest_reply(requests_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Join each request to its latest usable reply, dropping requests that have none."""
    return requests_df.join(
        get_latest_recipes(replies_df.where("is_usable"), REQUEST_KEY), REQUEST_KEY
    )


def get_answered_requests(requests_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Apply ``with_latest_reply`` to requests from a subset of the logged runs.

    The log is first filtered to those runs, to avoid shuffling the reply text of other runs.
    """
    run_ids_df = requests_df.select("run_id").distinct()
    return with_latest_reply(
        requests_df, lookup_join(replies_df, run_ids_df, on=["run_id"], how="left_semi")
    )
