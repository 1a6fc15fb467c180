"""Restore, load and profile the input data for a run."""

import atexit
import hashlib
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from offerchef.dataset import DEFAULT_DAY, Dataset
from offerchef.functions.articles import article_key
from offerchef.functions.dates import parse_day
from offerchef.keys import ALLOCATION_KEY, COMPANY_DAY_KEY
from offerchef.operators.joins import union_all
from offerchef.session import map_concurrently, run_concurrently
from offerchef.sources import files
from offerchef.sources.lake import Lake, to_sql_identifier
from offerchef.sources.literals import create_literal_df
from offerchef.sources.scratch import new_folder, working_folder
from offerchef.sources.tables import ALLOCATION_SCHEMA


def create_scratch_lake(
    dataset: Dataset, folder: str | None = None, keep: bool = False
) -> Lake:
    """Create a lake for dry runs at ``folder``, with table names unique to that path.

    If ``folder`` is omitted, a new lake is created in the shared folder. That lake and its tables
    are deleted on application exit unless ``keep`` is set.
    """
    root = folder or (new_folder if keep else working_folder)(dataset.spark, "lake")
    suffix = hashlib.sha256(
        files.qualify_path(dataset.spark, root).encode()
    ).hexdigest()[:16]
    lake = Lake(
        dataset.spark, root, dataset.companies, table_name="recipes_{opco}_" + suffix
    )
    if not (folder or keep):
        atexit.register(
            _drop_tables, [lake.recipe_table(opco) for opco in dataset.prompter.opcos]
        )
    return lake


def _drop_tables(names: list[str]) -> None:
    if spark := SparkSession.getActiveSession():
        for name in names:
            spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})


def restore_inputs(dataset: Dataset, lake: Lake, opco: str, day: date) -> None:
    """Export a company's offers for ``day`` and its master data to the lake's input paths.

    Inputs that already exist in the lake are skipped.
    """
    exports = {
        lake.offer_path(opco, day): partial(
            lake.export_offers, dataset.offers, opco, day
        )
    }
    master_paths = {
        "articles": lake.article_path(opco),
        "article_hierarchy": lake.hierarchy_path(opco),
    }
    for name, path in master_paths.items():
        exports[path] = partial(lake.export_master, dataset.table(name), opco, path)
    run_concurrently(
        dataset.spark,
        *[exports[path] for path in exports if not files.exists(dataset.spark, path)],
    )


def profile_views(spark: SparkSession, views: dict[tuple[str, str], str]) -> DataFrame:
    """Count rows, nulls and distinct values per column for views keyed by (opco, input name)."""
    key_cols = ["opco", "input_name", "column_name"]
    key_schema = ", ".join(f"{name} string" for name in key_cols)
    column_keys = []
    unpivoted_dfs = [create_literal_df(spark, [], f"{key_schema}, value string")]
    for (opco, input_name), view in views.items():
        df = spark.table(view).drop(*COMPANY_DAY_KEY)
        column_keys += [(opco, input_name, name) for name in df.columns]
        id_cols = [lit(opco).alias("opco"), lit(input_name).alias("input_name")]
        unpivoted_dfs.append(df.unpivot(id_cols, df.columns, "column_name", "value"))
    counts = (
        union_all(unpivoted_dfs)
        .groupBy(key_cols)
        .agg(
            count("*").alias("n_rows"),
            count_if(col("value").isNull()).alias("n_null"),
            count_distinct("value").alias("n_distinct"),
        )
    )
    return (
        create_literal_df(spark, column_keys, key_schema)
        .join(counts, key_cols, "left")
        .fillna(0)
    )


def load_run_inputs(
    spark: SparkSession, data_dir: str, day: date | str = DEFAULT_DAY
) -> DataFrame:
    """Register each company's inputs as views (e.g. ``rs_offers``) and return their column profiles."""
    dataset, day = Dataset(spark, data_dir), parse_day(day)
    lake = create_scratch_lake(dataset)

    def register_input_views(opco: str) -> dict[str, str]:
        restore_inputs(dataset, lake, opco, day)
        return lake.load(opco, day).register_views(to_sql_identifier(opco))

    opco_views = zip(
        dataset.prompter.opcos,
        map_concurrently(spark, register_input_views, dataset.prompter.opcos),
    )
    return profile_views(
        spark,
        {
            (opco, name): view
            for opco, views in opco_views
            for name, view in views.items()
        },
    )


def offers_for_run(
    spark: SparkSession, data_dir: str, day: date | str = DEFAULT_DAY
) -> DataFrame:
    """Return a day's input offers by exporting each company's dated CSV file and reading it back."""
    dataset, day = Dataset(spark, data_dir), parse_day(day)
    lake = create_scratch_lake(dataset)

    def export_and_read_offers(opco: str) -> DataFrame:
        lake.export_offers(dataset.offers, opco, day)
        return lake.read_offers(opco, day)

    empty_offers = create_literal_df(spark, [], ALLOCATION_SCHEMA)
    return union_all(
        map_concurrently(spark, export_and_read_offers, dataset.prompter.opcos)
        or [empty_offers]
    )


def offers_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all offers in one schema, mapping each company's customer column to ``customer_hash``."""
    return Dataset(spark, data_dir).offers.select(ALLOCATION_KEY)


def article_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every article row with the key used to join it to offers."""
    join_key = article_key("article_number").alias("article_key")
    articles = Dataset(spark, data_dir).table("articles")
    return articles.select("opco", "article_number", join_key, "article_ft")


def hierarchy_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hierarchy row with its join key and a company-specific ``is_food`` flag."""
    dataset = Dataset(spark, data_dir)
    join_key = article_key("article_number").alias("article_key")
    return dataset.table("article_hierarchy").select(
        "opco",
        "article_number",
        join_key,
        "department",
        dataset.companies.is_food().alias("is_food"),
    )
