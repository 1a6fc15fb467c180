"""Data lake layout for the daily job: one dated offer file and two master tables per company."""

import re
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offerchef.companies import COMPANIES, CompanyRegistry
from offerchef.session import run_concurrently
from offerchef.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A delivered file has one offer per line, so Spark can split it. An export is a folder of
# size-limited part files that need no splitting, so its values may contain line breaks. A marker
# file distinguishes an export from a folder of delivered files.
_CSV_PART_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "lineSep": "\n"}
_ROWS_PER_PART = 2_000_000
_EXPORT_MARKER = "_exported"


class InputError(Exception):
    """Raised when a run's input is missing or lacks a required column."""


def to_sql_identifier(opco: str) -> str:
    """Convert a company code to a collision-free identifier for use in table and view names."""
    return (
        opco.lower() if re.fullmatch("[A-Z0-9]+", opco) else f"x_{opco.encode().hex()}"
    )


class RunInputs(NamedTuple):
    """Input DataFrames for one company's run. All have ``opco``; offers also has ``offer_date``."""

    offers: DataFrame
    articles: DataFrame
    article_hierarchy: DataFrame

    def register_views(self, prefix: str) -> dict[str, str]:
        """Register temp views (``PREFIX_offers`` etc.) and return the view name for each input."""
        views = {name: f"{prefix}_{name}" for name in self._fields}
        for df, view in zip(self, views.values()):
            df.createOrReplaceTempView(view)
        return views


@dataclass(frozen=True)
class Lake:
    """Paths and table names under ``root``, which may be any URI accessible to the cluster.

    ``table_format`` applies to master and recipe tables; use ``delta`` if the cluster supports it.
    ``master_subfolder`` locates master tables stored one level below their default folder.
    ``table_name`` is a per-company template and may include a database: ``loyalty.recipes_{opco}``.
    """

    spark: SparkSession
    root: str
    companies: CompanyRegistry = COMPANIES
    table_format: str = "parquet"
    master_subfolder: str = ""
    recipe_folder: str = "Recipes"
    table_name: str = "recipes_{opco}"

    def offer_path(self, opco: str, day: date) -> str:
        file_name = f"offer_allocations_{opco}_{day:%Y%m%d}.csv"
        return self._path(opco, "PersonalOffers", day.isoformat(), file_name)

    def article_path(self, opco: str) -> str:
        return self._path(opco, "Article", self.master_subfolder)

    def hierarchy_path(self, opco: str) -> str:
        return self._path(opco, "ArticleHierarchy", self.master_subfolder)

    def recipe_path(self, opco: str) -> str:
        return self._path(opco, self.recipe_folder)

    def failure_path(self, opco: str, day: date) -> str:
        return self._path(opco, "RecipeFailures", day.isoformat())

    def answer_path(self, opco: str, day: date) -> str:
        return self._path(opco, "Answers", day.isoformat())

    def standing_path(self, opco: str) -> str:
        return self._path(opco, "StandingRecipes")

    def recipe_table(self, opco: str) -> str:
        return self.table_name.format(opco=to_sql_identifier(opco))

    def load(self, opco: str, day: date) -> RunInputs:
        """Load a run's three inputs, reading all source values as untrimmed strings."""
        inputs = run_concurrently(
            self.spark,
            lambda: self.read_offers(opco, day),
            lambda: self._read_master(opco, self.article_path(opco), "article_ft"),
            lambda: self._read_master(opco, self.hierarchy_path(opco), "department"),
        )
        return RunInputs(*inputs)

    def read_offers(self, opco: str, day: date) -> DataFrame:
        """Read one day's offer file, resolving columns by header name. Empty fields are null."""
        path = self._existing(self.offer_path(opco, day))
        options = (
            _CSV_PART_OPTIONS
            if files.exists(self.spark, f"{path}/{_EXPORT_MARKER}")
            else _CSV_OPTIONS
        )
        df = self.spark.read.options(**options).csv(path)
        return (
            _select_required_columns(df, path, self._offer_columns(opco))
            .toDF("promotion_header_id", "customer_hash", "material_number")
            .select(lit(opco).alias("opco"), lit(day).alias("offer_date"), "*")
        )

    def export_offers(self, offers: DataFrame, opco: str, day: date) -> None:
        """Rebuild one day's offer file from stored offers, as a folder of CSV part files."""
        (
            offers.where((col("opco") == opco) & (col("offer_date") == day))
            .select("promotion_header_id", "customer_hash", "material_number")
            .toDF(*self._offer_columns(opco))
            .write.options(**_CSV_PART_OPTIONS, maxRecordsPerFile=_ROWS_PER_PART)
            .csv(self.offer_path(opco, day))
        )
        files.create_file(self.spark, f"{self.offer_path(opco, day)}/{_EXPORT_MARKER}")

    def export_master(self, master_df: DataFrame, opco: str, path: str) -> None:
        """Write one company's rows of a master table to ``article_path`` or ``hierarchy_path``."""
        master_df.where(col("opco") == opco).drop("opco").write.format(
            self.table_format
        ).save(path)

    def _offer_columns(self, opco: str) -> list[str]:
        return [
            "promotion_header_id",
            self.companies.of(opco).customer_column,
            "material_number",
        ]

    def _read_master(self, opco: str, path: str, value_col: str) -> DataFrame:
        df = self.spark.read.format(self.table_format).load(self._existing(path))
        master_df = _select_required_columns(df, path, ["article_number", value_col])
        return master_df.withColumn("opco", lit(opco))

    def _existing(self, path: str) -> str:
        if not files.exists(self.spark, path):
            raise InputError(f"The input {path} does not exist")
        return path

    def _path(self, opco: str, *parts: str) -> str:
        if "/" in opco or not opco.strip("."):
            raise ValueError(f"The opco {opco!r} cannot be the name of a folder")
        return "/".join([self.root.rstrip("/"), opco, *filter(None, parts)])


def _select_required_columns(
    df: DataFrame, path: str, required_cols: list[str]
) -> DataFrame:
    source_cols = {name.lower(): name for name in df.columns}
    missing_cols = [name for name in required_cols if name.lower() not in source_cols]
    if missing_cols:
        raise InputError(
            f"The input {path} lacks {', '.join(missing_cols)}; it has {df.columns}"
        )
    return df.select(
        [
            col(source_cols[name.lower()]).cast("string").alias(name)
            for name in required_cols
        ]
    )
