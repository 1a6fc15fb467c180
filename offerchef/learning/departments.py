"""Predict an article's department from its name.

The model is a decision list. Each word maps to the department in which it is most frequent, with
that department's smoothed share of its occurrences as the confidence. A name is classified by its
highest-confidence word, so product terms outrank brands, adjectives and pack sizes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    right,
    struct,
    upper,
    when,
)

from offerchef.dataset import Dataset
from offerchef.functions.recipe_text import has_text
from offerchef.keys import ARTICLE
from offerchef.operators.catalog import Catalog
from offerchef.operators.joins import salted_join
from offerchef.sources.scratch import stage

# Keys ending in these digits are held out of training, so accuracy can be measured from the output.
_HELD_OUT_DIGITS = ("3", "7")

# Added to each word's count, so that a word seen only once does not get full confidence.
_SMOOTHING = 2

_WORD_KEY = ["word", "opco"]


def labelled_articles(catalog: Catalog) -> DataFrame:
    """Return each named article with its department, if it has exactly one, and its ``split``."""
    named_articles = catalog.articles.where(has_text("article_ft"))
    min_department = F.min("department")
    max_department = F.max("department")
    labels = catalog.hierarchy.groupBy(ARTICLE).agg(
        when(min_department == max_department, min_department).alias("known_department")
    )
    split = (
        when(col("known_department").isNull(), "unlabelled")
        .when(right("material_number", lit(1)).isin(*_HELD_OUT_DIGITS), "test")
        .otherwise("train")
    )
    return (
        named_articles.groupBy(ARTICLE)
        .agg(F.min("article_ft").alias("article_ft"))
        .join(labels, ARTICLE, "left")
        .withColumn("split", split)
    )


def learn_rules(training_articles: DataFrame) -> DataFrame:
    """Compute the most frequent ``department`` and its ``confidence`` per company and ``word``."""
    smoothed_share = F.max("count") / (F.sum("count") + _SMOOTHING)
    return (
        training_articles.select("opco", "known_department", _words())
        .groupBy(*_WORD_KEY, "known_department")
        .count()
        .groupBy(_WORD_KEY)
        .agg(
            F.max(struct("count", "known_department"))["known_department"].alias(
                "department"
            ),
            when(col("word") == "", 0.0).otherwise(smoothed_share).alias("confidence"),
        )
    )


def apply_rules(articles: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted_department``, which is null only for companies without any rules."""
    matched_rules = salted_join(
        articles.select(*ARTICLE, _words()), rules, on=_WORD_KEY
    )
    best_department = F.max(struct("confidence", "department"))["department"]
    predictions = matched_rules.groupBy(ARTICLE).agg(
        best_department.alias("predicted_department")
    )
    return articles.join(predictions, ARTICLE, "left")


def _words() -> Column:
    """Explode a name into distinct words, plus an empty fallback for the majority department."""
    normalized_name = upper(lower("article_ft"))
    words = regexp_extract_all(normalized_name, lit(r"[\p{L}\p{M}]+"), 0)
    return explode(array_distinct(array_append(words, ""))).alias("word")


def predict_missing_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a department for every named article, to fill gaps in the hierarchy."""
    articles = stage(
        labelled_articles(Dataset(spark, data_dir).catalog), "labelled-articles"
    )
    rules = learn_rules(articles.where(col("split") == "train"))
    return apply_rules(articles, rules).select(
        "opco",
        col("material_number").alias("article_key"),
        "article_ft",
        "known_department",
        "split",
        "predicted_department",
    )
