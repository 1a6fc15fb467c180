"""Queries that run the corpus operators on a data directory's tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    min_by,
    sha2,
    size,
    struct,
    transform,
    zeroifnull,
)

from offerchef.llm.contamination import contained_items
from offerchef.llm.jaccard import JaccardJoin
from offerchef.llm.likelihood import MaskedLanguageModel
from offerchef.llm.main_text import MainTextExtractor
from offerchef.llm.mixing import SourceMixer
from offerchef.llm.neighbours import NeighbourIndex
from offerchef.llm.paragraphs import ParagraphDeduplicator
from offerchef.llm.quality import QualityClassifier
from offerchef.llm.secret_patterns import PATTERN_KINDS
from offerchef.llm.secrets import SecretScanner
from offerchef.llm.suffixes import remove_repeated_passages
from offerchef.llm.tables import is_held_out, read_table, training_labels

TRAINING_MIX = SourceMixer(weights=(5, 2, 1), budget=1.5, max_repeats=2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    classifier = QualityClassifier.fit(documents, training_labels(spark, data_dir))
    return classifier.classify(documents).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the benchmark items in each document and report the one with highest containment."""
    documents = read_table(spark, data_dir, "documents")
    matches = contained_items(documents, read_table(spark, data_dir, "benchmark"))
    document_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        min_by("item_id", struct(-col("containment"), "item_id")).alias("item_id"),
    )
    return (
        documents.select("doc_id")
        .join(document_stats, "doc_id", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "containment",
            "item_id",
        )
    )


def passage_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any 50-word sequences that occur earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def paragraph_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that are near duplicates of earlier ones in the corpus."""
    return ParagraphDeduplicator().deduplicate(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest to each one whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.where(col("vec_id") % 50 == 0), 5
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern matches, plus all its secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        formatted = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    documents = read_table(spark, data_dir, "documents")
    scanned = SecretScanner.fit(documents).scan(documents)
    return scanned.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    return (
        MainTextExtractor.fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked language model fit on the corpus."""
    documents = read_table(spark, data_dir, "documents")
    scored = MaskedLanguageModel.fit(documents).score(documents)
    return scored.select("doc_id", "n_words", "log_likelihood", "perplexity")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, including repeats."""
    plan = TRAINING_MIX.plan(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard"
    )
