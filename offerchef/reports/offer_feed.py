"""Data quality reports for the offer feed: completeness, timeliness and customer hash validity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    regexp_replace,
    sequence,
    translate,
    when,
)

from offerchef.dataset import Dataset
from offerchef.functions.dates import utc_date
from offerchef.keys import (
    ALLOCATION_KEY,
    COMPANY_DAY_KEY,
    CUSTOMER_KEY,
    CUSTOMER_DAY_KEY,
)
from offerchef.operators.catalog import Catalog
from offerchef.operators.joins import lookup_join, bloom_prefilter
from offerchef.sources.dated import collect_distinct_days

# Number of lowercase hexadecimal digits in a valid customer hash.
HASH_DIGITS = 64


def build_delivery_calendar(offers: DataFrame) -> DataFrame:
    """Return one row per company and day in the offer date range, including days with no offers."""
    allocations = offers.groupBy(ALLOCATION_KEY).agg(
        count("*").alias("n_rows"),
        count_if(utc_date("received_at") > col("offer_date")).alias("n_late_rows"),
        F.max("received_at").alias("received_at"),
    )
    late_customer = when(col("n_late_rows") > 0, col("customer_hash"))
    daily_stats = allocations.groupBy(COMPANY_DAY_KEY).agg(
        F.sum("n_rows").alias("n_offers"),
        F.sum("n_late_rows").alias("n_late"),
        count_distinct(late_customer).alias("n_late_customers"),
        F.sum(col("n_rows") - 1).alias("n_repeats"),
        F.max("received_at").alias("last_received_at"),
    )
    calendar = (
        offers.select(COMPANY_DAY_KEY)
        .distinct()
        .agg(
            collect_set("opco").alias("opco"),
            sequence(F.min("offer_date"), F.max("offer_date")).alias("offer_date"),
        )
        .withColumn("opco", explode("opco"))
        .withColumn("offer_date", explode("offer_date"))
    )
    return calendar.join(daily_stats, COMPANY_DAY_KEY, "left").fillna(0)


def find_malformed_hashes(offers: DataFrame) -> DataFrame:
    """Return each malformed hash with its ``damage`` type and, if repairable, ``repaired_hash``.

    ``is_known`` indicates whether the repaired hash appears in the same company's offers.
    """
    customer_hash = col("customer_hash")
    lowercase_hash = translate(customer_hash, "ABCDEF", "abcdef")
    hex_digits = regexp_replace(lowercase_hash, "[^0-9a-f]", "")
    damage_type = (
        when(col("repaired_hash").isNull(), "wrong_length")
        .when(col("repaired_hash") == lowercase_hash, "upper_case")
        .otherwise("stray_characters")
    )
    known_hashes = offers.select(
        customer_hash.alias("digits"), "opco", lit(True).alias("is_known")
    )
    return (
        offers.where(~customer_hash.rlike(rf"\A[0-9a-f]{{{HASH_DIGITS}}}\z"))
        .groupBy(CUSTOMER_KEY)
        .agg(count("*").alias("n_offers"), hex_digits.alias("digits"))
        .withColumn(
            "repaired_hash", when(length("digits") == HASH_DIGITS, col("digits"))
        )
        .join(
            known_hashes.where(length("digits") == HASH_DIGITS).distinct(),
            ["digits", "opco"],
            "left",
        )
        .select(
            "opco",
            "customer_hash",
            damage_type.alias("damage"),
            "repaired_hash",
            "is_known",
            "n_offers",
        )
        .fillna(False)
    )


def find_stale_requests(
    requests: DataFrame, offers: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return customer-days with listed offers received after the last request, and their count."""
    last_requests = requests.groupBy(CUSTOMER_DAY_KEY).agg(
        F.max("sent_at").alias("last_sent_at")
    )
    offers = offers.where(col("offer_date").isin(collect_distinct_days(requests)))
    offers = bloom_prefilter(offers, requests, CUSTOMER_DAY_KEY)
    return (
        lookup_join(catalog.listed_offers(offers), last_requests, on=CUSTOMER_DAY_KEY)
        .groupBy(*COMPANY_DAY_KEY, "customer_hash", "last_sent_at")
        .agg(
            F.max("received_at").alias("last_received_at"),
            count("*").alias("n_offers"),
            count_if(col("received_at") > col("last_sent_at")).alias("n_missed"),
        )
        .where(col("n_missed") > 0)
    )


def offer_delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, late and duplicate offer counts per company and calendar day."""
    return build_delivery_calendar(Dataset(spark, data_dir).offers)


def damaged_customer_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed customer hashes, whose recipes incur costs but cannot be delivered."""
    return find_malformed_hashes(Dataset(spark, data_dir).offers)


def outdated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model requests to resend because they were sent before all offers had arrived."""
    dataset = Dataset(spark, data_dir)
    return find_stale_requests(dataset.requests, dataset.offers, dataset.catalog)
