"""Line-by-line validation and parsing of delivered offer files.

The input has one row per line: ``file_path``, ``line_no`` and ``line_text``. Only header metadata
is joined to the lines, so even a single large file stays distributed across the cluster.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_if,
    exists,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    struct,
    try_element_at,
    when,
)

from offerchef.companies import COMPANIES, CompanyRegistry
from offerchef.functions.csv_lines import (
    parse_header,
    is_well_formed,
    find_unique_position,
    split_fields,
)
from offerchef.functions.per_company import by_opco
from offerchef.keys import COMPANY_DAY_KEY
from offerchef.operators.joins import lookup_join
from offerchef.operators.ordering import with_row_number
from offerchef.sources.scratch import stage

# OPCO/PersonalOffers/yyyy-MM-dd/offer_allocations_OPCO_yyyyMMdd.csv; opcos and dates must match.
_OFFER_PATH_PATTERN = r"/([^/]+)/PersonalOffers/((?!0000)(\d{4})-(\d\d)-(\d\d))/offer_allocations_\1_\3\4\5\.csv\z"
_VALUE_COLUMNS = ["promotion_header_id", "customer_hash", "material_number"]


def read_lines(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Read all files under a folder as numbered lines. Large files are read in parallel splits."""
    sort_key = struct("_metadata.file_block_start", monotonically_increasing_id())
    lines = spark.read.text(landing_folder, recursiveFileLookup=True).select(
        "_metadata.file_path", sort_key.alias("place"), col("value").alias("line_text")
    )
    numbered_lines = with_row_number(lines, ["file_path"], "place", "line_no")
    return numbered_lines.select("file_path", "line_no", "line_text")


class Deliveries:
    """Splits raw lines into valid offers and quarantined lines, and audits the source files."""

    def __init__(
        self, lines: DataFrame, companies: CompanyRegistry = COMPANIES
    ) -> None:
        headers = stage(_validate_files(lines, companies), "headers")
        self._lines = lookup_join(lines, headers, on=["file_path"]).withColumns(
            {
                "is_body": col("line_no") > col("header_line_no"),
                "is_blank": col("line_text") == "",
                "is_malformed": ~is_well_formed(col("line_text")),
                "fields": split_fields(col("line_text")),
            }
        )

    def offers(self) -> DataFrame:
        """Return one row per valid line of an accepted file. Empty and missing fields are null."""
        valid_lines = self._lines.where(
            col("refusal").isNull()
            & col("is_body")
            & ~col("is_blank")
            & ~col("is_malformed")
        )
        value_cols = [
            nullif(try_element_at("fields", col(f"{name}_at")), lit("")).alias(name)
            for name in _VALUE_COLUMNS
        ]
        return valid_lines.select("file_path", "line_no", *COMPANY_DAY_KEY, *value_cols)

    def quarantine(self) -> DataFrame:
        """Return malformed lines and all lines of rejected files, each with a ``reason``."""
        is_malformed_record = col("is_body") & col("is_malformed")
        reason = coalesce("refusal", when(is_malformed_record, "malformed_line"))
        labeled_lines = self._lines.select(
            "file_path", "line_no", "line_text", reason.alias("reason")
        )
        return labeled_lines.where(col("reason").isNotNull())

    def audit(self) -> DataFrame:
        """Return one row per file with its ``verdict`` and line counts by issue type."""
        is_body = col("is_body")
        n_lines = count_if(is_body)
        verdict = coalesce("refusal", when(n_lines == 0, "empty").otherwise("ok"))
        return (
            self._lines.groupBy("file_path", "refusal")
            .agg(
                verdict.alias("verdict"),
                n_lines.alias("n_lines"),
                count_if(is_body & col("is_blank")).alias("n_blank"),
                count_if(is_body & col("is_malformed")).alias("n_malformed"),
                count_if(is_body & (array_size("fields") != col("width"))).alias(
                    "n_ragged"
                ),
            )
            .drop("refusal")
        )


def _validate_files(lines: DataFrame, companies: CompanyRegistry) -> DataFrame:
    """Return each file's company, date, column positions and any rejection reason (``refusal``)."""
    headers = lines.groupBy("file_path").agg(
        F.min("line_no").alias("header_line_no"),
        parse_header(min_by("line_text", "line_no")).alias("names"),
        regexp_extract("file_path", _OFFER_PATH_PATTERN, 1).alias("opco"),
        regexp_extract("file_path", _OFFER_PATH_PATTERN, 2)
        .try_cast("date")
        .alias("offer_date"),
    )
    customer_column = by_opco(
        {opco: rules.customer_column.lower() for opco, rules in companies.rules.items()}
    )
    expected_headers = [
        lit("promotion_header_id"),
        customer_column,
        lit("material_number"),
    ]
    positions = {
        f"{name}_at": find_unique_position(col("names"), header)
        for name, header in zip(_VALUE_COLUMNS, expected_headers)
    }
    bad_path = customer_column.isNull() | col("offer_date").isNull()
    bad_header = exists(array(*positions), lambda position: position.isNull())
    return (
        headers.withColumns({**positions, "width": array_size("names")})
        .withColumn(
            "refusal", when(bad_path, "bad_path").when(bad_header, "bad_header")
        )
        .drop("names")
    )
