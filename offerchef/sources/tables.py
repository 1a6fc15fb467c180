"""Source table schema definitions."""

from pyspark.sql import DataFrame

from offerchef.companies import COMPANIES, CompanyRegistry

# Identifiers are stored as strings to preserve leading zeros (007 is distinct from 7).
SCHEMAS = {
    "personal_offers": (
        "promotion_header_id string, loyalty_card_hash string, customer_public_hash string,"
        " material_number string, opco string, offer_date date, received_at timestamp"
    ),
    "articles": "article_number string, article_ft string, opco string",
    "article_hierarchy": "article_number string, department string, opco string",
    "opco_settings": (
        "opco string, system_message string, prompt_template string, pantry array<string>"
    ),
    "offer_file_lines": "file_path string, line_no bigint, line_text string",
    "recipe_requests": (
        "run_id bigint, c_id bigint, customer_hash string, opco string, offer_date date,"
        " sent_at timestamp, prompt_chars int"
    ),
    "model_replies": (
        "reply_id bigint, run_id bigint, r_id bigint, replied_at timestamp, outcome string,"
        " recipe string, prompt_tokens int, completion_tokens int, latency_ms int"
    ),
    "past_recipes": "customer_hash string, recipe string, published_at timestamp, opco string",
    "batch_result_lines": (
        "batch_id bigint, line_no bigint, opco string, offer_date date, delivered_at timestamp,"
        " line_text string"
    ),
}

ALLOCATION_SCHEMA = (
    "opco string, offer_date date, promotion_header_id string, customer_hash string,"
    " material_number string"
)


def with_customer_hash(
    personal_offers: DataFrame, companies: CompanyRegistry = COMPANIES
) -> DataFrame:
    """Map each company's customer column to ``customer_hash`` in batch or streaming offers."""
    return personal_offers.select(
        "opco",
        "offer_date",
        "promotion_header_id",
        companies.customer().alias("customer_hash"),
        "material_number",
        "received_at",
    )
