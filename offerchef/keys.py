"""Key columns for joins and aggregations.

Customer and article IDs are scoped to their opco. The most selective column comes first
because Spark's sorter compares a prefix of the first column before it compares whole rows.
"""

ARTICLE = ["material_number", "opco"]
CUSTOMER_KEY = ["customer_hash", "opco"]
CUSTOMER_DAY_KEY = ["customer_hash", "opco", "offer_date"]
COMPANY_DAY_KEY = ["opco", "offer_date"]
REQUEST_KEY = ["c_id", "run_id"]
PUBLICATION_KEY = ["opco", "customer_hash", "published_at"]

# Identifies one offer of one article to one customer. Columns are listed in output order.
ALLOCATION_KEY = [
    "opco",
    "offer_date",
    "promotion_header_id",
    "customer_hash",
    "material_number",
]
