"""Normalize article numbers for use as join keys."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, ltrim, regexp_replace, trim


def article_key(article_number: Column | str) -> Column:
    """Strip leading zeros from a master data article number; all zeros give an empty string."""
    return ltrim(article_number, lit("0"))


def normalize_material_number(material_number: Column | str) -> Column:
    """Strip spreadsheet artifacts: surrounding spaces, a trailing ``.0`` and leading zeros."""
    return article_key(regexp_replace(trim(material_number), r"\.0\z", ""))
