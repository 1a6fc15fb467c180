"""Column expressions for company-specific values."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when


def by_opco(values: Mapping[str, Any], otherwise: Any = None) -> Column:
    """Build a CASE expression that maps a row's ``opco`` to its column or literal in ``values``."""
    case_expr = when(lit(False), None)
    for opco, value in values.items():
        case_expr = case_expr.when(col("opco") == opco, lit(value))
    return case_expr.otherwise(lit(otherwise))
