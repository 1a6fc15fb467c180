"""Strict parsing of individual CSV lines.

Spark's CSV reader silently repairs invalid quoting and applies one header to all files. Delivered
files have different headers and their malformed lines must be quarantined, so they are parsed here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    btrim,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+"|[^",]*+)'


def is_well_formed(line: Column) -> Column:
    """Check that double quotes occur only as single pairs around whole fields."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null for an empty or malformed line."""
    quoted = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    unquoted = transform(quoted, lambda field: btrim(field, lit('"')))
    return (
        when(line == "", None)
        .when(~line.contains('"'), split(line, ","))
        .when(is_well_formed(line), unquoted)
    )


def parse_header(header: Column) -> Column:
    """Parse a header line into lowercase column names, ignoring a leading byte-order mark."""
    return split_fields(lower(regexp_replace(header, r"\A\x{FEFF}", "")))


def find_unique_position(names: Column, name: Column) -> Column:
    """Return the 1-based position of ``name``, or null if it is missing or duplicated."""
    occurs_once = size(names) - size(array_remove(names, name)) == 1
    return when(occurs_once, array_position(names, name).cast("int"))
