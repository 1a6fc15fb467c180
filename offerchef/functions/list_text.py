"""Format article names for prompts, matching Python's ``repr`` of a list of strings."""

import sys
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

LIST_SEPARATOR = ", "

# Characters that are printable according to the JVM's Unicode tables.
_PRINTABLE = r"\p{L} \p{N}\p{P}\p{S}\p{M}"


def printed_name(name: Column) -> Column:
    """Quote and escape a name like Python's ``repr``. Null is rendered as ``None``."""
    squote, dquote = lit("'"), lit('"')
    escaped = _escape(name)
    return (
        when(name.isNull(), "None")
        .when(name.contains("'") & ~name.contains('"'), concat(dquote, escaped, dquote))
        .otherwise(concat(squote, replace(escaped, squote, lit("\\'")), squote))
    )


def _escape(text: Column) -> Column:
    text = replace(text, lit("\\"), lit("\\\\"))
    pieces = regexp_extract_all(text, lit(f"[{_PRINTABLE}]+|(?s:.)"), 0)
    escaped = concat_ws("", transform(pieces, _escape_piece))
    return when(text.rlike(f"[^{_PRINTABLE}]"), escaped).otherwise(text)


def _escape_piece(piece: Column) -> Column:
    code_point = F.ascii(piece)
    return (
        when(piece.rlike(f"[{_PRINTABLE}]"), piece)
        .when(piece == "\t", r"\t")
        .when(piece == "\n", r"\n")
        .when(piece == "\r", r"\r")
        .when(code_point <= 0xFF, format_string(r"\x%02x", code_point))
        .when(piece.rlike(_build_printable_char_class()), piece)
        .when(code_point <= 0xFFFF, format_string(r"\u%04x", code_point))
        .otherwise(format_string(r"\U%08x", code_point))
    )


@cache
def _build_printable_char_class() -> str:
    """Build a regex character class of the code points above Latin-1 that Python leaves unescaped.

    The JVM's Unicode tables can be older than Python's and would treat recent emoji as unassigned.
    """
    ranges = []
    for is_printable, group in groupby(
        map(chr, range(0x100, sys.maxunicode + 1)), str.isprintable
    ):
        if is_printable:
            characters = list(group)
            ranges.append(f"{characters[0]}-{characters[-1]}")
    return f"[{''.join(ranges)}]"
