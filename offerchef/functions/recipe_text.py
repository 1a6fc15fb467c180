"""Parse and validate recipe text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    transform,
    upper,
    when,
)

# Code point ranges counted as letters of each script, in tie-breaking order.
SCRIPTS = {
    "latin": r"A-Za-z\x{00C0}-\x{024F}",
    "greek": r"\x{0370}-\x{03FF}",
    "cyrillic": r"\x{0400}-\x{04FF}",
}

# Complete text ends in terminal punctuation or a pictograph, ignoring closing marks and whitespace.
_COMPLETE_ENDING_PATTERN = (
    r"""[.!?…\p{So}][\s"'*_\p{Pe}\p{Pi}\p{Pf}\p{Sk}\x{FE0F}]*+\z"""
)
_EMPTY_LAST_STEP_PATTERN = r"\n *+[0-9]++[.)]\s*+\z"


def has_text(text: Column | str) -> Column:
    """Check that a value is neither null nor empty. The result is never null."""
    return coalesce(octet_length(text) > 0, lit(False))


def count_script_letters(text: Column | str, script: str) -> Column:
    """Count the code points in ``text`` that match ``SCRIPTS[script]``. Return 0 for null."""
    letters = regexp_replace(text, f"[^{SCRIPTS[script]}]+", "")
    return coalesce(length(letters), lit(0)).cast("long")


def ingredients(recipe: Column | str) -> Column:
    """Extract distinct, uppercased ingredients from bullet lines such as ``- Name: amount``."""
    bullet_pattern = lit(r"(?md)^ *+[-*] ([^:\n]*+)")
    raw_names = regexp_extract_all(coalesce(recipe, lit("")), bullet_pattern, 1)
    normalized_names = transform(raw_names, lambda name: upper(btrim(name, lit(" \r"))))
    return array_distinct(array_remove(normalized_names, ""))


def defect(recipe: Column, max_chars: int) -> Column:
    """Return the reason a recipe fails validation, or null if it is valid.

    A complete recipe has bullet lines, then numbered steps, and ends with a full sentence rather
    than a bare step number. Complete text without bullet lines is usually a model refusal.
    """
    return (
        when(recipe.isNull() | ~recipe.rlike(r"[^ \t\r\n]"), "blank")
        .when(~recipe.rlike(_COMPLETE_ENDING_PATTERN), "cut_off")
        .when(~recipe.rlike(r"(?md)^ *+[-*] "), "no_ingredients")
        .when(~recipe.rlike(r"(?md)^ *+[0-9]++[.)] "), "no_steps")
        .when(recipe.rlike(_EMPTY_LAST_STEP_PATTERN), "cut_off")
        .when(length(recipe) > max_chars, "too_long")
    )
