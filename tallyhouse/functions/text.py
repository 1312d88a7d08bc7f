"""Column expressions for cleaning string fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_replace, when

# Unicode whitespace and the four ASCII separator control characters. `trim` only removes spaces.
_WHITESPACE_PATTERN = r"[\s\x1c-\x1f]"
_TRIM_PATTERN = rf"(?U)\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"

# The only strings that are parsed as true.
TRUE_STRINGS = ("True", "true", "1")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null, preserving whitespace-only strings."""
    return when(text != "", text)


def normalize_label(text: Column) -> Column:
    """Lowercase and trim surrounding whitespace. Null becomes an empty string."""
    return lower(regexp_replace(coalesce(text, lit("")), _TRIM_PATTERN, ""))


def flag(text: Column) -> Column:
    """Parse a boolean flag: true for `TRUE_STRINGS`, false for other strings, null for null."""
    return text.isin(*TRUE_STRINGS)
