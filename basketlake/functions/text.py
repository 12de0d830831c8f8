"""Text normalisation of catalog names and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
ASCII_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other spaces stay."""
    return F.regexp_replace(col, "^ +| +$", "")


def normalize_label(col: Column) -> Column:
    """Aisle or department label: Unicode lower case, outer spaces removed, inner text kept."""
    return strip_spaces(F.lower(col))


def normalize_product_name(col: Column) -> Column:
    """Clean product name: lower case, each ASCII white-space run made one space, outer spaces removed."""
    return strip_spaces(F.regexp_replace(F.lower(col), ASCII_WHITESPACE_RUN, " "))


def contains_word(col: Column, keyword: str) -> Column:
    """True when ``keyword`` occurs not preceded or followed by a letter or digit."""
    pattern = "(?<![\\p{L}\\p{N}])" + _regex_escape(keyword) + "(?![\\p{L}\\p{N}])"
    return col.rlike(pattern)


def _regex_escape(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c != " " else c for c in text)
