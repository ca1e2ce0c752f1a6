"""Text helpers that only modify ASCII characters, so that names in other scripts pass through unchanged."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_trim(text: Column) -> Column:
    return F.btrim(text, F.lit(string.whitespace))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def empty_as_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def is_non_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty. Never returns null."""
    return null_to_empty(text) != ""


def first_match(text: Column, pattern: str) -> Column:
    """Return the first capture group of the pattern's first match, or null."""
    return empty_as_null(F.regexp_extract(text, pattern, 1))


def squeeze_spaces(text: Column) -> Column:
    """Collapse consecutive whitespace, including non-breaking spaces, to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"[\s\xA0]+", " "))
