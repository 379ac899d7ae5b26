"""Text cleaning rules: trimming, blanks and null-like tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborlake.schema import NULL_TOKENS

# A word character for skill matching: Unicode letter, mark, decimal digit or underscore.
WORD_CHAR = r"[\p{L}\p{M}\p{Nd}_]"
NON_WORD_BEFORE = r"(?<![\p{L}\p{M}\p{Nd}_])"
NON_WORD_AFTER = r"(?![\p{L}\p{M}\p{Nd}_])"


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(c)


def blank_as_null(c: Column) -> Column:
    """The empty string becomes null; every other value is kept."""
    return F.nullif(c, F.lit(""))


def fill_blank(c: Column, default: str) -> Column:
    """Trim spaces; null or empty after trimming becomes ``default``."""
    return F.coalesce(F.nullif(trim_spaces(c), F.lit("")), F.lit(default))


def null_like_as_null(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null, empty, or exactly one of the null-like tokens becomes null (case-sensitive)."""
    return F.when(c.isin(*tokens) | (c == ""), F.lit(None).cast("string")).otherwise(c)
