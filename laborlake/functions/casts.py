"""Typed parsing of landing text: salaries to decimal(12,2), dates to DATE.

Strict parsing raises inside the Spark job on the first bad value, so a
bad batch can never be half-published; lenient parsing turns bad values
into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SALARY_TYPE = "decimal(12,2)"

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?"
# The same with surrounding whitespace allowed, as the staging casts accept it.
PADDED_DECIMAL = r"^\s*" + PLAIN_DECIMAL + r"\s*\z"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_plain_decimal(c: Column) -> Column:
    """True when the text is exactly a plain decimal number (no spaces allowed)."""
    return c.rlike("^" + PLAIN_DECIMAL + r"\z")


def iso_date(c: Column) -> Column:
    """The DATE for an existing calendar day written yyyy-MM-dd, else null."""
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def _fail(message: str, c: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message + ": '"), c, F.lit("'")))


def salary(c: Column, strict: bool = True, name: str = "salary") -> Column:
    """Parse salary text to decimal(12,2), rounding half away from zero.

    Null or empty gives null. Otherwise the text must be a plain decimal,
    optionally padded with whitespace, with at most 10 integer digits.
    Anything else is null when lenient and fails the job when strict.
    """
    parsed = F.when(c.rlike(PADDED_DECIMAL), F.trim(c).try_cast(SALARY_TYPE))
    if not strict:
        return parsed
    return (
        F.when(_missing(c), F.lit(None).cast(SALARY_TYPE))
        .when(parsed.isNotNull(), parsed)
        .otherwise(_fail(f"{name} is not a decimal(12,2) number", c).cast(SALARY_TYPE))
    )


def posted_date(c: Column, strict: bool = True, name: str = "posted_date") -> Column:
    """Parse yyyy-MM-dd text to DATE. Null or empty gives null; any other
    text that is not an existing calendar day is null when lenient and
    fails the job when strict."""
    parsed = iso_date(c)
    if not strict:
        return parsed
    return (
        F.when(_missing(c), F.lit(None).cast("date"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(_fail(f"{name} is not a yyyy-MM-dd date", c).cast("date"))
    )


def salary_is_bad(c: Column) -> Column:
    """True for salary text that strict staging rejects."""
    return ~_missing(c) & F.when(c.rlike(PADDED_DECIMAL), F.trim(c).try_cast(SALARY_TYPE)).isNull()


def date_is_bad(c: Column) -> Column:
    """True for date text that strict staging rejects."""
    return ~_missing(c) & iso_date(c).isNull()
