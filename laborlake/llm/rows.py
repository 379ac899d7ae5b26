"""Column helpers: wide array work on single rows, and names that no column has yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_value(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with ``value``, computed once a row.

    The optimizer copies a plain column's expression into lambdas that use it, where it
    would run again for every element; it doesn't copy what explode returns.
    """
    return rows.select("*", F.explode(F.array(value)).alias(name))


def unused(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from all columns of ``rows``."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
