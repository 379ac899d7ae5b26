"""Exact aggregates of money columns.

Salaries are decimals with two places, and medians of them and midpoints
between them need at most four. Aggregating them as fixed-point integers
(units of 1/10,000) makes sums, means, medians and quartiles exact and
independent of partitioning and summation order; the result is converted
to double once, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY_SCALE = 4
_UNIT = 10**MONEY_SCALE


def money_units(c: Column) -> Column:
    """A money value (double or decimal) as a whole number of 1/10,000 units."""
    return F.round(c.cast("double") * _UNIT).cast("long")


def _units_decimal(c: Column) -> Column:
    return money_units(c).cast("decimal(38,0)")


def exact_sum(c: Column) -> Column:
    """Sum of a money column, exact, as double; null when all values are null."""
    return (F.sum(_units_decimal(c)) / F.lit(_UNIT)).cast("double")


def exact_mean(c: Column) -> Column:
    """Mean of a money column over its non-null values as double: the exact
    sum divided once by the count; null when there is no value."""
    return F.sum(_units_decimal(c)).cast("double") / (F.count(c) * F.lit(_UNIT)).cast("double")


def mean_rounded(name: str, digits: int = 2) -> Column:
    """Mean of money column ``name`` rounded half away from zero to ``digits`` places.

    Computed with integer arithmetic: round(T / (U*n)) where T is the exact
    sum in units. Null when the column has no value.
    """
    step = 10 ** (MONEY_SCALE - digits)
    total = f"sum(cast(round(cast({name} as double) * {_UNIT}) as decimal(38,0)))"
    count = f"count({name})"
    rounded_steps = (
        f"((2 * abs({total}) + {step} * {count}) div (2 * {step} * {count}))"
    )
    return F.expr(
        f"CASE WHEN {count} = 0 THEN NULL "
        f"ELSE cast(sign({total}) * {rounded_steps} AS double) / {10**digits} END"
    )


def exact_median(c: Column) -> Column:
    """Continuous median (mean of the two middle values for an even count).

    As a plain aggregate this keeps a value -> count map per group; for
    grouped medians over large inputs use ``grouped_medians``, which first
    builds a frequency table so no group's final merge exceeds its
    distinct values.
    """
    return F.percentile(money_units(c), F.lit(0.5)) / F.lit(float(_UNIT))


def grouped_medians(
    df: DataFrame,
    by: Sequence[str],
    cols: dict[str, str],
    count_as: str | None = None,
) -> DataFrame:
    """Exact continuous medians of money columns per group of ``by``.

    ``cols`` maps each input column to its output name. The columns are
    stacked into (column, value) pairs and counted per (group, column,
    value) first: that shuffle is keyed by the value too, so a hot group
    is spread over many tasks. The medians are then weighted percentiles
    over the frequency table, whose size per group is bounded by its
    distinct values. A group whose values are all null gets a null
    median. With ``count_as`` the group's row count is added.
    """
    names = list(cols)
    stacked = df.select(
        *by,
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("__k"), money_units(F.col(c)).alias("__u")) for i, c in enumerate(names)])
        ).alias("__s"),
    ).select(*by, "__s.__k", "__s.__u")
    freq = stacked.groupBy(*by, "__k", "__u").agg(F.count(F.lit(1)).alias("__c"))
    aggs = [
        (F.percentile(F.when(F.col("__k") == i, F.col("__u")), F.lit(0.5), F.col("__c")) / F.lit(float(_UNIT))).alias(cols[c])
        for i, c in enumerate(names)
    ]
    if count_as:
        aggs = [F.sum(F.when(F.col("__k") == 0, F.col("__c"))).alias(count_as)] + aggs
    grouped = freq.groupBy(*by).agg(*aggs) if by else freq.agg(*aggs)
    return grouped


def frequency_table(df: DataFrame, by: Sequence[str], col: str) -> DataFrame:
    """Rows per (group, value units) of a money column: by..., __u, __c."""
    return df.groupBy(*by, money_units(F.col(col)).alias("__u")).agg(F.count(F.lit(1)).alias("__c"))
