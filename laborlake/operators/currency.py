"""Salaries in US dollars by the latest quote on or before the posting date.

The as-of lookup is turned into equi-joins: the quote table (one row per
currency and business day) is expanded to a calendar with one row per
currency and day from its first to its last quote, carrying the latest
quote so far; days after a currency's last quote take that last quote.
Both lookup tables grow with the quote history, not with the postings;
Spark broadcasts the calendar while it is small and joins by shuffle beyond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_quotes(fx: DataFrame) -> DataFrame:
    """One quote per (currency, rate_date); repeated deliveries are copies."""
    return fx.select("currency", "rate_date", "usd_per_unit").dropDuplicates(["currency", "rate_date"])


def quote_calendar(fx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(daily calendar, last quote per currency).

    The calendar has currency, day, rate_date, usd_per_unit for every day
    from each currency's first to last quote.
    """
    quotes = distinct_quotes(fx)
    spans = quotes.groupBy("currency").agg(F.min("rate_date").alias("first"), F.max("rate_date").alias("last"))
    days = spans.select("currency", F.explode(F.sequence("first", "last")).alias("day"))
    marked = days.join(
        quotes.withColumnRenamed("rate_date", "day").withColumn("rate_date", F.col("day")),
        ["currency", "day"],
        "left",
    )
    latest = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    calendar = marked.select(
        "currency",
        "day",
        F.last("rate_date", ignorenulls=True).over(latest).alias("rate_date"),
        F.last("usd_per_unit", ignorenulls=True).over(latest).alias("usd_per_unit"),
    )
    last = quotes.join(spans.select("currency", F.col("last").alias("rate_date")), ["currency", "rate_date"], "inner")
    return calendar, last.select("currency", F.col("rate_date").alias("last_date"), F.col("usd_per_unit").alias("last_rate"))


def normalize_currency(fact: DataFrame, fx: DataFrame) -> DataFrame:
    """Per fact row: the quote used and the three salaries in US dollars.

    Quote fields and USD salaries are null for a null posted_date, an
    unknown currency or a date before the currency's first quote.
    """
    calendar, last = quote_calendar(fx)
    last = F.broadcast(last)  # one row per currency
    joined = (
        fact.join(
            calendar.withColumnRenamed("day", "posted_date"),
            ["currency", "posted_date"],
            "left",
        )
        .join(last, ["currency"], "left")
    )
    late = F.col("posted_date") > F.col("last_date")
    rate_date = F.when(late, F.col("last_date")).otherwise(F.col("rate_date"))
    rate = F.when(late, F.col("last_rate")).otherwise(F.col("usd_per_unit"))
    return joined.select(
        "job_id",
        "currency",
        rate_date.alias("rate_date"),
        rate.alias("usd_per_unit"),
        (F.col("salary_min") * rate).alias("salary_min_usd"),
        (F.col("salary_max") * rate).alias("salary_max_usd"),
        (F.col("salary_midpoint") * rate).alias("salary_midpoint_usd"),
    )
