"""Headline numbers of any span of days from one small summary per landing file.

A summary holds a line count and three sketches, of a size that doesn't grow with the
file. Sketches merge, so a span is answered without reading its postings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Registers of a distinct count (2 to this power): a standard error of about 0.8%.
COUNT_SIZE = 14
# Values a quantile sketch keeps at each level: a rank error of about 0.4%.
QUANTILE_SIZE = 800
PERIODS = (7, 30, 90)


def file_summaries(lines: DataFrame) -> DataFrame:
    """One summary per source_file of staged lines (job_id, company_name, salary_min, salary_max, landed_at)."""
    midpoint = ((F.col("salary_min") + F.col("salary_max")) / 2).cast("double")
    return lines.withColumn("midpoint", midpoint).groupBy("source_file").agg(
        F.to_date(F.max("landed_at")).alias("day"),
        F.count("*").alias("lines"),
        F.hll_sketch_agg("job_id", F.lit(COUNT_SIZE)).alias("postings"),
        F.hll_sketch_agg("company_name", F.lit(COUNT_SIZE)).alias("companies"),
        F.count("midpoint").alias("paid"),
        F.kll_sketch_agg_double("midpoint", F.lit(QUANTILE_SIZE)).alias("midpoints"),
    )


def period_kpis(summaries: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Headline numbers of the last ``periods`` days, for every day from the first summary to the last.

    Returns day, window_days, lines, postings, companies and median_midpoint, which is null
    without pay. Distinct counts and the median's rank are approximate.
    """
    daily = summaries.groupBy("day").agg(
        F.sum("lines").alias("lines"),
        F.hll_union_agg("postings").alias("postings"),
        F.hll_union_agg("companies").alias("companies"),
        F.sum("paid").alias("paid"),
        F.kll_merge_agg_double("midpoints").alias("midpoints"),
    )
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day")).join(daily, "day", "left")
    results = []
    for period in periods:
        # One row a calendar day, however many postings there are.
        window = Window.partitionBy(F.lit(period)).orderBy("day").rowsBetween(1 - period, 0)
        merged = days.select(
            "day",
            F.lit(period).alias("window_days"),
            F.coalesce(F.sum("lines").over(window), F.lit(0)).alias("lines"),
            F.hll_union_agg("postings").over(window).alias("postings"),
            F.hll_union_agg("companies").over(window).alias("companies"),
            F.sum("paid").over(window).alias("paid"),
            F.kll_merge_agg_double("midpoints").over(window).alias("midpoints"),
        )
        median = F.when(F.col("paid") > 0, F.kll_sketch_get_quantile_double("midpoints", F.lit(0.5)))
        counts = [F.when(F.col("lines") > 0, F.hll_sketch_estimate(c)).otherwise(0).alias(c) for c in ("postings", "companies")]
        results.append(merged.select("day", "window_days", "lines", *counts, median.alias("median_midpoint")))
    result = results[0]
    for more in results[1:]:
        result = result.unionByName(more)
    return result
