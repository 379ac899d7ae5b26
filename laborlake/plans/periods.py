"""Headline numbers of recent periods, kept up by one small summary per landing file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.operators import staging, summaries
from laborlake.plans import landing
from laborlake.session import new_run_dir
from laborlake.sources.output import write_parquet


def period_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Lines, postings, companies and median pay of the last week, month and quarter, on every day."""
    folder = new_run_dir(spark, "period_kpis")
    gate = landing.gate_from_reports(landing.publish_reports(spark, base, f"{folder}/reports"))
    lines = landing.loadable_lines(spark, base).join(landing.loadable_files(spark, base, gate), "source_file", "left_semi")
    staged = staging.stage_postings(lines.withColumn("ingested_at", F.col("landed_at")), strict=False, also=("source_file", "landed_at"))
    return summaries.period_kpis(write_parquet(summaries.file_summaries(staged), f"{folder}/summaries"))
