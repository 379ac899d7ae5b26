"""Jobs on the files of several job boards, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.operators import boards, openings, tagging
from laborlake.session import new_run_dir
from laborlake.sources import tables
from laborlake.sources.output import write_parquet
from laborlake.sources.reports import read_reports, write_reports


def board_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Quality reports of files that bring their own header, written as <stem>_quality.json and read back."""
    folder = new_run_dir(spark, "board_reports")
    write_reports(boards.board_file_report(tables.board_feed(spark, base)), folder)
    dates = F.col("posted_date_quality")
    return read_reports(spark, folder).select(
        F.col("file_path").alias("source_file"),
        "board",
        "row_count",
        "column_count",
        "missing_columns",
        "null_rates",
        "duplicate_job_ids",
        "invalid_work_types",
        "invalid_currencies",
        dates["checked"].alias("dates_checked"),
        dates["invalid_count"].alias("invalid_count"),
        dates["future_count"].alias("future_count"),
        dates["stale_count"].alias("stale_count"),
        F.to_date(dates["oldest_posted_date"]).alias("oldest_posted_date"),
        F.to_date(dates["newest_posted_date"]).alias("newest_posted_date"),
        F.size("warnings").alias("warning_count"),
        F.size("failures").alias("failure_count"),
        "passed",
    )


def source_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How steadily each job board delivers, and where it fell silent."""
    return boards.source_coverage(tables.board_feed(spark, base))


def unique_openings(spark: SparkSession, base: str) -> DataFrame:
    """The opening that each current ad describes: demand counts an opening once, however many boards list it."""
    ads = boards.current_ads(tables.board_feed(spark, base))
    return openings.unique_openings(write_parquet(ads, f"{new_run_dir(spark, 'unique_openings')}/ads"))


def merged_openings(spark: SparkSession, base: str) -> DataFrame:
    """One record for each opening: what one job board's ad leaves out comes from another's."""
    folder = new_run_dir(spark, "merged_openings")
    ads = write_parquet(boards.current_ads(tables.board_feed(spark, base)), f"{folder}/ads")
    opening_ads = write_parquet(openings.unique_openings(ads), f"{folder}/openings")
    skills = tagging.tag_phrases(ads, tagging.dictionary_spellings(tables.skill_terms(spark, base)))
    return openings.merged_openings(ads, opening_ads, skills)


# ================================================================ reference SQL

SOURCE_COVERAGE_SQL = """
WITH span AS (SELECT CAST(min(landed_at) AS DATE) AS a, CAST(max(landed_at) AS DATE) AS z FROM board_feed),
d AS (SELECT DISTINCT board, CAST(landed_at AS DATE) AS day FROM board_feed),
edges AS (SELECT board, day FROM d
          UNION ALL SELECT DISTINCT board, a - 1 FROM d, span UNION ALL SELECT DISTINCT board, z + 1 FROM d, span),
g AS (SELECT board, day - lag(day) OVER (PARTITION BY board ORDER BY day) - 1 AS gap FROM edges)
SELECT board, count(DISTINCT source_file) AS files, count(*) AS lines,
       count(DISTINCT CAST(landed_at AS DATE)) AS covered_days,
       count(DISTINCT CAST(landed_at AS DATE)) / (SELECT z - a + 1 FROM span) AS coverage,
       (SELECT max(gap) FROM g WHERE g.board = f.board) AS longest_gap_days, max(landed_at) AS last_landed_at
FROM board_feed f GROUP BY board
"""
