"""Parquet tables of a data folder: ``<base>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.schema import POSTING_COLUMNS, RAW_COLUMNS


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def posting_store(spark: SparkSession, base: str) -> DataFrame:
    """The stored raw postings: 12 texts, is_parsed and ingested_at (timestamp_ntz)."""
    df = read_table(spark, base, "posting_store")
    return df.select(
        *POSTING_COLUMNS,
        F.col("is_parsed").cast("boolean").alias("is_parsed"),
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
    )


def job_skill_store(spark: SparkSession, base: str) -> DataFrame:
    """The stored skill tags (job_id, skill_name)."""
    return read_table(spark, base, "job_skill_store").select("job_id", "skill_name")


def posting_feed(spark: SparkSession, base: str) -> DataFrame:
    """Landing lines as delivered: 12 texts, source_file and landed_at."""
    df = read_table(spark, base, "posting_feed")
    return df.select(
        *POSTING_COLUMNS,
        "source_file",
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"),
    )


def board_feed(spark: SparkSession, base: str) -> DataFrame:
    """Lines of job boards' files: source_file, board, landed_at and the named values ``fields``."""
    df = read_table(spark, base, "board_feed")
    return df.select("source_file", "board", F.col("landed_at").cast("timestamp_ntz").alias("landed_at"), "fields")


def skill_terms(spark: SparkSession, base: str) -> DataFrame:
    """The skill dictionary (term_id, skill_name, skill_category, aliases)."""
    return read_table(spark, base, "skill_terms")


def fx_rates(spark: SparkSession, base: str) -> DataFrame:
    """Daily currency quotes (rate_date, currency, usd_per_unit)."""
    return read_table(spark, base, "fx_rates")


def raw_columns(df: DataFrame) -> DataFrame:
    """Project a raw postings frame to its 14 stored columns, in order."""
    return df.select(*RAW_COLUMNS)
