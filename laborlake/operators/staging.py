"""Staging: clean and type the stored raw tables in one projection each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions import casts
from laborlake.functions.text import fill_blank, trim_spaces
from laborlake.schema import BLANK_FILLS

STAGED_COLUMNS = (
    "job_id",
    "title",
    "company_name",
    "city",
    "state",
    "country",
    "work_type",
    "currency",
    "job_description",
    "salary_min",
    "salary_max",
    "posted_date",
    "ingested_at",
)


def stage_postings(raw: DataFrame, strict: bool = True, also: tuple[str, ...] = ()) -> DataFrame:
    """Trim text, fill blank places and companies, and cast salaries and dates.

    title, work_type and currency are trimmed of U+0020 spaces (nulls stay
    null); company_name, city, state and country are trimmed and a null or
    empty result becomes 'Unknown ...'. Salaries become decimal(12,2) and
    posted_date a DATE. With ``strict`` the job fails on the first value
    that does not parse; otherwise such values become null. job_id, the
    description and ingested_at pass through, and so do the columns ``also``;
    is_parsed is dropped.
    """
    return raw.select(
        F.col("job_id"),
        trim_spaces(F.col("title")).alias("title"),
        *[fill_blank(F.col(c), d).alias(c) for c, d in BLANK_FILLS.items()],
        trim_spaces(F.col("work_type")).alias("work_type"),
        trim_spaces(F.col("currency")).alias("currency"),
        F.col("job_description"),
        casts.salary(F.col("salary_min"), strict, "salary_min").alias("salary_min"),
        casts.salary(F.col("salary_max"), strict, "salary_max").alias("salary_max"),
        casts.posted_date(F.col("posted_date"), strict).alias("posted_date"),
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
        *also,
    )


def stage_skills(raw_skills: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Stored skill tags with the skill name trimmed; no filter, no de-duplication. The columns ``also`` pass through."""
    return raw_skills.select(F.col("job_id"), trim_spaces(F.col("skill_name")).alias("skill_name"), *also)


def pending_postings(raw: DataFrame) -> DataFrame:
    """Postings whose skills were not extracted since their last load
    (is_parsed false; a null flag is not pending)."""
    return raw.where(F.col("is_parsed") == F.lit(False)).select("job_id", "job_description")


def unparseable_flags() -> list[Column]:
    """Whether a posting's stored salaries and date are values that strict staging would reject."""
    return [
        casts.salary_is_bad(F.col("salary_min")),
        casts.salary_is_bad(F.col("salary_max")),
        casts.date_is_bad(F.col("posted_date")),
    ]


def unparseable_measures() -> list[Column]:
    """Aggregates counting stored salaries and dates that strict staging would reject."""
    names = ("bad_salary_min", "bad_salary_max", "bad_posted_date")
    return [F.count_if(flag).alias(name) for flag, name in zip(unparseable_flags(), names)]


def unparseable_counts(raw: DataFrame) -> DataFrame:
    """One row counting stored salaries and dates that strict staging would reject."""
    return raw.agg(*unparseable_measures())
