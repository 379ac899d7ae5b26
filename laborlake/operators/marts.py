"""The star schema: one posting fact, company, location and skill dimensions
and a posting-to-skill bridge, all built from staged frames.

Keys are MD5 hashes of natural values, so no mart reads another and all
five can be computed independently from staging. Columns named in ``also``
pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.functions.keys import surrogate_key
from laborlake.operators.impute import impute_salaries
from laborlake.schema import DEFAULT_SKILL_CATEGORY, SKILL_CATEGORIES

FACT_COLUMNS = (
    "job_key",
    "job_id",
    "job_title",
    "company_key",
    "location_key",
    "posted_date",
    "salary_min",
    "salary_max",
    "salary_midpoint",
    "currency",
    "work_type",
)


def non_blank(df: DataFrame, *cols: str) -> DataFrame:
    """Rows where any listed column is neither null nor empty."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | (F.col(c).isNotNull() & (F.col(c) != ""))
    return df.where(cond)


def dim_companies(staged: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Distinct staged company names (exact, case-sensitive) with their hashed key."""
    names = non_blank(staged, "company_name").select("company_name", *also).distinct()
    return names.select(surrogate_key(F.col("company_name")).alias("company_key"), "company_name", *also)


def dim_locations(staged: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Distinct staged (city, state, country) with the MD5 of 'city-state-country'.

    Two triples whose dash-joined text is equal keep two rows with one key;
    the uniqueness test on location_key reports them.
    """
    places = non_blank(staged, "city", "state", "country").select("city", "state", "country", *also).distinct()
    return places.select(
        surrogate_key(F.col("city"), F.col("state"), F.col("country")).alias("location_key"),
        "city",
        "state",
        "country",
        *also,
    )


def skill_category(name_col: str = "skill_name"):
    """Category of a skill name by exact match; anything else is the default category."""
    pairs = []
    for category, skills in SKILL_CATEGORIES.items():
        for skill in skills:
            pairs += [F.lit(skill), F.lit(category)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, F.col(name_col)), F.lit(DEFAULT_SKILL_CATEGORY))


def dim_skills(staged_skills: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Distinct non-empty skill names observed in the stored tags, with key and category."""
    names = non_blank(staged_skills, "skill_name").select("skill_name", *also).distinct()
    return names.select(
        surrogate_key(F.col("skill_name")).alias("skill_key"),
        "skill_name",
        skill_category().alias("skill_category"),
        *also,
    )


def bridge_job_skills(staged_skills: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Hashed keys of every stored tag pair: no de-duplication and no filter."""
    return staged_skills.select(
        surrogate_key(F.col("job_id")).alias("job_key"),
        surrogate_key(F.col("skill_name")).alias("skill_key"),
        *also,
    )


def fact_from_imputed(imputed: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows from staged postings whose salaries are already imputed."""
    return imputed.select(
        surrogate_key(F.col("job_id")).alias("job_key"),
        "job_id",
        F.col("title").alias("job_title"),
        surrogate_key(F.col("company_name")).alias("company_key"),
        surrogate_key(F.col("city"), F.col("state"), F.col("country")).alias("location_key"),
        "posted_date",
        F.col("salary_min").cast("double").alias("salary_min"),
        F.col("salary_max").cast("double").alias("salary_max"),
        ((F.col("salary_min") + F.col("salary_max")) / F.lit(2.0)).cast("double").alias("salary_midpoint"),
        "currency",
        "work_type",
        *also,
    )


def fct_jobs(staged: DataFrame, approx: bool = False) -> DataFrame:
    """One row per posting with hashed keys, imputed salaries and their midpoint."""
    return fact_from_imputed(impute_salaries(staged, approx=approx))


def build_all(staged: DataFrame, staged_skills: DataFrame) -> dict[str, DataFrame]:
    """The five marts as lazy frames, keyed by mart name."""
    return {
        "fct_jobs": fct_jobs(staged),
        "dim_companies": dim_companies(staged),
        "dim_locations": dim_locations(staged),
        "dim_skills": dim_skills(staged_skills),
        "bridge_job_skills": bridge_job_skills(staged_skills),
    }
