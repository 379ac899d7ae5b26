"""Model tests and mart publication, and the jobs built on published marts:
currency conversion, pay in US dollars and the incremental fact."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.operators import analytics, assertions, currency, impute, marts, staging
from laborlake.plans import landing, star
from laborlake.session import new_run_dir, work_root
from laborlake.sources import tables
from laborlake.sources.output import exists, list_folders, rename, write_parquet

MART_NAMES = ("fct_jobs", "dim_companies", "dim_locations", "dim_skills", "bridge_job_skills")
_MARTS = "marts"
_RECORD = "row_counts"
_TESTS = "model_tests"


def models_of(staged: DataFrame, staged_skills: DataFrame) -> dict[str, DataFrame]:
    """Staging views and the five marts, keyed by model name."""
    out = {"stg_jobs": staged, "stg_skills": staged_skills}
    out.update(marts.build_all(staged, staged_skills))
    return out


def publish_marts(models: dict[str, DataFrame], folder: str, must_pass: bool = True) -> DataFrame:
    """Write, audit, publish: the five marts are written to an unpublished
    candidate folder, the 26 model tests run on what was written (and on the
    staging views), and only if all pass is the candidate folder moved to
    ``folder``. Raises ``ModelTestFailure`` otherwise, leaving ``folder``
    absent. Without ``must_pass`` violations don't stop it, and every test's
    result is written into ``folder`` as ``model_tests``. Returns one row per
    mart with its row count, which is also written into ``folder`` last: marts
    without that record are not complete.
    """
    spark = models["fct_jobs"].sparkSession
    candidate = f"{folder.rstrip('/')}-candidate-{uuid.uuid4().hex[:8]}"
    # No mart reads another, and most of their jobs are too small for all cores.
    with ThreadPoolExecutor(len(MART_NAMES)) as pool:
        written = dict(zip(MART_NAMES, pool.map(lambda name: write_parquet(models[name], f"{candidate}/{name}"), MART_NAMES)))
    suite = assertions.model_test_suite({**models, **written})
    if must_pass:
        assertions.require_passing(suite)
    else:
        write_parquet(suite.coalesce(1), f"{candidate}/{_TESTS}")
    rename(spark, candidate, folder)
    published = read_marts(spark, folder)
    counts = [
        published[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("mart"), "rows")
        for name in MART_NAMES
    ]
    return write_parquet(reduce(DataFrame.unionByName, counts).coalesce(1), f"{folder}/{_RECORD}")


def current_marts(spark: SparkSession) -> str | None:
    """The folder of the marts that ``build_marts`` published last; None before the first."""
    root = f"{work_root(spark)}/{_MARTS}"
    complete = [f for f in list_folders(spark, root) if exists(spark, f"{f}/{_RECORD}/_SUCCESS")]
    return max(complete, default=None)


def read_marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Published marts of ``folder``."""
    return {name: spark.read.parquet(f"{folder}/{name}") for name in MART_NAMES}


def _models(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return models_of(star.staged_postings(spark, base), star.staged_skills(spark, base))


def build_marts(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild all five marts from the stored raw tables after their tests pass."""
    return publish_marts(_models(spark, base), new_run_dir(spark, _MARTS))


def assert_unique(spark: SparkSession, base: str) -> DataFrame:
    return assertions.assert_unique(_models(spark, base))


def assert_not_null(spark: SparkSession, base: str) -> DataFrame:
    return assertions.assert_not_null(_models(spark, base))


def assert_relationships(spark: SparkSession, base: str) -> DataFrame:
    return assertions.assert_relationships(_models(spark, base))


def model_test_suite(spark: SparkSession, base: str) -> DataFrame:
    """Violations of each of the 26 model tests; any violation fails the run."""
    suite = write_parquet(assertions.model_test_suite(_models(spark, base)), f"{new_run_dir(spark, 'model_tests')}/suite")
    assertions.require_passing(suite)
    return suite


# ---------------------------------------------------------------- currency


def normalize_currency(spark: SparkSession, base: str) -> DataFrame:
    """Fact salaries in US dollars by the latest quote on or before the posting date."""
    return currency.normalize_currency(star.fct_jobs(spark, base), tables.fx_rates(spark, base))


def skill_pay_usd(spark: SparkSession, base: str) -> DataFrame:
    """Skill demand with pay in US dollars: all pairs, priced pairs and their mean."""
    built = star.built_marts(spark, base)
    usd = currency.normalize_currency(built["fct_jobs"], tables.fx_rates(spark, base)).select(
        "job_id", "salary_midpoint_usd"
    )
    pairs = analytics.job_skill_pairs(built).join(usd, "job_id", "left")
    mid = F.col("salary_midpoint_usd")
    return pairs.groupBy("skill_name", "skill_category").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count(mid).alias("priced_count"),
        F.avg(mid).alias("avg_salary_usd"),
    )


# ---------------------------------------------------------------- incremental fact


def incremental_fact(spark: SparkSession, base: str) -> DataFrame:
    """The fact updated only with postings dated after its latest posted_date.

    The new state is the replayed raw table staged leniently. Candidates'
    salaries come from the median of candidates with the same title, with no
    further fallback. Candidates replace fact rows with the same job_key or
    are added; every other fact row stays as it was.
    """
    fact = star.fct_jobs(spark, base)
    latest = fact.agg(F.max("posted_date")).scalar()
    new_state = staging.stage_postings(landing.replayed_state(spark, base), strict=False)
    candidates = new_state.where(F.col("posted_date") > latest)
    filled = impute.impute_by_levels(candidates, [["title"]], overall=False, fallback=None)
    fresh = marts.fact_from_imputed(filled)
    kept = fact.join(fresh.select("job_key"), "job_key", "left_anti")
    return kept.unionByName(fresh.select(*marts.FACT_COLUMNS))


# ================================================================ reference SQL

_MODELS_CTE = star.MARTS_CTE + ",\nstg_jobs AS (SELECT * FROM stg)"


def _unique_parts() -> list[str]:
    return [
        f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
        f"FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
        for m, c in assertions.UNIQUE_TESTS
    ]


ASSERT_UNIQUE_SQL = f"WITH {_MODELS_CTE}\n" + "\nUNION ALL\n".join(_unique_parts())

ASSERT_NOT_NULL_SQL = f"WITH {_MODELS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {m}"
    for m, c in assertions.NOT_NULL_TESTS
)

ASSERT_RELATIONSHIPS_SQL = f"WITH {_MODELS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, '{p}' AS parent, count(*) AS orphan_rows FROM {m} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {p} WHERE {c} IS NOT NULL)"
    for m, c, p in assertions.RELATIONSHIP_TESTS
)

MODEL_TEST_SUITE_SQL = f"WITH {_MODELS_CTE}\n" + "\nUNION ALL\n".join(
    [
        f"SELECT '{m}' AS model, '{c}' AS column_name, 'unique' AS test, "
        f"(SELECT count(*) FROM (SELECT {c} FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS violations"
        for m, c in assertions.UNIQUE_TESTS
    ]
    + [
        f"SELECT '{m}', '{c}', 'not_null', count(*) FILTER (WHERE {c} IS NULL) FROM {m}"
        for m, c in assertions.NOT_NULL_TESTS
    ]
    + [
        f"SELECT '{m}', '{c}', 'relationships', count(*) FROM {m} "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {p} WHERE {c} IS NOT NULL)"
        for m, c, p in assertions.RELATIONSHIP_TESTS
    ]
)

_FX_CTE = """
q AS (SELECT DISTINCT currency, rate_date, usd_per_unit FROM fx_rates),
conv AS (
  SELECT f.job_id, f.currency, q.rate_date, q.usd_per_unit,
         f.salary_min * q.usd_per_unit AS salary_min_usd,
         f.salary_max * q.usd_per_unit AS salary_max_usd,
         f.salary_midpoint * q.usd_per_unit AS salary_midpoint_usd
  FROM fct_jobs f ASOF LEFT JOIN q ON f.currency = q.currency AND f.posted_date >= q.rate_date)
"""

NORMALIZE_CURRENCY_SQL = f"WITH {star.MARTS_CTE}, {_FX_CTE} SELECT * FROM conv"

SKILL_PAY_USD_SQL = f"""
WITH {star.MARTS_CTE}, {_FX_CTE}
SELECT p.skill_name, p.skill_category, count(*) AS job_count, count(c.salary_midpoint_usd) AS priced_count,
       avg(c.salary_midpoint_usd) AS avg_salary_usd
FROM job_skill_pairs p LEFT JOIN conv c ON p.job_id = c.job_id
GROUP BY p.skill_name, p.skill_category
"""

INCREMENTAL_FACT_SQL = f"""
WITH {star.MARTS_CTE},
raw_new AS ({landing.REPLAY_LANDING_BATCHES_SQL}),
stg_new AS ({star.STAGED_POSTINGS_SQL.replace("{raw}", "raw_new")}),
cand AS (SELECT * FROM stg_new WHERE posted_date > (SELECT max(posted_date) FROM fct_jobs)),
med AS (SELECT title, {star._MEDIAN.format(x="salary_min")} AS t_min, {star._MEDIAN.format(x="salary_max")} AS t_max
        FROM cand GROUP BY title),
fresh AS (
  SELECT md5(job_id) AS job_key, job_id, c.title AS job_title, md5(company_name) AS company_key,
         md5(city || '-' || state || '-' || country) AS location_key, posted_date,
         coalesce(CAST(salary_min AS DOUBLE), t_min) AS salary_min,
         coalesce(CAST(salary_max AS DOUBLE), t_max) AS salary_max,
         (coalesce(CAST(salary_min AS DOUBLE), t_min) + coalesce(CAST(salary_max AS DOUBLE), t_max)) / 2.0
           AS salary_midpoint,
         currency, work_type
  FROM cand c LEFT JOIN med ON c.title = med.title)
SELECT * FROM fct_jobs WHERE job_key NOT IN (SELECT job_key FROM fresh)
UNION ALL
SELECT * FROM fresh
"""

BUILD_MARTS_SQL = f"""
WITH {star.MARTS_CTE}
SELECT 'fct_jobs' AS mart, count(*) AS rows FROM fct_jobs
UNION ALL SELECT 'dim_companies', count(*) FROM dim_companies
UNION ALL SELECT 'dim_locations', count(*) FROM dim_locations
UNION ALL SELECT 'dim_skills', count(*) FROM dim_skills
UNION ALL SELECT 'bridge_job_skills', count(*) FROM bridge_job_skills
"""
