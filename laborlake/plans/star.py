"""Jobs over the star schema: staging, medians, imputation, the five marts and
the dashboard and workbook queries built on them.

Each job takes a SparkSession and the folder holding the tables and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL
over views named like the tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborlake.operators import analytics, impute, marts, staging
from laborlake.sources import tables


def staged_postings(spark: SparkSession, base: str, strict: bool = True) -> DataFrame:
    return staging.stage_postings(tables.posting_store(spark, base), strict=strict)


def staged_skills(spark: SparkSession, base: str) -> DataFrame:
    return staging.stage_skills(tables.job_skill_store(spark, base))


def built_marts(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The five marts from the stored raw tables of ``base``, as lazy frames."""
    return marts.build_all(staged_postings(spark, base), staged_skills(spark, base))


# ---------------------------------------------------------------- staging


def stage_postings(spark: SparkSession, base: str) -> DataFrame:
    """Stored raw postings cleaned and typed with strict casts."""
    return staged_postings(spark, base)


def stage_skills(spark: SparkSession, base: str) -> DataFrame:
    """Stored skill tags with trimmed skill names."""
    return staged_skills(spark, base)


# ---------------------------------------------------------------- medians


def overall_salary_median(spark: SparkSession, base: str) -> DataFrame:
    """Exact median of staged salary_min and salary_max over all stored postings."""
    return impute.overall_medians(staged_postings(spark, base))


def title_salary_medians(spark: SparkSession, base: str) -> DataFrame:
    """Posting count and exact salary medians per trimmed title."""
    return impute.group_medians(staged_postings(spark, base), ["title"], count_as="postings")


def approx_title_medians(spark: SparkSession, base: str) -> DataFrame:
    """Per-title medians from a mergeable quantile sketch: an observed value
    within a rank error of n / 10,000 of the middle."""
    return impute.group_medians(staged_postings(spark, base), ["title"], count_as="postings", approx=True)


def impute_salaries(spark: SparkSession, base: str) -> DataFrame:
    """Salaries filled from title median, then overall median, then 0.0."""
    return impute.impute_salaries(staged_postings(spark, base)).select(
        "job_id", "title", "salary_min", "salary_max"
    )


def approx_impute_salaries(spark: SparkSession, base: str) -> DataFrame:
    """impute_salaries with sketch medians, for groups too large for exact ones."""
    return impute.impute_salaries(staged_postings(spark, base), approx=True).select(
        "job_id", "title", "salary_min", "salary_max"
    )


def impute_window_median(spark: SparkSession, base: str) -> DataFrame:
    """Salaries filled from the title median only; no further fallback."""
    return impute.impute_title_only(staged_postings(spark, base)).select(
        "job_id", "title", "salary_min", "salary_max"
    )


def impute_title_location(spark: SparkSession, base: str) -> DataFrame:
    """Salaries filled from (title, place), title, overall, zero, naming the level."""
    return impute.impute_title_location(staged_postings(spark, base)).select(
        "job_id", "salary_min", "salary_max", "level_min", "level_max"
    )


# ---------------------------------------------------------------- marts


def fct_jobs(spark: SparkSession, base: str) -> DataFrame:
    return built_marts(spark, base)["fct_jobs"]


def dim_companies(spark: SparkSession, base: str) -> DataFrame:
    return marts.dim_companies(staged_postings(spark, base))


def dim_locations(spark: SparkSession, base: str) -> DataFrame:
    return marts.dim_locations(staged_postings(spark, base))


def dim_skills(spark: SparkSession, base: str) -> DataFrame:
    return marts.dim_skills(staged_skills(spark, base))


def bridge_job_skills(spark: SparkSession, base: str) -> DataFrame:
    return marts.bridge_job_skills(staged_skills(spark, base))


# ---------------------------------------------------------------- dashboard


def job_details(spark: SparkSession, base: str) -> DataFrame:
    return analytics.job_details(built_marts(spark, base))


def job_skill_pairs(spark: SparkSession, base: str) -> DataFrame:
    return analytics.job_skill_pairs(built_marts(spark, base))


def bi_wide_extract(spark: SparkSession, base: str) -> DataFrame:
    return analytics.bi_wide_extract(built_marts(spark, base))


def dashboard_kpis(spark: SparkSession, base: str) -> DataFrame:
    return analytics.dashboard_kpis(built_marts(spark, base))


def skill_demand(spark: SparkSession, base: str) -> DataFrame:
    return analytics.skill_demand(built_marts(spark, base))


def skill_ranking(spark: SparkSession, base: str) -> DataFrame:
    return analytics.skill_ranking(built_marts(spark, base))


def work_type_mix(spark: SparkSession, base: str) -> DataFrame:
    return analytics.work_type_mix(job_details(spark, base))


def location_counts(spark: SparkSession, base: str) -> DataFrame:
    return analytics.location_counts(job_details(spark, base))


def top_locations(spark: SparkSession, base: str) -> DataFrame:
    return analytics.top_locations(job_details(spark, base))


def salary_box_stats(spark: SparkSession, base: str) -> DataFrame:
    return analytics.salary_box_stats(job_details(spark, base))


def filter_options(spark: SparkSession, base: str) -> DataFrame:
    return analytics.filter_options(job_details(spark, base))


def slice_job_details(spark: SparkSession, base: str) -> DataFrame:
    return analytics.slice_job_details(job_details(spark, base), "USA", "Remote")


def skill_demand_sliced(spark: SparkSession, base: str) -> DataFrame:
    return analytics.skill_demand_sliced(built_marts(spark, base), "USA", "Remote")


def bi_job_list(spark: SparkSession, base: str) -> DataFrame:
    return analytics.bi_job_list(bi_wide_extract(spark, base))


def bi_salary_by_title(spark: SparkSession, base: str) -> DataFrame:
    return analytics.bi_salary_by_title(bi_wide_extract(spark, base))


def bi_skill_job_matrix(spark: SparkSession, base: str) -> DataFrame:
    return analytics.bi_skill_job_matrix(bi_wide_extract(spark, base))


def geo_salary(spark: SparkSession, base: str) -> DataFrame:
    return analytics.geo_salary(job_details(spark, base))


def mart_sanity(spark: SparkSession, base: str) -> DataFrame:
    return analytics.mart_sanity(built_marts(spark, base))


def posting_trend_monthly(spark: SparkSession, base: str) -> DataFrame:
    return analytics.posting_trend_monthly(built_marts(spark, base)["fct_jobs"])


def skill_trend_monthly(spark: SparkSession, base: str) -> DataFrame:
    return analytics.skill_trend_monthly(built_marts(spark, base))


# ================================================================ reference SQL
# DuckDB statements of the same results, over views named like the tables.
# Money is aggregated in 1/10,000 units, as the Spark side does.

STAGED_POSTINGS_SQL = r"""
SELECT
  job_id,
  trim(title, ' ') AS title,
  coalesce(nullif(trim(company_name, ' '), ''), 'Unknown Company') AS company_name,
  coalesce(nullif(trim(city, ' '), ''), 'Unknown City') AS city,
  coalesce(nullif(trim(state, ' '), ''), 'Unknown State') AS state,
  coalesce(nullif(trim(country, ' '), ''), 'Unknown Country') AS country,
  trim(work_type, ' ') AS work_type,
  trim(currency, ' ') AS currency,
  job_description,
  CASE WHEN regexp_full_match(salary_min, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
       THEN TRY_CAST(trim(salary_min) AS DECIMAL(12,2)) END AS salary_min,
  CASE WHEN regexp_full_match(salary_max, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
       THEN TRY_CAST(trim(salary_max) AS DECIMAL(12,2)) END AS salary_max,
  CASE WHEN regexp_full_match(posted_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(posted_date, '%Y-%m-%d') AS DATE) END AS posted_date,
  ingested_at
FROM {raw}
"""

STAGE_POSTINGS_SQL = STAGED_POSTINGS_SQL.replace("{raw}", "posting_store")

STAGE_SKILLS_SQL = "SELECT job_id, trim(skill_name, ' ') AS skill_name FROM job_skill_store"

# Exact continuous median of a money expression, in 1/10,000 units.
_MEDIAN = "median(CAST(round(CAST({x} AS DOUBLE) * 10000) AS BIGINT)) / 10000.0"

OVERALL_SALARY_MEDIAN_SQL = f"""
WITH stg AS ({STAGE_POSTINGS_SQL})
SELECT {_MEDIAN.format(x="salary_min")} AS median_min,
       {_MEDIAN.format(x="salary_max")} AS median_max
FROM stg
"""

TITLE_SALARY_MEDIANS_SQL = f"""
WITH stg AS ({STAGE_POSTINGS_SQL})
SELECT title, count(*) AS postings,
       {_MEDIAN.format(x="salary_min")} AS median_min,
       {_MEDIAN.format(x="salary_max")} AS median_max
FROM stg GROUP BY title
"""

_IMPUTED_CTE = f"""
stg AS ({STAGE_POSTINGS_SQL}),
by_title AS (
  SELECT title, {_MEDIAN.format(x="salary_min")} AS t_min, {_MEDIAN.format(x="salary_max")} AS t_max
  FROM stg GROUP BY title),
overall AS (
  SELECT {_MEDIAN.format(x="salary_min")} AS o_min, {_MEDIAN.format(x="salary_max")} AS o_max FROM stg),
imputed AS (
  SELECT stg.*,
    coalesce(CAST(stg.salary_min AS DOUBLE), by_title.t_min, overall.o_min, 0.0) AS imp_min,
    coalesce(CAST(stg.salary_max AS DOUBLE), by_title.t_max, overall.o_max, 0.0) AS imp_max
  FROM stg LEFT JOIN by_title ON stg.title = by_title.title CROSS JOIN overall)
"""

IMPUTE_SALARIES_SQL = f"""
WITH {_IMPUTED_CTE}
SELECT job_id, title, imp_min AS salary_min, imp_max AS salary_max FROM imputed
"""

IMPUTE_WINDOW_MEDIAN_SQL = f"""
WITH stg AS ({STAGE_POSTINGS_SQL}),
by_title AS (
  SELECT title, {_MEDIAN.format(x="salary_min")} AS t_min, {_MEDIAN.format(x="salary_max")} AS t_max
  FROM stg GROUP BY title)
SELECT job_id, stg.title,
  coalesce(CAST(salary_min AS DOUBLE), t_min) AS salary_min,
  coalesce(CAST(salary_max AS DOUBLE), t_max) AS salary_max
FROM stg LEFT JOIN by_title ON stg.title = by_title.title
"""

IMPUTE_TITLE_LOCATION_SQL = f"""
WITH stg AS ({STAGE_POSTINGS_SQL}),
by_place AS (
  SELECT title, city, state, country,
         {_MEDIAN.format(x="salary_min")} AS p_min, {_MEDIAN.format(x="salary_max")} AS p_max
  FROM stg GROUP BY title, city, state, country),
by_title AS (
  SELECT title, {_MEDIAN.format(x="salary_min")} AS t_min, {_MEDIAN.format(x="salary_max")} AS t_max
  FROM stg GROUP BY title),
overall AS (
  SELECT {_MEDIAN.format(x="salary_min")} AS o_min, {_MEDIAN.format(x="salary_max")} AS o_max FROM stg)
SELECT job_id,
  coalesce(CAST(s.salary_min AS DOUBLE), p_min, t_min, o_min, 0.0) AS salary_min,
  coalesce(CAST(s.salary_max AS DOUBLE), p_max, t_max, o_max, 0.0) AS salary_max,
  CASE WHEN s.salary_min IS NOT NULL THEN 'own' WHEN p_min IS NOT NULL THEN 'title_location'
       WHEN t_min IS NOT NULL THEN 'title' WHEN o_min IS NOT NULL THEN 'overall' ELSE 'zero' END AS level_min,
  CASE WHEN s.salary_max IS NOT NULL THEN 'own' WHEN p_max IS NOT NULL THEN 'title_location'
       WHEN t_max IS NOT NULL THEN 'title' WHEN o_max IS NOT NULL THEN 'overall' ELSE 'zero' END AS level_max
FROM stg s
LEFT JOIN by_place p ON s.title = p.title AND s.city = p.city AND s.state = p.state AND s.country = p.country
LEFT JOIN by_title t ON s.title = t.title
CROSS JOIN overall
"""

_SKILL_CATEGORY_SQL = """
CASE
  WHEN skill_name IN ('Python', 'Scala', 'SQL') THEN 'Programming Language'
  WHEN skill_name IN ('Docker', 'Kubernetes') THEN 'DevOps / Containers'
  WHEN skill_name IN ('dbt', 'Airflow', 'Spark', 'PySpark') THEN 'Data Engineering'
  WHEN skill_name IN ('Tableau', 'Excel') THEN 'Analytics / BI'
  WHEN skill_name IN ('AWS', 'BigQuery', 'Snowflake', 'PostgreSQL') THEN 'Cloud & Database'
  ELSE 'Other Technical Skill'
END"""

MARTS_CTE = f"""
{_IMPUTED_CTE},
stg_skills AS ({STAGE_SKILLS_SQL}),
fct_jobs AS (
  SELECT md5(job_id) AS job_key, job_id, title AS job_title, md5(company_name) AS company_key,
         md5(city || '-' || state || '-' || country) AS location_key, posted_date,
         imp_min AS salary_min, imp_max AS salary_max, (imp_min + imp_max) / 2.0 AS salary_midpoint,
         currency, work_type
  FROM imputed),
dim_companies AS (
  SELECT md5(company_name) AS company_key, company_name
  FROM (SELECT DISTINCT company_name FROM stg WHERE company_name <> '')),
dim_locations AS (
  SELECT md5(city || '-' || state || '-' || country) AS location_key, city, state, country
  FROM (SELECT DISTINCT city, state, country FROM stg
        WHERE city <> '' OR state <> '' OR country <> '')),
dim_skills AS (
  SELECT md5(skill_name) AS skill_key, skill_name, {_SKILL_CATEGORY_SQL} AS skill_category
  FROM (SELECT DISTINCT skill_name FROM stg_skills WHERE skill_name <> '')),
bridge_job_skills AS (
  SELECT md5(job_id) AS job_key, md5(skill_name) AS skill_key FROM stg_skills),
job_details AS (
  SELECT f.job_id, f.job_title, c.company_name, l.city, l.state, l.country, f.posted_date,
         f.salary_min, f.salary_max, f.salary_midpoint, f.currency, f.work_type
  FROM fct_jobs f
  JOIN dim_companies c ON f.company_key = c.company_key
  JOIN dim_locations l ON f.location_key = l.location_key),
job_skill_pairs AS (
  SELECT s.skill_name, s.skill_category, f.job_id, f.salary_midpoint, f.posted_date
  FROM dim_skills s
  JOIN bridge_job_skills b ON s.skill_key = b.skill_key
  JOIN fct_jobs f ON b.job_key = f.job_key),
bi_wide_extract AS (
  SELECT f.job_id, f.job_title, c.company_name, l.city, l.state, l.country, f.posted_date,
         f.salary_min, f.salary_max, f.salary_midpoint, f.currency, f.work_type,
         s.skill_name, s.skill_category
  FROM fct_jobs f
  LEFT JOIN dim_companies c ON f.company_key = c.company_key
  LEFT JOIN dim_locations l ON f.location_key = l.location_key
  LEFT JOIN bridge_job_skills b ON f.job_key = b.job_key
  LEFT JOIN dim_skills s ON b.skill_key = s.skill_key)
"""

# Mean of a money expression rounded half away from zero to cents, exactly.
_MEAN_CENTS = (
    "CASE WHEN count({x}) = 0 THEN NULL ELSE "
    "sign(sum(CAST(round(CAST({x} AS DOUBLE) * 10000) AS HUGEINT))) * "
    "((2 * abs(sum(CAST(round(CAST({x} AS DOUBLE) * 10000) AS HUGEINT))) + 100 * count({x})) "
    "// (200 * count({x}))) / 100.0 END"
)

FCT_JOBS_SQL = f"WITH {MARTS_CTE} SELECT * FROM fct_jobs"
DIM_COMPANIES_SQL = f"WITH {MARTS_CTE} SELECT * FROM dim_companies"
DIM_LOCATIONS_SQL = f"WITH {MARTS_CTE} SELECT * FROM dim_locations"
DIM_SKILLS_SQL = f"WITH {MARTS_CTE} SELECT * FROM dim_skills"
BRIDGE_JOB_SKILLS_SQL = f"WITH {MARTS_CTE} SELECT * FROM bridge_job_skills"
JOB_DETAILS_SQL = f"WITH {MARTS_CTE} SELECT * FROM job_details"
JOB_SKILL_PAIRS_SQL = (
    f"WITH {MARTS_CTE} SELECT skill_name, skill_category, job_id, salary_midpoint FROM job_skill_pairs"
)
BI_WIDE_EXTRACT_SQL = f"WITH {MARTS_CTE} SELECT * FROM bi_wide_extract"

DASHBOARD_KPIS_SQL = f"""
WITH {MARTS_CTE}
SELECT (SELECT count(*) FROM fct_jobs) AS total_jobs,
       (SELECT count(*) FROM dim_companies) AS total_companies,
       (SELECT count(*) FROM dim_skills) AS total_skills,
       (SELECT {_MEAN_CENTS.format(x="CASE WHEN salary_midpoint > 0 THEN salary_midpoint END")}
        FROM fct_jobs) AS avg_salary
"""

SKILL_DEMAND_SQL = f"""
WITH {MARTS_CTE}
SELECT skill_name, skill_category, count(*) AS job_count,
       {_MEAN_CENTS.format(x="salary_midpoint")} AS avg_salary
FROM job_skill_pairs GROUP BY skill_name, skill_category
"""

SKILL_RANKING_SQL = f"""
WITH d AS ({SKILL_DEMAND_SQL})
SELECT CAST(row_number() OVER (ORDER BY job_count DESC, skill_name) AS INTEGER) AS demand_rank,
       skill_name, skill_category, job_count, avg_salary
FROM d
"""

WORK_TYPE_MIX_SQL = f"""
WITH {MARTS_CTE},
c AS (SELECT work_type, count(*) AS postings FROM job_details WHERE work_type IS NOT NULL GROUP BY work_type)
SELECT work_type, postings, postings / sum(postings) OVER () AS share FROM c
"""

LOCATION_COUNTS_SQL = f"""
WITH {MARTS_CTE}
SELECT city, country, count(*) AS job_count FROM job_details GROUP BY city, country
"""

SALARY_BOX_STATS_SQL = f"""
WITH {MARTS_CTE},
v AS (SELECT job_title, work_type, CAST(round(salary_midpoint * 10000) AS BIGINT) AS u FROM job_details),
q AS (SELECT job_title, work_type, count(*) AS n,
             quantile_cont(u, 0.25) AS q1, quantile_cont(u, 0.5) AS med, quantile_cont(u, 0.75) AS q3
      FROM v GROUP BY job_title, work_type),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.job_title, f.work_type, f.n, f.q1 / 10000.0 AS q1, f.med / 10000.0 AS median, f.q3 / 10000.0 AS q3,
       min(CASE WHEN v.u >= f.lo THEN v.u END) / 10000.0 AS lower_whisker,
       max(CASE WHEN v.u <= f.hi THEN v.u END) / 10000.0 AS upper_whisker,
       count(*) FILTER (WHERE v.u < f.lo OR v.u > f.hi) AS outliers
FROM v JOIN f ON v.job_title IS NOT DISTINCT FROM f.job_title AND v.work_type IS NOT DISTINCT FROM f.work_type
GROUP BY f.job_title, f.work_type, f.n, f.q1, f.med, f.q3
"""

FILTER_OPTIONS_SQL = f"""
WITH {MARTS_CTE}
SELECT DISTINCT option, value FROM (
  SELECT 'country' AS option, country AS value FROM job_details
  UNION ALL SELECT 'work_type', work_type FROM job_details
  UNION ALL SELECT 'job_title', job_title FROM job_details) WHERE value IS NOT NULL
"""

SLICE_JOB_DETAILS_SQL = f"""
WITH {MARTS_CTE}
SELECT * FROM job_details WHERE country = 'USA' AND work_type = 'Remote'
"""

SKILL_DEMAND_SLICED_SQL = f"""
WITH {MARTS_CTE},
chosen AS (SELECT DISTINCT job_id FROM job_details WHERE country = 'USA' AND work_type = 'Remote')
SELECT skill_name, skill_category, count(*) AS job_count,
       {_MEAN_CENTS.format(x="salary_midpoint")} AS avg_salary
FROM job_skill_pairs WHERE job_id IN (SELECT job_id FROM chosen)
GROUP BY skill_name, skill_category
"""

BI_JOB_LIST_SQL = f"WITH {MARTS_CTE} SELECT DISTINCT job_id FROM bi_wide_extract"

BI_SALARY_BY_TITLE_SQL = f"""
WITH {MARTS_CTE}
SELECT job_title, sum(CAST(round(salary_midpoint * 10000) AS HUGEINT)) / 10000.0 AS salary_midpoint_sum
FROM bi_wide_extract GROUP BY job_title
"""

BI_SKILL_JOB_MATRIX_SQL = f"WITH {MARTS_CTE} SELECT DISTINCT skill_name, job_id FROM bi_wide_extract"

GEO_SALARY_SQL = f"""
WITH {MARTS_CTE}
SELECT city, state, count(*) AS postings, {_MEDIAN.format(x="salary_midpoint")} AS median_midpoint
FROM job_details GROUP BY city, state
"""

MART_SANITY_SQL = f"""
WITH {MARTS_CTE}
SELECT
  (SELECT count(*) FROM fct_jobs WHERE work_type IS NULL OR work_type NOT IN ('Remote', 'Hybrid', 'Onsite'))
    AS bad_work_types,
  (SELECT count(*) FROM fct_jobs WHERE salary_min > salary_max) AS min_above_max,
  (SELECT count(*) FROM fct_jobs WHERE salary_midpoint = 0) AS zero_midpoint,
  (SELECT count(*) FROM fct_jobs f WHERE NOT EXISTS (SELECT 1 FROM bridge_job_skills b WHERE b.job_key = f.job_key))
    AS untagged_postings,
  (SELECT count(*) FROM bridge_job_skills b WHERE b.job_key IN (SELECT job_key FROM fct_jobs))
    / (SELECT count(*) FROM fct_jobs) AS skills_per_posting
"""

POSTING_TREND_MONTHLY_SQL = f"""
WITH {MARTS_CTE}
SELECT CAST(date_trunc('month', posted_date) AS DATE) AS month, work_type, count(*) AS postings,
       {_MEDIAN.format(x="salary_midpoint")} AS median_midpoint
FROM fct_jobs WHERE posted_date IS NOT NULL GROUP BY ALL
"""

SKILL_TREND_MONTHLY_SQL = f"""
WITH {MARTS_CTE},
per_skill AS (
  SELECT CAST(date_trunc('month', posted_date) AS DATE) AS month, skill_name, count(*) AS job_count
  FROM job_skill_pairs WHERE posted_date IS NOT NULL GROUP BY ALL),
per_month AS (
  SELECT CAST(date_trunc('month', posted_date) AS DATE) AS month, count(*) AS n
  FROM fct_jobs WHERE posted_date IS NOT NULL GROUP BY ALL)
SELECT s.month, s.skill_name, s.job_count, s.job_count / m.n AS share
FROM per_skill s JOIN per_month m ON s.month = m.month
"""

TOP_LOCATIONS_SQL = f"""
WITH {MARTS_CTE}
SELECT city, country, count(*) AS job_count FROM job_details GROUP BY city, country
ORDER BY job_count DESC, city, country LIMIT 15
"""
