"""Further dashboard questions over the same marts: employers, remote work, freshness, the
skill profile of each job title, and the panels of a chosen country, work type and title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlake.functions.money import grouped_medians
from laborlake.operators import analytics, names, pay
from laborlake.plans import star
from laborlake.schema import STALE_DAYS

TOP_SKILLS_PER_TITLE = 3


def company_demand(spark: SparkSession, base: str) -> DataFrame:
    """Per company: postings, median salary midpoint and distinct tagged skills.

    Postings and pay come from job_details (one row per posting and location
    row); skills from the tagged pairs of the company's postings.
    """
    built = star.built_marts(spark, base)
    details = analytics.job_details(built)
    pay = grouped_medians(details, ["company_name"], {"salary_midpoint": "median_midpoint"}, count_as="postings")
    companies = details.select("job_id", "company_name").distinct()
    skills = (
        analytics.job_skill_pairs(built)
        .join(companies, "job_id", "inner")
        .groupBy("company_name")
        .agg(F.count_distinct("skill_name").alias("distinct_skills"))
    )
    return pay.join(skills, "company_name", "left").select(
        "company_name", "postings", "median_midpoint", F.coalesce("distinct_skills", F.lit(0)).alias("distinct_skills")
    )


def remote_share_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Per country: postings, remote postings and their share."""
    details = star.job_details(spark, base)
    return details.groupBy("country").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("work_type") == F.lit("Remote")).alias("remote_postings"),
    ).withColumn("remote_share", (F.col("remote_postings") / F.col("postings")).cast("double"))


def merge_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """The spellings of each company and place, and the one that stands for all."""
    return names.name_variants(star.staged_postings(spark, base))


def predict_salaries(spark: SparkSession, base: str) -> DataFrame:
    """Observed and predicted pay of every posting, as a better fill for missing salaries than title medians."""
    return pay.predict_pay(star.staged_postings(spark, base), star.staged_skills(spark, base))


def stale_posting_share(spark: SparkSession, base: str, stale_days: int = STALE_DAYS) -> DataFrame:
    """Per country: postings, postings dated more than ``stale_days`` days
    before the newest posted_date of all postings, and their share.

    The newest date is a one-row aggregate used as a scalar subquery; a
    posting without a date is never stale.
    """
    details = star.job_details(spark, base)
    newest = details.agg(F.max("posted_date")).scalar()
    stale = F.col("posted_date") < F.date_sub(newest, stale_days)
    return details.groupBy("country").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(stale).alias("stale_postings"),
    ).withColumn("stale_share", (F.col("stale_postings") / F.col("postings")).cast("double"))


def title_top_skills(spark: SparkSession, base: str, k: int = TOP_SKILLS_PER_TITLE) -> DataFrame:
    """The k most tagged skills per job title, ties by skill name.

    Pairs are first counted per (title, skill), so the ranking window sees
    at most one row per skill for each title.
    """
    built = star.built_marts(spark, base)
    pairs = analytics.job_skill_pairs(built).join(
        built["fct_jobs"].select("job_id", "job_title"), "job_id", "inner"
    )
    counts = pairs.groupBy("job_title", "skill_name").agg(F.count(F.lit(1)).alias("job_count"))
    order = Window.partitionBy("job_title").orderBy(F.desc("job_count"), F.asc("skill_name"))
    ranked = counts.withColumn("skill_rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("skill_rank") <= k).select("job_title", "skill_rank", "skill_name", "job_count")


def salary_box_stats_sliced(
    spark: SparkSession, base: str, country: str = "USA", work_type: str = analytics.ALL, job_title: str = "Database Engineer"
) -> DataFrame:
    """Box-plot statistics of one job title's salaries in a country, per work type."""
    chosen = analytics.slice_job_details(star.job_details(spark, base), country, work_type, job_title)
    return analytics.salary_box_stats(chosen)


def work_type_mix_sliced(spark: SparkSession, base: str, country: str = "USA", work_type: str = analytics.ALL) -> DataFrame:
    """Postings and share of each work type among a country's postings."""
    return analytics.work_type_mix(analytics.slice_job_details(star.job_details(spark, base), country, work_type))


def top_locations_sliced(spark: SparkSession, base: str, country: str = "USA", work_type: str = "Remote") -> DataFrame:
    """The 15 locations with the most postings of a country and work type."""
    return analytics.top_locations(analytics.slice_job_details(star.job_details(spark, base), country, work_type))


# ================================================================ reference SQL

COMPANY_DEMAND_SQL = f"""
WITH {star.MARTS_CTE},
pay AS (SELECT company_name, count(*) AS postings, {star._MEDIAN.format(x="salary_midpoint")} AS median_midpoint
        FROM job_details GROUP BY company_name),
sk AS (SELECT d.company_name, count(DISTINCT p.skill_name) AS distinct_skills
       FROM (SELECT DISTINCT job_id, company_name FROM job_details) d JOIN job_skill_pairs p ON d.job_id = p.job_id
       GROUP BY d.company_name)
SELECT pay.company_name, postings, median_midpoint, coalesce(distinct_skills, 0) AS distinct_skills
FROM pay LEFT JOIN sk ON pay.company_name = sk.company_name
"""

REMOTE_SHARE_BY_COUNTRY_SQL = f"""
WITH {star.MARTS_CTE}
SELECT country, count(*) AS postings, count(*) FILTER (WHERE work_type = 'Remote') AS remote_postings,
       count(*) FILTER (WHERE work_type = 'Remote') / count(*) AS remote_share
FROM job_details GROUP BY country
"""

STALE_POSTING_SHARE_SQL = f"""
WITH {star.MARTS_CTE},
n AS (SELECT max(posted_date) AS newest FROM job_details)
SELECT country, count(*) AS postings,
       count(*) FILTER (WHERE posted_date < n.newest - {STALE_DAYS}) AS stale_postings,
       count(*) FILTER (WHERE posted_date < n.newest - {STALE_DAYS}) / count(*) AS stale_share
FROM job_details, n GROUP BY country
"""

TITLE_TOP_SKILLS_SQL = f"""
WITH {star.MARTS_CTE},
c AS (SELECT f.job_title, p.skill_name, count(*) AS job_count
      FROM job_skill_pairs p JOIN fct_jobs f ON p.job_id = f.job_id GROUP BY f.job_title, p.skill_name),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY job_title ORDER BY job_count DESC, skill_name) AS INTEGER)
                AS skill_rank FROM c)
SELECT job_title, skill_rank, skill_name, job_count FROM r WHERE skill_rank <= {TOP_SKILLS_PER_TITLE}
"""

SALARY_BOX_STATS_SLICED_SQL = star.SALARY_BOX_STATS_SQL.replace(
    "AS u FROM job_details)", "AS u FROM job_details WHERE country = 'USA' AND job_title = 'Database Engineer')"
)

WORK_TYPE_MIX_SLICED_SQL = f"""
WITH {star.MARTS_CTE},
c AS (SELECT work_type, count(*) AS postings FROM job_details
      WHERE country = 'USA' AND work_type IS NOT NULL GROUP BY work_type)
SELECT work_type, postings, postings / sum(postings) OVER () AS share FROM c
"""

TOP_LOCATIONS_SLICED_SQL = f"""
WITH {star.MARTS_CTE}
SELECT city, country, count(*) AS job_count FROM job_details WHERE country = 'USA' AND work_type = 'Remote'
GROUP BY city, country ORDER BY job_count DESC, city, country LIMIT 15
"""

MERGE_NAME_VARIANTS_SQL = """
WITH spelled AS (
  SELECT unnest(['company_name', 'city', 'state', 'country']) AS field,
         unnest([coalesce(nullif(trim(company_name, ' '), ''), 'Unknown Company'), coalesce(nullif(trim(city, ' '), ''), 'Unknown City'),
                 coalesce(nullif(trim(state, ' '), ''), 'Unknown State'), coalesce(nullif(trim(country, ' '), ''), 'Unknown Country')]) AS spelling
  FROM posting_store),
n AS (SELECT field, spelling, count(*) AS postings,
             trim(regexp_replace(lower(spelling), '[\\s\\x{00A0}\\x{2007}\\x{202F}]+', ' ', 'g'), ' ') AS name
      FROM spelled GROUP BY field, spelling)
SELECT field, spelling, postings,
       first(spelling) OVER (PARTITION BY field, name ORDER BY postings DESC, encode(spelling)) AS canonical_name,
       count(*) OVER (PARTITION BY field, name) AS variants
FROM n
"""
