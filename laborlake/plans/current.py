"""Dashboard numbers on the state the streaming ingest leaves behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborlake.operators import analytics, staging
from laborlake.plans import landing, marts_publish, star
from laborlake.session import new_run_dir
from laborlake.sources.output import write_parquet
from laborlake.streaming import ingest


def skill_demand_current(spark: SparkSession, base: str) -> DataFrame:
    """Skill demand and pay on marts rebuilt (and tested) from the ingested state.

    The feed is ingested as a stream; staging is lenient, so unparseable
    salaries and dates count as missing. Violations of the model tests are
    written beside the marts and don't stop the job.
    """
    flow, files = ingest.ingest_feed(spark, base)
    raw, pairs = flow.final_state(files)
    folder = new_run_dir(spark, "marts_current")
    # Every mart and test reads the staged tables, so the state is put together once; no mart has descriptions.
    staged = write_parquet(staging.stage_postings(raw, strict=False).drop("job_description"), f"{folder}/staged/postings")
    skills = write_parquet(staging.stage_skills(pairs), f"{folder}/staged/skills")
    marts_publish.publish_marts(marts_publish.models_of(staged, skills), f"{folder}/marts", must_pass=False)
    return analytics.skill_demand(marts_publish.read_marts(spark, f"{folder}/marts"))


# ================================================================ reference SQL
# The marts over the ingested raw postings and pairs instead of the stored ones.
_CURRENT_MARTS_CTE = (
    f"raw_current AS ({landing.INGEST_STREAM_SQL}),\n"
    f"pairs_current AS ({landing.INGESTED_PAIRS_SQL}),\n"
    + star.MARTS_CTE.replace("FROM posting_store", "FROM raw_current").replace("FROM job_skill_store", "FROM pairs_current")
)

SKILL_DEMAND_CURRENT_SQL = f"""
WITH {_CURRENT_MARTS_CTE}
SELECT skill_name, skill_category, count(*) AS job_count,
       {star._MEAN_CENTS.format(x="salary_midpoint")} AS avg_salary
FROM job_skill_pairs GROUP BY skill_name, skill_category
"""
