"""Staging, medians, marts and dashboard queries against their DuckDB statements."""

import pytest

from laborlake.plans import star
from tests.compare import assert_same

CASES = [
    (star.stage_postings, star.STAGE_POSTINGS_SQL),
    (star.stage_skills, star.STAGE_SKILLS_SQL),
    (star.overall_salary_median, star.OVERALL_SALARY_MEDIAN_SQL),
    (star.title_salary_medians, star.TITLE_SALARY_MEDIANS_SQL),
    (star.impute_salaries, star.IMPUTE_SALARIES_SQL),
    (star.impute_window_median, star.IMPUTE_WINDOW_MEDIAN_SQL),
    (star.impute_title_location, star.IMPUTE_TITLE_LOCATION_SQL),
    (star.fct_jobs, star.FCT_JOBS_SQL),
    (star.dim_companies, star.DIM_COMPANIES_SQL),
    (star.dim_locations, star.DIM_LOCATIONS_SQL),
    (star.dim_skills, star.DIM_SKILLS_SQL),
    (star.bridge_job_skills, star.BRIDGE_JOB_SKILLS_SQL),
    (star.job_details, star.JOB_DETAILS_SQL),
    (star.job_skill_pairs, star.JOB_SKILL_PAIRS_SQL),
    (star.bi_wide_extract, star.BI_WIDE_EXTRACT_SQL),
    (star.dashboard_kpis, star.DASHBOARD_KPIS_SQL),
    (star.skill_demand, star.SKILL_DEMAND_SQL),
    (star.skill_ranking, star.SKILL_RANKING_SQL),
    (star.work_type_mix, star.WORK_TYPE_MIX_SQL),
    (star.location_counts, star.LOCATION_COUNTS_SQL),
    (star.salary_box_stats, star.SALARY_BOX_STATS_SQL),
    (star.filter_options, star.FILTER_OPTIONS_SQL),
    (star.slice_job_details, star.SLICE_JOB_DETAILS_SQL),
    (star.skill_demand_sliced, star.SKILL_DEMAND_SLICED_SQL),
    (star.bi_job_list, star.BI_JOB_LIST_SQL),
    (star.bi_salary_by_title, star.BI_SALARY_BY_TITLE_SQL),
    (star.bi_skill_job_matrix, star.BI_SKILL_JOB_MATRIX_SQL),
    (star.geo_salary, star.GEO_SALARY_SQL),
    (star.mart_sanity, star.MART_SANITY_SQL),
    (star.posting_trend_monthly, star.POSTING_TREND_MONTHLY_SQL),
    (star.skill_trend_monthly, star.SKILL_TREND_MONTHLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql)
