"""Employer, remote-work, freshness, title skill-profile and filtered panel queries against DuckDB statements."""

import pytest

from laborlake.plans import insights
from tests.compare import assert_same

CASES = [
    (insights.company_demand, insights.COMPANY_DEMAND_SQL),
    (insights.remote_share_by_country, insights.REMOTE_SHARE_BY_COUNTRY_SQL),
    (insights.title_top_skills, insights.TITLE_TOP_SKILLS_SQL),
    (insights.stale_posting_share, insights.STALE_POSTING_SHARE_SQL),
    (insights.salary_box_stats_sliced, insights.SALARY_BOX_STATS_SLICED_SQL),
    (insights.work_type_mix_sliced, insights.WORK_TYPE_MIX_SLICED_SQL),
    (insights.merge_name_variants, insights.MERGE_NAME_VARIANTS_SQL),
    (insights.top_locations_sliced, insights.TOP_LOCATIONS_SLICED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql)
