"""Model tests, currency conversion and the incremental fact against DuckDB statements."""

import pytest

from laborlake.plans import marts_publish as mp
from tests.compare import assert_same

CASES = [
    (mp.assert_unique, mp.ASSERT_UNIQUE_SQL),
    (mp.assert_not_null, mp.ASSERT_NOT_NULL_SQL),
    (mp.assert_relationships, mp.ASSERT_RELATIONSHIPS_SQL),
    (mp.model_test_suite, mp.MODEL_TEST_SUITE_SQL),
    (mp.normalize_currency, mp.NORMALIZE_CURRENCY_SQL),
    (mp.skill_pay_usd, mp.SKILL_PAY_USD_SQL),
    (mp.incremental_fact, mp.INCREMENTAL_FACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql)
