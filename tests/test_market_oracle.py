"""Market and job-board queries against DuckDB statements, and reports of made-up board files."""

import datetime

import pytest
from laborlake.plans import boards as board_jobs
from laborlake.plans import market
from tests.compare import assert_same

CASES = [
    (market.skill_cooccurrence, market.SKILL_COOCCURRENCE_SQL),
    (market.live_postings_daily, market.LIVE_POSTINGS_DAILY_SQL),
    (market.filtered_dashboard, market.FILTERED_DASHBOARD_SQL),
    (market.posting_history, market.POSTING_HISTORY_SQL),
    (board_jobs.source_coverage, board_jobs.SOURCE_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql)


def test_board_reports_are_written_for_every_file(spark, odd):
    reports = board_jobs.board_file_report(spark, odd)
    files = spark.read.parquet(f"{odd}/board_feed.parquet").select("source_file").distinct()
    assert reports.count() == files.count()
    assert reports.where("passed AND size(missing_columns) > 0").isEmpty()
