"""Quality checks, load rules, merges, tagging and landing formats against DuckDB statements."""

import pytest

from laborlake.plans import landing
from tests.compare import assert_same

CASES = [
    (landing.required_columns_check, landing.REQUIRED_COLUMNS_CHECK_SQL),
    (landing.null_profile, landing.NULL_PROFILE_SQL),
    (landing.critical_null_check, landing.CRITICAL_NULL_CHECK_SQL),
    (landing.duplicate_job_ids, landing.DUPLICATE_JOB_IDS_SQL),
    (landing.work_type_domain, landing.WORK_TYPE_DOMAIN_SQL),
    (landing.currency_domain, landing.CURRENCY_DOMAIN_SQL),
    (landing.posted_date_freshness, landing.POSTED_DATE_FRESHNESS_SQL),
    (landing.freshness_gate, landing.FRESHNESS_GATE_SQL),
    (landing.expectation_suite, landing.EXPECTATION_SUITE_SQL),
    (landing.quality_report, landing.QUALITY_REPORT_SQL),
    (landing.quality_gate, landing.QUALITY_GATE_SQL),
    (landing.landing_constraints, landing.LANDING_CONSTRAINTS_SQL),
    (landing.quarantine_rows, landing.QUARANTINE_ROWS_SQL),
    (landing.upsert_postings, landing.UPSERT_POSTINGS_SQL),
    (landing.replay_landing_batches, landing.REPLAY_LANDING_BATCHES_SQL),
    (landing.load_clean_lines, landing.LOAD_CLEAN_LINES_SQL),
    (landing.pending_postings, landing.PENDING_POSTINGS_SQL),
    (landing.mark_parsed, landing.MARK_PARSED_SQL),
    (landing.tag_skills_phrase, landing.TAG_SKILLS_PHRASE_SQL),
    (landing.tag_skills_regex, landing.TAG_SKILLS_REGEX_SQL),
    (landing.tag_skill_aliases, landing.TAG_SKILL_ALIASES_SQL),
    (landing.enrich_skills_incremental, landing.ENRICH_SKILLS_INCREMENTAL_SQL),
    (landing.enrich_skills_replace, landing.ENRICH_SKILLS_REPLACE_SQL),
    (landing.insert_new_skill_pairs, landing.INSERT_NEW_SKILL_PAIRS_SQL),
    (landing.skills_json, landing.SKILLS_JSON_SQL),
    (landing.land_batches_csv, landing.LAND_BATCHES_CSV_SQL),
    (landing.profile_scan_csv, landing.PROFILE_SCAN_CSV_SQL),
    (landing.landing_format_roundtrip, landing.LANDING_FORMAT_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql)
