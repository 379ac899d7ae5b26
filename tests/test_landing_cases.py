"""Landing files made up for these tests, with results worked out by hand."""

import os
from datetime import datetime

import pytest

from laborlake.functions.casts import is_plain_decimal
from laborlake.plans import landing, marts_publish
from laborlake.schema import POSTING_COLUMNS
from laborlake.session import new_run_dir
from laborlake.sources import landing as landing_files

SCHEMA = ", ".join(f"{c} string" for c in POSTING_COLUMNS) + ", source_file string, landed_at timestamp_ntz"


def line(job_id, description, source_file, landed_at):
    values = dict(
        job_id=job_id, title="Clerk", company_name="Acme", city="Pune", state="MH", country="India", posted_date="2026-03-01",
        salary_min="1000", salary_max="2000", currency="INR", work_type="Remote", job_description=description,
    )
    return (*[values[c] for c in POSTING_COLUMNS], source_file, landed_at)


def tables_with_feed(spark, stored, folder, lines):
    for name in ("posting_store", "job_skill_store", "skill_terms", "fx_rates"):
        os.symlink(f"{stored}/{name}.parquet", f"{folder}/{name}.parquet")
    spark.createDataFrame(lines, SCHEMA).write.parquet(f"{folder}/posting_feed.parquet")
    return str(folder)


FIRST, SECOND = "raw_jobs_20260302_000000.csv", "raw_jobs_20260303_000000.csv"


def test_load_delay_ignores_clock_changes_and_unknown_names(spark, sf0001, tmp_path):
    named = "raw_jobs_20260307_120000.csv"  # New York's clocks change on 2026-03-08
    base = tables_with_feed(
        spark, sf0001, tmp_path, [line("a", "x", named, datetime(2026, 3, 9, 12)), line("b", "x", "jobs.csv", datetime(2026, 3, 9))]
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = {r.source_file: r.load_delay_seconds for r in landing.freshness_gate(spark, base).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == {named: 172_800, "jobs.csv": None}


def test_json_landing_keeps_microseconds(spark, tmp_path):
    time = datetime(2026, 3, 2, 12, 0, 0, 123456)
    feed = spark.createDataFrame([line("a", "x", FIRST, time)], SCHEMA)
    landing_files.land_format(feed, f"{tmp_path}/json", "json")
    assert landing_files.read_format(spark, f"{tmp_path}/json", "json").first().landed_at == time


def test_a_number_with_a_newline_is_no_plain_decimal(spark):
    rows = spark.createDataFrame([("1000",), ("1000\n",)], "x string")
    assert [r[0] for r in rows.select(is_plain_decimal(rows.x)).collect()] == [True, False]


def test_profile_reader_rejects_files_with_unlike_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("job_id,title\n1,Clerk\n")
    (tmp_path / "b.csv").write_text("job_id,title\n2,N/A\n")
    found = landing_files.profile_scan_csv(spark, str(tmp_path)).select("job_id", "title").collect()
    assert sorted((r.job_id, r.title) for r in found) == [("1", "Clerk"), ("2", None)]
    (tmp_path / "c.csv").write_text("title,job_id\nCook,3\n")
    with pytest.raises(Exception, match="header"):
        landing_files.profile_scan_csv(spark, str(tmp_path)).collect()


def test_current_marts_are_the_last_complete_ones(spark, sf0001):
    marts_publish.build_marts(spark, sf0001)
    first = marts_publish.current_marts(spark)
    marts_publish.build_marts(spark, sf0001)
    second = marts_publish.current_marts(spark)
    assert first < second
    spark.range(1).write.parquet(f"{new_run_dir(spark, 'marts')}/fct_jobs")  # a run that was cut short
    assert marts_publish.current_marts(spark) == second
    assert set(marts_publish.read_marts(spark, second)) == set(marts_publish.MART_NAMES)
