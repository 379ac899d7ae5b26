"""Edge cases of the operators on small hand-built rows (all rows are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from laborlake.functions.keys import surrogate_key
from laborlake.operators import analytics, assertions, enrich, impute, landing, marts, merge, quality, staging
from laborlake.schema import POSTING_COLUMNS

RAW_SCHEMA = ", ".join(f"{c} string" for c in POSTING_COLUMNS) + ", is_parsed boolean, ingested_at timestamp_ntz"
T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def raw_rows(spark, rows):
    """Raw postings from dicts; unspecified columns are filled with plain values."""
    base = {
        "job_id": None, "title": "Data Engineer", "company_name": "Acme", "city": "Lyon", "state": "ARA",
        "country": "France", "posted_date": "2026-01-02", "salary_min": "100", "salary_max": "200",
        "currency": "EUR", "work_type": "Remote", "job_description": "", "is_parsed": False, "ingested_at": T0,
    }
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in list(POSTING_COLUMNS) + ["is_parsed", "ingested_at"]) for r in full], RAW_SCHEMA)


def feed_rows(spark, rows, landed_at=T0, source="raw_jobs_20260101_000000.csv"):
    """Landing lines from dicts of posting columns (missing columns are null)."""
    schema = ", ".join(f"{c} string" for c in POSTING_COLUMNS) + ", source_file string, landed_at timestamp_ntz"
    return spark.createDataFrame(
        [tuple(r.get(c) for c in POSTING_COLUMNS) + (source, landed_at) for r in rows], schema
    )


TERMS = [(n, n) for n in ("Python", "SQL", "Docker", "Spark", "PySpark", "PostgreSQL", "React", "Git", "AWS")]


# ---------------------------------------------------------------- imputation and keys


def test_title_median_then_overall_median(spark):
    raw = raw_rows(spark, [
        {"job_id": "a", "title": "T1", "salary_min": "10"},
        {"job_id": "b", "title": "T1", "salary_min": "20"},
        {"job_id": "c", "title": "T1", "salary_min": None},
        {"job_id": "d", "title": "T2", "salary_min": None},
    ])
    out = {r["job_id"]: r["salary_min"] for r in impute.impute_salaries(staging.stage_postings(raw)).collect()}
    assert out == {"a": 10.0, "b": 20.0, "c": 15.0, "d": 15.0}


def test_observed_values_never_change(spark):
    raw = raw_rows(spark, [{"job_id": str(i), "title": f"T{i % 3}", "salary_min": str(100 + i) if i % 4 else None} for i in range(40)])
    stg = staging.stage_postings(raw)
    imputed = impute.impute_title_location(stg).select("job_id", "salary_min", "level_min")
    joined = stg.select("job_id", F.col("salary_min").alias("own")).join(imputed, "job_id")
    for r in joined.collect():
        if r["own"] is not None:
            assert r["salary_min"] == float(r["own"]) and r["level_min"] == "own"
        else:
            assert r["level_min"] in ("title_location", "title", "overall", "zero")


def test_blank_companies_and_places_are_filled(spark):
    raw = raw_rows(spark, [
        {"job_id": "a", "company_name": None, "city": "", "state": "   "},
        {"job_id": "b", "company_name": "", "country": None},
        {"job_id": "c", "company_name": "  ", "state": " "},
    ])
    rows = {r["job_id"]: r for r in staging.stage_postings(raw).collect()}
    assert {r["company_name"] for r in rows.values()} == {"Unknown Company"}
    assert rows["a"]["city"] == "Unknown City" and rows["a"]["state"] == "Unknown State"
    assert rows["b"]["country"] == "Unknown Country"
    # A no-break space is not trimmed, so the state stays as given.
    assert rows["c"]["state"] == " "


def test_salary_casts(spark):
    raw = raw_rows(spark, [
        {"job_id": "a", "salary_min": ""},
        {"job_id": "b", "salary_min": "12.345"},
        {"job_id": "c", "salary_min": "-0.005"},
    ])
    got = {r["job_id"]: r["salary_min"] for r in staging.stage_postings(raw).collect()}
    assert got["a"] is None and str(got["b"]) == "12.35" and str(got["c"]) == "-0.01"
    for bad in ("1,000", " ", "85k", "NA", "12345678901"):
        df = staging.stage_postings(raw_rows(spark, [{"job_id": "x", "salary_min": bad}]))
        with pytest.raises(PySparkException):
            df.collect()
        lenient = staging.stage_postings(raw_rows(spark, [{"job_id": "x", "salary_min": bad}]), strict=False)
        assert lenient.collect()[0]["salary_min"] is None


def test_date_casts(spark):
    for bad in ("not-a-date", "2026", "2026/03/04", "2026-02-30", "2026-2-3"):
        with pytest.raises(PySparkException):
            staging.stage_postings(raw_rows(spark, [{"job_id": "x", "posted_date": bad}])).collect()
        lenient = staging.stage_postings(raw_rows(spark, [{"job_id": "x", "posted_date": bad}]), strict=False)
        assert lenient.collect()[0]["posted_date"] is None
    ok = staging.stage_postings(raw_rows(spark, [{"job_id": "x", "posted_date": "2024-02-29"}])).collect()
    assert ok[0]["posted_date"] == dt.date(2024, 2, 29)


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("job-1000", None)], "a string, b string")
    row = df.select(surrogate_key(F.col("a")).alias("k"), surrogate_key(F.col("b")).alias("n"),
                    surrogate_key(F.col("a"), F.col("b")).alias("m")).collect()[0]
    assert row["k"] == "72e35306e019cae33be92c554be1695f"
    assert row["n"] is None
    assert row["m"] == df.select(F.md5(F.lit("job-1000-"))).collect()[0][0]


def test_location_key_collision_is_caught(spark):
    raw = raw_rows(spark, [
        {"job_id": "a", "city": "a-b", "state": "c", "country": "d"},
        {"job_id": "b", "city": "a", "state": "b-c", "country": "d"},
    ])
    stg = staging.stage_postings(raw)
    dims = marts.dim_locations(stg).collect()
    assert len(dims) == 2 and len({r["location_key"] for r in dims}) == 1
    pairs = raw.select("job_id", F.lit("SQL").alias("skill_name"))
    models = {"stg_jobs": stg, "stg_skills": staging.stage_skills(pairs)}
    models.update(marts.build_all(stg, staging.stage_skills(pairs)))
    suite = {(r["model"], r["column_name"], r["test"]): r["violations"] for r in assertions.model_test_suite(models).collect()}
    assert len(suite) == 26
    assert suite[("dim_locations", "location_key", "unique")] == 1
    with pytest.raises(assertions.ModelTestFailure):
        assertions.require_passing(assertions.model_test_suite(models))
    details = analytics.job_details(models).collect()
    assert len(details) == 4


def test_box_stats_against_brute_force(spark):
    values = [1.0, 2.0, 2.5, 3.0, 4.0, 100.0, -50.0, 7.25]
    details = spark.createDataFrame([("T", "Remote", v) for v in values] + [("T", None, 5.0)],
                                    "job_title string, work_type string, salary_midpoint double")
    rows = {(r["job_title"], r["work_type"]): r for r in analytics.salary_box_stats(details).collect()}
    s = sorted(values)
    n = len(s)

    def q(p):
        pos = p * (n - 1)
        lo, hi = int(pos), min(int(pos) + 1, n - 1)
        return s[lo] + (s[hi] - s[lo]) * (pos - lo)

    q1, q3 = q(0.25), q(0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    r = rows[("T", "Remote")]
    assert r["n"] == n and r["q1"] == pytest.approx(q1) and r["median"] == pytest.approx(q(0.5)) and r["q3"] == pytest.approx(q3)
    assert r["lower_whisker"] == min(v for v in s if v >= lo) and r["upper_whisker"] == max(v for v in s if v <= hi)
    assert r["outliers"] == sum(1 for v in s if v < lo or v > hi)
    assert rows[("T", None)]["n"] == 1 and rows[("T", None)]["outliers"] == 0


def test_approx_medians_within_rank_bound(spark):
    import random

    rng = random.Random(7)
    rows = [("Hot", float(rng.randint(1, 5000))) for _ in range(20000)] + [("Rare", 3.0), ("Rare", 9.0), ("None", None)]
    df = spark.createDataFrame(rows, "title string, salary_min double").withColumn("salary_max", F.col("salary_min"))
    got = {r["title"]: r for r in impute.group_medians(df, ["title"], approx=True, count_as="postings").collect()}
    for title in ("Hot", "Rare"):
        vals = sorted(v for t, v in rows if t == title and v is not None)
        n = len(vals)
        m = got[title]["median_min"]
        assert m in vals
        ranks = [i + 1 for i, v in enumerate(vals) if v == m]
        assert any(abs(r - n / 2) <= 0.001 * n + 1 for r in ranks)
    assert got["None"]["median_min"] is None and got["None"]["postings"] == 1


# ---------------------------------------------------------------- tagging


def test_enrichment_modes(spark):
    raw = raw_rows(spark, [
        {"job_id": "a", "job_description": "Git only now", "is_parsed": False},
        {"job_id": "b", "job_description": None, "is_parsed": False},
        {"job_id": "c", "job_description": "Docker", "is_parsed": True},
        {"job_id": "d", "job_description": "Docker", "is_parsed": None},
    ])
    stored = spark.createDataFrame([("a", "Python"), ("c", "SQL"), ("zz", "AWS")], "job_id string, skill_name string")
    pairs, flagged, _ = enrich.enrich(raw, stored, TERMS, enrich.APPEND)
    assert sorted(map(tuple, pairs.collect())) == [("a", "Git"), ("a", "Python"), ("c", "SQL"), ("zz", "AWS")]
    flags = {r["job_id"]: r["is_parsed"] for r in flagged.collect()}
    assert flags == {"a": True, "b": True, "c": True, "d": None}
    replaced, _, _ = enrich.enrich(raw, stored, TERMS, enrich.REPLACE)
    assert sorted(map(tuple, replaced.collect())) == [("a", "Git"), ("c", "SQL"), ("zz", "AWS")]


# ---------------------------------------------------------------- merge


def test_upsert_replaces_whole_rows_and_restamps(spark):
    t1 = dt.datetime(2026, 2, 1, 12, 0, 0)
    target = raw_rows(spark, [{"job_id": "a", "is_parsed": True}, {"job_id": "b", "title": "Keep", "is_parsed": True}])
    same = feed_rows(spark, [{**{c: r[c] for c in POSTING_COLUMNS}} for r in target.where("job_id = 'a'").collect()], t1)
    out = {r["job_id"]: r for r in merge.upsert(target, same).collect()}
    assert len(out) == 2
    assert out["a"]["is_parsed"] is False and out["a"]["ingested_at"] == t1
    assert out["b"]["is_parsed"] is True and out["b"]["title"] == "Keep"
    twice = merge.upsert(merge.upsert(target, same), same)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merge.upsert(target, same).collect()))


def test_replay_last_arrival_wins(spark):
    target = raw_rows(spark, [{"job_id": "a", "title": "old"}])
    early = feed_rows(spark, [{"job_id": "a", "title": "early"}], dt.datetime(2026, 3, 1), "raw_jobs_20260301_000000.csv")
    late = feed_rows(spark, [{"job_id": "a", "title": "late"}, {"job_id": "n", "title": "new"}],
                     dt.datetime(2026, 3, 5), "raw_jobs_20260228_000000.csv")
    lines = early.unionByName(late)
    files = lines.select("source_file").distinct()
    got = {r["job_id"]: r["title"] for r in merge.replay(target, lines, files).collect()}
    assert got == {"a": "late", "n": "new"}


# ---------------------------------------------------------------- quality


def test_null_rate_and_duplicates(spark):
    feed = quality.profile_values(feed_rows(spark, [
        {"job_id": "a", "title": "NA"}, {"job_id": "a", "title": "x"}, {"job_id": None, "title": "y"}, {"job_id": "", "title": "z"},
    ]))
    prof = {r["column_name"]: r for r in quality.null_profile(feed).collect()}
    assert prof["title"]["null_rate"] == 0.25 and prof["title"]["warns"] is True
    dup = quality.duplicate_job_ids(feed).collect()[0]
    assert dup["duplicates"] == 2 and dup["fails"] is True


def test_domains(spark):
    feed = quality.profile_values(feed_rows(spark, [
        {"work_type": "remote", "currency": "JPY"}, {"work_type": " Remote", "currency": "USD"},
        {"work_type": None, "currency": None}, {"work_type": "Remote", "currency": "usd"},
    ]))
    wt = quality.work_type_domain(feed).collect()[0]
    assert wt["invalid_values"] == [" Remote", "remote"] and wt["fails"] is True
    cur = quality.currency_domain(feed).collect()[0]
    assert cur["invalid_values"] == ["JPY", "usd"] and cur["warns"] is True


def test_currency_only_warns(spark):
    feed = quality.profile_values(feed_rows(spark, [{"job_id": "a", "title": "t", "work_type": "Remote", "currency": "JPY"}]))
    rep = quality.quality_report(feed).collect()[0]
    assert rep["passed"] is True and rep["failure_count"] == 0 and rep["warning_count"] >= 1


def test_posted_date_freshness_bounds(spark):
    as_of = dt.datetime(2026, 6, 1, 0, 0, 0)
    feed = quality.profile_values(feed_rows(spark, [
        {"posted_date": None}, {"posted_date": "2026-06-01"}, {"posted_date": "2026-02-01"},
        {"posted_date": "2026-01-31"}, {"posted_date": "2026-06-02"},
    ], as_of))
    r = quality.posted_date_freshness(feed).collect()[0]
    assert (r["invalid_count"], r["future_count"], r["stale_count"]) == (1, 1, 1)
    assert r["oldest_posted_date"] == dt.date(2026, 1, 31) and r["newest_posted_date"] == dt.date(2026, 6, 2)


def test_report_without_posted_date_column(spark):
    feed = quality.profile_values(feed_rows(spark, [{"job_id": "a", "title": "t"}]).drop("posted_date", "city"))
    r = quality.quality_report(feed).collect()[0]
    assert r["checked"] is False and r["invalid_count"] == 0 and r["oldest_posted_date"] is None
    assert r["missing_columns"] == ["city"] and r["passed"] is False


def test_constraints_and_quarantine(spark):
    lines = landing.blanks_as_null(feed_rows(spark, [
        {"job_id": "a", "title": "t", "salary_min": "1,000"},
        {"job_id": "a", "title": "t"},
        {"job_id": "", "title": "t", "posted_date": "2026-02-30"},
        {"job_id": "b", "title": None, "company_name": "x" * 256, "work_type": "Flexible"},
    ]))
    c = landing.landing_constraints(lines).collect()[0]
    assert (c["null_keys"], c["repeated_keys"], c["null_titles"], c["too_long"], c["loadable"]) == (1, 1, 1, 1, False)
    reasons = sorted(tuple(r["reasons"]) for r in landing.quarantine_reasons(lines).collect())
    assert reasons == sorted([
        ("bad_salary", "duplicate_job_id"), ("duplicate_job_id",), ("bad_date", "null_job_id"),
        ("bad_work_type", "null_title", "too_long"),
    ])
