"""Jobs over landing files and the stored raw tables: quality checks and
reports, load constraints, quarantine, upsert and replay, skill tagging and
enrichment, and the landing file formats.

Jobs that publish data write it under a fresh folder of the session's work
root (``spark.checkpoint.dir``) and return what they wrote, read back.
The ``*_SQL`` constants state the results in DuckDB SQL over views named
like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlake.operators import enrich, landing, merge, quality, staging, tagging
from laborlake.schema import LANDING_NAME_PATTERN, LANDING_NAME_TIME, POSTING_COLUMNS, STALE_DAYS
from laborlake.session import new_run_dir
from laborlake.sources import tables
from laborlake.sources import landing as landing_files
from laborlake.sources.output import write_parquet
from laborlake.sources.reports import read_reports, write_reports


def profiled_feed(spark: SparkSession, base: str) -> DataFrame:
    """Landing lines as the profiling reader sees them (null-like tokens as null)."""
    return quality.profile_values(tables.posting_feed(spark, base))


def loadable_lines(spark: SparkSession, base: str) -> DataFrame:
    """Landing lines as the bulk load stores them (empty strings as null)."""
    return landing.blanks_as_null(tables.posting_feed(spark, base))


# ---------------------------------------------------------------- quality


def required_columns_check(spark: SparkSession, base: str) -> DataFrame:
    return quality.required_columns_check(profiled_feed(spark, base))


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    return quality.null_profile(profiled_feed(spark, base))


def critical_null_check(spark: SparkSession, base: str) -> DataFrame:
    return quality.critical_null_check(profiled_feed(spark, base))


def duplicate_job_ids(spark: SparkSession, base: str) -> DataFrame:
    return quality.duplicate_job_ids(profiled_feed(spark, base))


def work_type_domain(spark: SparkSession, base: str) -> DataFrame:
    return quality.work_type_domain(profiled_feed(spark, base))


def currency_domain(spark: SparkSession, base: str) -> DataFrame:
    return quality.currency_domain(profiled_feed(spark, base))


def posted_date_freshness(spark: SparkSession, base: str) -> DataFrame:
    return quality.posted_date_freshness(profiled_feed(spark, base))


def expectation_suite(spark: SparkSession, base: str) -> DataFrame:
    return quality.expectation_suite(profiled_feed(spark, base))


def publish_reports(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write every landing file's quality report and return the published reports."""
    folder = folder or new_run_dir(spark, "quality_reports")
    write_reports(quality.quality_report(profiled_feed(spark, base)), folder)
    return read_reports(spark, folder)


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-file quality reports, written as <stem>_quality.json and read back."""
    docs = publish_reports(spark, base)
    dq = F.col("posted_date_quality")
    return docs.select(
        F.col("file_path").alias("source_file"),
        "row_count",
        "column_count",
        "null_rates",
        "duplicate_job_ids",
        "invalid_work_types",
        "invalid_currencies",
        dq["invalid_count"].alias("invalid_count"),
        dq["future_count"].alias("future_count"),
        dq["stale_count"].alias("stale_count"),
        F.to_date(dq["oldest_posted_date"]).alias("oldest_posted_date"),
        F.to_date(dq["newest_posted_date"]).alias("newest_posted_date"),
        F.size("warnings").cast("int").alias("warning_count"),
        F.size("failures").cast("int").alias("failure_count"),
        "passed",
    )


def gate_from_reports(reports: DataFrame) -> DataFrame:
    """Verdicts decided from published reports: source_file, passed, failure_count, duplicate_job_ids."""
    return reports.select(
        F.col("file_path").alias("source_file"),
        "passed",
        F.size("failures").cast("int").alias("failure_count"),
        "duplicate_job_ids",
    )


def quality_gate(spark: SparkSession, base: str) -> DataFrame:
    """Whether each landing file may load, decided from its written report."""
    return gate_from_reports(publish_reports(spark, base))


def freshness_gate(spark: SparkSession, base: str) -> DataFrame:
    """Per file: newest valid date, stale share, duplicate ids and load delay.

    A file whose name has no time has no load delay.
    """
    feed = profiled_feed(spark, base)
    m = quality.file_measures(feed, STALE_DAYS).join(quality.repeated_ids(feed), "source_file")
    stamp = F.regexp_extract("source_file", LANDING_NAME_PATTERN, 1)
    named = F.regexp_replace(stamp, LANDING_NAME_TIME, "$1-$2-$3 $4:$5:$6").try_cast("timestamp_ntz")

    def second_of_day(time):
        return F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)

    # Both times are UTC without a zone; the session's zone has no part in it.
    delay = F.datediff("as_of", named) * 86_400 + second_of_day(F.col("as_of")) - second_of_day(named)
    return m.select(
        "source_file",
        F.col("newest_posted_date").alias("latest_posted_date"),
        (F.col("stale_count") / F.col("row_count")).cast("double").alias("stale_ratio"),
        F.col("duplicate_job_ids").cast("long").alias("duplicate_job_ids"),
        delay.cast("long").alias("load_delay_seconds"),
    )


# ---------------------------------------------------------------- load rules


def landing_constraints(spark: SparkSession, base: str) -> DataFrame:
    return landing.landing_constraints(loadable_lines(spark, base))


def quarantine_rows(spark: SparkSession, base: str) -> DataFrame:
    """Split landing lines into a clean table and a quarantine table with reasons;
    returns every line's reasons, read back from both tables."""
    out = new_run_dir(spark, "quarantine")
    judged = landing.quarantine_reasons(loadable_lines(spark, base))
    clean = write_parquet(judged.where(~F.col("quarantined")).drop("reasons", "quarantined"), f"{out}/clean")
    held = write_parquet(judged.where(F.col("quarantined")).drop("quarantined"), f"{out}/quarantined")
    return clean.select(
        "source_file", "job_id", F.array().cast("array<string>").alias("reasons"), F.lit(False).alias("quarantined")
    ).unionByName(held.select("source_file", "job_id", "reasons", F.lit(True).alias("quarantined")))


def loadable_files(spark: SparkSession, base: str, gate: DataFrame | None = None) -> DataFrame:
    """The source_file values that meet the load constraints and, if ``gate`` verdicts are given, passed the gate."""
    ok = landing.landing_constraints(loadable_lines(spark, base)).where("loadable").select("source_file")
    if gate is not None:
        ok = ok.join(gate.where("passed").select("source_file"), "source_file", "left_semi")
    return ok


def upserted_state(spark: SparkSession, base: str, gate: DataFrame | None = None) -> DataFrame:
    """The stored raw postings after every file of ``loadable_files``, as a lazy frame."""
    return merge.replay(
        tables.posting_store(spark, base), loadable_lines(spark, base), loadable_files(spark, base, gate)
    )


def upsert_postings(spark: SparkSession, base: str) -> DataFrame:
    """Merge every loadable landing file into the stored raw postings and write the new table."""
    return write_parquet(upserted_state(spark, base), new_run_dir(spark, "raw_postings"))


def stage_postings_lenient(spark: SparkSession, base: str) -> DataFrame:
    """The loaded raw postings (after upserting the feed) staged with lenient casts."""
    return staging.stage_postings(upserted_state(spark, base), strict=False)


def replayed_state(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Reports for every file, then the raw table after applying passing, loadable files."""
    out = out or new_run_dir(spark, "replay")
    gate = gate_from_reports(publish_reports(spark, base, f"{out}/reports"))
    return write_parquet(upserted_state(spark, base, gate), f"{out}/raw_postings")


def replay_landing_batches(spark: SparkSession, base: str) -> DataFrame:
    """Raw postings as the flow leaves them after gating and loading every file in order."""
    return replayed_state(spark, base)


def load_clean_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw postings after loading each landing file's good lines only.

    One bad line doesn't cost its whole file: it goes to a quarantine table with its
    reasons, and the file's other lines load. Equal lines of a file are one line.
    """
    out = new_run_dir(spark, "clean_lines")
    publish_reports(spark, base, f"{out}/reports")
    judged = write_parquet(landing.quarantine_reasons(loadable_lines(spark, base).distinct()), f"{out}/judged")
    write_parquet(judged.where("quarantined").drop("quarantined"), f"{out}/quarantined")
    clean = merge.latest_version(judged.where("not quarantined"))
    return write_parquet(merge.upsert(tables.posting_store(spark, base), clean), f"{out}/raw_postings")


def pending_postings(spark: SparkSession, base: str) -> DataFrame:
    return staging.pending_postings(tables.posting_store(spark, base))


def mark_parsed(spark: SparkSession, base: str) -> DataFrame:
    return merge.mark_parsed(tables.posting_store(spark, base))


# ---------------------------------------------------------------- tagging


def _terms(spark: SparkSession, base: str, aliases: bool = False) -> DataFrame:
    return tagging.dictionary_spellings(tables.skill_terms(spark, base), with_aliases=aliases)


def tag_skills_phrase(spark: SparkSession, base: str) -> DataFrame:
    store = tables.posting_store(spark, base)
    return tagging.tag_phrases(store, _terms(spark, base))


def tag_skills_regex(spark: SparkSession, base: str) -> DataFrame:
    store = tables.posting_store(spark, base)
    return tagging.tag_regex(store, _terms(spark, base))


def tag_skill_aliases(spark: SparkSession, base: str) -> DataFrame:
    store = tables.posting_store(spark, base)
    return tagging.tag_aliases(store, _terms(spark, base, aliases=True))


def _enrich(spark: SparkSession, base: str, mode: str) -> DataFrame:
    raw = tables.posting_store(spark, base)
    pairs = tables.job_skill_store(spark, base)
    if staging.pending_postings(raw).isEmpty():
        return pairs
    new_pairs, flagged, _ = enrich.enrich(raw, pairs, _terms(spark, base), mode)
    out = new_run_dir(spark, f"enrich_{mode}")
    # Pairs first, flags second: a retry after a failure in between re-tags
    # the same postings and re-adds the same pairs.
    published = write_parquet(new_pairs, f"{out}/job_skills")
    write_parquet(flagged, f"{out}/raw_postings")
    return published


def enrich_skills_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Tag pending postings, add their new pairs, then set their flags (append mode)."""
    return _enrich(spark, base, enrich.APPEND)


def enrich_skills_replace(spark: SparkSession, base: str) -> DataFrame:
    """Re-tag pending postings, replacing their stored pairs with the new tags."""
    return _enrich(spark, base, enrich.REPLACE)


def insert_new_skill_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Add tags found in landing descriptions, inserting only pairs not yet stored."""
    feed = tables.posting_feed(spark, base).where(F.col("job_id").isNotNull())
    tags = tagging.tag_phrases(feed, _terms(spark, base))
    return merge.insert_if_absent(tables.job_skill_store(spark, base), tags)


def skills_json(spark: SparkSession, base: str) -> DataFrame:
    """Each stored posting's distinct stored skills as one sorted JSON array text."""
    store = tables.posting_store(spark, base).select("job_id")
    pairs = staging.stage_skills(tables.job_skill_store(spark, base))
    per_job = pairs.groupBy("job_id").agg(F.array_sort(F.collect_set("skill_name")).alias("skills"))
    return store.join(per_job, "job_id", "left").select(
        "job_id",
        F.to_json(F.coalesce(F.col("skills"), F.array().cast("array<string>"))).alias("skills_json"),
    )


# ---------------------------------------------------------------- formats


def land_batches_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write one header CSV per landing file, then read the folder back by position."""
    folder = new_run_dir(spark, "landing_csv")
    landing_files.land_csv(tables.posting_feed(spark, base), folder)
    return landing_files.read_landing_csv(spark, folder)


def profile_scan_csv(spark: SparkSession, base: str) -> DataFrame:
    """Land the feed as CSV files and read them by header name for profiling."""
    folder = new_run_dir(spark, "landing_csv")
    landing_files.land_csv(tables.posting_feed(spark, base), folder)
    scanned = landing_files.profile_scan_csv(spark, folder)
    return scanned.select("source_file", *POSTING_COLUMNS)


class RoundTripMismatch(RuntimeError):
    """Raised when a landing format does not return its input rows."""


def landing_format_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Land the feed as Parquet and as JSON lines, read both back, check they agree
    row for row, and return the Parquet rows."""
    out = new_run_dir(spark, "landing_formats")
    feed = tables.posting_feed(spark, base)
    landing_files.land_format(feed, f"{out}/parquet", "parquet")
    landing_files.land_format(feed, f"{out}/json", "json")
    pq = landing_files.read_format(spark, f"{out}/parquet", "parquet")
    js = landing_files.read_format(spark, f"{out}/json", "json")
    if not (pq.exceptAll(js).isEmpty() and js.exceptAll(pq).isEmpty()):
        raise RoundTripMismatch("Parquet and JSON landing copies differ")
    return pq


# ================================================================ reference SQL

_PROFILED_SQL = """
SELECT source_file, landed_at, {cols} FROM posting_feed
""".format(
    cols=", ".join(
        f"CASE WHEN {c} IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', "
        f"'<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE {c} END AS {c}"
        for c in POSTING_COLUMNS
    )
)

_BLANKS_SQL = "SELECT source_file, landed_at, {cols} FROM posting_feed".format(
    cols=", ".join(f"nullif({c}, '') AS {c}" for c in POSTING_COLUMNS)
)

# Half-to-even rounding of nulls/lines to 4 places, in integers.
_RATE = (
    "(({n} * 10000) // {d} + CASE WHEN 2 * (({n} * 10000) % {d}) > {d} "
    "OR (2 * (({n} * 10000) % {d}) = {d} AND (({n} * 10000) // {d}) % 2 = 1) THEN 1 ELSE 0 END) / 10000.0"
)

REQUIRED_COLUMNS_CHECK_SQL = """
SELECT DISTINCT source_file, CAST([] AS VARCHAR[]) AS missing_columns, true AS passed FROM posting_feed
"""

NULL_PROFILE_SQL = f"""
WITH p AS ({_PROFILED_SQL}),
u AS (UNPIVOT (SELECT source_file, count(*) AS lines,
      {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in POSTING_COLUMNS)}
      FROM p GROUP BY source_file)
      ON {", ".join(POSTING_COLUMNS)} INTO NAME column_name VALUE nulls)
SELECT source_file, column_name, {_RATE.format(n="nulls", d="lines")} AS null_rate,
       {_RATE.format(n="nulls", d="lines")} >= 0.25 AS warns
FROM u
"""

CRITICAL_NULL_CHECK_SQL = f"""
WITH p AS ({_PROFILED_SQL})
SELECT source_file, count(*) FILTER (WHERE job_id IS NULL) AS null_job_ids,
       count(*) FILTER (WHERE title IS NULL) AS null_titles,
       count(*) FILTER (WHERE job_id IS NULL) > 0 OR count(*) FILTER (WHERE title IS NULL) > 0 AS fails
FROM p GROUP BY source_file
"""

_DUPLICATES = "count(*) - count(DISTINCT job_id) - max(CASE WHEN job_id IS NULL THEN 1 ELSE 0 END)"

DUPLICATE_JOB_IDS_SQL = f"""
WITH p AS ({_PROFILED_SQL})
SELECT source_file, {_DUPLICATES} AS duplicates, {_DUPLICATES} > 0 AS fails FROM p GROUP BY source_file
"""


def _domain_sql(col: str, domain: tuple[str, ...], flag: str) -> str:
    values = ", ".join(f"'{v}'" for v in domain)
    invalid = f"list_sort(list(DISTINCT {col}) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN ({values})))"
    return f"""
WITH p AS ({_PROFILED_SQL})
SELECT source_file, coalesce({invalid}, CAST([] AS VARCHAR[])) AS invalid_values,
       coalesce(len({invalid}), 0) > 0 AS {flag}
FROM p GROUP BY source_file
"""


WORK_TYPE_DOMAIN_SQL = _domain_sql("work_type", ("Remote", "Hybrid", "Onsite"), "fails")
CURRENCY_DOMAIN_SQL = _domain_sql("currency", ("USD", "GBP", "EUR", "INR", "CAD"), "warns")

_VALID_DATE = (
    "CASE WHEN regexp_full_match(posted_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(posted_date, '%Y-%m-%d') AS DATE) END"
)

_MEASURES_SQL = f"""
SELECT source_file, count(*) AS row_count, max(landed_at) AS as_of,
  {_DUPLICATES} AS duplicate_job_ids,
  count(*) FILTER (WHERE d IS NULL) AS invalid_count,
  count(*) FILTER (WHERE CAST(d AS TIMESTAMP) > landed_at) AS future_count,
  count(*) FILTER (WHERE CAST(d AS TIMESTAMP) < landed_at - INTERVAL 120 DAY) AS stale_count,
  min(d) AS oldest_posted_date, max(d) AS newest_posted_date
FROM (SELECT *, {_VALID_DATE} AS d FROM ({_PROFILED_SQL})) GROUP BY source_file
"""

POSTED_DATE_FRESHNESS_SQL = f"""
SELECT source_file, true AS checked, invalid_count, future_count, stale_count,
       oldest_posted_date, newest_posted_date
FROM ({_MEASURES_SQL})
"""

FRESHNESS_GATE_SQL = f"""
SELECT source_file, newest_posted_date AS latest_posted_date, stale_count / row_count AS stale_ratio,
       duplicate_job_ids,
       CAST(floor((epoch_us(as_of) - epoch_us(strptime(regexp_extract(source_file, '^raw_jobs_([0-9]{{8}}_[0-9]{{6}})\\.csv$', 1),
            '%Y%m%d_%H%M%S'))) / 1000000.0) AS BIGINT) AS load_delay_seconds
FROM ({_MEASURES_SQL})
"""

EXPECTATION_SUITE_SQL = f"""
WITH p AS ({_PROFILED_SQL}),
m AS (SELECT source_file,
        count(*) FILTER (WHERE job_id IS NULL) AS n0, count(*) FILTER (WHERE title IS NULL) AS n1,
        count(*) FILTER (WHERE work_type IS NOT NULL AND work_type NOT IN ('Remote', 'Hybrid', 'Onsite')) AS s0,
        count(*) FILTER (WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'GBP', 'EUR', 'INR', 'CAD')) AS s1
      FROM p GROUP BY source_file),
e AS (
  {" UNION ALL ".join(f"SELECT source_file, 'expect_column_to_exist' AS expectation, '{c}' AS column_name, 0::BIGINT AS unexpected_count FROM m" for c in ("job_id", "title", "company_name", "city", "country", "job_description", "work_type"))}
  UNION ALL SELECT source_file, 'expect_column_values_to_not_be_null', 'job_id', n0 FROM m
  UNION ALL SELECT source_file, 'expect_column_values_to_not_be_null', 'title', n1 FROM m
  UNION ALL SELECT source_file, 'expect_column_values_to_be_in_set', 'work_type', s0 FROM m
  UNION ALL SELECT source_file, 'expect_column_values_to_be_in_set', 'currency', s1 FROM m)
SELECT source_file, expectation, column_name, unexpected_count, unexpected_count = 0 AS success FROM e
"""

_REPORT_SQL = f"""
WITH p AS ({_PROFILED_SQL}),
r AS (SELECT source_file, count(*) AS lines,
        {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c in POSTING_COLUMNS)},
        list_sort(list(DISTINCT work_type) FILTER (WHERE work_type IS NOT NULL AND work_type NOT IN ('Remote', 'Hybrid', 'Onsite'))) AS iw,
        list_sort(list(DISTINCT currency) FILTER (WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'GBP', 'EUR', 'INR', 'CAD'))) AS ic
      FROM p GROUP BY source_file),
j AS (SELECT r.*, m.duplicate_job_ids, m.invalid_count, m.future_count, m.stale_count,
             m.oldest_posted_date, m.newest_posted_date,
             {" + ".join(f"CASE WHEN {_RATE.format(n='n_' + c, d='lines')} >= 0.25 THEN 1 ELSE 0 END" for c in POSTING_COLUMNS)}
             + CASE WHEN coalesce(len(ic), 0) > 0 THEN 1 ELSE 0 END
             + CASE WHEN m.invalid_count > 0 THEN 1 ELSE 0 END
             + CASE WHEN m.future_count > 0 THEN 1 ELSE 0 END
             + CASE WHEN m.stale_count > 0 THEN 1 ELSE 0 END AS warning_count,
             CASE WHEN n_job_id > 0 OR n_title > 0 THEN 1 ELSE 0 END
             + CASE WHEN m.duplicate_job_ids > 0 THEN 1 ELSE 0 END
             + CASE WHEN coalesce(len(iw), 0) > 0 THEN 1 ELSE 0 END AS failure_count
      FROM r JOIN ({_MEASURES_SQL}) m USING (source_file))
"""

QUALITY_REPORT_SQL = f"""
{_REPORT_SQL}
SELECT source_file, lines AS row_count, 12::BIGINT AS column_count,
       MAP {{{", ".join(f"'{c}': {_RATE.format(n='n_' + c, d='lines')}" for c in POSTING_COLUMNS)}}} AS null_rates,
       duplicate_job_ids, coalesce(iw, CAST([] AS VARCHAR[])) AS invalid_work_types,
       coalesce(ic, CAST([] AS VARCHAR[])) AS invalid_currencies,
       invalid_count, future_count, stale_count, oldest_posted_date, newest_posted_date,
       CAST(warning_count AS INTEGER) AS warning_count, CAST(failure_count AS INTEGER) AS failure_count,
       failure_count = 0 AS passed
FROM j
"""

QUALITY_GATE_SQL = f"""
{_REPORT_SQL}
SELECT source_file, failure_count = 0 AS passed, CAST(failure_count AS INTEGER) AS failure_count, duplicate_job_ids
FROM j
"""

_LIMITS = {
    "job_id": 100, "title": 255, "company_name": 255, "city": 100, "state": 100, "country": 100,
    "posted_date": 50, "salary_min": 50, "salary_max": 50, "currency": 10, "work_type": 50,
}
_TOO_LONG = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in _LIMITS.items())

_CONSTRAINTS_SQL = f"""
SELECT source_file,
  count(*) FILTER (WHERE job_id IS NULL) AS null_keys,
  count(job_id) - count(DISTINCT job_id) AS repeated_keys,
  count(*) FILTER (WHERE title IS NULL) AS null_titles,
  count(*) FILTER (WHERE {_TOO_LONG}) AS too_long
FROM ({_BLANKS_SQL}) GROUP BY source_file
"""

LANDING_CONSTRAINTS_SQL = f"""
SELECT *, null_keys = 0 AND repeated_keys = 0 AND null_titles = 0 AND too_long = 0 AS loadable
FROM ({_CONSTRAINTS_SQL})
"""

QUARANTINE_ROWS_SQL = f"""
WITH b AS ({_BLANKS_SQL}),
rep AS (SELECT source_file, job_id FROM b WHERE job_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
r AS (
  SELECT b.source_file, b.job_id, list_sort(list_filter([
    CASE WHEN b.job_id IS NULL THEN 'null_job_id' END,
    CASE WHEN b.title IS NULL THEN 'null_title' END,
    CASE WHEN rep.job_id IS NOT NULL THEN 'duplicate_job_id' END,
    CASE WHEN b.work_type IS NOT NULL AND b.work_type NOT IN ('Remote', 'Hybrid', 'Onsite') THEN 'bad_work_type' END,
    CASE WHEN (b.salary_min IS NOT NULL AND NOT regexp_full_match(b.salary_min, '[+-]?[0-9]+(\\.[0-9]+)?'))
           OR (b.salary_max IS NOT NULL AND NOT regexp_full_match(b.salary_max, '[+-]?[0-9]+(\\.[0-9]+)?'))
         THEN 'bad_salary' END,
    CASE WHEN b.posted_date IS NOT NULL AND ({_VALID_DATE.replace("posted_date", "b.posted_date")}) IS NULL THEN 'bad_date' END,
    CASE WHEN {_TOO_LONG.replace("length(", "length(b.")} THEN 'too_long' END], lambda x: x IS NOT NULL)) AS reasons
  FROM b LEFT JOIN rep ON b.source_file = rep.source_file AND b.job_id = rep.job_id)
SELECT source_file, job_id, reasons, len(reasons) > 0 AS quarantined FROM r
"""

_RAW_COLS = ", ".join(POSTING_COLUMNS)


def _replay_sql(files_cte: str) -> str:
    return f"""
WITH b AS ({_BLANKS_SQL}),
ok AS ({files_cte}),
applied AS (SELECT * FROM b WHERE source_file IN (SELECT source_file FROM ok)),
latest AS (SELECT * FROM applied
           QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY landed_at DESC, source_file DESC) = 1)
SELECT {_RAW_COLS}, is_parsed, ingested_at FROM posting_store
WHERE job_id NOT IN (SELECT job_id FROM latest)
UNION ALL
SELECT {_RAW_COLS}, false AS is_parsed, landed_at AS ingested_at FROM latest
"""


UPSERT_POSTINGS_SQL = _replay_sql(
    f"SELECT source_file FROM ({LANDING_CONSTRAINTS_SQL}) WHERE loadable"
)

REPLAY_LANDING_BATCHES_SQL = _replay_sql(
    f"SELECT source_file FROM ({LANDING_CONSTRAINTS_SQL}) WHERE loadable "
    f"INTERSECT SELECT source_file FROM ({QUALITY_GATE_SQL}) WHERE passed"
)

# Equal lines of a file are one, and a line with a reason to be quarantined doesn't load.
LOAD_CLEAN_LINES_SQL = f"""
WITH posting_feed AS (SELECT DISTINCT {", ".join(f"nullif({c}, '') AS {c}" for c in POSTING_COLUMNS)}, source_file, landed_at FROM main.posting_feed),
good AS (SELECT source_file, job_id FROM ({QUARANTINE_ROWS_SQL}) WHERE NOT quarantined),
latest AS (SELECT posting_feed.* FROM posting_feed JOIN good USING (source_file, job_id)
           QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY landed_at DESC, source_file DESC) = 1)
SELECT {_RAW_COLS}, is_parsed, ingested_at FROM posting_store WHERE job_id NOT IN (SELECT job_id FROM latest)
UNION ALL
SELECT {_RAW_COLS}, false AS is_parsed, landed_at AS ingested_at FROM latest
"""


def _staged_sql(raw_sql: str) -> str:
    from laborlake.plans.star import STAGED_POSTINGS_SQL

    return STAGED_POSTINGS_SQL.replace("{raw}", f"({raw_sql})")


STAGE_POSTINGS_LENIENT_SQL = _staged_sql(UPSERT_POSTINGS_SQL)

# Parse flags after the flow has tagged: once any file loads, every false flag is true.
_ANY_LOADED = (
    f"(SELECT count(*) > 0 FROM ({LANDING_CONSTRAINTS_SQL}) c JOIN ({QUALITY_GATE_SQL}) g USING (source_file) "
    "WHERE c.loadable AND g.passed)"
)

INGEST_STREAM_SQL = f"""
SELECT {_RAW_COLS},
       CASE WHEN {_ANY_LOADED} AND is_parsed = false THEN true ELSE is_parsed END AS is_parsed, ingested_at
FROM ({REPLAY_LANDING_BATCHES_SQL})
"""

INGEST_STREAM_RESTART_SQL = INGEST_STREAM_SQL

PENDING_POSTINGS_SQL = "SELECT job_id, job_description FROM posting_store WHERE is_parsed = false"

MARK_PARSED_SQL = f"""
SELECT {_RAW_COLS}, CASE WHEN is_parsed = false THEN true ELSE is_parsed END AS is_parsed, ingested_at
FROM posting_store
"""

_WORD = "[\\p{L}\\p{M}\\p{Nd}_]"


def _phrase_tags_sql(source: str) -> str:
    return f"""
SELECT DISTINCT t.job_id, s.skill_name
FROM (SELECT job_id, unnest(regexp_extract_all(lower(job_description), '{_WORD}+')) AS token FROM ({source})) t
JOIN skill_terms s ON lower(s.skill_name) = t.token
"""


def _boundary_tags_sql(source: str, spellings: str) -> str:
    return f"""
SELECT DISTINCT p.job_id, s.skill_name
FROM ({source}) p
JOIN ({spellings}) s
  ON regexp_matches(lower(p.job_description),
       '(^|[^\\p{{L}}\\p{{M}}\\p{{Nd}}_])' || regexp_escape(lower(s.spelling)) || '($|[^\\p{{L}}\\p{{M}}\\p{{Nd}}_])')
"""


TAG_SKILLS_PHRASE_SQL = _phrase_tags_sql("SELECT job_id, job_description FROM posting_store")

TAG_SKILLS_REGEX_SQL = _boundary_tags_sql(
    "SELECT job_id, job_description FROM posting_store WHERE job_description IS NOT NULL",
    "SELECT skill_name, skill_name AS spelling FROM skill_terms",
)

TAG_SKILL_ALIASES_SQL = _boundary_tags_sql(
    "SELECT job_id, job_description FROM posting_store WHERE job_description IS NOT NULL",
    "SELECT skill_name, skill_name AS spelling FROM skill_terms "
    "UNION SELECT skill_name, unnest(aliases) AS spelling FROM skill_terms",
)

_PENDING_TAGS = _phrase_tags_sql(PENDING_POSTINGS_SQL)

ENRICH_SKILLS_INCREMENTAL_SQL = f"""
SELECT job_id, skill_name FROM job_skill_store
UNION
SELECT job_id, skill_name FROM ({_PENDING_TAGS})
"""

ENRICH_SKILLS_REPLACE_SQL = f"""
SELECT job_id, skill_name FROM job_skill_store
WHERE job_id NOT IN (SELECT job_id FROM ({PENDING_POSTINGS_SQL}))
UNION
SELECT job_id, skill_name FROM ({_PENDING_TAGS})
"""

INSERT_NEW_SKILL_PAIRS_SQL = f"""
SELECT job_id, skill_name FROM job_skill_store
UNION
SELECT job_id, skill_name FROM ({_phrase_tags_sql("SELECT job_id, job_description FROM posting_feed WHERE job_id IS NOT NULL")})
"""

SKILLS_JSON_SQL = """
SELECT p.job_id,
       CAST(to_json(coalesce(list_sort(list(DISTINCT trim(s.skill_name, ' ')) FILTER (WHERE s.skill_name IS NOT NULL)),
                             CAST([] AS VARCHAR[]))) AS VARCHAR) AS skills_json
FROM posting_store p LEFT JOIN job_skill_store s ON p.job_id = s.job_id
GROUP BY p.job_id
"""

# A CSV round trip may return an empty string as null.
LAND_BATCHES_CSV_SQL = "SELECT source_file, {cols} FROM posting_feed".format(
    cols=", ".join(f"nullif({c}, '') AS {c}" for c in POSTING_COLUMNS)
)

PROFILE_SCAN_CSV_SQL = f"SELECT source_file, {_RAW_COLS} FROM ({_PROFILED_SQL})"

LANDING_FORMAT_ROUNDTRIP_SQL = f"SELECT source_file, landed_at, {_RAW_COLS} FROM posting_feed"

# Per loaded file: its lines; the postings tagged in its run (its lines, plus
# in the first loaded run the stored postings already pending); their tags.
_PROCESSED_CTE = f"""
b AS ({_BLANKS_SQL}),
ok AS (SELECT c.source_file FROM ({LANDING_CONSTRAINTS_SQL}) c JOIN ({QUALITY_GATE_SQL}) g USING (source_file)
       WHERE c.loadable AND g.passed),
loaded AS (SELECT source_file, max(landed_at) AS landed_at, count(*) AS rows_loaded
           FROM b WHERE source_file IN (SELECT source_file FROM ok) GROUP BY source_file),
first AS (SELECT source_file FROM loaded ORDER BY landed_at, source_file LIMIT 1),
proc AS (
  SELECT source_file, job_id, job_description FROM b WHERE source_file IN (SELECT source_file FROM ok)
  UNION ALL
  SELECT (SELECT source_file FROM first), job_id, job_description FROM posting_store
  WHERE is_parsed = false AND EXISTS (SELECT 1 FROM first)
    AND job_id NOT IN (SELECT job_id FROM b WHERE source_file = (SELECT source_file FROM first))),
toks AS (SELECT source_file, job_id, unnest(regexp_extract_all(lower(job_description), '{_WORD}+')) AS token FROM proc),
tags AS (SELECT DISTINCT t.source_file, t.job_id, s.skill_name FROM toks t JOIN skill_terms s ON lower(s.skill_name) = t.token)
"""

LOAD_METRICS_SQL = f"""
WITH {_PROCESSED_CTE}
SELECT l.source_file, l.rows_loaded,
       (SELECT count(*) FROM proc p WHERE p.source_file = l.source_file) AS descriptions_processed,
       (SELECT count(*) FROM tags t WHERE t.source_file = l.source_file) AS pairs_extracted
FROM loaded l
"""

# The stored pairs once every loaded run has added its tags: a set union once
# any run has loaded, the stored rows as they are otherwise.
INGESTED_PAIRS_SQL = f"""
WITH {_PROCESSED_CTE}
SELECT job_id, skill_name FROM job_skill_store WHERE NOT EXISTS (SELECT 1 FROM loaded)
UNION ALL
SELECT * FROM (SELECT job_id, skill_name FROM job_skill_store UNION SELECT job_id, skill_name FROM tags)
WHERE EXISTS (SELECT 1 FROM loaded)
"""
