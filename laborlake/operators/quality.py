"""Pre-load data quality of landing files, one group per source_file.

All checks of a file but that for repeated ids are fused into a single grouped
aggregation over the landing lines, whatever the number of files. Values are read as the profiling reader sees them:
null-like tokens are null (``profile_values``).

Failures block a file: a required column missing, a null job_id or title,
a repeated job_id, a work type outside the domain. Warnings never block:
null rates of at least 0.25, currencies outside the domain, and invalid,
future or stale posting dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions.casts import iso_date
from laborlake.functions.text import null_like_as_null
from laborlake.schema import (
    CRITICAL_COLUMNS,
    CURRENCIES,
    NULL_RATE_WARN_AT,
    POSTING_COLUMNS,
    REQUIRED_COLUMNS,
    STALE_DAYS,
    WORK_TYPES,
)

FILE = "source_file"
AS_OF = "landed_at"
REPORT_COLUMNS = (
    FILE,
    AS_OF,
    "row_count",
    "column_count",
    "required_columns",
    "missing_columns",
    "null_rates",
    "duplicate_job_ids",
    "invalid_work_types",
    "invalid_currencies",
    "checked",
    "invalid_count",
    "future_count",
    "stale_count",
    "oldest_posted_date",
    "newest_posted_date",
    "warnings",
    "failures",
    "warning_count",
    "failure_count",
    "passed",
)


def profile_values(feed: DataFrame, cols: tuple[str, ...] = POSTING_COLUMNS) -> DataFrame:
    """Landing lines with null-like tokens turned into nulls in the posting columns."""
    present = [c for c in cols if c in feed.columns]
    return feed.withColumns({c: null_like_as_null(F.col(c)) for c in present})


def missing_columns(df: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> list[str]:
    """Required columns absent from the frame, in required order (exact names)."""
    return [c for c in required if c not in df.columns]


def null_rate(nulls: Column, lines: Column) -> Column:
    # Exact decimal quotient, rounded half to even to 4 places.
    q = nulls.cast("decimal(20,0)") / lines.cast("decimal(20,0)")
    return F.bround(q, 4).cast("double")


def _invalid_values(c: str, domain: tuple[str, ...]) -> Column:
    v = F.col(c)
    return F.sort_array(F.collect_set(F.when(v.isNotNull() & ~v.isin(*domain), v)))


def repeated_ids(profiled: DataFrame) -> DataFrame:
    """Per file: lines beyond the first of each job_id, all nulls counting as one value.

    Counted from (file, job_id) rows of their own, so that no other measure is shuffled once per id.
    """
    per_id = profiled.groupBy(FILE, "job_id").agg((F.count(F.lit(1)) - 1).alias("__extra"))
    return per_id.groupBy(FILE).agg(F.sum("__extra").alias("duplicate_job_ids"))


def file_measures(profiled: DataFrame, stale_days: int = STALE_DAYS) -> DataFrame:
    """One row per landing file with every raw count the checks need, but for repeated ids."""
    cols = [c for c in POSTING_COLUMNS if c in profiled.columns]
    aggs = [
        F.count(F.lit(1)).alias("row_count"),
        F.max(F.col(AS_OF)).alias("as_of"),
    ]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"nulls__{c}") for c in cols]
    for c, domain, name in (("work_type", WORK_TYPES, "invalid_work_types"), ("currency", CURRENCIES, "invalid_currencies")):
        if c in cols:
            aggs.append(_invalid_values(c, domain).alias(name))
        else:
            aggs.append(F.array().cast("array<string>").alias(name))
    if "posted_date" in cols:
        day = iso_date(F.col("posted_date"))
        midnight = day.cast("timestamp_ntz")
        as_of = F.col(AS_OF).cast("timestamp_ntz")
        aggs += [
            F.lit(True).alias("checked"),
            F.count_if(day.isNull()).alias("invalid_count"),
            F.count_if(midnight > as_of).alias("future_count"),
            F.count_if(midnight < as_of - F.make_dt_interval(F.lit(stale_days))).alias("stale_count"),
            F.min(day).alias("oldest_posted_date"),
            F.max(day).alias("newest_posted_date"),
        ]
    else:
        aggs += [
            F.lit(False).alias("checked"),
            F.lit(0).cast("long").alias("invalid_count"),
            F.lit(0).cast("long").alias("future_count"),
            F.lit(0).cast("long").alias("stale_count"),
            F.lit(None).cast("date").alias("oldest_posted_date"),
            F.lit(None).cast("date").alias("newest_posted_date"),
        ]
    return profiled.groupBy(FILE).agg(*aggs)


def judge(measures: DataFrame, stale_days: int = STALE_DAYS) -> DataFrame:
    """Reports from per-file measures: adds warnings, failures, their counts and passed.

    ``measures`` holds the report's other columns and ``critical_nulls``, the
    number of nulls in job_id and title.
    """
    high_nulls = F.transform(
        F.filter(F.map_entries("null_rates"), lambda e: e["value"] >= F.lit(NULL_RATE_WARN_AT)),
        lambda e: F.format_string("high null rate in %s: %.4f", e["key"], e["value"]),
    )

    def listed(message: str, values: str) -> Column:
        return F.when(F.size(values) > 0, F.concat(F.lit(f"{message}: "), F.array_join(values, ", ")))

    def counted(message: str, number: str) -> Column:
        return F.when(F.col(number) > 0, F.format_string(f"{message}: %d", number))

    other_warnings = F.array(
        listed("invalid currencies", "invalid_currencies"),
        counted("invalid posted_date values", "invalid_count"),
        counted("future posted_date values", "future_count"),
        counted(f"posted_date older than {stale_days} days", "stale_count"),
    )
    failures = F.array(
        listed("missing required columns", "missing_columns"),
        F.when(F.col("critical_nulls") > 0, F.lit("null values in job_id or title")),
        counted("duplicate job_id lines", "duplicate_job_ids"),
        listed("invalid work types", "invalid_work_types"),
    )
    return (
        measures.withColumns(
            {
                "required_columns": F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]),
                "warnings": F.concat(high_nulls, F.array_compact(other_warnings)),
                "failures": F.array_compact(failures),
            }
        )
        .withColumns({"warning_count": F.size("warnings"), "failure_count": F.size("failures")})
        .withColumn("passed", F.col("failure_count") == 0)
        .select(*REPORT_COLUMNS)
    )


def quality_report(profiled: DataFrame, stale_days: int = STALE_DAYS) -> DataFrame:
    """The full report of each file (``REPORT_COLUMNS``); every file has the frame's columns."""
    cols = [c for c in POSTING_COLUMNS if c in profiled.columns]
    m = file_measures(profiled, stale_days)
    if "job_id" in cols:
        m = m.join(repeated_ids(profiled), FILE)
    else:
        m = m.withColumn("duplicate_job_ids", F.lit(0).cast("long"))
    rates = [x for c in cols for x in (F.lit(c), null_rate(F.col(f"nulls__{c}"), F.col("row_count")))]
    critical = F.lit(0)
    for c in CRITICAL_COLUMNS:
        if c in cols:
            critical = critical + F.col(f"nulls__{c}")
    measures = m.withColumnRenamed("as_of", AS_OF).withColumns(
        {
            "column_count": F.lit(len(cols)).cast("long"),
            "missing_columns": F.array(*[F.lit(c) for c in missing_columns(profiled)]).cast("array<string>"),
            "null_rates": F.create_map(*rates),
            "critical_nulls": critical,
        }
    )
    return judge(measures, stale_days)


def gate_verdicts(report: DataFrame) -> DataFrame:
    """Per file: passed, failure_count and duplicate_job_ids from its report."""
    return report.select(FILE, "passed", F.col("failure_count").cast("int"), "duplicate_job_ids")


def required_columns_check(profiled: DataFrame) -> DataFrame:
    """Per file: required columns the file lacks, in required order, and passed."""
    missing = missing_columns(profiled)
    return profiled.select(FILE).distinct().select(
        FILE,
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
        F.lit(not missing).alias("passed"),
    )


def null_profile(profiled: DataFrame) -> DataFrame:
    """Per file and posting column: null share rounded half-even to 4 places, warns at 0.25."""
    cols = [c for c in POSTING_COLUMNS if c in profiled.columns]
    m = profiled.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    long = m.unpivot([FILE, "lines"], cols, "column_name", "nulls")
    rate = null_rate(F.col("nulls"), F.col("lines"))
    return long.select(FILE, "column_name", rate.alias("null_rate"), (rate >= F.lit(NULL_RATE_WARN_AT)).alias("warns"))


def critical_null_check(profiled: DataFrame) -> DataFrame:
    """Per file: null job_ids and titles; fails when either is above 0."""
    out = profiled.groupBy(FILE).agg(
        F.count_if(F.col("job_id").isNull()).alias("null_job_ids"),
        F.count_if(F.col("title").isNull()).alias("null_titles"),
    )
    return out.withColumn("fails", (F.col("null_job_ids") > 0) | (F.col("null_titles") > 0))


def duplicate_job_ids(profiled: DataFrame) -> DataFrame:
    """Per file: lines beyond the first per job_id (nulls alike); fails above 0."""
    out = repeated_ids(profiled).withColumnRenamed("duplicate_job_ids", "duplicates")
    return out.withColumn("fails", F.col("duplicates") > 0)


def work_type_domain(profiled: DataFrame, domain: tuple[str, ...] = WORK_TYPES) -> DataFrame:
    """Per file: sorted distinct non-null work types outside the domain; fails if any."""
    out = profiled.groupBy(FILE).agg(_invalid_values("work_type", domain).alias("invalid_values"))
    return out.withColumn("fails", F.size("invalid_values") > 0)


def currency_domain(profiled: DataFrame, domain: tuple[str, ...] = CURRENCIES) -> DataFrame:
    """Per file: sorted distinct non-null currencies outside the domain; only warns."""
    out = profiled.groupBy(FILE).agg(_invalid_values("currency", domain).alias("invalid_values"))
    return out.withColumn("warns", F.size("invalid_values") > 0)


def posted_date_freshness(profiled: DataFrame, stale_days: int = STALE_DAYS) -> DataFrame:
    """Per file: invalid, future and stale posting dates against the file's arrival."""
    return file_measures(profiled, stale_days).select(
        FILE,
        "checked",
        "invalid_count",
        "future_count",
        "stale_count",
        "oldest_posted_date",
        "newest_posted_date",
    )


def expectation_suite(profiled: DataFrame) -> DataFrame:
    """Per file, the eleven column expectations with their unexpected counts.

    Column existence (7 required columns), not-null (job_id, title) and
    in-set (work_type, currency) are evaluated in one aggregation and then
    unpivoted to one row per expectation.
    """
    exists = [("expect_column_to_exist", c) for c in REQUIRED_COLUMNS]
    not_null = [("expect_column_values_to_not_be_null", c) for c in CRITICAL_COLUMNS]
    in_set = [
        ("expect_column_values_to_be_in_set", "work_type", WORK_TYPES),
        ("expect_column_values_to_be_in_set", "currency", CURRENCIES),
    ]
    aggs = []
    for i, (_, c) in enumerate(exists):
        present = c in profiled.columns
        aggs.append(F.lit(0 if present else None).cast("long").alias(f"e{i}"))
    for j, (_, c) in enumerate(not_null):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{j}"))
    for k, (_, c, domain) in enumerate(in_set):
        v = F.col(c)
        aggs.append(F.count_if(v.isNotNull() & ~v.isin(*domain)).alias(f"s{k}"))
    m = profiled.groupBy(FILE).agg(*aggs)
    entries = (
        [(e, c, f"e{i}") for i, (e, c) in enumerate(exists)]
        + [(e, c, f"n{j}") for j, (e, c) in enumerate(not_null)]
        + [(e, c, f"s{k}") for k, (e, c, _) in enumerate(in_set)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(e).alias("expectation"), F.lit(c).alias("column_name"), F.col(n).alias("unexpected_count"))
            for e, c, n in entries
        ]
    )
    out = m.select(FILE, F.inline(rows))
    return out.select(
        FILE,
        "expectation",
        "column_name",
        F.coalesce("unexpected_count", F.lit(0)).cast("long").alias("unexpected_count"),
        (F.coalesce("unexpected_count", F.lit(1)) == 0).alias("success"),
    )
