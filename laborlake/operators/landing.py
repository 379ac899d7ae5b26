"""Load rules for landing lines: the stored table's constraints, and a
line-level quarantine that sets bad lines aside with their reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlake.functions.casts import iso_date, is_plain_decimal
from laborlake.functions.text import blank_as_null
from laborlake.schema import LENGTH_LIMITS, POSTING_COLUMNS, WORK_TYPES

FILE = "source_file"


def blanks_as_null(feed: DataFrame, cols: tuple[str, ...] = POSTING_COLUMNS) -> DataFrame:
    """Empty strings become null in the posting columns, as a bulk load stores them."""
    return feed.withColumns({c: blank_as_null(F.col(c)) for c in cols if c in feed.columns})


def too_long(limits: dict[str, int] = LENGTH_LIMITS) -> Column:
    """True when any column holds more characters than its limit."""
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | F.coalesce(F.length(F.col(c)) > F.lit(n), F.lit(False))
    return cond


def landing_constraints(lines: DataFrame) -> DataFrame:
    """Per file: null keys, repeated keys, null titles, over-long lines and loadable.

    ``lines`` must already have empty strings as null (``blanks_as_null``).
    """
    out = lines.groupBy(FILE).agg(
        F.count_if(F.col("job_id").isNull()).alias("null_keys"),
        (F.count("job_id") - F.count_distinct("job_id")).cast("long").alias("repeated_keys"),
        F.count_if(F.col("title").isNull()).alias("null_titles"),
        F.count_if(too_long()).alias("too_long"),
    )
    ok = (
        (F.col("null_keys") == 0)
        & (F.col("repeated_keys") == 0)
        & (F.col("null_titles") == 0)
        & (F.col("too_long") == 0)
    )
    return out.withColumn("loadable", ok)


def quarantine_reasons(lines: DataFrame) -> DataFrame:
    """Every landing line with the sorted reasons it cannot be loaded.

    ``lines`` must already have empty strings as null. Repeated job_ids are
    found with a grouped count joined back on (source_file, job_id), so a
    hot id is pre-aggregated map-side instead of gathered into one window.
    Adds ``reasons`` (array<string>) and ``quarantined``.
    """
    repeats = (
        lines.where(F.col("job_id").isNotNull())
        .groupBy(FILE, "job_id")
        .agg(F.count(F.lit(1)).alias("__lines"))
        .where(F.col("__lines") > 1)
        .select(FILE, "job_id", F.lit(True).alias("__repeated"))
    )
    # Lines without a key cannot repeat one; keeping them out of the join
    # keeps a mass of null keys from landing in a single join partition.
    keyed = lines.where(F.col("job_id").isNotNull()).join(repeats, [FILE, "job_id"], "left")
    unkeyed = lines.where(F.col("job_id").isNull()).withColumn("__repeated", F.lit(None).cast("boolean"))
    tagged = keyed.unionByName(unkeyed)

    def bad_salary(c: str) -> Column:
        return F.col(c).isNotNull() & ~is_plain_decimal(F.col(c))

    reasons = F.array_compact(
        F.array(
            F.when(F.col("job_id").isNull(), F.lit("null_job_id")),
            F.when(F.col("title").isNull(), F.lit("null_title")),
            F.when(F.col("__repeated"), F.lit("duplicate_job_id")),
            F.when(F.col("work_type").isNotNull() & ~F.col("work_type").isin(*WORK_TYPES), F.lit("bad_work_type")),
            F.when(bad_salary("salary_min") | bad_salary("salary_max"), F.lit("bad_salary")),
            F.when(F.col("posted_date").isNotNull() & iso_date(F.col("posted_date")).isNull(), F.lit("bad_date")),
            F.when(too_long(), F.lit("too_long")),
        )
    )
    return tagged.withColumn("reasons", F.array_sort(reasons)).withColumn(
        "quarantined", F.size("reasons") > 0
    ).drop("__repeated")
