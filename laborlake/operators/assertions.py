"""Integrity tests of the staging views and marts.

Each test is a small aggregate; the suite unions one (model, column, test,
violations) row per test so all 26 run as one Spark job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns the model tests declare unique, per model.
UNIQUE_TESTS = (
    ("stg_jobs", "job_id"),
    ("dim_companies", "company_key"),
    ("dim_locations", "location_key"),
    ("dim_skills", "skill_key"),
    ("dim_skills", "skill_name"),
    ("fct_jobs", "job_key"),
)

# Columns the model tests declare not null, per model.
NOT_NULL_TESTS = (
    ("stg_jobs", "job_id"),
    ("stg_jobs", "title"),
    ("stg_skills", "job_id"),
    ("stg_skills", "skill_name"),
    ("dim_companies", "company_key"),
    ("dim_companies", "company_name"),
    ("dim_locations", "location_key"),
    ("dim_skills", "skill_key"),
    ("dim_skills", "skill_name"),
    ("fct_jobs", "job_key"),
    ("fct_jobs", "company_key"),
    ("fct_jobs", "location_key"),
    ("fct_jobs", "salary_min"),
    ("fct_jobs", "salary_max"),
    ("bridge_job_skills", "job_key"),
    ("bridge_job_skills", "skill_key"),
)

# Foreign keys: (child model, column, parent model); the parent column has the same name.
RELATIONSHIP_TESTS = (
    ("fct_jobs", "company_key", "dim_companies"),
    ("fct_jobs", "location_key", "dim_locations"),
    ("bridge_job_skills", "job_key", "fct_jobs"),
    ("bridge_job_skills", "skill_key", "dim_skills"),
)


def repeated_values(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` occurring more than once, with their count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def null_counts(models: dict[str, DataFrame]) -> list[DataFrame]:
    """Per model, one aggregation over it: model, column_name, null_rows of each declared-not-null column."""
    by_model: dict[str, list[str]] = {}
    for m, c in NOT_NULL_TESTS:
        by_model.setdefault(m, []).append(c)
    parts = []
    for m, cols in by_model.items():
        counts = models[m].agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
        rows = [
            F.struct(F.lit(m).alias("model"), F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_rows"))
            for i, c in enumerate(cols)
        ]
        parts.append(counts.select(F.inline(F.array(*rows))))
    return parts


def orphan_rows(child: DataFrame, parent: DataFrame, col: str) -> DataFrame:
    """One row: child rows with a non-null key absent from the parent's key column."""
    keys = parent.select(col).where(F.col(col).isNotNull())
    orphans = child.select(col).where(F.col(col).isNotNull()).join(keys, col, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_rows"))


def assert_unique(models: dict[str, DataFrame]) -> DataFrame:
    """Repeated values of every declared-unique column: model, column_name, value, occurrences."""
    parts = [
        repeated_values(models[m], c).select(F.lit(m).alias("model"), F.lit(c).alias("column_name"), "value", "occurrences")
        for m, c in UNIQUE_TESTS
    ]
    return reduce(DataFrame.unionByName, parts)


def assert_not_null(models: dict[str, DataFrame]) -> DataFrame:
    """Null counts of every declared-not-null column, zeros included."""
    return reduce(DataFrame.unionByName, null_counts(models))


def assert_relationships(models: dict[str, DataFrame]) -> DataFrame:
    """Orphan counts of every foreign key, zeros included."""
    parts = [
        orphan_rows(models[m], models[p], c).select(
            F.lit(m).alias("model"), F.lit(c).alias("column_name"), F.lit(p).alias("parent"), "orphan_rows"
        )
        for m, c, p in RELATIONSHIP_TESTS
    ]
    return reduce(DataFrame.unionByName, parts)


def model_test_suite(models: dict[str, DataFrame]) -> DataFrame:
    """All 26 tests: model, column_name, test, violations.

    Unique tests count distinct repeated values, not-null tests null rows,
    relationship tests orphan rows. The not-null tests of a model share one
    aggregation over it.
    """
    unique = [
        repeated_values(models[m], c)
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit(m).alias("model"), F.lit(c).alias("column_name"), F.lit("unique").alias("test"), "violations")
        for m, c in UNIQUE_TESTS
    ]
    not_null = [
        counts.select("model", "column_name", F.lit("not_null").alias("test"), F.col("null_rows").alias("violations"))
        for counts in null_counts(models)
    ]
    rel = [
        orphan_rows(models[m], models[p], c).select(
            F.lit(m).alias("model"), F.lit(c).alias("column_name"), F.lit("relationships").alias("test"),
            F.col("orphan_rows").alias("violations"),
        )
        for m, c, p in RELATIONSHIP_TESTS
    ]
    return reduce(DataFrame.unionByName, unique + not_null + rel).withColumn(
        "violations", F.col("violations").cast("long")
    )


class ModelTestFailure(RuntimeError):
    """Raised when any model test finds a violation; nothing is published."""


def require_passing(suite: DataFrame) -> list[tuple[str, str, str, int]]:
    """Run the suite and raise ``ModelTestFailure`` listing every failing test."""
    failing = [
        (r["model"], r["column_name"], r["test"], r["violations"])
        for r in suite.where(F.col("violations") > 0).collect()
    ]
    if failing:
        raise ModelTestFailure("model tests failed: " + "; ".join(f"{m}.{c} {t}: {v}" for m, c, t, v in failing))
    return failing
