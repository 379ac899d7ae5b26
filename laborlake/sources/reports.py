"""Quality reports as JSON documents, one ``<stem>_quality.json`` per landing file."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborlake.sources.landing import _partition_dirs
from laborlake.sources.output import exists, list_files, rename

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("board", T.StringType()),
        T.StructField("generated_at", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("column_count", T.LongType()),
        T.StructField("required_columns", T.ArrayType(T.StringType())),
        T.StructField("missing_columns", T.ArrayType(T.StringType())),
        T.StructField("duplicate_job_ids", T.LongType()),
        T.StructField("null_rates", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("invalid_work_types", T.ArrayType(T.StringType())),
        T.StructField("invalid_currencies", T.ArrayType(T.StringType())),
        T.StructField(
            "posted_date_quality",
            T.StructType(
                [
                    T.StructField("checked", T.BooleanType()),
                    T.StructField("invalid_count", T.LongType()),
                    T.StructField("future_count", T.LongType()),
                    T.StructField("stale_count", T.LongType()),
                    T.StructField("oldest_posted_date", T.StringType()),
                    T.StructField("newest_posted_date", T.StringType()),
                ]
            ),
        ),
        T.StructField("warnings", T.ArrayType(T.StringType())),
        T.StructField("failures", T.ArrayType(T.StringType())),
        T.StructField("passed", T.BooleanType()),
    ]
)


def report_documents(report: DataFrame) -> DataFrame:
    """The report rows shaped as the JSON document, plus the file name to publish.

    Reports on files of several job boards name the file's ``board`` too.
    """
    board = ["board"] if "board" in report.columns else []
    stem = F.regexp_replace(F.col("source_file"), r"\.[^.]*$", "")
    return report.select(
        F.concat(stem, F.lit("_quality.json")).alias("report_name"),
        F.col("source_file").alias("file_path"),
        *board,
        F.date_format(F.col("landed_at"), "yyyy-MM-dd'T'HH:mm:ss").alias("generated_at"),
        "row_count",
        "column_count",
        "required_columns",
        "missing_columns",
        "duplicate_job_ids",
        "null_rates",
        "invalid_work_types",
        "invalid_currencies",
        F.struct(
            "checked",
            "invalid_count",
            "future_count",
            "stale_count",
            F.date_format("oldest_posted_date", "yyyy-MM-dd").alias("oldest_posted_date"),
            F.date_format("newest_posted_date", "yyyy-MM-dd").alias("newest_posted_date"),
        ).alias("posted_date_quality"),
        "warnings",
        "failures",
        "passed",
    )


def write_reports(report: DataFrame, folder: str) -> list[str]:
    """Write each file's report to ``folder/<stem>_quality.json``, failing files included.

    One Spark job writes all documents; each lands alone in its partition
    folder and is then moved to its published name. Returns the paths.
    """
    spark = report.sparkSession
    staging_dir = folder.rstrip("/") + f"/_writing-{uuid.uuid4().hex[:8]}"
    docs = report_documents(report)
    docs.repartition("report_name").write.mode("errorifexists").option("ignoreNullFields", "false").partitionBy(
        "report_name"
    ).json(staging_dir)
    written = []
    for dir_name, name in _partition_dirs(spark, staging_dir, "report_name"):
        parts = list_files(spark, f"{staging_dir}/{dir_name}", ".json")
        if len(parts) != 1:
            raise OSError(f"expected one JSON part for {name}, found {len(parts)}")
        target = f"{folder.rstrip('/')}/{name}"
        if exists(spark, target):
            # A retried step re-derives the same report from the same lines.
            continue
        rename(spark, parts[0], target)
        written.append(target)
    return sorted(written)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The published reports of ``folder`` with their report file name."""
    return (
        spark.read.schema(REPORT_SCHEMA)
        .json(f"{folder.rstrip('/')}/*_quality.json")
        .withColumn("report_name", F.col("_metadata.file_name"))
    )
