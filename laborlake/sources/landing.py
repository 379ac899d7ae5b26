"""Landing files: one header CSV per source_file, and the readers that load them.

CSV options are chosen so text survives a round trip: every field quoted,
quotes escaped by doubling, whitespace kept, embedded newlines allowed
(``multiLine``, which reads each file in one task since a quoted newline
makes a CSV file unsplittable).
"""

from __future__ import annotations

import uuid
from datetime import timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laborlake.functions.text import null_like_as_null
from laborlake.schema import POSTING_COLUMNS
from laborlake.sources.output import list_files, rename, set_modification_time

TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in POSTING_COLUMNS])

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

_READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def land_csv(feed: DataFrame, folder: str, file_col: str = "source_file", stamp_col: str | None = "landed_at") -> list[str]:
    """Write each ``file_col`` group as one header CSV named after its value.

    The 12 posting columns are written in landing order. Files are written
    by one Spark job (one task per source file), then moved to
    ``folder/<source_file>``; with ``stamp_col`` each file's modification
    time is set to its arrival time, so a file stream sees them in arrival
    order. Returns the paths written.
    """
    spark = feed.sparkSession
    staging_dir = folder.rstrip("/") + f"/_writing-{uuid.uuid4().hex[:8]}"
    (
        feed.select(*POSTING_COLUMNS, file_col)
        .repartition(F.col(file_col))
        .write.mode("errorifexists")
        .options(**_WRITE_OPTIONS)
        .partitionBy(file_col)
        .csv(staging_dir)
    )
    stamps = {}
    if stamp_col:
        # One row per landing file: the arrival time to stamp it with.
        stamps = {
            r[file_col]: r["t"]
            for r in feed.groupBy(file_col).agg(F.max(stamp_col).alias("t")).collect()
        }
    written = []
    for dir_name, name in _partition_dirs(spark, staging_dir, file_col):
        parts = list_files(spark, f"{staging_dir}/{dir_name}", ".csv")
        if len(parts) != 1:
            raise OSError(f"expected one CSV part for {name}, found {len(parts)}")
        target = f"{folder.rstrip('/')}/{name}"
        rename(spark, parts[0], target)
        written.append(target)
    if stamp_col:
        ordered = sorted(stamps.items(), key=lambda kv: (kv[1], kv[0]))
        last = None
        for name, ts in ordered:
            millis = int(ts.replace(tzinfo=timezone.utc).timestamp() * 1000)
            # Equal arrival times keep source_file order, one millisecond apart.
            millis = millis if last is None or millis > last else last + 1
            set_modification_time(spark, f"{folder.rstrip('/')}/{name}", millis)
            last = millis
    return sorted(written)


def _partition_dirs(spark: SparkSession, folder: str, col: str) -> list[tuple[str, str]]:
    """(directory name, partition value) of each ``col=value`` folder."""
    from laborlake.sources.output import hadoop_fs

    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    fs, jpath = hadoop_fs(spark, folder)
    out = []
    for status in fs.listStatus(jpath):
        n = status.getPath().getName()
        if status.isDirectory() and n.startswith(col + "="):
            out.append((n, utils.unescapePathName(n.split("=", 1)[1])))
    return out


def read_landing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Bulk-load reader: the 12 posting columns by position as text, header skipped.

    A malformed line fails the read. Adds source_file from the file name.
    """
    df = (
        spark.read.options(**_READ_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "FAILFAST")
        .schema(TEXT_SCHEMA)
        .csv(path)
    )
    return df.select(F.col("_metadata.file_name").alias("source_file"), *POSTING_COLUMNS)


def profile_scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Profiling reader: columns found by header name, every value as text,
    null-like tokens as null. Adds source_file from the file name. The files of one
    call share one header; a file whose header differs fails the read."""
    cols = spark.read.options(**_READ_OPTIONS).option("header", "true").csv(path).columns
    header = T.StructType([T.StructField(c, T.StringType()) for c in cols])
    df = spark.read.options(**_READ_OPTIONS).option("header", "true").option("enforceSchema", "false").schema(header).csv(path)
    return df.select(
        F.col("_metadata.file_name").alias("source_file"),
        *[null_like_as_null(F.col(f"`{c}`")).alias(c) for c in cols],
    )


def land_format(feed: DataFrame, path: str, fmt: str) -> None:
    """Land the feed as Parquet or JSON lines, partitioned by source_file."""
    writer = feed.select("source_file", "landed_at", *POSTING_COLUMNS).write.mode("errorifexists").partitionBy("source_file")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "json":
        writer.options(ignoreNullFields="false", timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    else:
        raise ValueError(f"unsupported landing format: {fmt}")


LANDED_SCHEMA = T.StructType(
    [T.StructField("landed_at", T.TimestampNTZType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in POSTING_COLUMNS]
    + [T.StructField("source_file", T.StringType(), True)]
)


def read_format(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Read a landed Parquet or JSON dataset with the all-text schema."""
    reader = spark.read.schema(LANDED_SCHEMA)
    if fmt == "json":
        reader = reader.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
    df = reader.format(fmt).load(path)
    return df.select("source_file", "landed_at", *POSTING_COLUMNS)
