"""Relational database tables through Spark's JDBC source.

For deployments that keep the raw or mart tables in a database instead of
Parquet. Reads can be split into parallel range queries on a numeric or
date column; writes go through executors in batches. These functions are
thin by design: they set the options a parallel, retry-safe load needs and
leave the rest to Spark's JDBC data source. They are not exercised by the
test suite, which runs without a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A table or parenthesised query, read in ``num_partitions`` range queries
    on ``partition_column`` when it is given (one query otherwise)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "append",
    batch_size: int = 10_000,
) -> None:
    """Write rows to a table in batches, one connection per partition."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
