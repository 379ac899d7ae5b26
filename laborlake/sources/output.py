"""Writing tables to fresh folders and reading them back.

Jobs never overwrite the path they read: each output goes to a folder no
earlier run used, and what a job returns is read back from what it wrote,
so a returned frame has a short lineage and reflects the published data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (which must be new) and return it read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem for ``path`` and the path object, via the JVM."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Paths of the files directly inside ``folder`` ending with ``suffix``."""
    fs, jpath = hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(
        s.getPath().toString()
        for s in fs.listStatus(jpath)
        if s.isFile() and s.getPath().getName().endswith(suffix)
    )


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the folders directly inside ``folder``; none if it doesn't exist."""
    fs, jpath = hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(jpath) if s.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file or folder this job wrote to its published name."""
    fs, jsrc = hadoop_fs(spark, src)
    jdst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(jdst.getParent())
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not publish {src} as {dst}")


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Stamp a file's modification time (a file source orders files by it)."""
    fs, jpath = hadoop_fs(spark, path)
    fs.setTimes(jpath, millis, -1)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))
