"""Connected components of a link table, by joins and grouped minima alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.session import new_run_dir
from laborlake.sources.output import write_parquet


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of ``links`` (a, b) that is not its component's smallest.

    Each round attaches a node's larger neighbours to its smallest neighbour, then
    its smaller neighbours likewise, until the links form stars around each
    component's smallest node; the rounds grow with the logarithm of the longest
    path. Every round is written to the shared work folder, which cuts lineage.
    Null ends and links of a node with itself are ignored; no links give no rows.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    stars = write_parquet(stars.distinct(), f"{folder}/0")
    seen, step = None, 0
    while (now := _fingerprint(stars)) != seen:
        seen, step = now, step + 1
        stars = write_parquet(_attach_smaller(_attach_larger(stars)).distinct(), f"{folder}/{step}")
    return stars


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component")), F.sum("component")).first())


def _attach_larger(stars: DataFrame) -> DataFrame:
    both = stars.select(F.col("node").alias("at"), F.col("component").alias("near")).unionByName(
        stars.select(F.col("component").alias("at"), F.col("node").alias("near"))
    )
    least = both.groupBy("at").agg(F.min("near").alias("near_least"))
    return (
        both.join(least, "at")
        .where("near > at")
        .select(F.col("near").alias("node"), F.least("at", "near_least").alias("component"))
    )


def _attach_smaller(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("node").agg(F.min("component").alias("least"))
    moved = stars.join(least, "node").where("component <> least").select(F.col("component").alias("node"), "least")
    return moved.unionByName(least).withColumnRenamed("least", "component")
