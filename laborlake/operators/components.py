"""Connected components of links between rows, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.session import new_run_dir
from laborlake.sources.output import write_parquet


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, first): for every node of ``links`` (a, b) the smallest node that it reaches.

    In each round a node takes the smallest label of its neighbours, and then that label's
    own label, so that labels cross a long chain of links in few rounds. Rounds are written
    to the shared work folder, which keeps plans short and lets a lost executor's work be
    read again. Nodes may have any type that can be ordered.
    """
    folder = new_run_dir(links.sparkSession, "linked_groups")
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = write_parquet(both, f"{folder}/links")
    labels = write_parquet(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("first")), f"{folder}/labels-0")
    step, changed = 0, True
    while changed:
        step += 1
        near = both.join(labels.select(F.col("node").alias("b"), F.col("first").alias("near")), "b").groupBy("a").agg(F.min("near").alias("near"))
        nearest = labels.join(near, labels["node"] == near["a"]).select("node", F.col("first").alias("old"), F.least("first", "near").alias("via"))
        ahead = labels.select(F.col("node").alias("via"), F.col("first").alias("ahead"))
        moved = nearest.join(ahead, "via").select("node", "old", F.least("via", "ahead").alias("first"))
        moved = write_parquet(moved, f"{folder}/labels-{step}")
        changed = not moved.where("first <> old").isEmpty()
        labels = moved.select("node", "first")
    return labels
