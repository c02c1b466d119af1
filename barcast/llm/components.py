"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.shared import landed


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b): the smallest node reachable over links, itself included.

    Each step gives a node the smallest root among its neighbours and then the root
    of that root, so distances halve.  Every step is written to the shared checkpoint
    folder.  A node with very many links costs one row per task in the sums, and the
    joins on it can be split.
    """
    both = landed(links.select("a", "b").union(links.select("b", "a")).toDF("node", "near").distinct())
    roots = landed(both.groupBy("node").agg(F.min("near").alias("near"))
                   .select("node", F.least("node", "near").alias("root")))
    while True:
        near = roots.select(F.col("node").alias("near"), F.col("root").alias("near_root"))
        lower = (both.join(near, "near").groupBy("node").agg(F.min("near_root").alias("low"))
                 .join(roots, "node").select("node", F.least("root", "low").alias("low"), F.col("root").alias("old")))
        jump = roots.select(F.col("node").alias("low"), F.col("root").alias("far"))
        step = landed(lower.join(jump, "low").select("node", F.least("low", "far").alias("root"), "old"))
        roots = step.select("node", "root")
        if step.where("root < old").isEmpty():
            return roots
