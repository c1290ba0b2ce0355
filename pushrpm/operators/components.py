"""Groups of nodes that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushrpm.session import checkpoint_root


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``group``, the smallest node that links reach, to each ``node``.

    ``links`` has columns ``a`` and ``b``. In each round a node takes the
    smallest group among its neighbours', and then the group of that group, so
    long chains take few rounds. Each round is checkpointed.
    """
    checkpoint_root(nodes.sparkSession)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint()
    found = nodes.select("node", F.col("node").alias("group")).checkpoint()
    while True:
        nearby = both.join(found, F.col("b") == F.col("node")).groupBy("a").agg(F.min("group").alias("nearest"))
        moved = found.join(nearby, F.col("node") == F.col("a"), "left").select(
            "node", F.col("group").alias("before"), F.least("group", "nearest").alias("next"))
        jump = moved.select(F.col("node").alias("next"), F.col("next").alias("further"))
        moved = moved.join(jump, "next").select("node", "before", F.least("next", "further").alias("group")).checkpoint()
        if moved.where("before <> group").isEmpty():
            return moved.select("node", "group")
        found = moved.drop("before")
