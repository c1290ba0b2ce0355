"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushrpm.llm.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach, for every node of ``edges``.

    ``edges`` has columns ``a`` and ``b``. In each round every node moves to
    its smallest neighbour, and the links move with it. At least every other
    node with links disappears, so the rounds grow with the logarithm of the
    largest component. Each round is written out, so a lost executor costs one
    round at most.
    """
    links = materialize(edges.select("a", "b").filter("a <> b").distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = materialize(both.groupBy("a").agg(F.min("b").alias("to")).select(
            F.col("a").alias("from"), F.least("a", "to").alias("to")), "moves")
        labels = labels.join(moves, F.col("component") == F.col("from"), "left").select(
            "node", F.coalesce("to", "component").alias("component"))
        links = materialize(
            links.join(moves, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
            .join(moves, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
            .filter("a <> b").distinct(), "links")
    return materialize(labels, "labels")
