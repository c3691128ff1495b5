"""Connected components of a link table, by repeated contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmart.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (long columns ``a`` and ``b``).

    Returns (node, component), where component is the smallest node reachable.
    Nodes without a link to another node are not returned.

    In each round every node moves to the neighbour (or itself) that ranks
    lowest in an order drawn anew for the round, and links between nodes that
    met disappear. A random order shrinks long chains by a constant factor, so
    the number of rounds grows with the logarithm of the longest chain. A hub
    costs one row per task, because the lowest neighbour is a partial aggregate.
    """
    links = store(links.where("a <> b").select(F.least("a", "b").alias("a"),
                                               F.greatest("a", "b").alias("b")).distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct() \
        .withColumn("at", F.col("node"))
    step = 0
    while not links.isEmpty():
        step += 1

        def rank(column: str):
            return F.struct(F.xxhash64(column, F.lit(step)), F.col(column).alias("node"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = store(both.groupBy("a").agg(F.min(rank("b")).alias("low"))
                      .select(F.col("a").alias("from"),
                              F.least(F.col("low"), rank("a"))["node"].alias("to")), "moves")
        links = store(
            links.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct(), "links")
        labels = labels.join(moves.toDF("at", "to"), "at", "left") \
            .select("node", F.coalesce("to", "at").alias("at"))
    labels = store(labels, "labels")
    smallest = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(smallest, "at").select("node", "component")
