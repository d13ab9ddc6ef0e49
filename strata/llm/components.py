"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.store import keep


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one type, whose names do not matter; links run
    both ways, may repeat and may lead from a node to itself.  Returns
    ``(id, component)`` for the nodes that occur in ``links``; no link, no row.
    Links with a null end are ignored.

    Each round hooks every node to that neighbour (or itself) which comes first
    in a fixed random order, then contracts the graph to the nodes that others
    hooked to.  The random order keeps the number of rounds logarithmic in
    practice, for long chains too.  A node with very many links is reduced by a
    partial minimum before the shuffle, and joins on it are ordinary joins whose
    heavy partitions Spark splits.
    """
    one, two = links.columns
    ends = links.select(F.col(one).alias("a"), F.col(two).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    edges = keep(ends.union(ends.select("b", "a")).distinct(), "graph-edges")
    labels = None
    while True:
        place = lambda c: F.struct(F.xxhash64(c).alias("at"), F.col(c).alias("node"))
        first = edges.groupBy("a").agg(F.min(place("b")).alias("near"))
        hooks = keep(first.select(F.col("a").alias("node"), F.least("near", place("a"))["node"].alias("hook")), "graph-hooks")
        if labels is None:
            labels = hooks.toDF("id", "label")
        else:
            moved = labels.join(hooks, F.col("label") == F.col("node"), "left")
            labels = keep(moved.select("id", F.coalesce("hook", "label").alias("label")), "graph-labels")
        left, right = hooks.toDF("a", "hook_a"), hooks.toDF("b", "hook_b")
        contracted = edges.join(left, "a").join(right, "b").where("hook_a != hook_b")
        edges = keep(contracted.select(F.col("hook_a").alias("a"), F.col("hook_b").alias("b")).distinct(), "graph-edges")
        if edges.isEmpty():
            break
    smallest = keep(labels.groupBy("label").agg(F.min("id").alias("component")), "graph-smallest")
    return labels.join(smallest, "label").select("id", "component")
