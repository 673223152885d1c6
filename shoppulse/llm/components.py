"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.tables import materialise, stored_result


def _starred(edges: DataFrame, large: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them.

    The large step moves neighbours above the node, the small step those
    below it and the node itself.  Both keep components as they are.
    """
    if large:
        around = edges.union(edges.select("b", "a"))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = around.join(least, "a")
    if large:
        moved = tied.where("b > a").select("b", "least")
    else:
        moved = tied.select("b", "least").union(least.select("a", "least"))
    return moved.toDF("a", "b").where("a != b").distinct()


@stored_result
def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node.

    ``edges`` has two long columns; direction, repeats and loops do not
    matter.  Nodes that are the smallest of their component are not listed.
    Alternating star steps end after a number of rounds that grows with the
    logarithm of the number of nodes.
    """
    edges = materialise(edges.toDF("a", "b").where("a != b").distinct(), "components")
    seen = None
    while True:
        edges = materialise(_starred(_starred(edges, True), False), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.toDF("node", "component")
        seen = state
