"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.tables import save


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to its smallest one.

    The smallest neighbour is found by an aggregate and joined back, so the many edges of
    a well-connected node are never gathered in one place.
    """
    if larger:
        near = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    tied = near.join(smallest, "a")
    if larger:
        moved = tied.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(smallest.select("a", F.col("least").alias("b")))
    return moved.filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component.

    `edges` has the long columns a and b. Alternating large and small stars shrink every
    component to one star around its smallest node, in a number of rounds that grows with
    the logarithm of its width. Each round is written out. Returns `node` and `root` for
    every node that has an edge.
    """
    edges = save(edges.filter("a <> b").distinct(), "component-edges")
    before = None
    while True:
        edges = save(_star(_star(edges, larger=True), larger=False), "component-edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
