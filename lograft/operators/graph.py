"""Connected components of an edge table, computed with DataFrame joins.

Every edge is kept as (node, smaller node).  A round runs two steps.  The
large step links each node's larger neighbours to the smallest node it
knows; the small step links its smaller neighbours, and itself, to that
smallest node.  Both keep components intact and pull every node towards the
smallest one, and since links reach past direct neighbours, long chains
halve instead of shrinking by one node a round.  When a round changes
nothing, each component is a star around its smallest node.

Each round is a few shuffles.  The edges are written to the session's
checkpoint folder, so a lost executor recomputes at most one round.  A hub
(a server every client talks to) meets its minimum in a join with one row
per node on the other side, whose large partitions adaptive execution
splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.session import scratch_dir


def _pull(edges: DataFrame, keep_self: bool) -> DataFrame:
    """Link the neighbours listed under ``a`` to the smallest node ``a`` knows."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = edges.join(least, "a")
    if keep_self:
        own = least.select(F.col("a"), F.col("m").alias("b"))
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(own)
    else:
        out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node on an (undirected) edge.

    ``component`` is the smallest node of its component in the column's
    ordering (code point order for strings).  Rows with a NULL end are no
    edges; a node linked only to itself is its own component.
    """
    scratch_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    e = e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes = e.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    e = e.where(F.col("a") != F.col("b"))
    before = None
    while True:
        both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        e = _pull(_pull(both, False), True).checkpoint()
        mark = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(mark) == before:
            break
        before = tuple(mark)
    stars = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def with_component_size(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component")
