"""Connected components of a link table, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the undirected links (a, b): the smallest node reachable is the component.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  The number
    of rounds grows with the logarithm of the longest chain, and a node's
    neighbours are only ever reduced to a minimum, never collected.  Nodes
    without links, and null ends, are absent from the result.
    """
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                  .distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("lo", "hi")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        # Larger neighbours move to the smallest neighbour ...
        up = edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")).join(least, "u").select("v", "m")
        # ... and then smaller ones do, together with the node itself.
        up = up.where("v <> m").distinct()
        low = up.groupBy("v").agg(F.min("m").alias("least"))
        down = up.join(low, "v").select(F.explode(F.array(
            F.struct(F.col("m").alias("hi"), F.col("least").alias("lo")),
            F.struct(F.col("v").alias("hi"), F.col("least").alias("lo")))).alias("e")).select("e.*")
        edges = store(down.where("hi <> lo").distinct())
        before, state = state, _state(edges)
        if before == state:
            break
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select("lo", "lo").distinct())


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges, to see whether a round changed them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
