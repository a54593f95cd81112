"""Connected components of an undirected graph given as an edge table.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) make every node point at the
smallest node of its component in O(log^2 n) rounds, whatever the diameter.
Each round is a pair of joins and map-side-combined aggregations over the
edge table; no group is ever collected, so a node of huge degree only
produces as many output edges as it has neighbours. Each round's edges and its
smallest neighbours are written to shared storage: that bounds the lineage,
survives executor loss, and lets Spark split the join of a node with very many
neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelink.workspace import stage

def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node around u."""
    adj = _both_ways(edges)
    m = stage(adj.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "smallest")
    return (
        adj.where(F.col("v") > F.col("u")).join(m, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    m = stage(down.groupBy("u").agg(F.min("v").alias("m")), "smallest")
    to_min = down.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_to_min = m.select("u", F.col("m").alias("v"))
    return to_min.unionByName(self_to_min).where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node on an edge; component = smallest node."""
    current = stage(
        edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v")).distinct(),
        "components",
    )
    changed = 1
    while changed:
        after = stage(_small_star(stage(_large_star(current), "components")), "components")
        # Converged when the round leaves the edge set unchanged (both sets are distinct).
        diff = after.withColumn("_new", F.lit(True)).join(
            current.withColumn("_old", F.lit(True)), ["u", "v"], "full_outer"
        ).where(F.col("_new").isNull() | F.col("_old").isNull())
        changed = diff.limit(1).count()
        current = after
    # After convergence every edge is (node, smallest node of its component).
    pointers = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pointers.unionByName(roots).distinct()
