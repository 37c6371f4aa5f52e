"""Connected components of any edge list, by alternating star operations.

Every round rewires the edges twice: first each vertex's larger neighbours are
linked to the smallest vertex it knows, then its smaller neighbours and itself.
The edges end as stars around the smallest vertex of each component. The number
of rounds grows with the logarithm of the graph, not with its diameter, so long
chains are no special case and no limit on rounds is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.session import work_dir


def _link_larger_neighbours(edges: DataFrame) -> DataFrame:
    """Edges (high, low): every vertex hands its larger neighbours its smallest neighbour."""
    both = edges.union(edges.select("low", "high")).toDF("vertex", "near")
    smallest = both.groupBy("vertex").agg(F.min("near").alias("near"))
    best = smallest.select(F.col("vertex").alias("low"), F.least("vertex", "near").alias("best"))
    return edges.join(best, "low").select("high", F.col("best").alias("low")).distinct()


def _link_smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Edges (high, low): every vertex hands its smaller neighbours and itself the smallest of them."""
    best = edges.groupBy("high").agg(F.min("low").alias("best"))
    moved = edges.join(best, "high").where(F.col("low") > F.col("best")).select("low", "best")
    return moved.union(best).toDF("high", "low").distinct()


def _unfinished(edges: DataFrame) -> bool:
    """Whether some vertex still has two smaller neighbours, or a smaller and a larger one."""
    ends = edges.select(F.col("high").alias("vertex"), F.lit(1).alias("as_high"), F.lit(0).alias("as_low"))
    ends = ends.union(edges.select("low", F.lit(0), F.lit(1)))
    seen = ends.groupBy("vertex").agg(F.sum("as_high").alias("as_high"), F.max("as_low").alias("as_low"))
    return bool(seen.where((F.col("as_high") > 0) & (F.col("as_high") + F.col("as_low") > 1)).head(1))


def component_labels(edges: DataFrame) -> DataFrame:
    """``vertex, component`` for both ends of every edge: the smallest vertex reachable from it.

    ``edges`` has two columns of one orderable type; direction, repeated edges
    and loops make no difference, and rows with a null end are left out. A
    vertex that only has a loop is its own component. Each round is
    checkpointed, so a lost executor costs at most one round.
    """
    work_dir(edges.sparkSession)
    pairs = edges.toDF("a", "b").dropna()
    alone = pairs.where("a = b").select("a").distinct()
    linked = (
        pairs.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    ).checkpoint()
    while _unfinished(linked):
        linked = _link_smaller_neighbours(_link_larger_neighbours(linked)).checkpoint()
    centres = linked.select(F.col("low").alias("vertex"), F.col("low").alias("component")).distinct()
    labels = linked.select(F.col("high").alias("vertex"), F.col("low").alias("component")).union(centres)
    alone = alone.toDF("vertex").join(labels, "vertex", "left_anti")
    return labels.union(alone.select("vertex", F.col("vertex").alias("component")))
