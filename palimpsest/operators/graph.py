"""The document reuse graph built from stored match points.

Vertices are documents, and a stored point from a probe sentence of document A
to a sentence of document B is a directed edge A -> B. Points with no target
(``[none]``) and self links are dropped first; identical rows count once.

PageRank is a DataFrame loop: each round is a join and an aggregation over the
edge list, and the lineage is cut with ``checkpoint()`` into the shared
checkpoint folder, so that a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from palimpsest.operators.components import component_labels
from palimpsest.session import work_dir

NO_TARGET = "[none]"
POINT_COLUMNS = [
    "fileNameA", "fileNameB", "pageNumberA", "pageNumberB", "sentenceIndexA", "sentenceIndexB",
    "sentenceA", "sentenceB", "score",
]


def clean_points(points: DataFrame) -> DataFrame:
    """Points with a real target in another document, each distinct row once."""
    return points.where(
        (F.col("fileNameB") != NO_TARGET) & (F.col("fileNameA") != F.col("fileNameB"))
    ).distinct()


def edge_list(points: DataFrame) -> DataFrame:
    """One directed edge per point with a unique 64-bit id; parallel edges stay.

    Ids come from ``monotonically_increasing_id``: unique and stable for a
    given input split, without a shuffle or a global sort.
    """
    return points.select(
        F.monotonically_increasing_id().alias("id"),
        F.col("fileNameA").alias("source"),
        F.col("fileNameB").alias("target"),
    )


def document_pairs(points: DataFrame) -> DataFrame:
    """Per ordered document pair: distinct sentence links and the best score."""
    clean = clean_points(points)
    return clean.groupBy("fileNameA", "fileNameB").agg(
        F.count_distinct("pageNumberA", "sentenceIndexA", "pageNumberB", "sentenceIndexB").alias("links"),
        F.max("score").alias("max_score"),
    )


def link_degree(points: DataFrame) -> DataFrame:
    """Per document: distinct sources and targets, and links in and out."""
    clean = clean_points(points).select("fileNameA", "fileNameB")
    out_deg = clean.groupBy(F.col("fileNameA").alias("name")).agg(
        F.count_distinct("fileNameB").alias("out_docs"), F.count(F.lit(1)).alias("out_links")
    )
    in_deg = clean.groupBy(F.col("fileNameB").alias("name")).agg(
        F.count_distinct("fileNameA").alias("in_docs"), F.count(F.lit(1)).alias("in_links")
    )
    joined = out_deg.join(in_deg, "name", "full")
    return joined.select(
        "name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("out_docs", "in_docs", "out_links", "in_links")],
    )


def top_sources(points: DataFrame, k: int = 5) -> DataFrame:
    """For every probe document, the ``k`` documents it shares the most links with."""
    pairs = document_pairs(points)
    w = Window.partitionBy("fileNameA").orderBy(
        F.col("links").desc(), F.col("max_score").desc(), F.col("fileNameB")
    )
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("fileNameA", F.col("rank").cast("int"), "fileNameB", "links", "max_score")


def connected_components(points: DataFrame) -> DataFrame:
    """Each vertex with the smallest name reachable from it and its component's size."""
    labels = component_labels(clean_points(points).select("fileNameA", "fileNameB"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.withColumnRenamed("vertex", "name").join(sizes, "component").select("name", "component", "size")


def pagerank(
    points: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-6,
) -> DataFrame:
    """PageRank over the directed document graph (one edge per distinct ordered pair).

    Dangling vertices spread their rank evenly over all vertices. Power
    iteration runs until no vertex changes by more than ``tol`` of its rank, at
    any number of vertices; what later rounds could still add is then below
    ``tol / (1 - damping)`` of it. Each round is checkpointed, so the plan
    stays one round long and a lost executor costs at most one round.
    """
    spark = points.sparkSession
    work_dir(spark)
    edges = clean_points(points).select(F.col("fileNameA").alias("src"), F.col("fileNameB").alias("dst")).distinct()
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    edges = edges.join(out_deg, "src").checkpoint()
    vertices = (
        edges.select(F.col("src").alias("name"))
        .union(edges.select(F.col("dst").alias("name")))
        .distinct()
        .join(out_deg.withColumnRenamed("src", "name"), "name", "left")
        .checkpoint()
    )
    n = vertices.count()
    if n == 0:
        return vertices.select("name", F.lit(0.0).alias("rank"))
    ranks = vertices.select("name", "out", F.lit(1.0 / n).alias("rank"))
    # Rank mass of the vertices without out-edges, spread evenly over all vertices.
    dangling = vertices.where(F.col("out").isNull()).count() / n
    change = 1.0
    while change > tol:
        contrib = (
            edges.join(ranks.select(F.col("name").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("name"))
            .agg(F.sum(F.col("rank") / F.col("out")).alias("incoming"))
        )
        new = (
            ranks.join(contrib, "name", "left")
            .select(
                "name",
                "out",
                (
                    F.lit((1 - damping) / n)
                    + F.lit(damping) * (F.coalesce("incoming", F.lit(0.0)) + F.lit(dangling / n))
                ).alias("rank"),
                F.col("rank").alias("old"),
            )
            .checkpoint()
        )
        change, dangling = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")),
            F.coalesce(F.sum(F.when(F.col("out").isNull(), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = new.select("name", "out", "rank")
    return ranks.select("name", "rank")


def links_by_year(points: DataFrame, years: DataFrame) -> DataFrame:
    """Clean links counted by the cover years of the linking and the linked document."""
    clean = clean_points(points).select("fileNameA", "fileNameB")
    ya = years.select(F.col("name").alias("fileNameA"), F.col("year").alias("year_a"))
    yb = years.select(F.col("name").alias("fileNameB"), F.col("year").alias("year_b"))
    joined = clean.join(ya, "fileNameA", "left").join(yb, "fileNameB", "left")
    return joined.groupBy("year_a", "year_b").agg(F.count(F.lit(1)).alias("links"))
