"""Jobs over stored match points: validation, export and the reuse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.operators import graph, quality, reports
from palimpsest.plans import sqlparts as sp
from palimpsest.session import new_output_path
from palimpsest.sources import sinks
from palimpsest.sources.tables import read_table


def _points(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "match_points")


def export_graph(
    spark: SparkSession,
    tables: str,
    url: str | None = None,
    table: str = "new_points",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Match points as a directed edge list; written to ``table`` over JDBC when ``url`` is given.

    The edges are materialised once in the shared work folder so that the ids
    written to the database and the ids returned are the same.
    """
    edges = graph.edge_list(_points(spark, tables))
    path = sinks.write_dataset(edges, new_output_path(spark, "edges"))
    stored = spark.read.parquet(path)
    if url:
        sinks.write_jdbc(stored, url, table, properties)
    return stored


def validate_points(spark: SparkSession, tables: str, clean_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Mark points unfit for export; write fit rows and held-back rows to two tables."""
    checked = quality.validate_points(_points(spark, tables))
    path = sinks.write_dataset(checked, new_output_path(spark, "checked-points"))
    stored = spark.read.parquet(path)
    sinks.write_dataset(stored.where(F.col("reason").isNull()).drop("reason"), clean_path or new_output_path(spark, "points"))
    sinks.write_dataset(stored.where(F.col("reason").isNotNull()), quarantine_path or new_output_path(spark, "points-quarantine"))
    return stored


def document_reuse_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return graph.document_pairs(_points(spark, tables))


def document_link_degree(spark: SparkSession, tables: str) -> DataFrame:
    return graph.link_degree(_points(spark, tables))


def top_sources_per_document(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    return graph.top_sources(_points(spark, tables), k)


def reuse_components(spark: SparkSession, tables: str) -> DataFrame:
    return graph.connected_components(_points(spark, tables))


def reuse_rank(spark: SparkSession, tables: str) -> DataFrame:
    return graph.pagerank(_points(spark, tables))


def reuse_by_year(spark: SparkSession, tables: str) -> DataFrame:
    years = reports.cover_years(read_table(spark, tables, "thesis_pages"))
    return graph.links_by_year(_points(spark, tables), years)


# What the jobs above compute, as DuckDB SQL over the same tables.
DOCUMENT_REUSE_PAIRS_SQL = f"""
WITH {sp.CLEAN_POINTS}
SELECT fileNameA, fileNameB, count(DISTINCT (pageNumberA, sentenceIndexA, pageNumberB, sentenceIndexB)) AS links,
       max(score) AS max_score
FROM clean GROUP BY fileNameA, fileNameB
"""
LINK_DEGREE_SQL = f"""
WITH {sp.CLEAN_POINTS},
o AS (SELECT fileNameA AS name, count(DISTINCT fileNameB) AS out_docs, count(*) AS out_links FROM clean GROUP BY 1),
i AS (SELECT fileNameB AS name, count(DISTINCT fileNameA) AS in_docs, count(*) AS in_links FROM clean GROUP BY 1)
SELECT coalesce(o.name, i.name) AS name, coalesce(out_docs, 0) AS out_docs, coalesce(in_docs, 0) AS in_docs,
       coalesce(out_links, 0) AS out_links, coalesce(in_links, 0) AS in_links
FROM o FULL OUTER JOIN i ON o.name = i.name
"""
TOP_SOURCES_SQL = f"""
WITH {sp.CLEAN_POINTS},
p AS (SELECT fileNameA, fileNameB, count(DISTINCT (pageNumberA, sentenceIndexA, pageNumberB, sentenceIndexB)) AS links,
             max(score) AS max_score FROM clean GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY fileNameA ORDER BY links DESC, max_score DESC, fileNameB) AS rank FROM p)
SELECT fileNameA, CAST(rank AS INTEGER) AS rank, fileNameB, links, max_score FROM r WHERE rank <= 5
"""
REUSE_BY_YEAR_SQL = f"""
WITH {sp.CLEAN_POINTS},
y AS (SELECT name, max({sp.year('page')}) AS year FROM thesis_pages WHERE number = 1 GROUP BY name)
SELECT ya.year AS year_a, yb.year AS year_b, count(*) AS links
FROM clean LEFT JOIN y AS ya ON clean.fileNameA = ya.name LEFT JOIN y AS yb ON clean.fileNameB = yb.name
GROUP BY 1, 2
"""
REUSE_COMPONENTS_SQL = f"""
WITH RECURSIVE {sp.CLEAN_POINTS},
e AS (SELECT fileNameA AS a, fileNameB AS b FROM clean UNION SELECT fileNameB, fileNameA FROM clean),
reach(v, r) AS (SELECT a, a FROM e UNION SELECT reach.v, e.b FROM reach JOIN e ON reach.r = e.a),
c AS (SELECT v AS name, min(r) AS component FROM reach GROUP BY v)
SELECT name, component, count(*) OVER (PARTITION BY component) AS size FROM c
"""
VALIDATED_POINTS_SQL = """
SELECT fileNameA, fileNameB, pageNumberA, pageNumberB, sentenceIndexA, sentenceIndexB, sentenceA, sentenceB, score,
  CASE WHEN fileNameB IS NULL OR fileNameB = '[none]' OR pageNumberB < 1 OR sentenceIndexB < 0 THEN 'missing target'
       WHEN fileNameA = fileNameB THEN 'self link'
       WHEN row_number() OVER (PARTITION BY fileNameA, fileNameB, pageNumberA, pageNumberB, sentenceIndexA,
                               sentenceIndexB, sentenceA, sentenceB, score) > 1 THEN 'repeat' END AS reason
FROM match_points
"""
