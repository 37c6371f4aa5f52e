"""Year and degree-kind reports, from the page table or from the uploaded files."""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.operators import reports
from palimpsest.plans import sqlparts as sp
from palimpsest.sources import files as fl
from palimpsest.sources import sinks
from palimpsest.sources.tables import read_table
from palimpsest.sources.versions import replace_output

log = logging.getLogger(__name__)


def report_order() -> list:
    """Year descending, then kind descending, NULL year last."""
    return [F.col("at_year").desc_nulls_last(), F.col("kind").desc_nulls_last()]


@dataclass
class PageReport:
    """The report, its CSV file's folder and the number of page-1 rows it counts."""

    report: DataFrame
    csv_path: str
    first_pages: int


def write_page_report(pages: DataFrame, path: str) -> PageReport:
    """Count page-1 rows by year and kind and write them as one sorted CSV file."""
    pages = pages.select("number", "page")
    counted = reports.count_by_year_kind(pages)
    sinks.write_report_csv(counted, path, report_order())
    stored = pages.sparkSession.read.schema("at_year string, kind string, number_of bigint").csv(path)
    total = stored.agg(F.coalesce(F.sum("number_of"), F.lit(0))).first()[0]
    return PageReport(reports.order_report(stored), path, int(total))


def page_report(spark: SparkSession, tables: str) -> DataFrame:
    """Theses by year and degree kind from the page table's first pages, as a sorted CSV report."""
    pages = read_table(spark, tables, "thesis_pages")
    result = replace_output(spark, "page-report", lambda path: write_page_report(pages, path))
    log.info("%d first pages reported", result.first_pages)
    return result.report


@dataclass
class CoverReport:
    """Per-facet counts and the folders of the ``per_year`` and ``per_kind`` text outputs."""

    counts: DataFrame
    per_year: str
    per_kind: str


def write_cover_report(files: DataFrame, out_dir: str) -> CoverReport:
    """Count readable files per cover year and per long kind; write both as ``(value,count)`` lines."""
    counts = reports.cover_counts(fl.extract_first_page(files))
    path = sinks.write_dataset(counts, os.path.join(out_dir, "counts"))
    stored = files.sparkSession.read.parquet(path)
    per_year = sinks.write_counts_text(
        stored.where(F.col("facet") == "year"), "value", "number_of", os.path.join(out_dir, "per_year")
    )
    per_kind = sinks.write_counts_text(
        stored.where(F.col("facet") == "kind"), "value", "number_of", os.path.join(out_dir, "per_kind")
    )
    return CoverReport(stored, per_year, per_kind)


def cover_report(spark: SparkSession, tables: str) -> DataFrame:
    """Uploaded theses per cover year and per degree kind."""
    files = read_table(spark, tables, "thesis_files")
    return replace_output(spark, "cover-report", lambda path: write_cover_report(files, path)).counts


def cover_report_by_faculty(spark: SparkSession, tables: str) -> DataFrame:
    """Readable uploaded theses per faculty folder, cover year and degree kind."""
    files = read_table(spark, tables, "thesis_files")
    return reports.faculty_counts(fl.extract_first_page(files))


# What the jobs above compute, as DuckDB SQL over the same tables.
PAGE_REPORT_SQL = f"""
SELECT {sp.year('page')} AS at_year, {sp.kind('page')} AS kind, count(*) AS number_of
FROM thesis_pages WHERE number = 1 GROUP BY 1, 2
ORDER BY at_year DESC NULLS LAST, kind DESC
"""
COVER_REPORT_SQL = f"""
WITH {sp.FILE_PAGES.strip()},
c AS (SELECT pages[1] AS text FROM file_pages WHERE readable)
SELECT 'year' AS facet, {sp.year('text')} AS value, count(*) AS number_of FROM c GROUP BY 2
UNION ALL
SELECT 'kind' AS facet, {sp.long_kind('text')} AS value, count(*) AS number_of FROM c GROUP BY 2
"""
FACULTY_REPORT_SQL = f"""
WITH {sp.FILE_PAGES.strip()},
c AS (SELECT split_part(path, '/', 3) AS faculty, pages[1] AS text FROM file_pages WHERE readable)
SELECT faculty, {sp.year('text')} AS year, {sp.kind('text')} AS kind, count(*) AS files FROM c GROUP BY 1, 2, 3
"""
