"""Jobs over the uploaded files: inventory, page extraction and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palimpsest.operators import quality
from palimpsest.plans import sqlparts as sp
from palimpsest.sources import files as fl
from palimpsest.sources.tables import read_table


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "thesis_files")


def file_inventory(spark: SparkSession, tables: str) -> DataFrame:
    return fl.file_inventory(_files(spark, tables))


def extract_pages(spark: SparkSession, tables: str, from_page: int = 1, to_page: int | None = None) -> DataFrame:
    return fl.extract_pages(_files(spark, tables), from_page, to_page)


def extract_range_text(spark: SparkSession, tables: str, start: int = 1, end: int | None = None) -> DataFrame:
    return fl.extract_range_text(_files(spark, tables), start, end)


def extract_first_page(spark: SparkSession, tables: str) -> DataFrame:
    return fl.extract_first_page(_files(spark, tables))


def file_table(spark: SparkSession, tables: str) -> DataFrame:
    return fl.file_table(_files(spark, tables))


def exact_duplicate_files(spark: SparkSession, tables: str) -> DataFrame:
    return quality.exact_duplicate_files(_files(spark, tables))


def duplicate_file_names(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duplicate_file_names(_files(spark, tables))


# What the jobs above compute, as DuckDB SQL over the same tables.
FILE_INVENTORY_SQL = f"""
WITH {sp.FILE_PAGES.strip()}
SELECT path, {sp.base_name('path')} AS fileName, CAST(octet_length(content) AS BIGINT) AS length,
       modification_time, readable, CAST(coalesce(len(pages), 0) AS INTEGER) AS pages
FROM file_pages
"""
FILE_PAGE_ROWS_SQL = f"""
WITH {sp.FILE_PAGES.strip()},
p AS (SELECT path, unnest(range(1, len(pages) + 1)) AS number, unnest(pages) AS page FROM file_pages WHERE readable)
SELECT {sp.base_name('path')} AS fileName, CAST(number AS INTEGER) AS number, page FROM p
"""
RANGE_TEXT_SQL = f"""
WITH {sp.FILE_PAGES.strip()}
SELECT path, array_to_string(pages, chr(10)) AS text FROM file_pages WHERE readable AND len(pages) >= 1
"""
FIRST_PAGE_TEXT_SQL = f"""
WITH {sp.FILE_PAGES.strip()}
SELECT path, pages[1] AS text FROM file_pages WHERE readable
"""
FILE_TABLE_SQL = f"""
WITH {sp.FILE_PAGES.strip()}
SELECT path AS filePath, CAST(octet_length(content) AS BIGINT) AS length, array_to_string(pages, chr(10)) AS text
FROM file_pages
"""
EXACT_DUPLICATE_FILES_SQL = """
WITH g AS (SELECT content, min(path) AS group_path, count(*) AS copies FROM thesis_files
           WHERE octet_length(content) > 0 GROUP BY content HAVING count(*) >= 2)
SELECT f.path, g.group_path, g.copies FROM thesis_files AS f JOIN g ON f.content = g.content
"""
DUPLICATE_FILE_NAMES_SQL = f"""
SELECT {sp.base_name('path')} AS fileName, list(path ORDER BY path) AS paths, count(*) AS n_paths,
       count(DISTINCT content) AS distinct_contents
FROM thesis_files GROUP BY 1 HAVING count(*) >= 2
"""
