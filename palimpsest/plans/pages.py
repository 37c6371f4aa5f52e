"""Jobs over the page table: lookups, text functions, documents, lemmas and SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.functions import sql as sqlfn
from palimpsest.operators import corpus, lemmas, quality, reports
from palimpsest.plans import sqlparts as sp
from palimpsest.sources import tables as tb
from palimpsest.sources.tables import read_table


def _pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "thesis_pages")


def load_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The page table under the common names ``fileName, number, page``, as view ``pages``."""
    return tb.load_pages(spark, tb.table_path(tables, "thesis_pages"), view="pages")


def first_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Page-1 rows of the page table."""
    return corpus.first_pages(_pages(spark, tables))


def default_page(pages: DataFrame) -> tuple[str, int]:
    """The page a lookup shows when none is named: page 1 of the smallest document name."""
    first = pages.agg(F.min("name")).first()[0]
    return first, 1


def page_lookup(spark: SparkSession, tables: str, name: str | None = None, number: int | None = None) -> DataFrame:
    """One page of one document; without arguments page 1 of the first document by name."""
    pages = _pages(spark, tables)
    if name is None:
        name, default_number = default_page(pages)
        number = default_number if number is None else number
    return corpus.page_lookup(pages, name, 1 if number is None else number)


def clean_pages(spark: SparkSession, tables: str) -> DataFrame:
    return corpus.clean_pages(_pages(spark, tables))


def split_page_sentences(spark: SparkSession, tables: str) -> DataFrame:
    return corpus.split_page_sentences(_pages(spark, tables))


def match_position(spark: SparkSession, tables: str, pattern: str = "(?i)(diplo(ma)?)") -> DataFrame:
    return reports.match_position(_pages(spark, tables), pattern)


def first_match(spark: SparkSession, tables: str, pattern: str = "(?i)(magistr(sk(o|a))?)") -> DataFrame:
    return reports.first_match(_pages(spark, tables), pattern)


def page_year(spark: SparkSession, tables: str) -> DataFrame:
    return reports.page_year(_pages(spark, tables))


def page_kind(spark: SparkSession, tables: str) -> DataFrame:
    return reports.page_kind(_pages(spark, tables))


def cover_metadata(spark: SparkSession, tables: str) -> DataFrame:
    return reports.cover_metadata(_pages(spark, tables))


def text_documents(spark: SparkSession, tables: str) -> DataFrame:
    return corpus.text_documents(_pages(spark, tables))


def paged_documents(spark: SparkSession, tables: str) -> DataFrame:
    return corpus.paged_documents(_pages(spark, tables))


def paged_text_documents(spark: SparkSession, tables: str) -> DataFrame:
    return corpus.paged_text_documents(_pages(spark, tables))


def sentence_documents(spark: SparkSession, tables: str) -> DataFrame:
    return corpus.sentence_documents(_pages(spark, tables))


def extraction_errors(spark: SparkSession, tables: str) -> DataFrame:
    return quality.extraction_errors(_pages(spark, tables))


def _lexicon(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "lemma_forms"), read_table(spark, tables, "lemma_suffixes")


def lemmatize_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page with its words replaced by their lemmas."""
    forms, rules = _lexicon(spark, tables)
    out = lemmas.lemmatize(_pages(spark, tables), "page", forms, rules)
    return out.select("name", "number", "lemmatized")


def lemmatize_page(spark: SparkSession, tables: str, name: str | None = None, number: int | None = None) -> DataFrame:
    """One page next to its lemmatised text; without arguments page 1 of the first document."""
    forms, rules = _lexicon(spark, tables)
    page = page_lookup(spark, tables, name, number)
    return lemmas.lemmatize(page, "page", forms, rules).select("name", "number", "page", "lemmatized")


def lemma_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    forms, rules = _lexicon(spark, tables)
    return lemmas.lemma_frequencies(_pages(spark, tables), forms, rules)


SQL_PAGE_FUNCTIONS = """
SELECT name, number,
       matchOf(page, '(?i)(doktorsk(o|a)?)') AS doktorsk_at,
       yearOf(page) AS year,
       noStopWords(page) AS no_stop_words
FROM thesis_pages
"""


def sql_page_functions(spark: SparkSession, tables: str) -> DataFrame:
    """The project's scalar SQL functions applied to the page table from SQL."""
    sqlfn.register_functions(spark)
    sqlfn.register_views(thesis_pages=_pages(spark, tables))
    return spark.sql(SQL_PAGE_FUNCTIONS)


# What the jobs above compute, as DuckDB SQL over the same tables.
FIRST_PAGES_SQL = "SELECT * FROM thesis_pages WHERE number = 1"
PAGE_LOOKUP_SQL = "SELECT * FROM thesis_pages WHERE name = (SELECT min(name) FROM thesis_pages) AND number = 1"
LOAD_PAGES_SQL = "SELECT name AS fileName, number, page FROM thesis_pages"
CLEAN_PAGES_SQL = f"SELECT name, number, {sp.clean('page')} AS cleaned FROM thesis_pages"
SPLIT_PAGE_SENTENCES_SQL = f"""
WITH p AS (SELECT name, number, {sp.pieces('page')} AS pieces FROM thesis_pages WHERE page IS NOT NULL),
s AS (SELECT name, number, unnest(range(0, len(pieces))) AS i, unnest(pieces) AS sentence FROM p)
SELECT name, number, CAST(i AS INTEGER) AS sentenceIndex, CAST({sp.u16('sentence')} AS INTEGER) AS sentenceLength, sentence
FROM s
"""
DIPLOMA_PREFIX = "regexp_extract(page, '(?s)^(.*?)(?i:diplo)', 1)"
DOKTORSK_PREFIX = "regexp_extract(page, '(?s)^(.*?)(?i:doktorsk)', 1)"
DIPLOMA_POSITION_SQL = (
    "SELECT name, number, CASE WHEN page IS NULL THEN NULL "
    "WHEN regexp_matches(page, '(?i)(diplo(ma)?)') "
    f"THEN CAST({sp.u16(DIPLOMA_PREFIX)} AS INTEGER) "
    "ELSE -1 END AS position FROM thesis_pages"
)
MAGISTER_MATCH_SQL = (
    "SELECT name, number, CASE WHEN regexp_matches(page, '(?i)(magistr(sk(o|a))?)') "
    "THEN regexp_extract(page, '(?i)(magistr(sk(o|a))?)', 0) END AS matched FROM thesis_pages"
)
PAGE_YEAR_SQL = f"SELECT name, number, {sp.year('page')} AS year FROM thesis_pages"
PAGE_KIND_SQL = f"SELECT name, number, {sp.kind('page')} AS kind FROM thesis_pages"
COVER_METADATA_SQL = (
    f"SELECT name, {sp.year('page')} AS year, {sp.long_kind('page')} AS kind FROM thesis_pages WHERE number = 1"
)
TEXT_DOCUMENTS_SQL = (
    "SELECT name AS fileName, coalesce(string_agg(page, chr(10) ORDER BY number, page), '') AS document "
    "FROM thesis_pages GROUP BY name"
)
PAGED_DOCUMENTS_SQL = (
    "SELECT name AS fileName, list({'number': number, 'page': page} ORDER BY number, page NULLS FIRST) AS pages "
    "FROM thesis_pages GROUP BY name"
)
PAGED_TEXT_DOCUMENTS_SQL = (
    "SELECT name AS fileName, list({'number': number, 'page': page} ORDER BY number, page NULLS FIRST) AS pages, "
    "coalesce(string_agg(page, chr(10) ORDER BY number, page), '') AS document FROM thesis_pages GROUP BY name"
)
SENTENCE_DOCUMENTS_SQL = f"""
WITH q AS (
  SELECT name, number, page, {sp.sentence_structs('number', 'page')} AS sents
  FROM thesis_pages WHERE page IS NOT NULL
)
SELECT n.name AS fileName,
       coalesce(string_agg(q.page, chr(10) || chr(10) ORDER BY q.number, q.page), '') AS document,
       coalesce(flatten(list(q.sents ORDER BY q.number, q.page) FILTER (WHERE q.page IS NOT NULL)), []) AS sentences
FROM (SELECT DISTINCT name FROM thesis_pages) AS n LEFT JOIN q ON n.name = q.name
GROUP BY n.name
"""
EXTRACTION_ERRORS_SQL = """
SELECT name, count(*) AS rows, count(DISTINCT number) AS distinct_numbers,
       count(*) FILTER (WHERE page IS NULL) AS null_pages,
       count(*) FILTER (WHERE page = '') AS empty_pages,
       count(*) FILTER (WHERE regexp_full_match(page, '#getText error [0-9]+')) AS error_pages,
       count(*) - count(DISTINCT (number, page)) AS repeated_rows,
       bool_or(number = 1) AS has_cover, min(number) AS min_number, max(number) AS max_number
FROM thesis_pages GROUP BY name
"""
SQL_PAGE_FUNCTIONS_SQL = (
    "SELECT name, number, CASE WHEN page IS NULL THEN NULL WHEN regexp_matches(page, '(?i)(doktorsk(o|a)?)') "
    f"THEN CAST({sp.u16(DOKTORSK_PREFIX)} AS INTEGER) ELSE -1 END AS doktorsk_at, "
    f"{sp.year('page')} AS year, NOT {sp.has_stop_substring('page')} AS no_stop_words FROM thesis_pages"
)
