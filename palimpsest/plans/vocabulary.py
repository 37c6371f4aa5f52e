"""Jobs over the archive's vocabulary: new lexicon entries and keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palimpsest.operators import vocabulary
from palimpsest.sources.tables import read_table


def extend_lexicon(spark: SparkSession, tables: str) -> DataFrame:
    """A base form for every word of the page table that the lexicon lacks."""
    return vocabulary.extend_lexicon(read_table(spark, tables, "thesis_pages"), read_table(spark, tables, "lemma_forms"))


def document_keywords(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The most characteristic words of every stored thesis, in base form."""
    documents = read_table(spark, tables, "thesis_documents")
    return vocabulary.document_keywords(documents, read_table(spark, tables, "lemma_forms"), k)


# What the keywords job computes, as DuckDB SQL over the same tables.
DOCUMENT_KEYWORDS_SQL = r"""
WITH texts AS (SELECT DISTINCT fileName, document FROM thesis_documents),
words AS (SELECT fileName, lower(unnest(regexp_extract_all(document, '[\p{L}_]{3,}'))) AS word FROM texts),
lexicon AS (SELECT DISTINCT lower(form) AS form, lower(lemma) AS lemma FROM lemma_forms),
counts AS (
  SELECT fileName, coalesce(lemma, word) AS lemma, count(*) AS count
  FROM words LEFT JOIN lexicon ON form = word GROUP BY ALL
),
spread AS (SELECT lemma, count(*) AS theses FROM counts GROUP BY lemma),
weighted AS (
  SELECT fileName, lemma, count,
         round(count * ln(((SELECT count(DISTINCT fileName) FROM texts) + 1) / (theses + 1)), 6) AS weight
  FROM counts JOIN spread USING (lemma)
)
SELECT fileName, CAST(row_number() OVER (PARTITION BY fileName ORDER BY weight DESC, lemma) AS INTEGER) AS rank,
       lemma, count, weight
FROM weighted QUALIFY rank <= 10
"""
