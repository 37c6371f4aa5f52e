"""Jobs over the stored documents' sentences.

Every job takes the Spark session and the folder of the archive's tables and
returns a DataFrame; nothing is computed until the result is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palimpsest.operators import corpus
from palimpsest.plans import sqlparts as sp
from palimpsest.sources.tables import read_table

QUANTILES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def _sentences(spark: SparkSession, tables: str) -> DataFrame:
    return corpus.explode_sentences(read_table(spark, tables, "thesis_documents"))


def explode_sentences(spark: SparkSession, tables: str) -> DataFrame:
    """One row per stored sentence with its file name and location."""
    return _sentences(spark, tables)


def long_sentences(spark: SparkSession, tables: str, n: int = 50) -> DataFrame:
    """Sentences long enough for similarity matching (stored length above ``n``)."""
    return corpus.filter_longer_than(_sentences(spark, tables), n)


def band_sentences(spark: SparkSession, tables: str, lo: int = 100, hi: int = 400) -> DataFrame:
    """Sentences in the phrase matcher's length band."""
    return corpus.filter_length_between(_sentences(spark, tables), lo, hi)


def filter_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Sentences free of boilerplate markers (case-sensitive substrings)."""
    s = _sentences(spark, tables).where(F.col("sentence").isNotNull())
    return corpus.filter_boilerplate(s)


def filter_stop_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Sentences that may be phrase targets: no stop term as a whole token."""
    return corpus.filter_stop_terms(_sentences(spark, tables))


def approx_distinct_sentences(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct sentence texts, and the exact sentence count."""
    s = _sentences(spark, tables)
    return s.agg(
        F.approx_count_distinct("sentence", rsd).cast("double").alias("distinct_sentences"),
        F.count(F.lit(1)).alias("sentences"),
    )


def sentence_length_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of stored sentence lengths, one row per probability."""
    s = _sentences(spark, tables).where(F.col("sentenceLength").isNotNull())
    q = s.agg(F.percentile_approx("sentenceLength", list(QUANTILES), accuracy).alias("q"))
    probs = F.array(*[F.lit(p) for p in QUANTILES])
    return q.select(F.inline(F.arrays_zip(probs.alias("p"), F.col("q").alias("length")))).select(
        F.col("p").cast("double"), F.col("length").cast("int")
    )


def most_copied_sentences(spark: SparkSession, tables: str, k: int = 100, n: int = 50) -> DataFrame:
    """The ``k`` sentences held by the most different documents (then most occurrences)."""
    s = corpus.filter_longer_than(_sentences(spark, tables), n).where(F.col("sentence").isNotNull())
    counts = s.groupBy("sentence").agg(
        F.count_distinct("fileName").alias("files"), F.count(F.lit(1)).alias("occurrences")
    )
    order = [F.col("files").desc(), F.col("occurrences").desc(), F.col("sentence")]
    top = counts.where(F.col("files") >= 2).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "sentence", "files", "occurrences")


# What the jobs above compute, as DuckDB SQL over the same tables.
SENTENCE_ROWS_SQL = sp.SENTENCE_ROWS
LONG_SENTENCES_SQL = f"SELECT * FROM ({sp.SENTENCE_ROWS}) AS s WHERE sentenceLength > 50"
BAND_SENTENCES_SQL = f"SELECT * FROM ({sp.SENTENCE_ROWS}) AS s WHERE sentenceLength BETWEEN 100 AND 400"
BOILERPLATE_FREE_SENTENCES_SQL = (
    f"SELECT * FROM ({sp.SENTENCE_ROWS}) AS s WHERE sentence IS NOT NULL AND NOT {sp.has_stop_substring('sentence')}"
)
STOP_TERM_FREE_SENTENCES_SQL = (
    f"SELECT * FROM ({sp.SENTENCE_ROWS}) AS s "
    f"WHERE sentence IS NOT NULL AND NOT {sp.has_stop_token(sp.tokens('sentence'))}"
)
MOST_COPIED_SENTENCES_SQL = f"""
WITH c AS (
  SELECT sentence, count(DISTINCT fileName) AS files, count(*) AS occurrences
  FROM ({sp.SENTENCE_ROWS}) AS s WHERE sentenceLength > 50 AND sentence IS NOT NULL
  GROUP BY sentence HAVING count(DISTINCT fileName) >= 2
)
SELECT CAST(row_number() OVER (ORDER BY files DESC, occurrences DESC, sentence) AS INTEGER) AS rank,
       sentence, files, occurrences
FROM c ORDER BY rank LIMIT 100
"""
