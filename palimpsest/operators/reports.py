"""Counts of theses by cover year and degree kind.

The cover is page 1. Its year is the leftmost ``20`` followed by two ASCII
digits anywhere (no word boundaries, so ``120165`` reads as 2016) and its kind
comes from the first keyword rule that matches, in rule order. All counting
is a ``groupBy`` with map-side partial aggregation, so one hot year or kind
costs a single partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palimpsest.functions import text as tx
from palimpsest.operators import corpus


def count_first_pages(pages: DataFrame) -> DataFrame:
    """Number of page-1 rows, repeats included (one row, ``number_of_pages``)."""
    return corpus.first_pages(pages).agg(F.count(F.lit(1)).alias("number_of_pages"))


def count_by_year_kind(pages: DataFrame) -> DataFrame:
    """``(at_year, kind, number_of)`` over page-1 rows; a NULL year is its own group."""
    covers = corpus.first_pages(pages).select(
        tx.year_of("page").alias("at_year"), tx.document_kind("page").alias("kind")
    )
    return covers.groupBy("at_year", "kind").agg(F.count(F.lit(1)).alias("number_of"))


def order_report(report: DataFrame) -> DataFrame:
    """Year descending, then kind descending, NULL year last."""
    return report.orderBy(F.col("at_year").desc_nulls_last(), F.col("kind").desc_nulls_last())


def page_year(pages: DataFrame) -> DataFrame:
    return pages.select("name", "number", tx.year_of("page").alias("year"))


def page_kind(pages: DataFrame) -> DataFrame:
    return pages.select("name", "number", tx.document_kind("page").alias("kind"))


def match_position(pages: DataFrame, pattern: str = "(?i)(diplo(ma)?)") -> DataFrame:
    return pages.select("name", "number", tx.match_position("page", pattern).alias("position"))


def first_match(pages: DataFrame, pattern: str = "(?i)(magistr(sk(o|a))?)") -> DataFrame:
    return pages.select("name", "number", tx.first_match("page", pattern).alias("matched"))


def cover_metadata(pages: DataFrame) -> DataFrame:
    """Year and long degree label of every page-1 row."""
    return corpus.first_pages(pages).select(
        "name", tx.year_of("page").alias("year"), tx.long_kind("page").alias("kind")
    )


def cover_counts(first_pages: DataFrame, text_col: str = "text") -> DataFrame:
    """Per-year and per-kind counts of covers in one pass: ``(facet, value, number_of)``.

    Each cover contributes one ``year`` row and one ``kind`` row, so a single
    aggregation serves both facets.
    """
    facets = F.array(
        F.struct(F.lit("year").alias("facet"), tx.year_of(text_col).alias("value")),
        F.struct(F.lit("kind").alias("facet"), tx.long_kind(text_col).alias("value")),
    )
    exploded = first_pages.select(F.inline(facets))
    return exploded.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("number_of"))


def count_by_year(covers: DataFrame, text_col: str = "text") -> DataFrame:
    """Covers per year, ``(year, number_of)``; covers without a year form the NULL group."""
    return covers.groupBy(tx.year_of(text_col).alias("year")).agg(F.count(F.lit(1)).alias("number_of"))


def count_by_kind(covers: DataFrame, text_col: str = "text") -> DataFrame:
    """Covers per long degree label, ``(kind, number_of)``; unmatched covers form the NULL group."""
    return covers.groupBy(tx.long_kind(text_col).alias("kind")).agg(F.count(F.lit(1)).alias("number_of"))


def preview(df: DataFrame, n: int, order_by: list[Column | str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, for showing a result untruncated.

    Spark plans this as a top-k: each task keeps its best ``n`` rows and
    only those meet in one place.
    """
    return df.orderBy(*order_by).limit(n)


def faculty_counts(first_pages: DataFrame) -> DataFrame:
    """Readable theses per faculty folder, cover year and short degree kind.

    The faculty is the second folder of the path (``/archive/fri/...`` gives
    ``fri``), read after any scheme and authority (``s3a://bucket``), so the
    same archive layout gives the same faculties on every file system.
    """
    local = F.regexp_replace("path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    faculty = F.try_element_at(F.split(local, "/"), F.lit(3))
    return (
        first_pages.select(
            faculty.alias("faculty"), tx.year_of("text").alias("year"), tx.document_kind("text").alias("kind")
        )
        .groupBy("faculty", "year", "kind")
        .agg(F.count(F.lit(1)).alias("files"))
    )


def cover_years(pages: DataFrame) -> DataFrame:
    """Each document's cover year: the greatest year over its page-1 rows (NULL if none)."""
    return (
        corpus.first_pages(pages)
        .groupBy("name")
        .agg(F.max(tx.year_of("page")).alias("year"))
    )


def cover_kinds(pages: DataFrame) -> DataFrame:
    """Each document's cover year and degree kind; of several covers, the first rule that any meets decides."""
    kind = tx.document_kind("page")
    labels = F.array(*[F.lit(label) for _, label in tx.KIND_RULES], F.lit(tx.KIND_DEFAULT))
    return (
        corpus.first_pages(pages)
        .groupBy("name")
        .agg(F.max(tx.year_of("page")).alias("year"), F.min_by(kind, F.array_position(labels, kind)).alias("kind"))
    )


def share_by_kind(shares: DataFrame, covers: DataFrame) -> DataFrame:
    """Per-document reuse shares summed by cover year and degree kind; documents without a cover are ``misc``."""
    known = shares.join(covers.withColumnRenamed("name", "fileName"), "fileName", "left")
    return (
        known.groupBy("year", F.coalesce("kind", F.lit(tx.KIND_DEFAULT)).alias("kind"))
        .agg(
            F.count(F.lit(1)).alias("documents"), F.sum("eligible").alias("eligible"), F.sum("linked").alias("linked")
        )
        .withColumn("share", F.col("linked") / F.col("eligible"))
    )
