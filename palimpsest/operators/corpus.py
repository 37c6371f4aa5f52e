"""Pages to documents, documents to sentences, and the sentence filters.

A document is known by its file's base name. Pages count from 1; a sentence's
index counts from 0 and restarts on every page, so a sentence is located by
``(fileName, pageNumber, sentenceIndex)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palimpsest.functions import text as tx

SENTENCE_COLUMNS = ["fileName", "pageNumber", "sentenceIndex", "sentenceLength", "sentence"]


def _page_struct() -> Column:
    return F.struct(F.col("number"), F.col("page"))


def paged_documents(pages: DataFrame, name_col: str = "name") -> DataFrame:
    """Nest every row of a page table under its document, in page order.

    Pages are ordered by number, then by text with NULL first, then in code
    point order; repeats and NULL texts are kept. One row per distinct name.
    """
    return pages.groupBy(F.col(name_col).alias("fileName")).agg(
        F.array_sort(F.collect_list(_page_struct())).alias("pages")
    )


def _joined_text(pages_col: Column, sep: str) -> Column:
    texts = F.transform(F.filter(pages_col, lambda p: p["page"].isNotNull()), lambda p: p["page"])
    return F.array_join(texts, sep)


def text_documents(pages: DataFrame, sep: str = "\n", name_col: str = "name") -> DataFrame:
    """One text per document: its non-NULL page texts in page order joined by ``sep``.

    A document whose pages are all NULL gets the empty string.
    """
    nested = paged_documents(pages, name_col)
    return nested.select("fileName", _joined_text(F.col("pages"), sep).alias("document"))


def paged_text_documents(pages: DataFrame, sep: str = "\n", name_col: str = "name") -> DataFrame:
    """The ordered page list of every document together with its whole text."""
    nested = paged_documents(pages, name_col)
    return nested.select("fileName", "pages", _joined_text(F.col("pages"), sep).alias("document"))


def sentence_documents(pages: DataFrame, sep: str = "\n\n", name_col: str = "name") -> DataFrame:
    """Build the documents table from a page table.

    Each document gets its non-NULL pages (repeats kept) ordered by number
    and text, the whole text joined with ``sep``, and every page's cleaned
    sentences with page number, per-page index and UTF-16 length. Sentences
    are split on the page rows before the rows are grouped, so the text work
    of a very large document is spread over many tasks and only the results
    meet in its group.
    """
    per_page = pages.select(
        F.col(name_col).alias("fileName"),
        F.when(
            F.col("page").isNotNull(),
            F.struct(
                F.col("number"),
                F.col("page"),
                tx.page_sentences(F.col("number"), F.col("page")).alias("sentences"),
            ),
        ).alias("p"),
    )
    grouped = per_page.groupBy("fileName").agg(F.array_sort(F.collect_list("p")).alias("pages"))
    return grouped.select(
        "fileName",
        F.array_join(F.transform("pages", lambda p: p["page"]), sep).alias("document"),
        F.flatten(F.transform("pages", lambda p: p["sentences"])).alias("sentences"),
    )


def explode_sentences(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL sentence element, with its file name and location.

    ``keep`` names further document columns (a cluster label, say) to carry.
    """
    exploded = documents.select("fileName", *keep, F.explode("sentences").alias("s"))
    return exploded.where(F.col("s").isNotNull()).select(
        "fileName",
        F.col("s.pageNumber").alias("pageNumber"),
        F.col("s.sentenceIndex").alias("sentenceIndex"),
        F.col("s.sentenceLength").alias("sentenceLength"),
        F.col("s.sentence").alias("sentence"),
        *keep,
    )


def filter_longer_than(sentences: DataFrame, n: int = 50) -> DataFrame:
    """Keep sentences whose stored length is above ``n``."""
    return sentences.where(F.col("sentenceLength") > n)


def filter_length_between(sentences: DataFrame, lo: int = 100, hi: int = 400) -> DataFrame:
    """Keep sentences whose stored length lies in ``[lo, hi]``."""
    return sentences.where(F.col("sentenceLength").between(lo, hi))


def filter_boilerplate(
    sentences: DataFrame, words=tx.STOP_WORDS, symbols=tx.STOP_SYMBOLS, column: str = "sentence"
) -> DataFrame:
    """Drop sentences holding a stop word or symbol as a case-sensitive substring."""
    return sentences.where(~tx.contains_any(F.col(column), tuple(words) + tuple(symbols)))


def filter_stop_terms(sentences: DataFrame, terms=tx.STOP_TERMS, column: str = "sentence") -> DataFrame:
    """Keep sentences none of whose lower-cased letter-and-digit tokens is a stop term."""
    return sentences.where(
        F.col(column).isNotNull() & ~tx.has_stop_term(tx.tokens(F.col(column)), terms)
    )


def first_pages(pages: DataFrame) -> DataFrame:
    """Rows of page 1; the predicate reaches the Parquet scan."""
    return pages.where(F.col("number") == 1)


def page_lookup(pages: DataFrame, name: str, number: int, name_col: str = "name") -> DataFrame:
    """The rows of one page of one document (name compared exactly)."""
    return pages.where((F.col(name_col) == F.lit(name)) & (F.col("number") == F.lit(number)))


def clean_pages(pages: DataFrame) -> DataFrame:
    """Every page row with its text cleaned the way sentences are."""
    return pages.select("name", "number", tx.clean_text("page").alias("cleaned"))


def split_page_sentences(pages: DataFrame) -> DataFrame:
    """One row per cleaned sentence of every page row, with index and UTF-16 length."""
    exploded = pages.select(
        "name", "number", F.posexplode(tx.split_sentences("page")).alias("sentenceIndex", "sentence")
    )
    return exploded.select(
        "name",
        "number",
        "sentenceIndex",
        tx.utf16_length("sentence").alias("sentenceLength"),
        "sentence",
    )


def ingest_documents(files: DataFrame, sep: str = "\n\n", abbreviations: tuple[str, ...] | Column = ()) -> DataFrame:
    """Turn a file listing into documents rows, one per path, without a shuffle.

    ``document`` is the pages joined by ``sep``, unaltered; ``sentences`` lists
    every page's cleaned sentences in page order. An unreadable file gives
    ``""`` and an empty list.
    """
    from palimpsest.sources.files import page_texts

    pages = page_texts("content")
    sentences = F.flatten(F.transform(pages, lambda p, i: tx.page_sentences((i + 1).cast("int"), p, abbreviations)))
    return files.select(
        tx.base_name("path").alias("fileName"),
        F.coalesce(F.array_join(pages, sep), F.lit("")).alias("document"),
        F.coalesce(sentences, F.array().cast(_SENTENCES_TYPE)).alias("sentences"),
    )


_SENTENCES_TYPE = "array<struct<pageNumber:int,sentenceIndex:int,sentenceLength:int,sentence:string>>"
