"""Declared schemas of the archive's tables.

Every table is read with one of these schemas instead of letting Spark infer
one, so a renamed or retyped column fails at load time, not halfway through a
job.
"""

from __future__ import annotations

from pyspark.sql import types as T

FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

PAGES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("page", T.StringType()),
    ]
)

SENTENCE = T.StructType(
    [
        T.StructField("pageNumber", T.IntegerType()),
        T.StructField("sentenceIndex", T.IntegerType()),
        T.StructField("sentenceLength", T.IntegerType()),
        T.StructField("sentence", T.StringType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("fileName", T.StringType()),
        T.StructField("document", T.StringType()),
        T.StructField("sentences", T.ArrayType(SENTENCE)),
    ]
)

POINTS = T.StructType(
    [
        T.StructField("fileNameA", T.StringType()),
        T.StructField("fileNameB", T.StringType()),
        T.StructField("pageNumberA", T.IntegerType()),
        T.StructField("pageNumberB", T.IntegerType()),
        T.StructField("sentenceIndexA", T.IntegerType()),
        T.StructField("sentenceIndexB", T.IntegerType()),
        T.StructField("sentenceA", T.StringType()),
        T.StructField("sentenceB", T.StringType()),
        T.StructField("score", T.FloatType()),
    ]
)

LEXICON = T.StructType(
    [
        T.StructField("form", T.StringType()),
        T.StructField("lemma", T.StringType()),
    ]
)

SUFFIX_RULES = T.StructType(
    [
        T.StructField("suffix", T.StringType()),
        T.StructField("replacement", T.StringType()),
    ]
)

PAGE_ROW = T.StructType(
    [
        T.StructField("number", T.IntegerType()),
        T.StructField("page", T.StringType()),
    ]
)

TABLES = {
    "thesis_files": FILES,
    "thesis_pages": PAGES,
    "thesis_documents": DOCUMENTS,
    "thesis_covers": PAGES,
    "match_points": POINTS,
    "lemma_forms": LEXICON,
    "lemma_suffixes": SUFFIX_RULES,
}
