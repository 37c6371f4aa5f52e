"""Audits of the archive's tables: extraction errors, duplicates and rule checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from palimpsest.functions import text as tx
from palimpsest.operators.graph import NO_TARGET, POINT_COLUMNS

ERROR_PAGE = r"\A#getText error [0-9]+\z"


def extraction_errors(pages: DataFrame) -> DataFrame:
    """Per document of the page table: failed, missing, empty and repeated pages."""
    return pages.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("number").alias("distinct_numbers"),
        F.count(F.when(F.col("page").isNull(), 1)).alias("null_pages"),
        F.count(F.when(F.col("page") == "", 1)).alias("empty_pages"),
        F.count(F.when(F.col("page").rlike(ERROR_PAGE), 1)).alias("error_pages"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct("number", "page"))).alias("repeated_rows"),
        F.coalesce(F.max(F.col("number") == 1), F.lit(False)).alias("has_cover"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )


def content_key(content: Column | str = "content") -> Column:
    """A compact key for byte-identical contents: byte count and SHA-256.

    Grouping on the key instead of the bytes keeps file contents out of the
    shuffle; two different contents share it only on a SHA-256 collision.
    """
    c = F.col(content) if isinstance(content, str) else content
    return F.concat_ws(":", F.octet_length(c).cast("string"), F.sha2(c, 256))


def exact_duplicate_files(files: DataFrame) -> DataFrame:
    """Every path whose non-empty content equals another path's, with its group.

    Group sizes and smallest paths are partially aggregated and joined back,
    so a content shared by a large share of all files never gathers its rows
    in one task.
    """
    keyed = files.where(F.octet_length("content") > 0).select("path", content_key().alias("key"))
    groups = keyed.groupBy("key").agg(F.min("path").alias("group_path"), F.count(F.lit(1)).alias("copies"))
    dup = groups.where(F.col("copies") >= 2)
    return keyed.join(dup, "key").select("path", "group_path", "copies")


def duplicate_file_names(files: DataFrame) -> DataFrame:
    """Base names carried by two or more paths, with the paths and their distinct contents."""
    named = files.select("path", tx.base_name("path").alias("fileName"), content_key().alias("key"))
    counts = named.groupBy("fileName").agg(F.count(F.lit(1)).alias("n_paths")).where(F.col("n_paths") >= 2)
    dup = named.join(counts, "fileName", "left_semi")
    return dup.groupBy("fileName").agg(
        F.array_sort(F.collect_list("path")).alias("paths"),
        F.count(F.lit(1)).alias("n_paths"),
        F.count_distinct("key").alias("distinct_contents"),
    )


def validate_points(points: DataFrame) -> DataFrame:
    """Every point with a ``reason`` to hold it back, or NULL when it is fit for export.

    Reasons, first match wins: ``missing target``, ``self link``, ``repeat``
    (every copy of an identical row but one).
    """
    missing = (
        F.col("fileNameB").isNull()
        | (F.col("fileNameB") == NO_TARGET)
        | (F.col("pageNumberB") < 1)
        | (F.col("sentenceIndexB") < 0)
    )
    copy_no = F.row_number().over(Window.partitionBy(*POINT_COLUMNS).orderBy(F.lit(1)))
    reason = (
        F.when(F.coalesce(missing, F.lit(False)), "missing target")
        .when(F.col("fileNameA") == F.col("fileNameB"), "self link")
        .when(F.col("_copy") > 1, "repeat")
    )
    return points.withColumn("_copy", copy_no).select(*POINT_COLUMNS, reason.alias("reason"))


def _bad_length(sentences: Column) -> Column:
    def bad(s: Column) -> Column:
        any_null = (
            s.isNull()
            | s["pageNumber"].isNull()
            | s["sentenceIndex"].isNull()
            | s["sentenceLength"].isNull()
            | s["sentence"].isNull()
        )
        return any_null | (s["sentenceLength"] != tx.utf16_length(s["sentence"]))

    return F.size(F.filter(sentences, lambda s: F.coalesce(bad(s), F.lit(True))))


def _bad_index(sentences: Column) -> Column:
    def page_bad(p: Column) -> Column:
        idx = F.transform(
            F.filter(sentences, lambda s: s["pageNumber"].eqNullSafe(p)), lambda s: s["sentenceIndex"]
        )
        expected = F.transform(idx, lambda _, i: i)
        return ~F.coalesce(idx == expected, F.lit(False))

    pages = F.array_distinct(F.transform(sentences, lambda s: s["pageNumber"]))
    return F.size(F.filter(pages, page_bad))


def _bad_page(sentences: Column) -> Column:
    start = F.struct(F.lit(None).cast("int").alias("mx"), F.lit(0).alias("n"))

    def step(acc: Column, s: Column) -> Column:
        p = s["pageNumber"]
        bad = F.coalesce((p < 1) | (p < acc["mx"]), F.lit(False))
        return F.struct(
            F.coalesce(F.greatest(acc["mx"], p), acc["mx"]).alias("mx"),
            (acc["n"] + F.when(bad, 1).otherwise(0)).alias("n"),
        )

    return F.aggregate(sentences, start, step)["n"]


def _unclean(sentences: Column) -> Column:
    pattern = r"\A[\x00-\x20]|[\x00-\x20]\z|  |\n"

    def bad(s: Column) -> Column:
        t = s["sentence"]
        return F.coalesce((t == "") | t.rlike(pattern), F.lit(False))

    return F.size(F.filter(sentences, bad))


def validate_documents(documents: DataFrame) -> DataFrame:
    """Rule counts per documents row and whether the row is valid.

    ``bad_length``: sentences whose length is not their UTF-16 length, or with
    a NULL field. ``bad_index``: pages whose indexes in list order are not
    0, 1, 2, ... ``bad_page``: sentences with a page below 1 or after a larger
    page. ``unclean``: sentences that are empty, padded, or hold two spaces or
    an LF. All checks are expressions over the row's own list: no shuffle.
    """
    s = F.coalesce(F.col("sentences"), F.array())
    return documents.select(
        "fileName",
        "document",
        "sentences",
        F.size(s).cast("int").alias("n_sentences"),
        _bad_length(s).cast("int").alias("bad_length"),
        _bad_index(s).cast("int").alias("bad_index"),
        _bad_page(s).cast("int").alias("bad_page"),
        _unclean(s).cast("int").alias("unclean"),
    ).withColumn(
        "valid",
        (F.col("bad_length") == 0) & (F.col("bad_index") == 0) & (F.col("bad_page") == 0) & (F.col("unclean") == 0),
    )


VALIDATION_COLUMNS = ["fileName", "n_sentences", "bad_length", "bad_index", "bad_page", "unclean", "valid"]


def validate_pages(pages: DataFrame) -> DataFrame:
    """Distinct pages with their number of copies and the reason why a page must not be used, if any.

    ``bad number``: below 1. ``failed``: no text, or the extractor's error
    message. ``conflict``: another text that did not fail has the same name
    and number. A failed page never holds a good one back.
    """
    distinct = pages.groupBy("name", "number", "page").agg(F.count(F.lit(1)).alias("copies"))
    failed = F.col("page").isNull() | F.col("page").rlike(r"\A#getText error [0-9]+\z")
    good = distinct.where(~failed).groupBy("name", "number").agg(F.count(F.lit(1)).alias("_texts"))
    reason = F.when(F.col("number") < 1, "bad number").when(failed, "failed").when(F.col("_texts") > 1, "conflict")
    return distinct.join(good, ["name", "number"], "left").select("name", "number", "page", "copies", reason.alias("reason"))
