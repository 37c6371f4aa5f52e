"""Abbreviations that an archive uses, learned from how its texts go on after them.

After the end of a sentence the next word begins with a capital letter. A word whose
dot is mostly followed by a small letter is therefore an abbreviation or an ordinal
number, and its dot ends no sentence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.functions import text as tx
from palimpsest.operators import corpus
from palimpsest.sources.files import page_texts

WORD = r"([\p{L}\p{N}]+)"
#: A word with its dot in the middle of a sentence, and before any space.
WITHIN_SENTENCE = WORD + r"\. (?=\p{Ll})"
BEFORE_SPACE = WORD + r"\. "


def learn_abbreviations(files: DataFrame) -> DataFrame:
    """``word, occurrences, within``: lower-cased words of which more than half go on with a dot, a space and a small letter.

    All pages of all readable files count. ``within`` is the number of such places.
    """
    page = files.select(F.explode(page_texts("content")).alias("page")).select(tx.clean_text("page").alias("page"))
    places = F.concat(
        F.transform(F.regexp_extract_all("page", F.lit(WORD), 1), lambda w: F.struct(w.alias("word"), F.lit(0).alias("within"))),
        F.transform(F.regexp_extract_all("page", F.lit(WITHIN_SENTENCE), 1), lambda w: F.struct(w.alias("word"), F.lit(1).alias("within"))),
    )
    counted = page.select(F.inline(places)).groupBy(F.lower("word").alias("word")).agg(
        F.sum(1 - F.col("within")).alias("occurrences"), F.sum("within").alias("within")
    )
    return counted.where(2 * F.col("within") > F.col("occurrences"))


def ingest_with_learned(files: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Documents rows of a file listing, with no sentence ending after a word that ``abbreviations`` lists.

    The list grows with the archive, so it isn't sent to the files. Each file's own
    words before a dot and a space look themselves up, and only those found go back to it.
    """
    words = F.flatten(F.transform(page_texts("content"), lambda p: F.regexp_extract_all(tx.clean_text(p), F.lit(BEFORE_SPACE), 1)))
    asked = files.select("path", F.explode(F.array_distinct(words)).alias("written")).withColumn("word", F.lower("written"))
    known = asked.join(abbreviations.select("word"), "word")
    own = known.groupBy("path").agg(F.collect_set(F.concat("written", F.lit("."))).alias("_abbreviations"))
    joined = files.join(own, "path", "left")
    return corpus.ingest_documents(joined, abbreviations=F.coalesce("_abbreviations", F.array().cast("array<string>")))
