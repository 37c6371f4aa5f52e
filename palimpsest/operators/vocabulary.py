"""The archive's vocabulary: base forms for words the lexicon lacks, and keywords of theses.

Words are the lemmatiser's: maximal runs of three or more Unicode letters or
``_``. Everything here compares them in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palimpsest.operators.lemmas import WORD_PATTERN

#: Endings up to this length are shared by many words. Their joins are spread over ``SPREAD`` keys.
SHORT_ENDING = 4
SPREAD = 64


def words_of(text: Column | str) -> Column:
    """The lower-cased words of a text, repeats included; NULL gives NULL."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.lower)


def lower_lexicon(lexicon: DataFrame) -> DataFrame:
    """Distinct lower-cased ``(form, lemma)`` pairs."""
    return lexicon.select(F.lower("form").alias("form"), F.lower("lemma").alias("lemma")).distinct()


def with_endings(rows: DataFrame, word: str, shortest: Column, longest: Column) -> DataFrame:
    """Repeat each row for every ``ending`` of its word that has ``shortest`` to ``longest`` characters."""
    last = F.least(longest, F.char_length(word))
    sizes = F.when(shortest <= last, F.sequence(shortest, last))
    return rows.select("*", F.explode(sizes).alias("size")).withColumn("ending", F.expr(f"right({word}, size)")).drop("size")


def learn_endings(lexicon: DataFrame) -> DataFrame:
    """What most forms with an ending change to reach their lemma: ``(ending, cut, addition)``.

    A form becomes its lemma by cutting what follows their longest common
    beginning and adding the rest of the lemma. An ending learns from all forms
    that end in it and cut no more than it. Of equally frequent changes the one
    with the shorter cut counts, then the smaller addition.
    """
    pairs = lower_lexicon(lexicon)
    shared = F.expr(
        "coalesce(array_min(filter(sequence(1, greatest(char_length(form), char_length(lemma)) + 1), "
        "i -> i > least(char_length(form), char_length(lemma)) OR substring(form, i, 1) <> substring(lemma, i, 1))), 1) - 1"
    )
    changes = pairs.withColumn("shared", shared).select(
        "form",
        (F.char_length("form") - F.col("shared")).alias("cut"),
        F.expr("substring(lemma, shared + 1)").alias("addition"),
    )
    endings = with_endings(changes, "form", F.greatest(F.lit(1), "cut"), F.char_length("form"))
    counted = endings.groupBy("ending", "cut", "addition").count()
    best = F.min(F.struct((-F.col("count")).alias("rarity"), "cut", "addition")).alias("best")
    return counted.groupBy("ending").agg(best).select("ending", "best.cut", "best.addition")


def guess_lemmas(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``ending`` and ``lemma`` to rows with a distinct lower-cased ``word``.

    The word's longest known ending decides. Without one, ``ending`` is empty
    and the word is its own lemma.
    """
    rules = learn_endings(lexicon)
    # No known ending is longer than the longest form, so a run of letters of any length has few to look up.
    longest = lexicon.agg(F.coalesce(F.max(F.char_length(F.lower("form"))), F.lit(0))).scalar()
    short = F.char_length("ending") <= SHORT_ENDING
    part = F.when(short, F.pmod(F.hash("word"), F.lit(SPREAD))).otherwise(0)
    looked_up = with_endings(words.select("word"), "word", F.lit(1), longest).withColumn("part", part)
    parts = F.when(short, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    found = looked_up.join(rules.withColumn("part", F.explode(parts)), ["ending", "part"])
    rule = F.max(F.struct(F.char_length("ending").alias("size"), "ending", "cut", "addition")).alias("rule")
    guessed = words.join(found.groupBy("word").agg(rule), "word", "left")
    lemma = F.concat(F.expr("substring(word, 1, char_length(word) - rule.cut)"), F.col("rule.addition"))
    return guessed.select(
        *words.columns,
        F.coalesce("rule.ending", F.lit("")).alias("ending"),
        F.coalesce(lemma, F.col("word")).alias("lemma"),
    )


def extend_lexicon(pages: DataFrame, lexicon: DataFrame) -> DataFrame:
    """A lemma for every word of the pages that is no form of the lexicon, with its occurrences."""
    words = pages.select(F.explode(words_of("page")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    forms = lexicon.select(F.lower("form").alias("word")).distinct()
    return guess_lemmas(words.join(forms, "word", "left_anti"), lexicon).select("word", "ending", "lemma", "occurrences")


def lemma_counts(documents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """How many words of each thesis have each lemma: ``(fileName, lemma, count)``.

    A thesis is a file name with all its distinct texts. An ambiguous word
    counts under each of its lemmas, an unknown one under itself.
    """
    texts = documents.select("fileName", F.sha2("document", 256).alias("digest"), words_of("document").alias("words"))
    counted = texts.select("fileName", "digest", F.explode("words").alias("word")).groupBy("fileName", "digest", "word").count()
    # Repeated rows of one text are divided out, which needs no shuffle of whole texts.
    copies = texts.groupBy("fileName", "digest").agg(F.count(F.lit(1)).alias("copies"))
    once = counted.join(copies, ["fileName", "digest"]).select("fileName", "word", F.expr("count div copies").alias("count"))
    lemmas = lower_lexicon(lexicon).groupBy(F.col("form").alias("word")).agg(F.collect_set("lemma").alias("lemmas"))
    known = once.join(lemmas, "word", "left")
    lemma = F.explode(F.coalesce("lemmas", F.array("word"))).alias("lemma")
    return known.select("fileName", lemma, "count").groupBy("fileName", "lemma").agg(F.sum("count").alias("count"))


def document_keywords(documents: DataFrame, lexicon: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lemmas of each thesis with the greatest TF-IDF weight, ties going to the smaller lemma."""
    counts = lemma_counts(documents, lexicon)
    theses = documents.agg(F.count_distinct("fileName")).scalar()
    spread = counts.groupBy("lemma").agg(F.count(F.lit(1)).alias("theses"))
    weight = F.round(F.col("count") * F.log((theses + 1) / (F.col("theses") + 1)), 6)
    weighted = counts.join(spread, "lemma").select("fileName", "lemma", "count", weight.alias("weight"))
    order = F.expr("row_number() OVER (PARTITION BY fileName ORDER BY weight DESC, lemma)").alias("rank")
    return weighted.select("fileName", order, "lemma", "count", "weight").where(F.col("rank") <= k)
