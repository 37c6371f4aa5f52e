"""Lemmatisation with a lexicon table and suffix rules.

A word is a maximal run of three or more Unicode letters or ``_``; shorter
runs and every other character stay as they are. A word resolves, in this
order, to the lemma of its exact form in the lexicon, the lemma of its
lower-cased form, the word with its longest matching suffix rule applied
(case-sensitive, suffix shorter than the word), or itself.

Resolution works on the *distinct* words of the whole input, as joins against
the lexicon and the rules, and pages are then rewritten in place. No
dictionary is loaded into Python and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_PATTERN = r"[\p{L}_]+|[^\p{L}_]+"
WORD_PATTERN = r"[\p{L}_]{3,}"


def _suffix_lemmas(words: DataFrame, rules: DataFrame) -> DataFrame:
    """``(word, lemma)`` from the longest matching suffix rule(s) of each word."""
    proper = F.expr("transform(sequence(2, length(word)), i -> substring(word, i))")
    suffixes = words.where(F.length("word") >= 2).select("word", F.explode(proper).alias("suffix"))
    rules = rules.select("suffix", "replacement").distinct()
    longest = suffixes.join(rules, "suffix").groupBy("word").agg(F.max(F.length("suffix")).alias("_n"))
    best = longest.withColumn("suffix", F.right("word", F.col("_n"))).join(rules, "suffix")
    lemma = F.concat(F.expr("substring(word, 1, length(word) - _n)"), F.col("replacement"))
    return best.select("word", lemma.alias("lemma"))


def resolve_words(words: DataFrame, lexicon: DataFrame, rules: DataFrame) -> DataFrame:
    """Every lemma of every distinct word: ``(word, lemma)``, possibly several per word.

    All words pass one chain of left joins, in which a later source is asked only for words that no earlier one has.
    """
    words = words.select("word").distinct()
    lex = lexicon.select("form", "lemma").distinct()
    no_exact, no_lower = F.col("exact.form").isNull(), F.col("lower.form").isNull()
    found = (
        words.alias("w")
        .join(lex.alias("exact"), F.col("w.word") == F.col("exact.form"), "left")
        .join(lex.alias("lower"), (F.lower("w.word") == F.col("lower.form")) & no_exact, "left")
        .join(_suffix_lemmas(words, rules).alias("rule"), (F.col("w.word") == F.col("rule.word")) & no_exact & no_lower, "left")
    )
    lemma = (
        F.when(~no_exact, F.col("exact.lemma"))
        .when(~no_lower, F.col("lower.lemma"))
        .when(F.col("rule.word").isNotNull(), F.col("rule.lemma"))
        .otherwise(F.col("w.word"))
    )
    return found.select("w.word", lemma.alias("lemma")).distinct()


def resolve_one(words: DataFrame, lexicon: DataFrame, rules: DataFrame) -> DataFrame:
    """One lemma per distinct word; among several, the smallest, the same everywhere."""
    return resolve_words(words, lexicon, rules).groupBy("word").agg(F.min("lemma").alias("lemma"))


def lemmatize(df: DataFrame, column: str, lexicon: DataFrame, rules: DataFrame, output: str = "lemmatized") -> DataFrame:
    """Add ``output``: ``column`` with every word replaced by its lemma.

    Each distinct word is resolved once. Every distinct text sends its words to
    be resolved; they come back as one map of the words that change, and the
    text is rewritten in its own row. NULL gives NULL.
    """
    text = F.col(column)
    rows = df.drop(output).withColumn("_digest", F.unhex(F.sha2(text, 256)))
    # Repeated texts go before words are taken: a text is far smaller than a row for each of its words.
    texts = rows.select("_digest", text.alias("text")).where(F.col("_digest").isNotNull()).distinct()
    found = F.array_distinct(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
    words = texts.select("_digest", found.alias("words")).select("_digest", F.explode_outer("words").alias("word"))
    # Every word stands once among the lemmas, so these are held in memory and the texts' words stream past, unsorted.
    lemmas = resolve_one(words, lexicon, rules).where(F.col("word") != F.col("lemma"))
    changed = words.join(lemmas.hint("shuffle_hash"), "word")
    maps = changed.groupBy("_digest").agg(F.map_from_entries(F.collect_list(F.struct("word", "lemma"))).alias("_lemmas"))
    pieces = F.regexp_extract_all(text, F.lit(PIECE_PATTERN), 0)
    rewritten = F.array_join(F.transform(pieces, lambda p: F.coalesce(F.try_element_at("_lemmas", p), p)), "")
    return rows.join(maps, "_digest", "left").withColumn(output, rewritten).drop("_digest", "_lemmas")


def lemma_frequencies(pages: DataFrame, lexicon: DataFrame, rules: DataFrame) -> DataFrame:
    """Word occurrences and distinct documents per lemma; ambiguous words count under each lemma."""
    words = pages.select("name", F.explode(F.regexp_extract_all("page", F.lit(WORD_PATTERN), 0)).alias("word"))
    per_doc = words.groupBy("name", "word").agg(F.count(F.lit(1)).alias("n"))
    lemmas = resolve_words(per_doc.select("word"), lexicon, rules)
    joined = per_doc.join(lemmas, "word")
    return joined.groupBy("lemma").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count_distinct("name").alias("documents")
    )
