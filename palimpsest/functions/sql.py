"""The project's scalar functions, callable by name from Spark SQL.

``matchOf``, ``yearOf``, ``noStopWords`` and ``stringSimilarity`` are SQL
functions whose bodies are plain Spark SQL expressions, so the optimizer sees
through them and they run in the JVM. ``lemmatize`` needs the lexicon; it is
an Arrow-batched pandas UDF over a broadcast lexicon, allowed only when the
lexicon is small enough to ship to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palimpsest.functions import text as tx

# Largest lexicon plus rule table that the scalar lemmatize function broadcasts.
MAX_BROADCAST_LEXICON_ROWS = 2_000_000


def _sql_literal(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _stop_pattern() -> str:
    return "|".join(r"\Q" + n + r"\E" for n in tx.STOP_WORDS + tx.STOP_SYMBOLS)


def function_definitions() -> dict[str, str]:
    """``CREATE TEMPORARY FUNCTION`` statements of the expression-bodied functions."""
    stop = _sql_literal(_stop_pattern())
    units = "regexp_extract_all(hex(encode({t}, 'UTF-16BE')), '(.{{4}})', 1)"
    tags = (
        "transform(array(array_sort(" + units + ")), o -> transform(o, (u, i) -> "
        "concat(u, ':', cast(i + 1 - array_position(o, u) AS STRING))))[0]"
    )
    u16 = "CAST(octet_length(encode({t}, 'UTF-16BE')) / 2 AS INT)"
    dice = (
        "CASE WHEN {la} = 0 OR {lb} = 0 THEN 0.0D ELSE "
        "2.0D * size(array_intersect({ta}, {tb})) / ({la} + {lb}) END"
    ).format(la=u16.format(t="a"), lb=u16.format(t="b"), ta=tags.format(t="a"), tb=tags.format(t="b"))
    return {
        "matchOf": "CREATE OR REPLACE TEMPORARY FUNCTION matchOf(text STRING, pattern STRING) "
        "RETURNS INT RETURN regexp_instr(text, pattern) - 1",
        "yearOf": "CREATE OR REPLACE TEMPORARY FUNCTION yearOf(text STRING) "
        f"RETURNS STRING RETURN regexp_substr(text, {_sql_literal(tx.YEAR_PATTERN)})",
        "noStopWords": "CREATE OR REPLACE TEMPORARY FUNCTION noStopWords(text STRING) "
        f"RETURNS BOOLEAN RETURN NOT regexp_like(text, {stop})",
        "stringSimilarity": "CREATE OR REPLACE TEMPORARY FUNCTION stringSimilarity(a STRING, b STRING) "
        f"RETURNS DOUBLE RETURN {dice}",
    }


def _lemma_udf(spark: SparkSession, lexicon: DataFrame, rules: DataFrame):
    import re

    import pandas as pd

    n = lexicon.count() + rules.count()
    if n > MAX_BROADCAST_LEXICON_ROWS:
        raise ValueError(
            f"lexicon of {n} rows is too large for the scalar lemmatize function; "
            "use palimpsest.operators.lemmas.lemmatize, which joins instead"
        )
    forms: dict[str, str] = {}
    for row in lexicon.groupBy("form").agg(F.min("lemma").alias("lemma")).toLocalIterator():
        forms[row["form"]] = row["lemma"]
    suffixes: dict[str, str] = {}
    for row in rules.groupBy("suffix").agg(F.min("replacement").alias("replacement")).toLocalIterator():
        suffixes[row["suffix"]] = row["replacement"]
    shared = spark.sparkContext.broadcast((forms, suffixes))

    def one(w: str, fs, sx) -> str:
        if w in fs:
            return fs[w]
        lw = w.lower()
        if lw in fs:
            return fs[lw]
        for cut in range(1, len(w)):
            suffix = w[cut:]
            if suffix in sx:
                return w[:cut] + sx[suffix]
        return w

    # Runs of Unicode letters or underscores, as in the DataFrame lemmatiser.
    import regex

    letters = regex.compile(r"[\p{L}_]+")

    def lemmatize(texts):
        fs, sx = shared.value

        def rewrite(t):
            if t is None:
                return None
            return letters.sub(lambda m: one(m.group(0), fs, sx) if len(m.group(0)) >= 3 else m.group(0), t)

        return texts.map(rewrite)

    lemmatize.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(lemmatize, T.StringType())


def register_functions(spark: SparkSession, lexicon: DataFrame | None = None, rules: DataFrame | None = None) -> list[str]:
    """Register ``matchOf``, ``yearOf``, ``noStopWords``, ``stringSimilarity`` and, given a lexicon, ``lemmatize``."""
    names = []
    for name, statement in function_definitions().items():
        spark.sql(statement)
        names.append(name)
    if lexicon is not None:
        if rules is None:
            rules = spark.createDataFrame([], "suffix string, replacement string")
        spark.udf.register("lemmatize", _lemma_udf(spark, lexicon, rules))
        names.append("lemmatize")
    return names


def register_views(**frames: DataFrame) -> list[str]:
    """Expose frames to ad-hoc SQL under the given names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return list(frames)
