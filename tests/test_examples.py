"""Worked examples for the text functions, filters, joins and top-k rules, and plan checks."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F
from palimpsest.functions import text as tx
from palimpsest.operators import corpus, lemmas, linking, reports

SENTENCES = "array<struct<pageNumber:int, sentenceIndex:int, sentenceLength:int, sentence:string>>"


def u16(text: str) -> int:
    return len(text.encode("utf-16-be", "surrogatepass")) // 2


def documents(spark, docs: list[tuple[str, list[str]]]):
    """A documents table: each file's sentences on page 1, indexed in order."""
    rows = [(name, " ".join(ss), [(1, i, u16(s), s) for i, s in enumerate(ss)]) for name, ss in docs]
    return spark.createDataFrame(rows, f"fileName string, document string, sentences {SENTENCES}")


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "x string").select(expr(F.col("x")).alias("y")).first().y


def test_cleaning_and_splitting(spark):
    messy = "    To je          Demo.  \n Tudi to   \n\ndemo."
    assert one(spark, tx.clean_text, messy) == "To je Demo. Tudi to demo."
    assert one(spark, lambda c: tx.clean_text(tx.clean_text(c)), messy) == "To je Demo. Tudi to demo."
    assert one(spark, tx.split_sentences, "Danes je lep dan. Tole je test") == ["Danes je lep dan.", "Tole je test"]


def test_match_position_examples(spark):
    df = spark.createDataFrame([("Tomorrow is nice DAY.", "(?i)(day)"), ("Today is nice day", "monday")], "t string, p string")
    got = [r.pos for r in df.select(
        F.when(F.col("p") == "monday", tx.match_position("t", "monday")).otherwise(tx.match_position("t", "(?i)(day)")).alias("pos")
    ).collect()]
    assert got == [17, -1]


@pytest.mark.parametrize(
    "a,b,expected",
    [
        ("jones", "johnson", 2 / 3),
        ("night", "nacht", 0.6),
        ("aab", "abb", 2 / 3),
        ("aab", "aab", 1.0),
        ("listen", "silent", 1.0),
        ("Ab", "ab", 0.5),
        ("To je stavek", "", 0.0),
        ("", "", 0.0),
    ],
)
def test_dice_examples(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    assert df.select(tx.dice_similarity("a", "b").alias("d")).first().d == pytest.approx(expected)


def cover_pages(spark):
    return spark.createDataFrame(
        [
            ("a.pdf", 1, "DIPLOMSKO DELO 2014"),
            ("a.pdf", 2, "Doktorska 2001"),
            ("b.pdf", 1, "Magistrsko delo po diplomi, 2014, 2015"),
            ("c.pdf", 1, "Magistrska naloga 120165"),
            ("d.pdf", 1, "Doktorska disertacija 1999"),
            ("e.pdf", 1, "Poročilo 2016"),
        ],
        "name string, number int, page string",
    )


def test_year_and_kind_report(spark):
    pages = cover_pages(spark)
    assert reports.count_first_pages(pages).first().number_of_pages == 5
    report = [tuple(r) for r in reports.order_report(reports.count_by_year_kind(pages)).collect()]
    assert report == [("2016", "misc", 1), ("2016", "mag", 1), ("2014", "dip", 2), (None, "dok", 1)]
    covers = {r.name: (r.year, r.kind) for r in reports.cover_metadata(pages).collect()}
    assert covers["e.pdf"] == ("2016", None)
    assert covers["c.pdf"] == ("2016", "magistrsko-delo")


def sentence_rows(spark, rows):
    return spark.createDataFrame(
        rows, "fileName string, pageNumber int, sentenceIndex int, sentenceLength int, sentence string"
    )


def test_sentence_filters(spark):
    by_length = sentence_rows(spark, [("f", 1, i, n, "x" * n) for i, n in enumerate([50, 51, 99, 100, 400, 401])])
    assert sorted(r.sentenceLength for r in corpus.filter_longer_than(by_length, 50).collect()) == [51, 99, 100, 400, 401]
    assert sorted(r.sentenceLength for r in corpus.filter_length_between(by_length, 100, 400).collect()) == [100, 400]
    texts = ["an abstraction", "a --- b", "wait....", "wait...", "Univerza v Mariboru"]
    plain = sentence_rows(spark, [("f", 1, i, u16(t), t) for i, t in enumerate(texts)])
    assert [r.sentence for r in corpus.filter_boilerplate(plain).orderBy("sentenceIndex").collect()] == [
        "wait...",
        "Univerza v Mariboru",
    ]
    terms = sentence_rows(spark, [("f", 1, 0, 14, "an abstraction"), ("f", 1, 1, 19, "Univerza v Mariboru")])
    assert [r.sentence for r in corpus.filter_stop_terms(terms).collect()] == ["an abstraction"]


def links(spark, docs, slop=None):
    s = linking.searchable_sentences(documents(spark, docs), lo=0, hi=1_000_000)
    probes, targets = linking.probes_of(s), linking.targets_of(s)
    found = linking.link_phrases(probes, targets) if slop is None else linking.link_phrases_near(probes, targets, slop)
    return sorted((r.fileName_a, r.fileName_b) for r in found.collect())


def test_phrase_link_examples(spark):
    assert links(spark, [("a", ["Red fox runs."]), ("b", ["The red fox, runs home."])]) == [("a", "b")]
    assert links(spark, [("a", ["red fox runs"]), ("b", ["bred fox runs"])]) == []
    assert links(spark, [("a", ["red fox runs", "red fox runs"])]) == []
    assert links(spark, [("a", ["(1+1):2"]), ("b", ["1 1 2"])]) == [("a", "b"), ("b", "a")]


def test_slop_examples(spark):
    insertion = [("a", ["red fox runs"]), ("b", ["red fox often runs"])]
    assert links(spark, insertion, 0) == []
    assert links(spark, insertion, 1) == [("a", "b")]
    swap = [("a", ["red fox"]), ("b", ["fox red"])]
    assert links(spark, swap, 1) == []
    assert links(spark, swap, 2) == [("a", "b"), ("b", "a")]


def test_top_four_then_best_per_file(spark):
    text = "Ista poved se ponovi."
    docs = documents(spark, [("q", [text]), ("a", [text, text, text]), ("b", [text]), ("c", [text])])
    s = linking.searchable_sentences(docs, lo=0, hi=1_000_000)
    best = linking.best_hit_per_file(linking.top_hits(linking.score_links(linking.probes_of(s), linking.targets_of(s)), 4))
    assert sorted(r.fileName_b for r in best.where(F.col("fileName_a") == "q").collect()) == ["a", "b"]


def test_lemma_example(spark):
    text = spark.createDataFrame([("Bilo je 12 dni, igrali smo.",)], "t string")
    lexicon = spark.createDataFrame([("smo", "biti"), ("bilo", "biti"), ("je", "biti"), ("dni", "dan")], "form string, lemma string")
    rules = spark.createDataFrame([("ali", "ati")], "suffix string, replacement string")
    assert lemmas.lemmatize(text, "t", lexicon, rules).first().lemmatized == "biti je 12 dan, igrati biti."


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()
