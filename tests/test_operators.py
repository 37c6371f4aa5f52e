"""Small operators checked on rows the tests build, odd rows included."""

from pyspark.sql import functions as F

from locations import data_dir
from palimpsest.functions import text as tx
from palimpsest.operators import linking, quality, reports
from palimpsest.sources.tables import read_table


def test_year_and_kind_counts_agree_with_the_one_pass_counts(spark):
    covers = spark.createDataFrame(
        [
            ("a", "Diplomsko delo, 2016"),
            ("b", "MAGISTRSKO delo 2019 in 2020"),
            ("c", "doktorska disertacija"),
            ("d", None),
            ("e", "brez oznake 120165"),
            ("a", "Diplomsko delo, 2016"),
        ],
        "path string, text string",
    )
    by_year = {r.year: r.number_of for r in reports.count_by_year(covers).collect()}
    by_kind = {r.kind: r.number_of for r in reports.count_by_kind(covers).collect()}
    assert by_year == {"2016": 3, "2019": 1, None: 2}
    assert by_kind == {"diplomsko-delo": 2, "magistrsko-delo": 1, "doktorska-disertacija": 1, None: 2}
    both = reports.cover_counts(covers).collect()
    assert {r.value: r.number_of for r in both if r.facet == "year"} == by_year
    assert {r.value: r.number_of for r in both if r.facet == "kind"} == by_kind


def test_preview_is_the_ordered_head(spark):
    pages = read_table(spark, data_dir("odd"), "thesis_pages")
    order = [F.col("name").asc_nulls_first(), F.col("number").asc_nulls_first()]
    head = [tuple(r) for r in reports.preview(pages.select("name", "number"), 5, order).collect()]
    everything = sorted(
        (tuple(r) for r in pages.select("name", "number").collect()),
        key=lambda t: tuple((x is not None, x) for x in t),
    )
    assert head == everything[:5]


def test_faculty_is_read_after_scheme_and_authority(spark):
    # Made-up paths and covers for the test.
    files = spark.createDataFrame(
        [
            ("/archive/fri/2015/a.pdf", "Diplomsko delo 2015"),
            ("file:/archive/fri/2016/b.pdf", "Diplomsko delo 2015"),
            ("s3a://bucket/archive/fri/c.pdf", "Diplomsko delo 2015"),
            ("hdfs://name:8020/archive/ef/d.pdf", "Magistrsko delo"),
        ],
        "path string, text string",
    )
    got = {(r.faculty, r.year, r.kind): r.files for r in reports.faculty_counts(files).collect()}
    assert got == {("fri", "2015", "dip"): 3, ("ef", None, "mag"): 1}


def sentences(spark, rows):
    """Made-up sentences ``(file, index, text)`` with their words as tokens."""
    table = [(name, 1, index, text, text.split()) for name, index, text in rows]
    return spark.createDataFrame(
        table, "fileName string, pageNumber int, sentenceIndex int, sentence string, tokens array<string>"
    )


def test_hits_of_a_sentence_in_many_files_are_cut_before_copies_meet(spark):
    names = [f"f{i:04d}" for i in range(2000)]
    rows = [(name, 0, "rdeča lisica teče") for name in names] + [("f0000", i, "rdeča lisica teče") for i in range(1, 9)]
    table = sentences(spark, rows).cache()
    got = {}
    for r in linking.best_links(table, table, k=4).collect():
        got.setdefault((r.fileName_a, r.sentenceIndex_a), []).append((r.fileName_b, r.sentenceIndex_b))
    places = sorted((name, index) for name, index, _ in rows)
    assert set(got) == set(places)
    for place, hits in got.items():
        assert sorted(hits) == [p for p in places if p[0] != place[0]][:4]
    targets = table.select(
        F.lit("text").alias("text_b"), *[F.col(c).alias(f"{c}_b") for c in linking.KEY]
    )
    assert linking._enough_targets(targets, "text_b", [], 4).count() == 8


def test_slack_finds_altered_copies_and_keeps_exact_scores(spark):
    rows = [("a", 0, "ena dva tri"), ("b", 0, "ena dva tri štiri"), ("c", 0, "ena in dva tri"), ("d", 0, "nič od tega")]
    table = sentences(spark, rows)
    exact = {(r.fileName_a, r.fileName_b): r.score for r in linking.best_links(table, table).collect()}
    near = {(r.fileName_a, r.fileName_b): r.score for r in linking.best_links(table, table, slop=1).collect()}
    assert set(exact) == {("a", "b")} and set(near) == {("a", "b"), ("a", "c")}
    assert near["a", "b"] == exact["a", "b"] and near["a", "c"] > 0


def test_abbreviations_do_not_end_sentences(spark):
    table = spark.createDataFrame([("Glej (npr. sliko). Prof. DR. Novak",), ("Lase kodr. Nato gre. Št. 5",), (None,)], "text string")
    split = [r[0] for r in table.select(tx.split_sentences("text", tx.ABBREVIATIONS)).collect()]
    assert split == [["Glej (npr. sliko).", "Prof.", "DR. Novak"], ["Lase kodr.", "Nato gre.", "Št. 5"], None]


def test_failed_pages_do_not_hold_back_good_ones(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 1, None), ("a", 2, "y"), ("a", 2, ""), ("a", 0, "z"), ("b", 1, "#getText error 7")]
    table = spark.createDataFrame(rows, "name string, number int, page string")
    got = {(r["name"], r.number, r.page): (r.copies, r.reason) for r in quality.validate_pages(table).collect()}
    assert got == {
        ("a", 1, "x"): (2, None), ("a", 1, None): (1, "failed"), ("a", 2, "y"): (1, "conflict"),
        ("a", 2, ""): (1, "conflict"), ("a", 0, "z"): (1, "bad number"), ("b", 1, "#getText error 7"): (1, "failed"),
    }
