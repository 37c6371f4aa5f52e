"""How much the phrase search posts and how often it searches, next to what it must still find."""

import random
import re

from palimpsest.operators import linking

# Made-up words; every text below is drawn from them.
WORDS = [f"w{i}" for i in range(300)]


def sentences(spark, texts):
    rows = [(f"{i:03}.pdf", 1, i, " ".join(tokens), tokens) for i, tokens in enumerate(texts)]
    return spark.createDataFrame(rows, "fileName string, pageNumber int, sentenceIndex int, sentence string, tokens array<string>")


def optimized(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_few_trigrams_are_posted_and_every_run_is_found(spark):
    rng = random.Random(3)
    texts = [rng.choices(WORDS, k=40) for _ in range(30)]
    runs = [text[start : start + 8 + i % 9] for i, text in enumerate(texts) for start in (0, 11, 40 - 8 - i % 9)]
    probes, targets = sentences(spark, runs), sentences(spark, texts)
    found = {(r.text_a, r.text_b) for r in linking.text_links(probes, targets).collect()}
    assert found == {(" ".join(run), " ".join(texts[i // 3])) for i, run in enumerate(runs)}
    posted = linking._postings(linking._with_tokens(linking._texts(targets, "b"), "b"), linking.F.lit(8)).count()
    assert posted < 30 * 38 / 2, "less than half of all trigrams"


def test_one_word_put_in_anywhere_is_found_by_the_halves(spark):
    rng = random.Random(4)
    for length in (1, 2, 3, 5, 12):
        run = rng.sample(WORDS, length)
        texts = [["before", *run[:at], "new", *run[at:], "after"] for at in range(length + 1)]
        probes, targets = sentences(spark, [run]), sentences(spark, texts)
        found = {r.text_b for r in linking.text_links_near(probes, targets, 1).collect()}
        assert found == {" ".join(text) for text in texts}


def test_links_are_counted_by_year_in_one_search(spark):
    same = sentences(spark, [WORDS[:12]] * 3)
    years = spark.createDataFrame([("000.pdf", "2001"), ("001.pdf", "2002")], "name string, year string")
    counted = linking.links_by_year(same, same, years)
    pairs = [("2001", "2002"), ("2001", None), ("2002", "2001"), ("2002", None), (None, "2001"), (None, "2002")]
    assert {(r.year_a, r.year_b): r.links for r in counted.collect()} == dict.fromkeys(pairs, 1)
    assert optimized(counted).count("Contains(") == 1


def test_links_to_younger_documents_are_dropped_where_they_are_made(spark):
    same = sentences(spark, [WORDS[:12]] * 3)
    years = spark.createDataFrame([("000.pdf", "2001"), ("001.pdf", "2002"), ("002.pdf", None)], "name string, year string")
    sources = linking.likely_sources(same, same, years)
    assert [tuple(r) for r in sources.collect()] == [("001.pdf", "000.pdf", "2002", "2001", 1)]
    compared = re.findall(r"Join Inner.*source_year#\d+ < year#\d+", optimized(sources))
    assert len(compared) == 2, "once for sentences found elsewhere and once for those that hold others"


def test_no_use_of_the_texts_filters_them_in_its_own_way(spark):
    same = sentences(spark, [WORDS[:12]] * 3)
    for find in (linking.score_links, linking.best_links):
        filters = re.findall(r"Filter .*", optimized(find(same, same)))
        assert filters and not [f for f in filters if "size(" in f], "else every use shuffles the texts anew"


def test_sentences_without_words_or_file_names_link_nothing(spark):
    texts = [WORDS[:12], WORDS[:12], [], []]
    named = sentences(spark, texts)
    unnamed = named.where("sentenceIndex < 2").selectExpr("CAST(NULL AS STRING) AS fileName", "* EXCEPT (fileName)")
    both = named.unionByName(unnamed)
    links = linking.score_links(both, both).collect()
    assert {(r.fileName_a, r.fileName_b) for r in links} == {("000.pdf", "001.pdf"), ("001.pdf", "000.pdf")}
