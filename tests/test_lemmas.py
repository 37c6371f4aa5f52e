"""The lemmatiser and lemma counts against a dictionary-based Python version."""

import re
from collections import Counter, defaultdict

import pytest
import regex

from compare import duck
from locations import data_dir
from palimpsest.functions.sql import register_functions
from palimpsest.operators import lemmas
from palimpsest.plans import pages

WORD = regex.compile(r"[\p{L}_]{3,}")
PIECE = regex.compile(r"[\p{L}_]+|[^\p{L}_]+")


class Lexicon:
    def __init__(self, tables: str):
        con = duck(tables)
        self.forms = defaultdict(set)
        for form, lemma in con.execute("SELECT form, lemma FROM lemma_forms").fetchall():
            self.forms[form].add(lemma)
        self.rules = defaultdict(set)
        for suffix, replacement in con.execute("SELECT suffix, replacement FROM lemma_suffixes").fetchall():
            self.rules[suffix].add(replacement)

    def lemmas(self, word: str) -> set[str]:
        if word in self.forms:
            return self.forms[word]
        if word.lower() in self.forms:
            return self.forms[word.lower()]
        for cut in range(1, len(word)):
            suffix = word[cut:]
            if suffix in self.rules:
                return {word[:cut] + r for r in self.rules[suffix]}
        return {word}


def page_rows(tables: str):
    return duck(tables).execute("SELECT name, number, page FROM thesis_pages").fetchall()


def rewrites_to(page: str, out: str, lexicon: Lexicon, chosen: dict) -> bool:
    """Whether ``out`` is ``page`` with each word swapped for one of its lemmas (depth-first search)."""
    pieces = PIECE.findall(page)

    def options(piece: str) -> list[str]:
        if WORD.fullmatch(piece):
            return sorted(lexicon.lemmas(piece), key=len, reverse=True)
        return [piece]

    # Each frame: piece index, output offset, options of that piece not yet tried.
    stack = [(0, 0, options(pieces[0]) if pieces else [])]
    path = []
    while stack:
        i, at, todo = stack[-1]
        if i == len(pieces):
            if at == len(out):
                for piece, option in path:
                    if WORD.fullmatch(piece):
                        chosen[piece].add(option)
                return True
            stack.pop()
            if path:
                path.pop()
            continue
        if not todo:
            stack.pop()
            if path:
                path.pop()
            continue
        option = todo.pop(0)
        if out.startswith(option, at):
            path.append((pieces[i], option))
            nxt = i + 1
            stack.append((nxt, at + len(option), options(pieces[nxt]) if nxt < len(pieces) else []))
    return False


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lemmatize_pages(spark, scale):
    tables = data_dir(scale)
    lexicon = Lexicon(tables)
    got = pages.lemmatize_pages(spark, tables).collect()
    assert Counter((r.name, r.number) for r in got) == Counter((n, k) for n, k, _ in page_rows(tables))
    by_key = defaultdict(list)
    for name, number, page in page_rows(tables):
        by_key[(name, number)].append(page)
    chosen = defaultdict(set)
    for r in got:
        candidates = by_key[(r.name, r.number)]
        if r.lemmatized is None:
            assert None in candidates
            continue
        assert any(p is not None and rewrites_to(p, r.lemmatized, lexicon, chosen) for p in candidates)
    assert all(len(v) == 1 for v in chosen.values()), "a word takes the same lemma everywhere"


def test_lemmatize_page_is_one_page_of_the_table(spark):
    tables = data_dir("sf0.001")
    name, number, _ = sorted(page_rows(tables), key=lambda r: (r[0], r[1]))[0]
    one = pages.lemmatize_page(spark, tables, name, number).collect()
    assert one and all((r.name, r.number) == (name, number) for r in one)
    full = {(r.name, r.number, r.lemmatized) for r in pages.lemmatize_pages(spark, tables).collect()}
    assert {(r.name, r.number, r.lemmatized) for r in one} <= full


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lemma_frequencies(spark, scale):
    tables = data_dir(scale)
    lexicon = Lexicon(tables)
    occurrences = Counter()
    documents = defaultdict(set)
    for name, _, page in page_rows(tables):
        if page is None:
            continue
        for word in WORD.findall(page):
            for lemma in lexicon.lemmas(word):
                occurrences[lemma] += 1
                documents[lemma].add(name)
    got = {r.lemma: (r.occurrences, r.documents) for r in pages.lemma_frequencies(spark, tables).collect()}
    assert got == {k: (v, len(documents[k])) for k, v in occurrences.items()}


def test_lemmatize_laws(spark):
    # Made-up words and rules for the test.
    df = spark.createDataFrame(
        [(1, "Hiše in psi so tu; hišah ab_c!"), (2, None), (3, ""), (4, "ab cd")], "id int, text string"
    )
    lexicon = spark.createDataFrame([("hiše", "hiša"), ("psi", "pes")], "form string, lemma string")
    rules = spark.createDataFrame([("ah", "a"), ("h", "x")], "suffix string, replacement string")
    got = {r.id: r.lemmatized for r in lemmas.lemmatize(df, "text", lexicon, rules).collect()}
    assert got == {1: "hiša in pes so tu; hiša ab_c!", 2: None, 3: "", 4: "ab cd"}
    empty_lex = spark.createDataFrame([], "form string, lemma string")
    empty_rules = spark.createDataFrame([], "suffix string, replacement string")
    same = lemmas.lemmatize(df, "text", empty_lex, empty_rules).collect()
    assert all(r.lemmatized == r.text for r in same)


def test_lemmatize_repeated_texts_and_gaps_in_the_lexicon(spark):
    # Made-up words; a form or a rule without its lemma leaves the word as it is.
    df = spark.createDataFrame([(1, "Psi laja"), (2, "Psi laja"), (3, "hišah Hišah psi"), (4, None)], "id int, text string")
    lexicon = spark.createDataFrame([("psi", "pes"), ("psi", "par"), ("laja", None), (None, "nič")], "form string, lemma string")
    rules = spark.createDataFrame([("ah", "a"), ("h", "x"), ("a", "o"), ("šah", None)], "suffix string, replacement string")
    got = {r.id: r.lemmatized for r in lemmas.lemmatize(df, "text", lexicon, rules).collect()}
    assert got == {1: "par laja", 2: "par laja", 3: "hišah Hišah par", 4: None}


def test_lemmatize_neither_groups_nor_sorts_the_words_of_texts(spark):
    df = spark.createDataFrame([("Psi laja",)], "text string")
    lexicon = spark.createDataFrame([("psi", "pes")], "form string, lemma string")
    rules = spark.createDataFrame([("ah", "a")], "suffix string, replacement string")
    plan = lemmas.lemmatize(df, "text", lexicon, rules)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Aggregate\(keys=\[_digest#\d+, word#\d+\]", plan)
    assert "ShuffledHashJoin [word#" in plan


def test_sql_lemmatize_function_agrees_with_the_join(spark):
    tables = data_dir("sf0.001")
    forms = spark.read.parquet(f"{tables}/lemma_forms.parquet")
    rules = spark.read.parquet(f"{tables}/lemma_suffixes.parquet")
    register_functions(spark, forms, rules)
    spark.read.parquet(f"{tables}/thesis_pages.parquet").createOrReplaceTempView("pages_for_sql")
    by_sql = Counter(tuple(r) for r in spark.sql("SELECT name, number, lemmatize(page) FROM pages_for_sql").collect())
    by_join = Counter(tuple(r) for r in pages.lemmatize_pages(spark, tables).collect())
    assert by_sql == by_join
