"""New lexicon entries against a plain Python version, and keywords against SQL."""

import random
from collections import Counter
from os.path import commonprefix

import pytest
import regex

from compare import assert_same, duck
from locations import data_dir
from palimpsest.operators import vocabulary
from palimpsest.plans import vocabulary as jobs

WORD = regex.compile(r"[\p{L}_]{3,}")


def changes_by_ending(lexicon) -> dict[str, Counter]:
    found: dict[str, Counter] = {}
    for form, lemma in {(f.lower(), m.lower()) for f, m in lexicon}:
        shared = len(commonprefix([form, lemma]))
        cut = len(form) - shared
        for size in range(max(1, cut), len(form) + 1):
            found.setdefault(form[len(form) - size :], Counter())[cut, lemma[shared:]] += 1
    return found


def guess(word: str, known: dict[str, Counter]) -> tuple[str, str]:
    for start in range(len(word)):
        if word[start:] in known:
            changes = known[word[start:]]
            cut, addition = min(changes, key=lambda c: (-changes[c], *c))
            return word[start:], word[: len(word) - cut] + addition
    return "", word


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_new_entries_equal_the_plain_version(spark, scale):
    con = duck(data_dir(scale))
    lexicon = con.execute("SELECT form, lemma FROM lemma_forms").fetchall()
    pages = con.execute("SELECT page FROM thesis_pages WHERE page IS NOT NULL").fetchall()
    known, forms = changes_by_ending(lexicon), {form.lower() for form, _ in lexicon}
    counts = Counter(word.lower() for (page,) in pages for word in WORD.findall(page))
    expected = {(w, *guess(w, known), n) for w, n in counts.items() if w not in forms}
    rows = [tuple(r) for r in jobs.extend_lexicon(spark, data_dir(scale)).collect()]
    assert len(rows) == len(expected) > 0 and set(rows) == expected


def test_endings_by_hand(spark):
    lexicon = spark.createDataFrame(
        [("hiši", "hiša"), ("Hiši", "hiša"), ("miši", "miš"), ("niši", "niša"), ("šel", "iti"), ("dan", "dan"), ("dan", "dneva")],
        "form string, lemma string",
    )
    pages = spark.createDataFrame([("Viši viši, hiši! kdan xyz " + "q" * 50_000,), (None,), ("",)], "page string")
    rows = {r["word"]: tuple(r)[1:] for r in vocabulary.extend_lexicon(pages, lexicon).collect()}
    assert rows == {
        "viši": ("iši", "viša", 2),
        "kdan": ("dan", "kdan", 1),  # both changes occur once; the shorter cut wins
        "xyz": ("", "xyz", 1),
        "q" * 50_000: ("", "q" * 50_000, 1),
    }
    unknown = vocabulary.extend_lexicon(pages, lexicon.limit(0)).collect()
    assert len(unknown) == 5 and all(r["lemma"] == r["word"] and r["ending"] == "" for r in unknown)
    assert vocabulary.extend_lexicon(pages.limit(0), lexicon).count() == 0


def test_held_out_forms_of_regular_words_find_their_lemma(spark):
    """Words made up for the test follow three declensions; half of the stems teach, the others ask."""
    rng = random.Random(3)
    declensions = [("ka", ["ke", "ki", "ko"]), ("nik", ["nika", "niku", "nikom"]), ("nje", ["nja", "njem", "njih"])]
    stems = sorted({"".join(rng.choices("abdeglmoprstuv", k=rng.randint(3, 7))) for _ in range(600)})
    forms = [[(stem + e, stem + base) for base, endings in [rng.choice(declensions)] for e in endings] for stem in stems]
    taught = spark.createDataFrame([pair for pairs in forms[::2] for pair in pairs], "form string, lemma string")
    asked = dict(pair for pairs in forms[1::2] for pair in pairs)
    guesses = vocabulary.guess_lemmas(spark.createDataFrame([(f,) for f in asked], "word string"), taught).collect()
    assert len(guesses) == len(asked)
    assert sum(r["lemma"] == asked[r["word"]] for r in guesses) >= 0.98 * len(asked)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keywords_equal_sql(spark, scale):
    assert assert_same(jobs.document_keywords(spark, data_dir(scale)), data_dir(scale), jobs.DOCUMENT_KEYWORDS_SQL) > 0


def test_repeated_rows_change_no_keywords(spark):
    rows = [("a", "Most most reka"), ("a", "Most most reka"), ("a", "gora"), ("b", "gora; mostu"), ("c", "")]
    documents = spark.createDataFrame(rows, "fileName string, document string")
    lexicon = spark.createDataFrame([("mostu", "most"), ("Mostu", "Most")], "form string, lemma string")
    found = {(r["fileName"], r["rank"]): (r["lemma"], r["count"]) for r in vocabulary.document_keywords(documents, lexicon).collect()}
    assert found == {
        ("a", 1): ("reka", 1), ("a", 2): ("most", 2), ("a", 3): ("gora", 1), ("b", 1): ("gora", 1), ("b", 2): ("most", 1),
    }
