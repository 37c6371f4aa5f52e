"""Document validation, sketches and slop-tolerant phrase links against plain Python checks."""

import random

import pytest
from pyspark.sql import functions as F

from compare import duck
from locations import data_dir
from palimpsest.operators import linking
from palimpsest.plans import  sentences


def u16(text: str) -> int:
    return len(text.encode("utf-16-be", "surrogatepass")) // 2


def expected_validation(row) -> tuple:
    name, items = row
    items = items or []
    bad_length = sum(
        1
        for s in items
        if s is None
        or any(s[k] is None for k in ("pageNumber", "sentenceIndex", "sentenceLength", "sentence"))
        or s["sentenceLength"] != u16(s["sentence"])
    )
    page_of = [None if s is None else s["pageNumber"] for s in items]
    bad_index = 0
    for page in dict.fromkeys(page_of):
        idx = [None if s is None else s["sentenceIndex"] for s, p in zip(items, page_of) if p == page]
        if idx != list(range(len(idx))):
            bad_index += 1
    bad_page, highest = 0, None
    for p in page_of:
        if p is not None:
            if p < 1 or (highest is not None and p < highest):
                bad_page += 1
            highest = p if highest is None else max(highest, p)
    unclean = 0
    for s in items:
        t = None if s is None else s["sentence"]
        if t is not None and (t == "" or t[0] <= " " or t[-1] <= " " or "  " in t or "\n" in t):
            unclean += 1
    valid = bad_length == bad_index == bad_page == unclean == 0
    return (name, len(items), bad_length, bad_index, bad_page, unclean, valid)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_sentences_within_five_percent(spark, scale):
    tables = data_dir(scale)
    exact, total = duck(tables).execute(
        "SELECT count(DISTINCT s.sentence), count(*) FROM "
        "(SELECT unnest(sentences) AS s FROM thesis_documents) WHERE s IS NOT NULL"
    ).fetchone()
    row = sentences.approx_distinct_sentences(spark, tables).collect()
    assert len(row) == 1
    assert row[0].sentences == total
    assert abs(row[0].distinct_sentences - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sentence_length_quantiles_rank_bound(spark, scale):
    tables = data_dir(scale)
    lengths = sorted(
        v
        for (v,) in duck(tables).execute(
            "SELECT s.sentenceLength FROM (SELECT unnest(sentences) AS s FROM thesis_documents) "
            "WHERE s IS NOT NULL AND s.sentenceLength IS NOT NULL"
        ).fetchall()
    )
    n = len(lengths)
    got = {r.p: r.length for r in sentences.sentence_length_quantiles(spark, tables).collect()}
    assert sorted(got) == sorted(sentences.QUANTILES)
    for p, length in got.items():
        ranks = [i + 1 for i, v in enumerate(lengths) if v == length]
        assert ranks, f"{length} is not a stored length"
        assert any(abs(r - p * n) <= 0.01 * n for r in ranks)


def near_by_matching(a: list[str], b: list[str], slop: int) -> bool:
    """Brute force: some offset window admits a perfect matching of probe tokens to target positions."""
    m, lb = len(a), len(b)
    if m == 0 or lb == 0:
        return False
    for s in range(-m - slop, lb + 1):
        slots = [[p for p in range(lb) if b[p] == a[i] and s <= p - i <= s + slop] for i in range(m)]
        owner = {}

        def assign(i, seen):
            for p in slots[i]:
                if p not in seen:
                    seen.add(p)
                    if p not in owner or assign(owner[p], seen):
                        owner[p] = i
                        return True
            return False

        if all(assign(i, set()) for i in range(m)):
            return True
    return False


def test_slop_check_equals_brute_force(spark):
    rng = random.Random(7)
    vocab = ["a", "b", "c"]
    cases = []
    for _ in range(400):
        a = [rng.choice(vocab) for _ in range(rng.randint(1, 4))]
        b = [rng.choice(vocab) for _ in range(rng.randint(1, 7))]
        cases.append((a, b, rng.randint(0, 3)))
    df = spark.createDataFrame(cases, "a array<string>, b array<string>, slop int")
    for slop in range(4):
        subset = df.where(df.slop == slop)
        rows = subset.select("a", "b", linking._within_slop(subset["a"], subset["b"], slop).alias("ok")).collect()
        for r in rows:
            assert r.ok == near_by_matching(r.a, r.b, slop), (r.a, r.b, slop)


def test_search_with_slack_equals_brute_force(spark):
    rng = random.Random(11)
    texts = [tuple(rng.choices("abcdef", k=rng.randint(1, 7))) for _ in range(150)]
    rows = [(f"{i}.pdf", 1, i, " ".join(t), list(t)) for i, t in enumerate(texts)]
    sentences = spark.createDataFrame(
        rows, "fileName string, pageNumber int, sentenceIndex int, sentence string, tokens array<string>"
    )
    for slop in range(4):
        found = {(r.text_a, r.text_b) for r in linking.text_links_near(sentences, sentences, slop).collect()}
        expected = {(a, b) for a in texts for b in texts if near_by_matching(a, b, slop)}
        assert found == {(" ".join(a), " ".join(b)) for a, b in expected}, slop


def test_candidates_carry_no_texts(spark):
    sentences = spark.createDataFrame([("a.pdf", ["ena", "dva", "tri", "štiri"])], "fileName string, tokens array<string>")
    probes, targets = (linking._with_tokens(linking._texts(sentences, side), side) for side in "ab")
    postings = linking._postings(targets, F.lit(1))
    assert {kind for _, kind in postings.dtypes} == {"binary", "bigint"}
    assert postings.count() == 4 + 3 + 2
    assert linking._postings(targets, F.lit(3)).count() == 2, "no probe is short enough to need single words or pairs"
    assert linking.near_candidates(probes, targets, 1).columns == ["id_a", "id_b"]


def made_up_documents(spark, sentence_a: str, sentence_b: str):
    # Made-up sentences, padded past the phrase matcher's lower length limit.
    filler = " " + " ".join(f"beseda{i}" for i in range(20))
    a, b = sentence_a + filler, sentence_b + filler
    return spark.createDataFrame(
        [("a.pdf", a, [(1, 0, u16(a), a)]), ("b.pdf", b, [(1, 0, u16(b), b)])],
        "fileName string, document string, "
        "sentences array<struct<pageNumber:int, sentenceIndex:int, sentenceLength:int, sentence:string>>",
    )


def test_swapped_words_link_at_slop_two(spark):
    docs = made_up_documents(spark, "red fox", "fox red")
    s = linking.searchable_sentences(docs)
    probes, targets = linking.probes_of(s), linking.targets_of(s)
    pairs = lambda k: {(r.fileName_a, r.fileName_b) for r in linking.link_phrases_near(probes, targets, k).collect()}
    assert pairs(0) == set() and pairs(1) == set()
    assert pairs(2) == {("a.pdf", "b.pdf"), ("b.pdf", "a.pdf")}
