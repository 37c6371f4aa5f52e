"""Quality selection, toxicity and nearest neighbours on rows made up for the tests."""

import random

import numpy as np
import pytest

from palimpsest.llm import nearest, quality, toxicity

RNG = random.Random(8)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(3, 8))) for _ in range(800)]


def prose(words: int) -> str:
    return " ".join(RNG.choices(WORDS, k=words))


def test_selection_leaves_out_junk(spark):
    good = [(i, prose(RNG.randint(20, 200)), "a") for i in range(300)]
    junk = [(1000 + i, " ".join(w + "%%% |" for w in prose(60).split()), "b") for i in range(60)]
    odd = [(2000, None, None), (2001, "", None)]
    docs = spark.createDataFrame(good + junk + odd, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, *_ in (good + junk)[::3]] + [(None, 1), (1, None)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.select_documents(docs, labels).collect()}
    assert not kept & {i for i, *_ in junk} and len(kept & {i for i, *_ in good}) >= 297
    assert quality.select_documents(docs, labels.limit(0)).count() == docs.count()
    assert quality.select_documents(docs.limit(0), labels).count() == 0


def test_kth_largest(spark):
    values = [RNG.choice([1.5, -2.0, 1e9, RNG.gauss(0, 1)]) for _ in range(500)]
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    for k in (1, 17, 250, 500):
        assert quality.kth_largest(frame, k) == sorted(values, reverse=True)[k - 1]


def test_toxic_texts_score_high_on_held_out_rows(spark):
    rows = []
    for i in range(900):
        words = prose(RNG.randint(30, 300)).split()
        if i % 3 == 0:  # made-up insults
            for _ in range(3):
                words.insert(RNG.randrange(len(words)), RNG.choice(["zrukkel", "vombatz", "quorflin"]))
        rows.append((i, " ".join(words), i % 3 == 0))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows[:600]] + [(None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in docs.select("doc_id", toxicity.toxicity("text", model).alias("score")).collect()}
    right = [(scores[i] >= toxicity.TOXIC_FROM) == t for i, _, t in rows[600:]]
    assert np.mean(right) > 0.95 and all(0 <= s <= 1 for s in scores.values()) and scores[9000] < 0.5
    assert toxicity.train(docs, labels.limit(0)).shares.tolist() == [0.0]


def test_neighbours_equal_brute_force_on_small_tables(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 16)) * rng.uniform(0.5, 2, (700, 1))
    vectors[300:420] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(800, None), (801, [0.0] * 16), (802, [float("nan")] * 16), (803, [1.0] * 5), (804, [None] + [1.0] * 15), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for q in range(0, 700, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -scores.round(9))) if i != q][:10]
        assert len(found[q]) == 10
        assert all(s == pytest.approx(scores[i]) for i, s in found[q])
        hits += len(set(best) & {i for i, _ in found[q]})
    assert len(found) == 35 and hits >= 0.95 * 350
    assert nearest.nearest_neighbours(table.limit(0), table).count() == 0
