"""Near-copy sentence pairs against a brute-force comparison of every equal-length pair."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.types import IntegerType

from compare import duck, norm
from palimpsest.functions import text as tx

SENTENCES = """
SELECT fileName, s.pageNumber AS pageNumber, s.sentenceIndex AS sentenceIndex,
       s.sentenceLength AS sentenceLength, s.sentence AS sentence
FROM (SELECT fileName, unnest(sentences) AS s FROM thesis_documents)
WHERE s IS NOT NULL AND s.sentence IS NOT NULL AND s.sentenceLength > 50
"""


def units(text: str) -> list[bytes]:
    raw = text.encode("utf-16-be", "surrogatepass")
    return [raw[i : i + 2] for i in range(0, len(raw), 2)]


def dice(a: str, b: str) -> float:
    ua, ub = units(a), units(b)
    if not ua or not ub:
        return 0.0
    ca, cb = Counter(ua), Counter(ub)
    return 2.0 * sum(min(n, cb[u]) for u, n in ca.items()) / (len(ua) + len(ub))


def brute_force_pairs(tables: str, threshold: float) -> Counter:
    rows = duck(tables).execute(SENTENCES).fetchall()
    by_length = defaultdict(list)
    for row in rows:
        by_length[row[3]].append(row)
    found = Counter()
    for group in by_length.values():
        for a in group:
            for b in group:
                if a[0] < b[0]:
                    score = dice(a[4], b[4])
                    if score >= threshold:
                        found[norm((a[0], b[0], a[4], b[4], a[1], b[1], a[2], b[2], score))] += 1
    return found


def test_dice_laws(spark):
    texts = [
        ("abc", "cba"),
        ("aab", "abb"),
        ("", "abc"),
        ("Abc", "abc"),
        ("a b", "ab "),
        ("\U0001f600x", "x\U0001f600"),
        ("čšž", "žšč"),
    ]
    df = spark.createDataFrame(texts, "a string, b string")
    got = df.select(
        tx.dice_similarity("a", "b").alias("ab"), tx.dice_similarity("b", "a").alias("ba")
    ).collect()
    for (a, b), row in zip(texts, got):
        assert row.ab == pytest.approx(dice(a, b))
        assert row.ab == row.ba
        assert 0.0 <= row.ab <= 1.0
    assert got[0].ab == 1.0 and got[2].ab == 0.0
