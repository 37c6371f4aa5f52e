"""Runs against a search over all periods; the texts are made up for the tests."""

import random

from palimpsest.llm import periodic_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - begin >= max(6, 4 * period):
                found.setdefault((begin, end + period - begin), period)
            begin = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def looping_text(rng: random.Random) -> str:
    """Stretches that repeat up to nine words, between single ones."""
    letters, words = rng.choice(["a", "ab", "abç", "abcde"]), []
    for _ in range(rng.randint(0, 7)):
        unit = rng.choices(letters, k=rng.randint(1, 9))
        words += [unit[i % len(unit)] for i in range(rng.choice([1, rng.randint(1, 70)]))]
    return "".join(word + rng.choice([" ", "\n", " \t ", "\x0b"]) for word in words)


def test_runs_equal_those_of_all_periods(spark):
    rng = random.Random(12)
    texts = [looping_text(rng) for _ in range(700)] + [None, "", " \r\n", "a b " * 30_000, "no break space " * 6, "x" * 50_000]
    texts += texts[:5]
    docs = spark.createDataFrame([(i, text, "old") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r["doc_id"]: r for r in periodic_runs.find_runs(docs).collect()}
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = all_runs(words) if len(words) < 10_000 else [(0, 60_000, 2)]
        assert [tuple(run) for run in found[number]["runs"]] == runs
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found[number]["collapsed"] == b" ".join(w for i, w in enumerate(words) if i not in again).decode()
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def test_summary_names_the_run_with_most_periods(spark):
    texts = ["x a b a b a b a b y c c c c c c c c", "a b a b a b a b c d c d c d c d", "no run here", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = [tuple(r)[:6] for r in periodic_runs.run_summary(docs).orderBy("doc_id").collect()]
    assert rows == [(0, 2, 10, 8, 1, 8000), (1, 2, 0, 8, 2, 4000), (2, 0, None, None, None, None), (3, 0, None, None, None, None)]
