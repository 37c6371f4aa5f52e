"""SimHash groups, repeated passages and benchmark leaks on rows made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from palimpsest.llm import chunk_dedup, contamination, simhash

RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 8))) for _ in range(4000)]


def prose(words: int) -> str:
    return " ".join(RNG.choices(WORDS, k=words))


def _components(codes, distance):
    ids = {i: i for i in range(len(codes))}

    def root(x):
        while ids[x] != x:
            x = ids[x]
        return x

    for a in range(len(codes)):
        for b in range(a):
            if (codes[a] ^ codes[b]).bit_count() <= distance:
                low, high = sorted((root(a), root(b)))
                ids[high] = low
    return [root(i) for i in range(len(codes))]


def test_fingerprints_link_like_brute_force(spark):
    rng = np.random.default_rng(2)
    codes = [int(c) for c in rng.integers(0, 2**63, 300)] + [0, 0, 2**64 - 1]
    for _ in range(600):  # chains of codes one or two bits apart
        code = codes[int(rng.integers(len(codes)))]
        codes.append(code ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64))))
    codes = list(dict.fromkeys(codes))
    rows = [(i, int(np.uint64(c).astype(np.int64))) for i, c in enumerate(codes)]
    edges = simhash.link_fingerprints(spark.createDataFrame(rows, "id long, code long"), 2)
    labels = {r["vertex"]: r["component"] for r in simhash.component_labels(edges).collect()}
    assert [labels.get(i, i) for i in range(len(codes))] == _components(codes, 2)


def test_documents_with_odd_rows(spark):
    text = prose(400)
    rows = [(5, text), (3, text), (9, text + " end"), (4, None), (8, ""), (7, "one two"), (7, "one two"), (2, prose(300)), (None, text)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id int")
    found = simhash.near_duplicate_components(docs).collect()
    groups = {r["doc_id"]: r["component_id"] for r in found}
    assert len(found) == len(rows)
    assert groups[5] == groups[3] == groups[None] == 3 and groups[4] == groups[8] == 4
    assert (groups[7], groups[2]) == (7, 2)
    assert simhash.near_duplicate_components(docs.limit(0)).count() == 0


def test_repeated_passages_go_and_all_else_stays(spark):
    passage = prose(60)
    texts = {1: f"{prose(80)} {passage} {prose(40)}", 2: f"{prose(31)} {passage} {prose(90)}", 3: prose(200), 4: None, 5: "", 6: "字" * 6000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, digest string")
    cut = {r["doc_id"]: r["text"] for r in chunk_dedup.cut_repeats(docs).collect()}
    assert {i: cut[i] for i in (1, 3, 4, 5)} == {i: texts[i] for i in (1, 3, 4, 5)}
    assert passage not in cut[2] and len(texts[2]) - len(passage) <= len(cut[2]) < len(texts[2]) - 100
    spans = chunk_dedup.repeated_passages(docs).where("doc_id < 6").collect()
    assert {(r["doc_id"], r["first_doc_id"]) for r in spans} == {(2, 1)}
    for span in spans:
        assert texts[2].encode()[span["begin"] : span["end"]] in texts[1].encode()
    assert chunk_dedup.cut_repeats(docs.limit(0)).count() == 0


def _passages(chunks):
    """Brute force: runs of chunks that a smaller id, or an earlier place of the same text, holds."""
    holders = {}
    for i in sorted(chunks):
        for digest, begin, _ in chunks[i]:
            holders.setdefault(digest, (i, begin))
    found = set()
    for i, parts in chunks.items():
        run = None
        for digest, begin, end in [*parts, (None, None, None)]:
            if digest is not None and holders[digest] != (i, begin):
                run = (run[0], end, min(run[2], holders[digest][0])) if run else (begin, end, holders[digest][0])
            elif run:
                if run[1] - run[0] >= chunk_dedup.MIN_REPEAT_BYTES:
                    found.add((i, *run))
                run = None
    return found


@pytest.mark.parametrize("common", [1, 40, 4096])
def test_passages_equal_brute_force_with_a_line_in_every_document(spark, monkeypatch, common):
    """``common`` decides whether no, some or all repeated digests are broadcast; the passages are the same."""
    monkeypatch.setattr(chunk_dedup, "COMMON_DIGESTS", common)
    rng = random.Random(12)
    line, passages = prose(40), [prose(rng.randint(20, 90)) for _ in range(12)]
    texts = {}
    for i in range(120):
        parts = [prose(rng.randint(0, 60)), line, *rng.choices(passages, k=rng.randint(0, 3)), prose(rng.randint(0, 60))]
        rng.shuffle(parts)
        texts[i] = " ".join(parts)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = docs.select("doc_id", chunk_dedup.chunks("text").alias("chunks")).collect()
    chunks = {r["doc_id"]: [(bytes(c["digest"]), c["begin"], c["end"]) for c in r["chunks"]] for r in rows}
    found = chunk_dedup.repeated_passages(docs).select("doc_id", "begin", "end", "first_doc_id").collect()
    assert len(found) == len(set(found)) > 119 and {tuple(r) for r in found} == _passages(chunks)


@pytest.mark.parametrize("rate, recall", [(0.0, 1.0), (0.1, 0.98), (0.18, 0.95)])
def test_edited_benchmark_items_are_found(spark, rate, recall):
    items = [(i, prose(RNG.randint(6 if i % 9 == 0 and rate == 0 else 14, 50))) for i in range(80)]
    rows = []
    for i, text in items:
        words = text.split()
        for _ in range(int(rate * len(words))):
            words[RNG.randrange(len(words))] = f"other{RNG.randrange(10**6)}"
        rows += [(i, f"{prose(70)}\n{' '.join(words).title()}, {prose(50)}"), (1000 + i, prose(150))]
    rows += [(5000, None), (5001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items + [(90, None), (91, "of the"), (None, prose(20))], "item_id long, text string")
    found = docs.select("doc_id", F.inline(contamination.contained_items(spark, "text", bench))).collect()
    hits = {(r["doc_id"], r["item_id"]) for r in found}
    assert len(hits & {(i, i) for i in range(80)}) >= recall * 80
    assert not {h for h in hits if h[0] != h[1]}
    none = contamination.contained_items(spark, "text", bench.limit(0))
    assert docs.where(F.size(none) > 0).count() == 0


@pytest.mark.parametrize("length", [*range(5, 26), 30, 39, 40, 60])
def test_items_of_every_length_are_found_at_full_slack(length):
    rng = np.random.default_rng(length)
    items = [rng.integers(1, 2**63, length, dtype=np.uint64) for _ in range(200)]
    texts = []
    for item in items:
        edited = item.copy()
        places = rng.choice(length, length // 5, replace=False)
        edited[places] = rng.integers(1, 2**63, length // 5, dtype=np.uint64)
        texts.append(np.concatenate([rng.integers(1, 2**63, 30, dtype=np.uint64), edited]))
    splits = np.cumsum([0, *map(len, texts)])
    found = contamination.find_items(np.concatenate(texts), splits, items, contamination.index_items(items), 0.8)
    assert sum(i in found.get(i, {}) for i in range(200)) >= 198


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = {1: "今日は天気がとても良いので散歩に行きます。", 2: "สวัสดีครับวันนี้อากาศดีมาก", 3: "Blue whale", 4: "你好", 5: "?!"}
    texts = {
        1: "彼は言った「今日は天気がとても悪いので、散歩に行きます」と。", 2: "ก่อน สวัสดีครับวันนี้อากาศดีมาก หลัง", 3: "One “blue whale”!",
        4: "他说：你好。", 5: "blue and whale", 6: "blue", 7: "whale 你们好",
    }
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    found = docs.select("doc_id", F.inline(contamination.contained_items(spark, "text", bench))).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == {(1, 1, 1), (2, 2, 0), (3, 3, 0), (4, 4, 0)}


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    passage = prose(80)
    texts = [(1, passage), (2, f"{'é' * 31} {passage} {prose(50)}"), (2, "ü " + " ".join(f"größe{i}" for i in range(300)))]
    docs = spark.createDataFrame(texts + texts[2:], "doc_id long, text string")
    cut = [r["text"] for r in chunk_dedup.cut_repeats(docs).collect()]
    assert len(cut) == 4 and cut.count(texts[2][1]) == 2 and cut.count(passage) == 1
    revised = spark.createDataFrame([(3, f"{passage} {prose(50)}"), (3, f"{prose(40)} {passage}")], "doc_id long, text string")
    assert sum(passage[60:-60] in r["text"] for r in chunk_dedup.cut_repeats(revised).collect()) == 1


def test_one_row_of_each_group_stays(spark):
    copied, unique, nameless = prose(400), prose(300), prose(350)
    rows = [(1, copied), (1, copied), (2, copied), (2, unique), (None, copied), (None, nameless), (None, nameless)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert len(kept) == 3 and set(kept) == {(1, copied), (2, unique), (None, nameless)}
