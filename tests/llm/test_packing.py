"""Packing of documents into sequences; texts are made up for the tests."""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from palimpsest.llm import packing

DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [
    None, "", " \n\t ", "Don't STOP<|endoftext|>now 3.14159", "İstanbul ΣΑΣ ﬁn Ǆ é", "日本語のテスト。 ½ ²", "a\x1cb\x00 \x7f　y﻿z",
    "word " * 9_000, "x" * 3_000,
]


def test_pieces_hold_the_tokenizers_ids(spark):
    rows = [(i, text, "kept", i) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", None, 0), (3, ODD_TEXTS[3], "kept", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, length long")
    found = packing.token_pieces(docs, DEFINITION, capacity=100).collect()
    tokenizer = Tokenizer.from_file(DEFINITION)
    expected = Counter()
    for doc_id, text, source, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 100)):
            part = ids[start : start + 100]
            expected[doc_id, source, piece, start, len(part), np.array(part, "<u4").tobytes()] += 1
    assert expected == Counter((r["doc_id"], r["source"], r["piece"], r["start"], r["length"], bytes(r["ids"])) for r in found)
    assert packing.token_pieces(docs.limit(0), DEFINITION).count() == 0


def test_fullest_combination_equals_all_combinations():
    rng = random.Random(5)
    for _ in range(200):
        lengths, room = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))], rng.randint(0, 60)
        used = packing.fullest_combination(Counter(lengths), room)
        best = max(sum(c) for n in range(len(lengths) + 1) for c in combinations(lengths, n) if sum(c) <= room)
        assert sum(length * times for length, times in used.items()) == best
        assert all(times <= lengths.count(length) for length, times in used.items())


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Number of sequences when each piece, longest first, goes where it leaves the least room."""
    rooms, sequences = Counter(), 0
    for length in sorted(lengths, reverse=True):
        room = next((r for r in range(length, capacity) if rooms[r]), capacity)
        sequences += room == capacity
        rooms[room] -= 1
        rooms[room - length] += 1
    return sequences


def test_every_piece_gets_a_place_of_its_own(spark):
    rng = random.Random(6)
    # A third of all pieces have one length, and some rows are equal.
    lengths = [rng.choice([700, rng.randint(1, 1100), rng.randint(1, 300)]) for _ in range(20_000)]
    rows = [(i // 2 * 2, n, None) for i, n in enumerate(lengths)] + [(None, 5, 1), (7, 9, 2), (7, 9, 2)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, offset long")
    found = packing.pack(pieces).collect()
    assert Counter((r["doc_id"], r["length"]) for r in found) == Counter(r[:2] for r in rows)
    sequences: dict[int, list] = {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= best_fit_decreasing([n for _, n, _ in rows], 2048)
    assert packing.pack(pieces.limit(0)).count() == 0
