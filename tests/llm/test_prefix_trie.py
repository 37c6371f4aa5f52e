"""The tree of shared conversation beginnings against one built from all beginnings; the turns are made up for the tests."""

import random
from hashlib import sha256

import pytest

from palimpsest.llm import prefix_trie

TURNS = "array<struct<role: string, text: string>>"


def all_beginnings(conversations: list[tuple]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    ends: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        ends.setdefault(path, []).append(conv_id)
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
    below: dict[tuple, list[tuple]] = {path: [] for path in members}
    for path in members:
        if path:
            below[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        own = len(path[-1][1].encode()) if path else 0
        saved[path] = sum(saved[p] for p in below[path]) + (len(members[path]) - 1) * own
    return [
        (
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(below[path]), leaves[path], saved[path],
            sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest(),
        )
        for path, ids in members.items()
    ]


@pytest.mark.parametrize("stretch_rows", [3, 4000])
def test_nodes_equal_those_of_all_beginnings(spark, monkeypatch, stretch_rows):
    monkeypatch.setattr(prefix_trie, "STRETCH_ROWS", stretch_rows)
    rng = random.Random(stretch_rows)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["ja", "né", "", None, "a longer turn"]))
    conversations = [(i, [turn() for _ in range(rng.randint(0, 6))]) for i in range(600)]
    # A third of all conversations are equal, one is very long, two have no turns and one id repeats.
    conversations += [(10_000 + i, [("user", "Hi"), ("assistant", "Hello")]) for i in range(300)]
    conversations += [(5, [("user", "Hi")] * 700), (-3, None), (20_000, []), (5, [("user", "Hi")])]
    rng.shuffle(conversations)
    frame = spark.createDataFrame([(*c, 1) for c in conversations] + [(None, [("user", "x")], 1)], f"conv_id long, turns {TURNS}, depth int")
    found = [tuple(row) for row in prefix_trie.prefix_trie(frame).collect()]
    assert sorted(found, key=str) == sorted(all_beginnings(conversations), key=str)


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], f"conv_id long, turns {TURNS}")).count() == 0
