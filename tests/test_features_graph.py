"""Term features, clustering and the reuse graph against plain Python versions."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from compare import duck, norm, spark_rows
from locations import data_dir
from palimpsest.plans import features, graph
from palimpsest.sources.tables import read_table

MASK = 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & MASK


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Standard MurmurHash3 x86 32-bit, as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed
    blocks = len(data) // 4
    for i in range(blocks):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = (_rotl((k * c1) & MASK, 15) * c2) & MASK
        h = (_rotl(h ^ k, 13) * 5 + 0xE6546B64) & MASK
    tail = data[4 * blocks :]
    if tail:
        k = int.from_bytes(tail, "little")
        h ^= (_rotl((k * c1) & MASK, 15) * c2) & MASK
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & MASK
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def words_of(document: str) -> list[str]:
    """Lower-case, split at each single whitespace character, drop trailing empty words."""
    text = document.lower()
    parts = re.split(r"[ \t\n\x0b\f\r]", text)
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def documents(tables: str) -> list[tuple[str, str]]:
    return duck(tables).execute("SELECT fileName, document FROM thesis_documents").fetchall()


def expected_counts(tables: str, n: int = 100) -> list[tuple[str, dict[int, int]]]:
    out = []
    for name, doc in documents(tables):
        buckets = Counter(murmur3_32(w.encode("utf-8")) % n for w in words_of(doc or ""))
        out.append((name, dict(buckets)))
    return out


def test_murmur3_known_values():
    assert murmur3_32(b"", 0) == 0
    assert murmur3_32(b"hello", 0) == 613153351
    assert murmur3_32(b"The quick brown fox jumps over the lazy dog", 0x9747B28C) == 0x2FA826CD


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tokenize_documents(spark, scale):
    tables = data_dir(scale)
    got = spark_rows(features.tokenize_documents(spark, tables))
    want = Counter(norm((name, words_of(doc or ""))) for name, doc in documents(tables))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hashed_term_counts(spark, scale):
    tables = data_dir(scale)
    got = spark_rows(features.hashed_term_counts(spark, tables))
    want = Counter()
    for name, buckets in expected_counts(tables):
        for bucket, count in buckets.items():
            want[norm((name, bucket, float(count)))] += 1
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tf_idf_features(spark, scale):
    tables = data_dir(scale)
    rows = expected_counts(tables)
    n_rows = len(rows)
    df = Counter(b for _, buckets in rows for b in buckets)
    want = Counter()
    for name, buckets in rows:
        for bucket, count in buckets.items():
            want[norm((name, bucket, count * math.log((n_rows + 1) / (df[bucket] + 1))))] += 1
    assert spark_rows(features.tf_idf_features(spark, tables)) == want


def test_cluster_documents_job_labels_every_row(spark):
    tables = data_dir("sf0.001")
    labels = features.cluster_documents(spark, tables)
    assert labels.columns == ["fileName", "prediction"]
    assert labels.count() == read_table(spark, tables, "thesis_documents").count()


def python_pagerank(tables: str, d: float = 0.85) -> dict[str, float]:
    edges = duck(tables).execute(
        "SELECT DISTINCT fileNameA, fileNameB FROM match_points "
        "WHERE fileNameB <> '[none]' AND fileNameA <> fileNameB"
    ).fetchall()
    names = sorted({a for a, _ in edges} | {b for _, b in edges})
    index = {n: i for i, n in enumerate(names)}
    v = len(names)
    out = defaultdict(list)
    for a, b in edges:
        out[index[a]].append(index[b])
    rank = np.full(v, 1.0 / v)
    for _ in range(10_000):
        new = np.full(v, (1 - d) / v)
        dangling = sum(rank[u] for u in range(v) if u not in out)
        new += d * dangling / v
        for u, targets in out.items():
            share = d * rank[u] / len(targets)
            for t in targets:
                new[t] += share
        if np.abs(new - rank).sum() < 1e-14:
            rank = new
            break
        rank = new
    return {n: rank[i] for n, i in index.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reuse_rank_matches_power_iteration(spark, scale):
    tables = data_dir(scale)
    got = {r.name: r.rank for r in graph.reuse_rank(spark, tables).collect()}
    want = python_pagerank(tables)
    assert set(got) == set(want)
    for name, rank in want.items():
        assert got[name] == pytest.approx(rank, rel=1e-4)
    if got:
        assert sum(got.values()) == pytest.approx(1.0, abs=1e-6)
        assert min(got.values()) > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_export_graph_keeps_every_point_with_unique_ids(spark, scale):
    tables = data_dir(scale)
    edges = graph.export_graph(spark, tables)
    assert edges.columns == ["id", "source", "target"]
    rows = edges.collect()
    assert len({r.id for r in rows}) == len(rows)
    got = Counter((r.source, r.target) for r in rows)
    want = Counter(duck(tables).execute("SELECT fileNameA, fileNameB FROM match_points").fetchall())
    assert got == want
