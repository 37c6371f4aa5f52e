"""SimHash near-duplicates: fingerprints that differ in few bits are linked and grouped.

Distinct fingerprints are sorted by their rank in the Gray code, where
neighbours share most of their bits, and dealt into groups of equal size. Each
group has a mask of the bits that all its members share. A fingerprint visits
only groups whose shared bits it matches within the distance. Inside a group the
same idea is repeated as a tree: the bits that a node shares are compared once
for all codes below it, the differences add up on the way down, and a whole
branch is left as soon as they exceed the distance.

At most 2,080 other 64-bit codes lie within two bits of any code, and each task
returns links to one representative per connected set rather than all pairs, so
large groups of near copies stay linear in their size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palimpsest.operators.components import component_labels
from palimpsest.session import work_dir

SEED = 42
#: Shingles whose bits are counted at once.
SHINGLE_BLOCK = 1 << 16
#: There are at least ``MIN_GROUPS`` groups, and more once they would hold over ``GROUP_CODES`` codes each.
MIN_GROUPS = 64
GROUP_CODES = 50_000
FAN_OUT = 8
QUERY_BLOCK = 8192


def fingerprint_of(text: bytes, words_per_shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    A-Z are lower-cased and words are separated by ASCII white space. A text
    with fewer words than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    width = min(words_per_shingle, len(words))
    total = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for begin in range(0, total, SHINGLE_BLOCK):
        block = words[begin : begin + SHINGLE_BLOCK + width - 1]
        shingles = map(b" ".join, zip(*(block[i:] for i in range(width))))
        hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def simhash(text: Column | str, words_per_shingle: int = 3) -> Column:
    """Fingerprint of each text as a long; null counts as empty."""

    @F.arrow_udf(T.LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        codes = [fingerprint_of((t.as_py() or "").encode(), words_per_shingle) for t in texts]
        return pa.array(np.array(codes, np.uint64).view(np.int64))

    return fingerprints(text)


def gray_rank(code: Column) -> Column:
    """Place of a 64-bit code in the Gray sequence, as a long that sorts like the unsigned rank."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(2**63)))


class GrayTree:
    """Codes in Gray order under nodes that hold the bits shared by all codes below them."""

    def __init__(self, codes: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = [(codes, np.full(len(codes), 2**64 - 1, np.uint64))]
        all_set, any_set = codes, codes
        while len(all_set) > FAN_OUT:
            starts = np.arange(0, len(all_set), FAN_OUT)
            all_set, any_set = np.bitwise_and.reduceat(all_set, starts), np.bitwise_or.reduceat(any_set, starts)
            shared = ~(all_set ^ any_set)
            below, mask = self.levels[-1]
            # What the node compares need not be compared again below it.
            self.levels[-1] = below, mask & ~np.repeat(shared, FAN_OUT)[: len(below)]
            self.levels.append((all_set, shared))

    def near(self, queries: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query number, code number) within the distance, in blocks."""
        for begin in range(0, len(queries), QUERY_BLOCK):
            block = queries[begin : begin + QUERY_BLOCK]
            top = len(self.levels[-1][0])
            query = np.repeat(np.arange(len(block)), top)
            node = np.tile(np.arange(top), len(block))
            apart = np.zeros(len(node), np.uint8)
            for depth in range(len(self.levels) - 1, -1, -1):
                pattern, mask = self.levels[depth]
                apart = apart + np.bitwise_count((block[query] ^ pattern[node]) & mask[node])
                close = apart <= distance
                query, node, apart = query[close], node[close], apart[close]
                if depth:
                    size = len(self.levels[depth - 1][0])
                    node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                    inside = node < size
                    query, apart = np.repeat(query, FAN_OUT)[inside], np.repeat(apart, FAN_OUT)[inside]
                    node = node[inside]
            yield query + begin, node


def _connect(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give the ends of every pair, and all that was joined to them before, the smallest of their labels."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if (low == high).all():
            return labels
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _links_in_group(distance: int):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        """Each code of the group or visiting it, linked to one representative of its connected set."""
        group = group.sort_values(["visitor", "rank"])
        codes = group["code"].to_numpy().view(np.uint64)
        labels = np.arange(len(codes))
        members = int((~group["visitor"]).sum())
        for query, code in GrayTree(codes[:members]).near(codes, distance) if members else ():
            labels = _connect(labels, query, code)
        moved = labels != np.arange(len(codes))
        ids = group["id"].to_numpy()
        return pd.DataFrame({"a": ids[moved], "b": ids[labels[moved]]})

    return links


def _group_nodes(codes: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Upper bounds of the groups in Gray order, and the shared bits and their mask in each group.

    One row for each group comes to the driver: a small fraction of the codes.
    """
    groups = max(MIN_GROUPS, codes.count() // GROUP_CODES)
    fractions = [i / groups for i in range(1, groups)]
    cuts = codes.agg(F.percentile_approx("rank", fractions, 20 * groups)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    @F.arrow_udf(T.IntegerType())
    def group_of(ranks: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ranks.to_numpy(), "left").astype(np.int32))

    nodes = codes.groupBy(group_of("rank").alias("group")).agg(
        F.bit_and("code").alias("all_set"), F.bit_or("code").alias("any_set")
    )
    all_set, shared = np.zeros(len(cuts) + 1, np.uint64), np.zeros(len(cuts) + 1, np.uint64)
    for group, ones, some in nodes.collect():
        all_set[group] = ones % 2**64
        shared[group] = ~(ones ^ some) % 2**64
    return cuts, all_set, shared


def link_fingerprints(codes: DataFrame, distance: int) -> DataFrame:
    """Edges ``a, b`` between ids whose codes are linked within ``distance`` bits, directly or through others.

    ``codes`` has one row for each distinct ``code`` with its ``id``.
    """
    ranked = codes.withColumn("rank", gray_rank(F.col("code"))).checkpoint()
    cuts, patterns, masks = _group_nodes(ranked)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def groups_to_visit(ranks: pa.Array, codes: pa.Array) -> pa.Array:
        home = np.searchsorted(cuts, ranks.to_numpy(), "left")
        later = np.arange(len(patterns))
        visits = []
        for own, code in zip(home, codes.to_numpy().view(np.uint64)):
            open_groups = np.bitwise_count((code ^ patterns[own:]) & masks[own:]) <= distance
            visits.append(later[own:][open_groups])
        return pa.array(visits, pa.list_(pa.int32()))

    visits = ranked.select("id", "code", "rank", F.posexplode(groups_to_visit("rank", "code")).alias("at", "group"))
    visits = visits.withColumn("visitor", F.col("at") > 0).drop("at")
    id_type = codes.schema["id"].dataType
    return visits.groupBy("group").applyInPandas(
        _links_in_group(distance), T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])
    )


def near_duplicate_components(
    docs: DataFrame, distance: int = 2, words_per_shingle: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, code, component_id`` of every row: the smallest id reachable over links of at most ``distance`` bits.

    Equal fingerprints are linked; null and empty texts have fingerprint 0 like
    any other. Repeated rows stay and share their component. A null id never
    names a component with ids in it.
    """
    work_dir(docs.sparkSession)
    marked = docs.select(F.col(doc_id).alias("doc_id"), simhash(text, words_per_shingle).alias("code")).checkpoint()
    codes = marked.groupBy("code").agg(F.min("doc_id").alias("id"))
    labels = component_labels(link_fingerprints(codes.where("id is not null"), distance))
    found = codes.join(labels, F.col("id") == F.col("vertex"), "left")
    found = found.select("code", F.coalesce("component", "id").alias("component_id"))
    return marked.join(found, "code").select("doc_id", "code", "component_id")


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    fingerprint = F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint")
    return near_duplicate_components(docs).select("doc_id", fingerprint, "component_id")
