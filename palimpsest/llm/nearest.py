"""Approximate nearest neighbours by largest inner product, from balanced posting lists.

Vectors are kept in lists around centroids. The lists are of even size, because
the space is halved again and again at the median, so no list is a hot spot. A
vector near the border between lists is kept in several of them. A query finds
its nearest centroids by walking a graph of them in memory and then reads only
the lists whose centroid is not much farther away than the nearest; these are
scored exactly. Equal vectors are indexed once, and stand for the smallest ids.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palimpsest.session import work_dir

#: The centroids are fitted on at most so many vectors, chosen by hash. All vectors are indexed.
FITTED_VECTORS = 40_000
#: Vectors for each list, and the most lists there are.
LIST_VECTORS, MAX_LISTS = 150, 2048
#: A vector is kept in its nearest list and in up to three more whose centroid is at most so many times as far.
COPIES, BORDER_RATIO = 4, 1.15
#: Queries read so many lists that this share of the true neighbours should lie in them.
REACHED = 0.99
TRIED_QUERIES = 500
NEIGHBOURS = 24
#: Neighbouring lists share a shelf: a query is sent to each shelf once, and gets one short answer from it.
SHELVES = 32
#: A shelf is dealt over several tasks when it would hold more rows than this.
TASK_VECTORS = 50_000
#: So many vectors are compared with all centroids at once.
BLOCK = 1024


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes all equally long, so that the largest product is the smallest distance."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest])


def balanced_centroids(vectors: np.ndarray, lists: int) -> np.ndarray:
    """Means of ``lists`` parts of equal size, halved at the median along each part's widest direction."""
    parts = [vectors]
    while len(parts) < lists:
        halves = []
        for part in parts:
            centred = part - part.mean(0)
            direction = np.ones(part.shape[1])
            for _ in range(8):
                direction = centred.T @ (centred @ direction)
                direction /= np.linalg.norm(direction) or 1.0
            order = np.argsort(centred @ direction, kind="stable")
            halves += [part[order[: len(order) // 2]], part[order[len(order) // 2 :]]]
        parts = halves
    return np.array([part.mean(0) for part in parts if len(part)])


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centroids."""
    squares = (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)
    return np.maximum(squares, 0)


def lists_kept(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point: the nearest lists, and which of them keep it. Works in blocks, so memory stays small."""
    near, kept = [np.empty((0, min(COPIES, len(centroids))), int)], [np.empty((0, min(COPIES, len(centroids))), bool)]
    for begin in range(0, len(points), BLOCK):
        apart = distances(points[begin : begin + BLOCK], centroids)
        near.append(np.argsort(apart, axis=1)[:, :COPIES].copy())
        ordered = np.take_along_axis(apart, near[-1], 1)
        kept.append(ordered <= BORDER_RATIO**2 * ordered[:, :1])
    return np.concatenate(near), np.concatenate(kept)


def true_neighbours(queries: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest rows of the sample to each query, which is itself in the sample, by comparing with all."""
    k = min(k, len(sample) - 1)
    found = [np.empty((0, k), int)]
    for begin in range(0, len(queries), 32):
        apart = distances(queries[begin : begin + 32], sample)
        nearest = np.argpartition(apart, k, axis=1)[:, : k + 1]
        order = np.argsort(np.take_along_axis(apart, nearest, 1), axis=1)
        found.append(np.take_along_axis(nearest, order, 1)[:, 1:])
    return np.concatenate(found)


def reach(sample: np.ndarray, centroids: np.ndarray, k: int) -> tuple[int, float]:
    """How many lists to read, and up to which ratio to the nearest centroid's distance, to meet ``REACHED``.

    Measured on queries from the sample, whose true neighbours there are known.
    With all vectors neighbours are nearer still, so this errs to the safe side.
    """
    queries = sample[:: max(1, len(sample) // TRIED_QUERIES)]
    true = true_neighbours(queries, sample, k)
    near, kept = lists_kept(sample, centroids)
    apart = distances(queries, centroids)
    places = np.argsort(np.argsort(apart, axis=1), axis=1)
    rows = np.arange(len(queries))[:, None, None]
    first = np.where(kept[true], places[rows, near[true]], len(centroids)).min(2)
    ratios = np.take_along_axis(np.sort(apart, axis=1), first, 1) / np.maximum(apart.min(1), 1e-12)[:, None]
    if not first.size:
        return len(centroids), np.inf
    share = (1 + REACHED) / 2
    return int(np.quantile(first, share)) + 1, float(np.sqrt(np.quantile(ratios, share)))


class CentroidGraph:
    """Centroids linked to their nearest ones, searched from the best few of a coarse sample."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.links = np.argsort(distances(centroids, centroids), axis=1)[:, 1 : NEIGHBOURS + 1]
        self.entries = np.arange(0, len(centroids), max(1, len(centroids) // 64))

    def nearest(self, point: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``count`` nearest centroids found, nearest first, with their squared distances."""
        seen = np.zeros(len(self.centroids), bool)
        seen[self.entries] = True
        ids, apart = self.entries, distances(point[None], self.centroids[self.entries])[0]
        expanded = np.zeros(len(self.centroids), bool)
        while True:
            best = np.argsort(apart, kind="stable")[:count]
            ids, apart = ids[best], apart[best]
            ahead = ids[~expanded[ids]][:8]
            if not len(ahead):
                return ids, apart
            expanded[ahead] = True
            found = np.unique(self.links[ahead])
            found = found[~seen[found]]
            seen[found] = True
            ids = np.append(ids, found)
            apart = np.append(apart, distances(point[None], self.centroids[found])[0])


def usable_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``id, vector`` without null or zero vectors, null or non-finite components, and odd lengths."""
    found = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = found.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size("vector") == (length["length"] if length else 0))


def _best_on_shelf(k: int):
    def best(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` best vectors for each query in those lists of one shelf that it reads."""
        found = [pd.DataFrame({"query_id": [], "rep": [], "score": []}).astype({"query_id": "int64", "rep": "int64"})]
        if not len(queries) or not len(rows):
            return found[0]
        rows = rows.sort_values("list")
        stored, ids = np.stack(rows["vector"].to_numpy()), rows["rep"].to_numpy()
        lists, begins = np.unique(rows["list"].to_numpy(), return_index=True)
        bounds = list(zip(lists, begins, [*begins[1:], len(ids)]))
        for first in range(0, len(queries), BLOCK):
            block = queries.iloc[first : first + BLOCK]
            vectors, names = np.stack(block["vector"].to_numpy()), block["query_id"].to_numpy()
            reader, read = np.repeat(np.arange(len(block)), block["lists"].map(len)), np.concatenate(block["lists"].to_numpy())
            hits = [found[0]]
            for one, begin, end in bounds:
                readers = reader[read == one]
                scores = vectors[readers] @ stored[begin:end].T
                place = max(0, end - begin - k)
                query, row = np.nonzero(scores >= np.partition(scores, place, axis=1)[:, place, None])
                hits.append(pd.DataFrame({"query_id": names[readers[query]], "rep": ids[begin + row], "score": scores[query, row]}))
            ranked = pd.concat(hits).sort_values(["score", "rep"], ascending=[False, True])
            found.append(ranked.drop_duplicates(["query_id", "rep"]).groupby("query_id").head(k))
        return pd.concat(found)

    return best


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product, nearest first.

    Ids are longs. Ties go to the smaller id, and a query never finds its own
    id. Vectors that are null, zero, not finite or not of the usual length take
    no part. Rows that repeat an id with the same vector count once.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    usable = usable_vectors(vectors, vec_id, vector).distinct()
    # A query needs k ids of an equal vector, and one more as its own may be among them.
    copies = Window.partitionBy("vector").orderBy("id")
    smallest = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    distinct = smallest.groupBy("vector").agg(F.min("id").alias("rep"), F.collect_list("id").alias("ids")).checkpoint()
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    count, longest = distinct.agg(F.count(F.lit(1)), F.max(norm)).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], result)

    def matrix(arrays: pa.Array) -> np.ndarray:
        return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)

    sample = distinct.orderBy(F.xxhash64("rep")).limit(FITTED_VECTORS).select("vector").toArrow()
    sample = lifted(matrix(sample["vector"].combine_chunks()), longest)
    lists = min(MAX_LISTS, max(1, count // LIST_VECTORS))
    centroids = balanced_centroids(sample, lists)
    probes, ratio = reach(sample, centroids, k)
    shared = spark.sparkContext.broadcast(CentroidGraph(centroids))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def lists_of(arrays: pa.Array) -> pa.Array:
        near, kept = lists_kept(lifted(matrix(arrays), longest), shared.value.centroids)
        return pa.array([lists[close] for lists, close in zip(near, kept)], pa.list_(pa.int32()))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def lists_to_read(arrays: pa.Array) -> pa.Array:
        read = []
        for query in np.column_stack([(rows := matrix(arrays)), np.zeros(len(rows))]):
            query = query * (longest / np.linalg.norm(query))
            ids, apart = shared.value.nearest(query, probes)
            read.append(ids[apart <= ratio**2 * apart[0]])
        return pa.array(read, pa.list_(pa.int32()))

    width = -(-len(centroids) // SHELVES)
    parts = 1 + int(count * COPIES * width / len(centroids)) // TASK_VECTORS
    shelf = F.floor(F.col("list") / width).cast("int").alias("shelf")
    part = F.pmod(F.xxhash64("rep"), F.lit(parts)).cast("int").alias("part")
    postings = distinct.select("rep", "vector", F.explode(lists_of("vector")).alias("list"))
    postings = postings.select("rep", "vector", "list", shelf, part)
    asked = usable_vectors(queries, vec_id, vector).distinct().withColumnRenamed("id", "query_id")
    reading = asked.select("query_id", "vector", lists_to_read("vector").alias("lists"))
    shelves = F.array_distinct(F.transform("lists", lambda x: F.floor(x / width).cast("int")))
    reading = reading.select("query_id", "vector", "lists", F.explode(shelves).alias("shelf"))
    reading = reading.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    hits = reading.groupBy("shelf", "part").cogroup(postings.groupBy("shelf", "part")).applyInPandas(
        _best_on_shelf(k + 1), "query_id long, rep long, score double"
    )
    hits = hits.groupBy("query_id", "rep").agg(F.max("score").alias("score"))
    # Each distinct vector stands for one id at least, so k + 1 of them hold the k best ids besides the query's own.
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "rep")
    hits = hits.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    found = hits.join(distinct.select("rep", "ids"), "rep").select("query_id", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.where("vec_id <> query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20, among all others."""
    vectors = spark.read.parquet(os.path.join(tables, "embeddings.parquet"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
