"""Quality selection by importance resampling.

Two generative models of hashed word n-grams are counted: one on texts known to
be good (the target), one on the whole raw corpus. A document's log weight is
the log-likelihood ratio of the two; junk is likelier under the raw corpus and
weighs little. Gumbel noise is added to each log weight and the ``k`` largest
sums are kept, which draws ``k`` documents without replacement in proportion to
their weights.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palimpsest.llm.word_hashes import byte_classes, hash_words, mix
from palimpsest.session import work_dir

BUCKETS = 10_000
#: At most so many labelled documents serve as the target and to place the cut.
LABELLED_DOCUMENTS = 20_000
BINS = 4096
#: Words and runs of punctuation are tokens of their own.
TOKENS = byte_classes(punctuation=2)


def ngram_buckets(texts: pa.Array, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashed words and pairs of neighbouring words of each text, slice by slice.

    Gives the slice's first text, the buckets, and the text within the slice
    that each belongs to. A word that repeats its predecessor makes the same
    pair whatever the word is, so stuttering text has a feature in common.
    """
    for words in hash_words(texts, TOKENS):
        rows, hashes = words.rows(), words.hashes
        same_text = rows[1:] == rows[:-1]
        first, second = hashes[:-1][same_text], hashes[1:][same_text]
        pairs = np.where(first == second, np.uint64(1), mix(first * np.uint64(3) + second))
        features = np.concatenate([hashes, pairs]) % np.uint64(buckets)
        yield words.first_row, features.astype(np.int64), np.concatenate([rows, rows[1:][same_text]])


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """How often each bucket occurs in all texts and in those where ``is_target`` holds.

    ``texts`` has the columns ``text, is_target``. Every task sends one row for
    each bucket, whatever it has read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            wanted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, features, rows in ngram_buckets(batch.column(0), buckets):
                raw += np.bincount(features, minlength=buckets)
                target += np.bincount(features[wanted[first + rows]], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(raw), pa.array(target)], ["b", "r", "t"])

    counted = texts.select("text", "is_target").mapInArrow(count, "b long, r long, t long")
    rows = counted.groupBy("b").agg(F.sum("r").alias("r"), F.sum("t").alias("t")).collect()
    raw, target = np.zeros(buckets), np.zeros(buckets)
    for row in rows:
        raw[row["b"]], target[row["b"]] = row["r"], row["t"]
    return raw, target


def log_ratio(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of target over raw probability for each bucket, with one added to every count."""
    return np.log((target + 1) / (target + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())


def log_weight(text: Column | str, ratios: np.ndarray) -> Column:
    """Log-likelihood ratio of each text; 0 for null and empty texts."""

    @F.arrow_udf(T.DoubleType())
    def weigh(texts: pa.Array) -> pa.Array:
        weights = np.zeros(len(texts))
        for first, features, rows in ngram_buckets(texts, len(ratios)):
            sums = np.bincount(rows, weights=ratios[features])
            weights[first : first + len(sums)] = sums
        return pa.array(weights)

    return weigh(text)


def gumbel(key: Column | str, seed: int = 1) -> Column:
    """Standard Gumbel noise that depends on the key and seed alone, so that a rerun draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int) -> float:
    """The exact ``k``-th largest value of a one-column frame, from a few rounds of bin counts."""
    values = values.toDF("value")
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        width = (high - low) / BINS
        within = values.where(F.col("value").between(low, high))
        bins = within.groupBy(F.floor((F.col("value") - low) / width).alias("bin")).agg(
            F.count(F.lit(1)), F.min("value"), F.max("value")
        )
        for _, count, low, high in sorted(bins.collect(), reverse=True):
            if k <= count:
                break
            k -= count
    return low


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight from which on labelled documents are best told good from bad, both kinds counting alike."""
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    bad_below = np.append(0, np.cumsum(~good)) / max(1, (~good).sum())
    good_below = np.append(0, np.cumsum(good)) / max(1, good.sum())
    gain = bad_below - good_below
    gain[1:-1][weights[1:] == weights[:-1]] = -1
    at = int(np.argmax(gain))
    if at == 0:
        return -np.inf
    return weights[-1] + 1 if at == len(weights) else (weights[at - 1] + weights[at]) / 2


def select_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that importance resampling keeps, with ``log_weight`` and ``sample_key``.

    ``labels`` has ``doc_id, quality``; its good documents are the target, and
    the sample is as large as the number of documents that weigh more than the
    cut between good and bad ones. Of the labelled documents at most
    ``LABELLED_DOCUMENTS``, chosen by a hash of their ids, are used; the raw
    model, the weights and the choice cover every document. Texts that are null
    or empty weigh 0. Rows with equal keys are kept or left together. Without a
    label of each kind every row stays. Columns of the two names are replaced.
    """
    work_dir(docs.sparkSession)
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").distinct()
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(LABELLED_DOCUMENTS).collect()
    quality = docs.sparkSession.createDataFrame(known, "labelled_id long, quality int").dropDuplicates(["labelled_id"])
    # At most LABELLED_DOCUMENTS pairs of numbers.
    marked = docs.select("doc_id", "text").join(F.broadcast(quality), F.col("doc_id") == F.col("labelled_id"), "left")
    target = F.coalesce(F.col("quality") == 1, F.lit(False))
    ratios = log_ratio(*bucket_counts(marked.select("text", target.alias("is_target"))))
    weight = log_weight(F.col("text"), ratios)
    weighed = marked.select("doc_id", "quality", weight.alias("log_weight"))
    weighed = weighed.withColumn("sample_key", F.col("log_weight") + gumbel("doc_id")).checkpoint()
    seen = weighed.where("quality is not null").select("log_weight", "quality").toPandas()
    good = seen["quality"].to_numpy() == 1
    least = -np.inf
    if good.any() and not good.all():
        cut = float(best_cut(seen["log_weight"].to_numpy(), good))
        size = weighed.where(F.col("log_weight") >= cut).count()
        least = kth_largest(weighed.select("sample_key"), size) if size else np.inf
    kept = docs.withColumn("log_weight", weight).withColumn("sample_key", F.col("log_weight") + gumbel("doc_id"))
    return kept.where(F.col("sample_key") >= F.lit(float(least)))


def selected_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Ids and weights of the documents that quality selection keeps."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    return select_documents(docs, labels).select("doc_id", "log_weight", "sample_key")
