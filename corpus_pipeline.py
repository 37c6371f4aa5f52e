"""Training-data pipeline over a table of documents.

Each stage reads what the stage before it kept, written as Parquet:

1. quality: importance resampling leaves out junk;
2. near duplicates: one document of each SimHash group stays;
3. repeated passages: text that an earlier document holds is cut;
4. benchmark leaks: documents that hold a benchmark item go;
5. tokens: the remaining texts are encoded by byte-level BPE.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palimpsest.llm.byte_bpe import encode_documents, rank_path
from palimpsest.llm.chunk_dedup import cut_repeats
from palimpsest.llm.contamination import contained_items
from palimpsest.llm.quality import select_documents
from palimpsest.llm.simhash import near_duplicate_components
from palimpsest.session import new_output_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that importance resampling selects."""
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    return select_documents(docs, labels).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, and of several texts with that id the one with the smallest hash.

    Rows without an id stay only where their group has no other.
    """
    marked = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicate_components(marked, doc_id="_row").select(F.col("doc_id").alias("_row"), "component_id").distinct()
    ids = marked.select("_row", "doc_id").distinct().join(groups, "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = ids.groupBy("component_id").agg(F.min(order)["_row"].alias("_row")).select("_row")
    # Equal rows share a hash; one of them stays.
    copies = Window.partitionBy("_row").orderBy("_row")
    kept = marked.join(first, "_row").withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
    return kept.select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the passages that an earlier document holds."""
    cut = cut_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    items = spark.read.parquet(os.path.join(tables, "benchmark.parquet"))
    return docs.where(F.size(contained_items(spark, "text", items)) == 0)


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``doc_id, token_ids, n_tokens`` of every document."""
    encoded = encode_documents(docs, rank_path()).select("doc_id", "token_ids")
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is written to the shared folder and read again."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    for name, stage in STAGES:
        path = new_output_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
