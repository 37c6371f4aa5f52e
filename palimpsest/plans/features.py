"""Term features and clustering of the stored documents."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from palimpsest.operators import features
from palimpsest.session import new_output_path
from palimpsest.sources import sinks
from palimpsest.sources.tables import read_table

log = logging.getLogger(__name__)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "thesis_documents")


def tokenize_documents(spark: SparkSession, tables: str) -> DataFrame:
    return features.tokenize(_documents(spark, tables)).select("fileName", "words")


def hashed_term_counts(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    return features.hashed_term_counts(_documents(spark, tables), n)


def tf_idf_features(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    return features.tf_idf_features(_documents(spark, tables), n)


def cluster_documents(spark: SparkSession, tables: str, k: int = 10, seed: int = 1) -> DataFrame:
    """k-means labels of the documents.

    The fitted centres are written next to the labels in the work folder and
    the number of rows per cluster is logged.
    """
    result = features.cluster_documents(_documents(spark, tables), k, seed)
    out = new_output_path(spark, "clusters")
    sinks.write_dataset(result.predictions.select("fileName", "prediction"), f"{out}/labels")
    sinks.write_dataset(result.centre_table(), f"{out}/centres")
    sizes = {r["prediction"]: r["rows"] for r in result.sizes().collect()}
    log.info("cluster sizes: %s", sizes)
    return spark.read.parquet(f"{out}/labels")
