"""Streaming versions of ingest, the page report and phrase linking.

Each stream keeps its progress in a checkpoint folder, so a stopped and
restarted query neither loses nor repeats input:

* Ingest appends documents rows through the Parquet file sink, whose commit
  log makes every micro-batch land exactly once.
* The page report is a streaming aggregation; its counts live in the state
  store and every batch rewrites the complete report.
* Linking keeps the searchable sentences seen so far in a table partitioned
  by batch id. Batch ``k`` reads only partitions below ``k`` and overwrites
  its own partitions, so replaying a batch after a failure gives the same
  rows once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palimpsest import schemas
from palimpsest.operators import corpus, linking, reports
from palimpsest.session import is_directory, new_output_path
from palimpsest.sources.tables import table_path


@dataclass
class StreamRun:
    """Where a stream writes its result and keeps its progress."""

    output: str
    checkpoint: str


# Bytes of new files that one batch takes; a larger file is a batch of its own. Every batch
# has a fixed cost in tasks and plans, so many small files must not make many batches.
BATCH_BYTES = 128 * 1024 * 1024


def parquet_stream(spark: SparkSession, source: str, schema: T.StructType, batch_bytes: int) -> DataFrame:
    """A stream over the Parquet files of a table, folder or single file alike."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if is_directory(spark, source):
        return reader.parquet(source)
    folder, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(writer, run: StreamRun) -> None:
    query = writer.option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_stream(spark: SparkSession, source: str, run: StreamRun, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Ingest a stream of file listings (Parquet) into a documents table.

    Late files (old time stamps) are ingested like any other: nothing here
    depends on event time. Returns the documents table read back.
    """
    files = parquet_stream(spark, source, schemas.FILES, batch_bytes)
    documents = corpus.ingest_documents(files)
    _run(documents.writeStream.format("parquet").option("path", run.output).outputMode("append"), run)
    return spark.read.schema(schemas.DOCUMENTS).parquet(run.output)


def streaming_ingest_files(spark: SparkSession, tables: str) -> DataFrame:
    """The documents table built from the uploaded files read as a stream."""
    root = new_output_path(spark, "stream-ingest")
    run = StreamRun(os.path.join(root, "documents"), os.path.join(root, "checkpoint"))
    return ingest_stream(spark, table_path(tables, "thesis_files"), run)


def page_report_stream(spark: SparkSession, source: str, run: StreamRun, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Keep the year and kind report of a page stream up to date; returns the latest report."""
    pages = parquet_stream(spark, source, schemas.PAGES, batch_bytes)
    counts = reports.count_by_year_kind(pages)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(run.output)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), run)
    return reports.order_report(spark.read.schema("at_year string, kind string, number_of bigint").parquet(run.output))


def streaming_page_report(spark: SparkSession, tables: str) -> DataFrame:
    root = new_output_path(spark, "stream-report")
    run = StreamRun(os.path.join(root, "report"), os.path.join(root, "checkpoint"))
    return page_report_stream(spark, table_path(tables, "thesis_pages"), run)


SEARCHABLE_SCHEMA = T.StructType(
    [
        T.StructField("fileName", T.StringType()),
        T.StructField("pageNumber", T.IntegerType()),
        T.StructField("sentenceIndex", T.IntegerType()),
        T.StructField("sentence", T.StringType()),
        T.StructField("tokens", T.ArrayType(T.StringType())),
        T.StructField("is_target", T.BooleanType()),
        T.StructField("batch", T.LongType()),
    ]
)
LINK_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c.startswith(("pageNumber", "sentenceIndex")) else T.StringType())
        for c in linking.LINK_COLUMNS
    ]
    + [T.StructField("batch", T.LongType())]
)


def _write_batch(df: DataFrame, path: str) -> None:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy("batch").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def link_stream(spark: SparkSession, source: str, root: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Link the sentences of arriving documents to the archive and the archive to them.

    For batch ``k``: its new eligible sentences (those not seen in earlier
    batches) probe all targets seen so far including their own, and the
    earlier probes search the new targets. Every link is found in exactly
    one batch.
    """
    store = os.path.join(root, "searchable")
    links_path = os.path.join(root, "links")
    run = StreamRun(links_path, os.path.join(root, "checkpoint"))
    # Created on the first start only: a restarted stream keeps the batches it has written.
    if not is_directory(spark, store):
        spark.createDataFrame([], SEARCHABLE_SCHEMA).write.partitionBy("batch").parquet(store)
    if not is_directory(spark, links_path):
        spark.createDataFrame([], LINK_SCHEMA).write.partitionBy("batch").parquet(links_path)

    def link_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = spark.read.schema(SEARCHABLE_SCHEMA).parquet(store).where(F.col("batch") < batch_id)
        arrived, known = linking.searchable_sentences(batch), earlier.select(*linking.KEY)
        # A missing page number equals a missing page number: such a sentence is linked once too.
        same = reduce(and_, [arrived[c].eqNullSafe(known[c]) for c in linking.KEY])
        fresh = arrived.join(known, same, "left_anti")
        _write_batch(fresh.withColumn("batch", F.lit(batch_id).cast("long")), store)
        fresh = spark.read.schema(SEARCHABLE_SCHEMA).parquet(store).where(F.col("batch") == batch_id)
        everything = earlier.unionByName(fresh)
        found = linking.link_phrases(linking.probes_of(fresh), linking.targets_of(everything))
        if batch_id > 0:  # nothing is earlier than the first batch
            found = found.unionByName(linking.link_phrases(linking.probes_of(earlier), linking.targets_of(fresh)))
        _write_batch(found.withColumn("batch", F.lit(batch_id).cast("long")), links_path)

    documents = parquet_stream(spark, source, schemas.DOCUMENTS, batch_bytes)
    _run(documents.writeStream.foreachBatch(link_batch), run)
    return spark.read.schema(LINK_SCHEMA).parquet(links_path).select(*linking.LINK_COLUMNS)


def streaming_link_new_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Phrase links of the stored documents, found incrementally as documents stream in."""
    return link_stream(spark, table_path(tables, "thesis_documents"), new_output_path(spark, "stream-links"))
