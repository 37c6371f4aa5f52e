"""Streams fed in two arrivals, restarted from their checkpoints, equal the batch jobs."""

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from compare import spark_rows
from locations import data_dir
from palimpsest import schemas
from palimpsest.operators import corpus, linking, reports
from palimpsest.sources.tables import read_table
from palimpsest.streaming import jobs


def two_arrivals(df, folder: str):
    """Split ``df`` into two Parquet files in ``folder``; the second one is written when called."""
    first, second = df.randomSplit([0.5, 0.5], seed=3)
    os.makedirs(folder)
    pq.write_table(first.toArrow(), os.path.join(folder, "part-a.parquet"))
    return lambda: pq.write_table(second.toArrow(), os.path.join(folder, "part-b.parquet"))


def rows(df) -> Counter:
    return spark_rows(df)


def test_ingest_stream_restarts_without_loss_or_repeats(spark):
    files = read_table(spark, data_dir("odd"), "thesis_files")
    root = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(root, "uploads")
    arrive_second = two_arrivals(files, source)
    run = jobs.StreamRun(os.path.join(root, "documents"), os.path.join(root, "checkpoint"))
    first = jobs.ingest_stream(spark, source, run).count()
    arrive_second()
    again = jobs.ingest_stream(spark, source, run)
    assert first <= again.count()
    assert rows(again) == rows(corpus.ingest_documents(files))
    assert rows(jobs.ingest_stream(spark, source, run)) == rows(again), "a restart with no new files adds nothing"


def test_page_report_stream_counts_every_page_once(spark):
    pages = read_table(spark, data_dir("odd"), "thesis_pages")
    root = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(root, "pages")
    arrive_second = two_arrivals(pages, source)
    run = jobs.StreamRun(os.path.join(root, "report"), os.path.join(root, "checkpoint"))
    jobs.page_report_stream(spark, source, run)
    arrive_second()
    report = jobs.page_report_stream(spark, source, run)
    assert rows(report) == rows(reports.count_by_year_kind(pages))


def test_link_stream_finds_every_link_once(spark):
    documents = read_table(spark, data_dir("sf0.001"), "thesis_documents")
    root = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(root, "documents")
    arrive_second = two_arrivals(documents, source)
    out = os.path.join(root, "links")
    jobs.link_stream(spark, source, out)
    arrive_second()
    links = jobs.link_stream(spark, source, out)
    searchable = linking.searchable_sentences(documents)
    batch = linking.link_phrases(linking.probes_of(searchable), linking.targets_of(searchable))
    assert rows(links) == rows(batch)


def test_link_stream_links_a_sentence_without_page_number_once(spark):
    # A made-up sentence, long enough to be searched for.
    text = "beseda za besedo teče " * 6
    rows = [(name, text, [(None, 0, len(text), text)]) for name in ("a", "b")]
    documents = spark.createDataFrame(rows, schemas.DOCUMENTS)
    root = tempfile.mkdtemp(prefix="run-")
    source, out = os.path.join(root, "documents"), os.path.join(root, "links")
    os.makedirs(source)
    for part in ("part-a.parquet", "part-b.parquet"):
        pq.write_table(documents.toArrow(), os.path.join(source, part))
        links = jobs.link_stream(spark, source, out)
    assert sorted((r.fileName_a, r.fileName_b) for r in links.collect()) == [("a", "b"), ("b", "a")]


def test_many_small_files_make_few_batches(spark):
    pages = read_table(spark, data_dir("sf0.001"), "thesis_pages")
    root = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(root, "pages")
    pages.repartition(6).write.parquet(source)
    run = jobs.StreamRun(os.path.join(root, "report"), os.path.join(root, "checkpoint"))
    report = jobs.page_report_stream(spark, source, run)
    assert rows(report) == rows(reports.count_by_year_kind(pages))
    assert [name for name in os.listdir(os.path.join(run.checkpoint, "commits")) if name.isdigit()] == ["0"]
    small = jobs.StreamRun(os.path.join(root, "small-report"), os.path.join(root, "small-checkpoint"))
    assert rows(jobs.page_report_stream(spark, source, small, batch_bytes=1)) == rows(report)
    assert len([name for name in os.listdir(os.path.join(small.checkpoint, "commits")) if name.isdigit()]) == 6
