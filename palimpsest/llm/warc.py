"""Web archive files and a check that two replicas of an archive still agree.

Every record is compressed on its own, so damage to a stored file spoils only the
records it touches. The stored bytes of each record are hashed, and the hashes
are combined into a tree over ordered ranges of each file. Replicas whose roots
agree are equal, their order included. Where roots differ only the differing
branches are followed down, so finding a damaged record takes a few small joins
whatever the size of the archive. Inside ranges that differ, records are matched
by their ids, so that a lost record does not make the ones after it look changed.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palimpsest.session import work_dir

RECORD_END = "\r\n\r\n"
#: Keeps a file small enough to be read by one task.
RECORDS_PER_FILE = 2_000
FAN_OUT = 16
#: Compressed bytes read at once; what comes before a damaged stretch of this size can still be read.
READ_BYTES = 64
_MEMBER = re.compile(rb"\x1f\x8b\x08")
_RECORD_ID = re.compile(rb"^warc-record-id:\s*([^\r\n]*)", re.I | re.M)
_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.I | re.M)
_TARGET = re.compile(rb"^warc-target-uri:\s*([^\r\n]*)", re.I | re.M)


@F.arrow_udf(T.BinaryType())
def _compressed(records: pa.Array) -> pa.Array:
    """A gzip member for each record, without its last byte.

    That byte is zero for records under 16 MB, and the writer puts it between
    rows. Longer records are followed by an empty member, which ends in zero.
    """
    members = (gzip.compress(record.as_py().encode(), 6, mtime=0) for record in records)
    return pa.array([(m if m[-1] == 0 else m + gzip.compress(b"", mtime=0))[:-1] for m in members], pa.binary())


def write_archive(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` as resource records into WARC files under ``path``, each a gzip member.

    Null pages are written as empty ones.
    """
    digest = F.md5(F.concat_ws("|", F.col("page_id").cast("string"), "url").cast("binary"))
    record_id = F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    html = F.coalesce("html", F.lit(""))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: <urn:uuid:"), record_id, F.lit(">")),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\r\n]", "")),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(html)),
    )
    records = pages.select(_compressed(F.concat(header, F.lit(RECORD_END), html, F.lit(RECORD_END))).cast("string"))
    records.write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    jvm, hadoop = pages.sparkSession._jvm, pages.sparkSession._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(hadoop)
    for file in files.listStatus(folder):
        name = file.getPath().getName()
        if name.endswith(".txt"):
            files.rename(file.getPath(), jvm.org.apache.hadoop.fs.Path(folder, name.removesuffix("txt") + "warc.gz"))


def split_records(data: bytes) -> Iterator[tuple[int, int, str | None]]:
    """``begin, end, uri`` of each record in an uncompressed archive file.

    When a header can't be read, all up to the next one counts as one record.
    """
    begin = 0
    while begin < len(data):
        body = data.find(b"\r\n\r\n", begin) + 4
        header = data[begin:body]
        length = _LENGTH.search(header)
        if body < 4 or not length:
            following = data.find(b"\r\n\r\nWARC/", begin)
            end = following + 4 if following >= 0 else len(data)
            yield begin, end, None
            begin = end
            continue
        end = min(len(data), body + int(length[1]) + 4)
        target = _TARGET.search(header)
        yield begin, end, target[1].decode(errors="replace") if target else None
        begin = end


def inflate(data: bytes, begin: int, most: int | None = None) -> tuple[bytes, int | None]:
    """What can be read of the gzip member at ``begin``, and where it ends; None if it is damaged or cut off."""
    member, content, at = zlib.decompressobj(31), [], begin
    last = len(data) if most is None else min(len(data), begin + most)
    try:
        while at < last and not member.eof:
            content.append(member.decompress(data[at : at + READ_BYTES]))
            at += READ_BYTES
    except zlib.error:
        return b"".join(content), None
    return b"".join(content), min(at, len(data)) - len(member.unused_data) if member.eof else None


def stored_records(data: bytes) -> Iterator[tuple[int, int, bytes, bytes, bool]]:
    """``begin, end, header, hashed bytes, readable`` of each record in a stored file, compressed or not.

    Reading goes on at the next record after a damaged one. Records that share
    a gzip member have its place, and their content is hashed.
    """
    if data[:5] == b"WARC/":
        for begin, end, _ in split_records(data):
            yield begin, end, data[begin:end].partition(b"\r\n\r\n")[0], data[begin:end], True
        return
    begin = 0
    while begin < len(data):
        content, end = inflate(data, begin)
        readable = end is not None
        if not readable:
            starts = (m.start() for m in _MEMBER.finditer(data, begin + 1))
            end = next((at for at in starts if inflate(data, at, 4 * READ_BYTES)[0][:5] == b"WARC/"), len(data))
        records = [content[a:b] for a, b, _ in split_records(content)] or [b""] * (not readable)
        for number, record in enumerate(records, 1):
            hashed = data[begin:end] if len(records) == 1 else record
            yield begin, end, record.partition(b"\r\n\r\n")[0], hashed, readable or number < len(records)
        begin = end


def archive_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, place, begin, end, record, uri, digest, readable`` of every record of the archive files under ``path``.

    ``record`` is the record's id and how many with that id came before it in
    the file. The id of the job that wrote a file is left out of its name, so
    that replicas written by different jobs can be compared.
    """
    schema = "file string, place long, begin long, end long, record string, uri string, digest string, readable boolean"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), *[pa.int64()] * 3, *[pa.string()] * 3, pa.bool_()]
        names = [column.split()[0] for column in schema.split(", ")]
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                found, seen = [], Counter()
                for place, (begin, end, header, hashed, readable) in enumerate(stored_records(content.as_py())):
                    name, target = _RECORD_ID.search(header), _TARGET.search(header)
                    record = name[1].decode(errors="replace") if name else f"at {begin}"
                    uri = target[1].decode(errors="replace") if target else None
                    digest = sha256(hashed).hexdigest()
                    found.append((file.as_py(), place, begin, end, f"{record} {seen[record]}", uri, digest, readable))
                    seen[record] += 1
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate(kinds)], names)

    files = spark.read.format("binaryFile").load(path)
    name = F.regexp_replace(F.regexp_extract("path", "([^/]*)$", 1), "-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "")
    return files.select(name.alias("file"), "content").mapInArrow(parse, schema)


def hash_tree(records: DataFrame, height: int) -> list[DataFrame]:
    """Levels ``file, range, digest`` from one root for each file down to ranges of ``FAN_OUT`` records.

    Every level is stored, so that none is computed again for the one above it.
    """
    level, levels = records.select("file", F.col("place").alias("range"), "digest"), []
    for _ in range(height + 1):
        children = F.array_sort(F.collect_list(F.struct("range", "digest")))
        level = level.groupBy("file", F.floor(F.col("range") / FAN_OUT).alias("above")).agg(
            F.sha2(F.to_json(children).cast("binary"), 256).alias("digest")
        ).withColumnRenamed("above", "range").checkpoint()
        levels.append(level)
    return levels[::-1]


def compare_replicas(spark: SparkSession, first: str, second: str) -> DataFrame:
    """Records that differ between two replicas: ``file, place, begin, end, uri, status``.

    ``status`` is ``damaged`` where either replica can't be read, else
    ``changed``, or ``missing`` or ``added`` in the second replica. Records that
    agree but stand in another order among those that both replicas hold are
    ``moved``. A damaged record whose id is lost too is also ``missing`` or
    ``added``. Offsets are those of the stored file in the first replica, or in
    the second for records that only it has. Equal replicas give no rows.
    """
    work_dir(spark)
    replicas = [archive_records(spark, path).checkpoint() for path in (first, second)]
    last, height = max(records.agg(F.max("place")).first()[0] or 0 for records in replicas), 0
    while last >= FAN_OUT ** (height + 1):
        height += 1
    suspects = None
    for levels in zip(*(hash_tree(records, height) for records in replicas)):
        if suspects is not None:
            parents = suspects.withColumnRenamed("range", "parent")
            levels = [
                level.withColumn("parent", F.floor(F.col("range") / FAN_OUT)).join(parents, ["file", "parent"], "left_semi") for level in levels
            ]
        a, b = levels[0].alias("a"), levels[1].alias("b")
        differ = ~F.col("a.digest").eqNullSafe(F.col("b.digest"))
        suspects = a.join(b, ["file", "range"], "full").where(differ).select("file", "range").checkpoint()
    a, b = (
        r.withColumn("range", F.floor(F.col("place") / FAN_OUT)).join(suspects, ["file", "range"], "left_semi").alias(name)
        for r, name in zip(replicas, "ab")
    )
    both = F.col("a.digest").isNotNull() & F.col("b.digest").isNotNull()
    # How many of the records that both hold come before, in each replica.
    order = [F.row_number().over(Window.partitionBy("file", both).orderBy(f"{name}.place")) for name in "ab"]
    status = (
        F.when(~F.col("a.readable") | ~F.col("b.readable"), "damaged")
        .when(F.col("b.digest").isNull(), "missing").when(F.col("a.digest").isNull(), "added")
        .when(F.col("a.digest") != F.col("b.digest"), "changed").when(order[0] != order[1], "moved")
    )
    either = [F.coalesce(f"a.{name}", f"b.{name}").alias(name) for name in ("place", "begin", "end", "uri")]
    same_damage = both & (F.col("a.digest") == F.col("b.digest")) & (order[0] == order[1])
    found = a.join(b, ["file", "record"], "full").select("file", *either, status.alias("status"), same_damage.alias("_same"))
    return found.where(~F.coalesce("_same", F.lit(False))).drop("_same")
