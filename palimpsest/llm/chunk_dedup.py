"""Removal of passages that other documents already hold, by content-defined chunks.

A gear hash rolls over the bytes of a text and decides at which white space a
chunk ends. The decision depends on a few words around the place, so a passage falls
into the same chunks wherever it stands, and text inserted before it shifts
nothing. Chunks are compared across all documents by digest; the document with
the smallest id keeps a chunk, and runs of repeated chunks elsewhere are cut.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palimpsest.llm.word_hashes import row_slices, text_bytes
from palimpsest.session import new_output_path

#: A chunk ends where the rolling hash is smaller than at so many word ends on either side.
WORDS_AROUND = 4
#: Text without white space is cut at this length.
MAX_CHUNK_BYTES = 4096
#: Repeated runs shorter than this stay, as common phrases and single stock lines are no copied passages.
MIN_REPEAT_BYTES = 120
#: Fewer than so many digests are common, whatever the table's size: those that hold more than this part of all chunks.
COMMON_DIGESTS = 4096
_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CJK_LEAD = np.zeros(256, bool)
_CJK_LEAD[0xE3:0xEA] = True


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash at every byte: the gear values of the last 16 bytes, each shifted by its distance."""
    hashes = _GEAR[data]
    for reach in (1, 2, 4, 8):
        hashes[reach:] += hashes[:-reach] << np.uint32(reach)
    return hashes


def chunk_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where chunks end in texts laid end to end: at least ``WORDS_AROUND`` words apart.

    Words end after white space; a CJK character is a word.
    """
    word_end = _SPACE[data]
    word_end[2:] |= _CJK_LEAD[data[:-2]]
    places = np.flatnonzero(word_end)
    hashes, rows = gear_hashes(data)[places], np.searchsorted(bounds, places, "right")
    smallest = np.ones(len(places), bool)
    for step in range(1, WORDS_AROUND + 1):
        apart = rows[step:] != rows[:-step]
        smallest[:-step] &= apart | (hashes[:-step] < hashes[step:])
        smallest[step:] &= apart | (hashes[step:] <= hashes[:-step])
    return places[smallest] + 1


def split_long(begin: int, ends: list[int], data: np.ndarray) -> list[int]:
    """The same ends with further ones where a chunk would be longer than ``MAX_CHUNK_BYTES``."""
    if max(map(int.__sub__, ends, [begin, *ends[:-1]])) <= MAX_CHUNK_BYTES:
        return ends
    cuts, last = [], begin
    for end in ends:
        while end - last > MAX_CHUNK_BYTES:
            last += MAX_CHUNK_BYTES
            while 128 <= data[last] < 192:  # not inside a character
                last -= 1
            cuts.append(last)
        cuts.append(end)
        last = end
    return cuts


def chunks(text: Column | str) -> Column:
    """Each text's chunks as an array of ``digest, begin, end`` in bytes; none for null and empty texts.

    Digests are the 16 bytes of the 128-bit XXH3.
    """
    chunk = T.StructType(
        [T.StructField("digest", T.BinaryType()), T.StructField("begin", T.IntegerType()), T.StructField("end", T.IntegerType())]
    )

    @F.arrow_udf(T.ArrayType(chunk))
    def cut(texts: pa.Array) -> pa.Array:
        from xxhash import xxh3_128_digest

        data, offsets = text_bytes(texts)
        digests, begins, lasts, counts = [], [], [], [0]
        for first, last in row_slices(offsets):
            piece = data[offsets[first] : offsets[last]]
            raw = piece.tobytes()
            bounds = offsets[first : last + 1] - offsets[first]
            found = chunk_ends(piece, bounds)
            splits, bounds, found = np.searchsorted(found, bounds, "right").tolist(), bounds.tolist(), found.tolist()
            for row in range(last - first):
                begin, end = bounds[row], bounds[row + 1]
                ends = found[splits[row] : splits[row + 1]]
                if end > begin:
                    ends = split_long(begin, ends if ends and ends[-1] == end else [*ends, end], piece)
                starts = [begin, *ends[:-1]] if ends else []
                digests += [xxh3_128_digest(raw[a:b]) for a, b in zip(starts, ends)]
                begins += [a - begin for a in starts]
                lasts += [b - begin for b in ends]
                counts.append(len(digests))
        columns = [pa.array(digests, pa.binary()), pa.array(begins, pa.int32()), pa.array(lasts, pa.int32())]
        values = pa.StructArray.from_arrays(columns, ["digest", "begin", "end"])
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), values)

    return cut(text)


def _later_copies(shared: DataFrame) -> DataFrame:
    """The chunks that a smaller id, or an earlier place under the same id, holds too."""
    same_chunk = Window.partitionBy("doc_id", "digest").orderBy("text_hash", "begin", "end")
    place = F.struct("text_hash", "begin")
    later = (F.col("doc_id") > F.col("first_doc_id")) | (F.col("earliest") < place)
    return shared.withColumn("earliest", F.first(place).over(same_chunk)).where(later).drop("digest", "earliest")


def repeated_chunks(found: DataFrame) -> DataFrame:
    """All chunks but the first with their digest, and the smallest ``first_doc_id`` that holds it.

    A stock line may stand in every document. The few common digests are
    therefore broadcast, and only the others meet their chunks in a shuffle,
    where none of them fills a task. That shuffle also serves the comparison
    within documents.
    """
    first = found.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.count(F.lit(1)).alias("copies"))
    repeated, limit = first.where("copies > 1"), found.count() / COMMON_DIGESTS
    common = F.broadcast(repeated.where(F.col("copies") > limit).drop("copies"))
    others = repeated.where(F.col("copies") <= limit).drop("copies")
    # Keeps the column that an anti-join would prune, so that both sides read one count of the digests.
    rare = found.join(common, "digest", "left").where("first_doc_id IS NULL").drop("first_doc_id").join(others, "digest")
    return _later_copies(found.join(common, "digest")).unionByName(_later_copies(rare))


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, begin, end, first_doc_id, text_hash``: the passages to cut, in bytes of the text with that ``xxhash64``.

    A passage repeats when a document with a smaller id holds its chunks, or
    the same document holds them further ahead; ``first_doc_id`` is the smallest
    id that holds any of them. Only passages of at least ``MIN_REPEAT_BYTES``
    are given. Rows with a null id neither lend nor lose text. Different texts
    with the same id are documents of their own, in the order of their hashes;
    rows equal in id and text count as one document.
    """
    found = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.inline(chunks(text))
    )
    # Written once, as the chunks are read several times.
    path = new_output_path(docs.sparkSession, "chunks")
    found.write.parquet(path)
    repeats = repeated_chunks(docs.sparkSession.read.schema(found.schema).parquet(path))
    in_document = Window.partitionBy("doc_id", "text_hash").orderBy("begin", "end")
    repeats = repeats.withColumn(
        "starts", F.coalesce(F.col("begin") > F.max("end").over(in_document.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    )
    runs = repeats.withColumn("run", F.sum(F.col("starts").cast("int")).over(in_document))
    passages = runs.groupBy("doc_id", "text_hash", "run").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id")
    )
    long_enough = passages.where(F.col("end") - F.col("begin") >= MIN_REPEAT_BYTES)
    return long_enough.select("doc_id", "begin", "end", "first_doc_id", "text_hash")


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, passages: pa.Array) -> pa.Array:
    kept = []
    for text, cuts in zip(texts, passages):
        if cuts.is_valid and text.is_valid:
            data, parts, last = text.as_py().encode(), [], 0
            for cut in sorted(cuts.as_py(), key=lambda c: c["begin"]):
                parts.append(data[last : cut["begin"]])
                last = cut["end"]
            kept.append(b"".join([*parts, data[last:]]).decode())
        else:
            kept.append(text.as_py())
    return pa.array(kept, pa.string())


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows of ``docs`` with repeated passages cut from the text; every passage stays in its first document.

    A text that only repeats others becomes empty; its row stays.
    """
    passages = repeated_passages(docs, doc_id, text).groupBy(
        F.col("doc_id").alias("_cut_id"), F.col("text_hash").alias("_cut_hash")
    ).agg(F.collect_list(F.struct("begin", "end")).alias("_cuts"))
    same_text = (F.col(doc_id) == F.col("_cut_id")) & (F.xxhash64(text) == F.col("_cut_hash"))
    joined = docs.join(passages, same_text, "left")
    return joined.withColumn(text, _without(text, "_cuts")).drop("_cut_id", "_cut_hash", "_cuts")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of every document that an earlier document, or an earlier place in it, already holds."""
    return repeated_passages(spark.read.parquet(os.path.join(tables, "documents.parquet")))
