"""Toxicity by compression distance.

Two zstandard dictionaries are built, one from toxic and one from ordinary
texts. Each holds the word beginnings that its own class shares and the other
lacks. A text is cut into windows, and every window is compressed once with each
dictionary: the more bytes the toxic one saves, the nearer the window is to
toxic language. The largest saving of any window decides, through a table of how
often labelled texts with at least that saving are toxic, so a single insult in
a very long text is not averaged away.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: At most so many labelled texts of each class are learned from.
LABELLED_TEXTS = 6_000
WINDOW_BYTES = 256
#: A beginning must stand before this share of a class's texts in different words, and this many times as often as in the other class.
MIN_SUPPORT = 0.02
MIN_RATIO = 20
#: Length of a beginning, which may reach over the end of a short word. With the space before it, this is the
#: shortest match that the compressor takes, so that no part of a beginning matches.
BEGINNING_BYTES = 5
TOXIC_FROM = 0.7
#: Ends every window, so that each of them is worth compressing and lengths can be compared.
FILLER = b" " * 64
#: The compressor finds nothing in the outermost bytes of a dictionary.
EDGE = 16
_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str) -> list[bytes]:
    """Lower-cased words without punctuation."""
    return text.lower().encode().translate(_LETTERS).split()


def windows(text: str, size: int = WINDOW_BYTES) -> Iterator[bytes]:
    """The whole text in windows of at most ``size`` bytes, cut between words where there are any."""
    data, begin = b" ".join(plain_words(text)), 0
    while begin < len(data):
        end = min(len(data), begin + size)
        if end < len(data):
            space = data.rfind(b" ", begin, end + 1)
            end = space if space > begin else end
        yield data[begin:end]
        begin = end + (data[end : end + 1] == b" ")


def compressor(dictionary: bytes):
    """A fast compressor that leaves unmatched letters as they are and matches nothing shorter than a beginning."""
    import zstandard as zstd

    settings = zstd.ZstdCompressionParameters(
        strategy=zstd.STRATEGY_FAST, min_match=BEGINNING_BYTES + 1, target_length=1, window_log=14, hash_log=16, chain_log=12,
        search_log=1, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    content = zstd.ZstdCompressionDict(dictionary, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstd.ZstdCompressor(dict_data=content, compression_params=settings)


@dataclass
class ToxicityModel:
    """The two dictionaries, and the share of toxic texts by largest saving."""

    toxic: bytes
    ordinary: bytes
    savings: np.ndarray
    shares: np.ndarray

    def saving(self, texts: pa.Array) -> np.ndarray:
        """Most bytes that the toxic dictionary saves over the ordinary one in any window of each text."""
        toxic, ordinary = compressor(self.toxic), compressor(self.ordinary)

        def of(text: str) -> int:
            pieces = (b" " + window + FILLER for window in windows(text))
            return max((len(ordinary.compress(p)) - len(toxic.compress(p)) for p in pieces), default=0)

        return np.array([of(text.as_py() or "") for text in texts], np.int64)

    def calibrated(self, savings: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, never falling as the saving grows."""
        return self.shares[np.searchsorted(self.savings, savings, "right").clip(1) - 1]


def beginnings(texts: DataFrame) -> DataFrame:
    """``toxic, beginning, support`` for texts marked ``toxic``.

    Support counts the different words that follow, so that copies of one text count once.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                words = plain_words(text.as_py() or "")
                found = [(a, b) for a, b in set(zip(words, words[1:])) if a != b]
                columns = [pa.array([p[k] for p in found], pa.binary()) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([toxic.as_py()] * len(found), pa.bool_()), *columns], ["toxic", "word", "next"]
                )

    pairs_of = texts.select("text", "toxic").mapInArrow(pairs, "toxic boolean, word binary, next binary").distinct()
    beginning = F.substring(F.concat("word", F.lit(b" ")), F.lit(1), F.lit(BEGINNING_BYTES)).alias("beginning")
    counted = pairs_of.groupBy("toxic", beginning).agg(F.count(F.lit(1)).alias("support"))
    return counted.where(F.length("beginning") == BEGINNING_BYTES)


def build_dictionaries(texts: DataFrame) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary of equal length."""
    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    counts = beginnings(texts).groupBy("beginning").agg(
        *(F.coalesce(F.sum(F.when(F.col("toxic") == kind, F.col("support"))), F.lit(0)).alias(name)
          for kind, name in ((True, "toxic"), (False, "ordinary")))
    )
    total = {"toxic": sizes.get(True, 0), "ordinary": sizes.get(False, 0)}

    def content(mine: str, other: str) -> bytes:
        often = F.col(mine) / max(1, total[mine]) > MIN_RATIO * (F.col(other) + 1) / max(1, total[other])
        rows = counts.where((F.col(mine) >= max(5, MIN_SUPPORT * total[mine])) & often).collect()
        found = {bytes(row["beginning"]): row[mine] for row in rows}
        return b"\n".join(b" " + b for b in sorted(found, key=lambda b: (found[b], b))) + b"\n"

    toxic, ordinary = content("toxic", "ordinary"), content("ordinary", "toxic")
    size = max(len(toxic), len(ordinary)) + EDGE
    return tuple(content.rjust(size, b"\n") + b"\n" * EDGE for content in (toxic, ordinary))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents that ``labels`` (``doc_id, toxic``) marks.

    At most ``LABELLED_TEXTS`` of each class are used, chosen by a hash of their
    ids. Without both classes every text gets the share of toxic labels.
    """
    spark = docs.sparkSession
    chosen = []
    for kind in (1, 0):
        marked = labels.where((F.col("toxic") == kind) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
        ids = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS).collect()
        chosen += [(row["doc_id"], kind == 1) for row in ids]
    # A bounded number of ids.
    known = F.broadcast(spark.createDataFrame(chosen, "labelled_id long, toxic boolean"))
    texts = docs.select("doc_id", "text").join(known, F.col("doc_id") == F.col("labelled_id")).select("text", "toxic")
    texts = texts.persist()
    toxic, ordinary = build_dictionaries(texts)
    model = ToxicityModel(toxic, ordinary, np.zeros(1, np.int64), np.zeros(1))
    saving = F.arrow_udf(lambda t: pa.array(model.saving(t)), T.LongType())
    seen = texts.select("toxic", saving("text").alias("saving")).groupBy("saving").agg(
        F.count(F.lit(1)).alias("texts"), F.sum(F.col("toxic").cast("int")).alias("toxic")
    ).orderBy("saving").toPandas()
    texts.unpersist()
    if len(seen):
        # One toxic and one ordinary text more in each step keep scores away from 0 and 1.
        shares = (seen["toxic"] + 0.5) / (seen["texts"] + 1.0)
        model.savings, model.shares = seen["saving"].to_numpy(), rising(shares.to_numpy(), seen["texts"].to_numpy())
    return model


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` by weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, wa, na), (b, wb, nb) = blocks[-2:]
            blocks[-2:] = [[(a * wa + b * wb) / (wa + wb), wa + wb, na + nb]]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score of each text, from 0 to 1; null and empty texts save nothing and score as such."""
    return F.arrow_udf(lambda texts: pa.array(model.calibrated(model.saving(texts))), T.DoubleType())(text)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; labels of the held-out third are never learned from."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
