"""Byte-level BPE encoding and decoding with a local rank file.

The encoder is the tiktoken library with the ranks and the split pattern given.
Long texts are first cut in front of white space that follows a visible
character: no match of the pattern reaches across such a place, so the pieces
give exactly the ids of the whole text while the library's work and memory stay
bounded. Decoding joins the raw bytes of the ids; they need not be valid UTF-8.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palimpsest.llm.token_counts import SPACE

#: How texts are split before byte pairs are merged, for the 50k vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are handed to the encoder in pieces of about so many characters.
PIECE_CHARS = 200_000
SAFE_CUT = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
_loaded: dict[tuple[bytes, str], object] = {}


def read_ranks(path: str) -> bytes:
    """The rank file's bytes: lines of a base64 token and its rank."""
    with open(path, "rb") as file:
        return file.read()


def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN):
    """The tiktoken encoding of a rank file, built once in each process."""
    if (ranks, pattern) not in _loaded:
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        _loaded[ranks, pattern] = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})
    return _loaded[ranks, pattern]


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Pieces of at least ``size`` characters, cut only where no match of the pattern can cross."""
    begin = 0
    while len(text) - begin > size and (cut := SAFE_CUT.search(text, begin + size)):
        yield text[begin : cut.start()]
        begin = cut.start()
    yield text[begin:]


def encode(spark: SparkSession, text: Column | str, rank_file: str) -> Column:
    """Token ids of each text, without special tokens; null counts as empty."""
    shared = spark.sparkContext.broadcast(read_ranks(rank_file))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids_of(texts: pa.Array) -> pa.Array:
        encoder = encoding(shared.value)
        parts, ends = [np.zeros(0, np.uint32)], [0]
        for text in texts:
            pieces = [
                encoder.encode_to_numpy(piece, disallowed_special=()) for piece in safe_pieces(text.as_py() or "")
            ]
            parts += pieces
            ends.append(ends[-1] + sum(map(len, pieces)))
        values = pa.array(np.concatenate(parts).astype(np.int32))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return ids_of(text)


def decode(spark: SparkSession, ids: Column, rank_file: str) -> Column:
    """The bytes that token ids stand for; null ids stand for none."""
    shared = spark.sparkContext.broadcast(read_ranks(rank_file))

    @F.arrow_udf(T.BinaryType())
    def bytes_of(lists: pa.Array) -> pa.Array:
        decoder = encoding(shared.value)
        ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        decoded = (decoder.decode_bytes(ids[a:b].tolist()) for a, b in zip(ends, ends[1:]))
        return pa.array(decoded, pa.binary())

    # The plain function between the two Python steps keeps Spark from encoding a second time inside this one.
    return bytes_of(F.coalesce(ids, F.array().cast("array<int>")))


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` to every row; all rows stay, and a column of that name is replaced."""
    return docs.withColumn("token_ids", encode(docs.sparkSession, F.col(text), rank_file))


def rank_path() -> str:
    """The 50k rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every document and decode the ids again; both are returned as SHA-256 digests."""
    encoded = encode_documents(docs.select("doc_id", "text"), rank_file).select("doc_id", "token_ids")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(docs.sparkSession, F.col("token_ids"), rank_file), 256).alias("decoded_sha256"),
    )


def document_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    return round_trip(spark.read.parquet(os.path.join(tables, "documents.parquet")), rank_path())
