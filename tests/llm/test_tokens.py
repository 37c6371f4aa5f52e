"""Token counts, encoding and decoding against the tokenizer libraries."""

import os

import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from palimpsest.llm import byte_bpe, token_counts

TEXTS = [
    None, "", " ", "\n\n", "Hello  world, it's 12 o'clock!\t\n", "a <|endoftext|> b <|endoftext|>", "Grüße ꟎ 你好 \x1c x　y",
    "  lead and trail  ", "word " * 3000, "x" * 5000, "😀 é \x00", "same", "same",
]


def _docs(spark):
    rows = list(enumerate(TEXTS)) + [(None, "no id")]
    return spark.createDataFrame([(i, t, "kept", 7) for i, t in rows], "doc_id long, text string, n_bytes string, other int")


def test_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = token_counts.count_document_tokens(_docs(spark), path).collect()
    assert len(found) == len(TEXTS) + 1
    for row in found:
        text = row["text"] or ""
        tokens = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_tokens"], row["n_bytes"]) == (tokens, len(text.encode())), text[:40]
        assert row["over_limit"] == (tokens > 1024) and row["other"] == 7


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    ranks = byte_bpe.read_ranks(byte_bpe.rank_path())
    library = byte_bpe.encoding(ranks)
    assert isinstance(library, tiktoken.Encoding)
    encoded = byte_bpe.encode_documents(_docs(spark), byte_bpe.rank_path())
    rows = encoded.withColumn("back", byte_bpe.decode(spark, F.col("token_ids"), byte_bpe.rank_path())).collect()
    for row in rows:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]) == (row["text"] or "").encode()


def test_long_texts_are_cut_where_nothing_crosses():
    library = byte_bpe.encoding(byte_bpe.read_ranks(byte_bpe.rank_path()))
    text = "It's  12\n\n\tmore   words, 'll see!  " * 40
    pieces = list(byte_bpe.safe_pieces(text, 50))
    assert len(pieces) > 10 and "".join(pieces) == text
    assert sum((library.encode_ordinary(p) for p in pieces), []) == library.encode_ordinary(text)


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert token_counts.count_document_tokens(_docs(spark).limit(0), path).count() == 0
    assert byte_bpe.round_trip(_docs(spark).limit(0), byte_bpe.rank_path()).count() == 0
