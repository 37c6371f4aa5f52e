"""Token counts of whole texts without encoding them word by word.

A text falls into pre-tokens at white space, where a byte-level tokenizer never
merges across. Each pre-token's number of tokens is looked up on the task's own
machine, so no pre-token is ever shuffled. Two tiers answer:

1. a table of the frequent pre-tokens, broadcast to every task. A byte-pair
   vocabulary holds what was frequent in the text it was learned from, so the
   table is the vocabulary's own entries and never larger than that;
2. a cache in each worker process for all others. Misses are encoded once by the
   tokenizer library and then remembered.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Unicode white space.
SPACE = "\t-\r \x85\xa0  -     　"
PRE_TOKEN = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
#: A worker forgets its cache when it would hold more pre-tokens than this.
CACHE_ENTRIES = 600_000
GROUP_CHARS = 1_000_000
_loaded: dict[bytes, "TokenLengths"] = {}


class TokenLengths(dict):
    """Number of tokens by pre-token: the frequent ones and those met before."""

    def __init__(self, definition: bytes, frequent: dict[str, int]):
        from tokenizers import Tokenizer

        super().__init__(frequent)
        self.frequent = frequent
        self.tokenizer = Tokenizer.from_buffer(definition)
        specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.specials = re.compile("|".join(map(re.escape, specials))) if specials else None

    def learn(self, pre_tokens: set[str]) -> None:
        """Encode what is not known yet, all at once."""
        missing = list(pre_tokens.difference(self))
        if len(self) + len(missing) > CACHE_ENTRIES + len(self.frequent):
            self.clear()
            self.update(self.frequent)
            missing = list(pre_tokens.difference(self))
        encoded = self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)
        self.update(zip(missing, map(len, encoded)))

    def of(self, texts: list[str]) -> list[int]:
        """Tokens of whole texts; a special token's string counts as that one token."""
        specials, parts, owners = [0] * len(texts), [], []
        for row, text in enumerate(texts):
            pieces = self.specials.split(text) if self.specials else [text]
            specials[row] = len(pieces) - 1
            parts += map(PRE_TOKEN.findall, pieces)
            owners += [row] * len(pieces)
        self.learn(set(chain.from_iterable(parts)))
        for row, part in zip(owners, parts):
            specials[row] += sum(map(self.__getitem__, part))
        return specials


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about ``GROUP_CHARS`` characters, so that few pre-tokens are held at a time."""
    group, size = [], 0
    for value in texts:
        group.append(value.as_py() or "")
        size += len(group[-1])
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    yield group


def frequent_lengths(definition: bytes) -> dict[str, int]:
    """Lengths of the pre-tokens that the vocabulary itself lists."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    entries = [tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size())]
    whole = sorted({e for e in entries if PRE_TOKEN.fullmatch(e) and "�" not in e})
    if tokenizer.get_added_tokens_decoder():
        specials = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        whole = [e for e in whole if not any(s in e for s in specials)]
    encoded = tokenizer.encode_batch(whole, add_special_tokens=False)
    return {e: len(x.ids) for e, x in zip(whole, encoded)}


def token_count(spark: SparkSession, text: Column | str, tokenizer_file: str) -> Column:
    """Number of tokens of each text under a byte-level tokenizer definition (JSON).

    Null and empty texts have 0 tokens. No begin, end or padding tokens are
    added and nothing is truncated.
    """
    with open(tokenizer_file, "rb") as file:
        definition = file.read()
    splitter = json.loads(definition).get("pre_tokenizer") or {}
    if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or not splitter.get("use_regex", True):
        raise ValueError(f"{tokenizer_file}: only byte-level tokenizers without a prefix space can be counted")
    shared = spark.sparkContext.broadcast((definition, frequent_lengths(definition)))

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        definition, frequent = shared.value
        if definition not in _loaded:
            _loaded[definition] = TokenLengths(definition, frequent)
        lengths = _loaded[definition]
        return pa.array(chain.from_iterable(map(lengths.of, _groups(texts))), pa.int64())

    return count(text)


def count_document_tokens(
    docs: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 1024
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to each row.

    All rows stay, repeated ones too. Columns of these three names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumns({
        "n_bytes": F.octet_length(whole).cast("long"),
        "n_tokens": token_count(docs.sparkSession, whole, tokenizer_file),
    })
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text")
    definition = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_document_tokens(docs, definition).drop("text")
