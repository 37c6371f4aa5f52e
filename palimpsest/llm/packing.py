"""Packing of tokenized documents into as few equally long training sequences as possible.

Only the lengths of the pieces matter for the packing, and there are no more
different lengths than a sequence has tokens. So the packing is planned on their
counts, a table of bounded size, and then carried out on all pieces in parallel.

The plan is made by minimum bin slack. The longest piece left opens a sequence.
A subset-sum search over the lengths still available, with one bit for every fill
level, finds the combination that fills the rest best. As long as enough pieces of
these lengths are left, the next sequences would be filled by the same combination,
so it is taken that many times at once.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palimpsest.llm.byte_bpe import safe_pieces
from palimpsest.llm.token_counts import SPACE
from palimpsest.session import work_dir

#: Tokens in a sequence.
CAPACITY = 2048
#: Pieces of one length are numbered in groups of about so many.
GROUP_ROWS = 5_000
#: A worker forgets its cache when it would hold more words than this.
CACHE_ENTRIES = 1_000_000
WORD = re.compile(f"[^{SPACE}]+")
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Letters and marks that every version of Unicode classes alike.
LATIN = re.compile("[!-\u024f]+")
_loaded: dict[bytes, "WordIds"] = {}


class WordIds(dict):
    """Token ids of the words met so far, as little-endian 32-bit numbers.

    Most new words are known stems with another ending or mark. So the tokenizer's
    own steps are taken one by one, and its merges run once for each distinct part.
    """

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(definition)
        split = json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]
        self.part = regex.compile(split["pattern"]["Regex"])
        self.model = self.tokenizer.model
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.specials = re.compile("|".join(map(re.escape, specials)) or "(?!)")
        self.parts: dict[str, bytes] = {}
        # These letters are normalised alike wherever they stand.
        self.normal = {c: self.tokenizer.normalizer.normalize_str(chr(c)) for c in range(ord("!"), 0x250)}

    def part_ids(self, part: str) -> bytes:
        """Ids of one match of the tokenizer's split pattern."""
        if part not in self.parts:
            plain = part.isascii() and part.isprintable()
            mapped = part if plain else self.byte_level.pre_tokenize_str(part)[0][0]
            self.parts[part] = b"".join(t.id.to_bytes(4, "little") for t in self.model.tokenize(mapped))
        return self.parts[part]

    def learn(self, words: list[str]) -> None:
        latin = [word for word in words if LATIN.fullmatch(word) and not self.specials.search(word)]
        if latin:
            normal = " ".join(latin).translate(self.normal).split(" ")
            for word, parts in zip(latin, map(self.part.findall, normal)):
                self[word] = b"".join(map(self.part_ids, parts))
        others = [word for word in words if word not in self]
        for word, encoded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self[word] = np.array(encoded.ids, "<u4").tobytes()

    def of(self, text: str) -> bytes:
        """Ids of a whole text; words it has not met yet are learned together."""
        ids = []
        for piece in safe_pieces(text):
            # Only these four characters count as white space for str.split, but not for tokenizers.
            words = WORD.findall(piece) if SEPARATORS.search(piece) else piece.split()
            missing = [word for word in set(words) if word not in self]
            if missing:
                if len(self) + len(missing) > CACHE_ENTRIES:
                    self.clear()
                    missing = list(set(words))
                if len(self.parts) > CACHE_ENTRIES:
                    self.parts.clear()
                self.learn(missing)
            ids += map(self.__getitem__, words)
        return b"".join(ids)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, text: str = "text", capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Replace ``text`` by the document's tokens in pieces of at most ``capacity``: ``piece, start, length, ids``.

    A document is its token ids followed by ``end_id``, so null and empty texts
    have one token. ``piece`` counts from 0, ``start`` is the number of the
    document's tokens before the piece, and ``ids`` holds little-endian 32-bit
    numbers. The tokenizer must drop white space and never merge across it. All
    rows and all other columns stay; columns with the new names are replaced.
    """
    with open(tokenizer_file, "rb") as file:
        definition = file.read()
    splitter = json.loads(definition).get("pre_tokenizer") or {}
    if not (splitter.get("type") == "Sequence" and [(s["type"], s.get("behavior"), s.get("invert")) for s in splitter["pretokenizers"]]
            == [("Split", "Removed", True), ("ByteLevel", None, None)]):
        raise ValueError(f"{tokenizer_file}: only byte-level tokenizers that drop white space can be used")
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    piece = T.StructType([T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])

    @F.arrow_udf(T.ArrayType(piece))
    def cut(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if shared.value not in _loaded:
            _loaded[shared.value] = WordIds(shared.value)
        known, end, width = _loaded[shared.value], np.array(end_id, "<u4").tobytes(), 4 * capacity
        starts, pieces, ends = [], [], [0]
        for value in texts:
            ids = known.of(value.as_py() or "") + end
            places = range(0, len(ids), width)
            starts += [place // 4 for place in places]
            pieces += [ids[place : place + width] for place in places]
            ends.append(len(pieces))
        values = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(pieces, pa.binary())], ["start", "ids"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    others = [name for name in docs.columns if name not in (text, "piece", "start", "length", "ids")]
    found = docs.select(*others, F.posexplode(cut(text)).alias("piece", "_part"))
    length = (F.octet_length("_part.ids") / 4).cast("long")
    return found.select(*others, "piece", "_part.start", length.alias("length"), "_part.ids")


def fullest_combination(lengths: Counter, room: int) -> Counter:
    """The lengths, each used at most as often as ``lengths`` counts it, whose sum is the largest that fits into ``room``.

    Bit ``n`` of ``reached`` is set if some combination fills exactly ``n``. Of
    equally full combinations one with the longest pieces is taken, so that short
    ones are saved for later gaps.
    """
    reached, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted(n for n in lengths if n <= room):
        left, times = min(lengths[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << length * times) & mask
            left, times = left - times, 2 * times
    fill, used = reached.bit_length() - 1, Counter()
    for length, times, shorter in reversed(steps):
        rest = fill - length * times
        if rest >= 0 and shorter >> rest & 1:
            used[length] += times
            fill = rest
    return used


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> Iterator[tuple[int, Counter]]:
    """How many sequences to fill with which lengths, until all pieces that ``counts`` states are used."""
    left = Counter({length: count for length, count in counts.items() if count})
    while left:
        longest = max(left)
        left[longest] -= 1
        combination = fullest_combination(left, capacity - longest)
        left[longest] += 1
        combination[longest] += 1
        times = min(left[length] // used for length, used in combination.items())
        yield times, combination
        for length, used in combination.items():
            left[length] -= times * used
            if not left[length]:
                del left[length]


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece: where it lies in sequences of at most ``capacity`` tokens.

    Pieces follow each other without gaps from offset 0. ``length`` must lie
    between 1 and ``capacity``. All rows stay, equal ones too; columns with the
    new names are replaced.
    """
    work_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    # At most one row for each length that fits into a sequence.
    counts = {row[0]: row[1] for row in pieces.groupBy(length).count().limit(capacity + 1).collect()}
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"{length} must lie between 1 and {capacity}")
    places, sequence = [], 0
    used: Counter = Counter()
    for times, combination in plan_sequences(counts, capacity):
        offset = 0
        for size, copies in combination.items():
            places.append((size, used[size], sequence, copies, offset))
            used[size] += times * copies
            offset += size * copies
        sequence += times
    # Sorted by length and by the number of the first piece that goes there.
    table = np.array(sorted(places), np.int64).reshape(-1, 5).T
    shared = pieces.sparkSession.sparkContext.broadcast(table)
    place = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    @F.arrow_udf(place)
    def placed(sizes: pa.Array, numbers: pa.Array) -> pa.Array:
        size, first, sequence, copies, offset = shared.value
        sizes, numbers = sizes.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        begins = np.searchsorted(size, np.arange(capacity + 2))
        at = np.zeros(len(sizes), np.int64)
        for one in np.unique(sizes):
            rows, begin, end = sizes == one, begins[one], begins[one + 1]
            at[rows] = begin + np.searchsorted(first[begin:end], numbers[rows], "right") - 1
        passed, copy = np.divmod(numbers - first[at], copies[at])
        return pa.StructArray.from_arrays(
            [pa.array(sequence[at] + passed), pa.array(offset[at] + copy * sizes)], ["sequence_id", "offset"]
        )

    groups = max(counts.values(), default=0) // GROUP_ROWS + 1
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    before = Window.partitionBy("_length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy(F.col(length).alias("_length"), F.col("_group").alias("_group_of")).count()
    sizes = sizes.withColumnRenamed("_group_of", "_group").withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    own = Window.partitionBy(length, "_group").orderBy(*pieces.columns)
    numbered = grouped.withColumn("_number", F.row_number().over(own) - 1).alias("p").join(
        sizes.drop("count").alias("s"), (F.col(f"p.{length}") == F.col("s._length")) & (F.col("p._group") == F.col("s._group"))
    )
    found = placed(F.col(f"p.{length}").cast("long"), F.col("_number") + F.col("_before"))
    others = [F.col(f"p.{name}") for name in pieces.columns if name not in ("sequence_id", "offset")]
    return numbered.select(*others, found.alias("_place")).select("*", "_place.*").drop("_place")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens, with a checksum of its ids."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text")
    definition = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, definition).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces)
