"""Benchmark items inside documents, found by edit distance.

Comparing words by edit distance everywhere is out of the question, so texts are
first embedded by a random walk (CGK): at every step the walk writes down the
word it stands on and then moves on or stays, as a random bit of that word and
step decides. Two passages with few edits walk together again soon after each
edit, so their walks agree at most steps and edit distance becomes Hamming
distance. Sampling a few steps of the walk gives a hash that similar passages
are likely to share. Windows at every word of every item are hashed this way
several times over and held against windows at every word of every document.
Each passage found is checked by its exact edit distance to the whole item.
Items too short for any edit are searched by all their words in a row.

A copied item offers as many chances as it has windows, times the repetitions;
`recall` in the tests measures what that amounts to.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from palimpsest.llm.word_hashes import byte_classes, hash_words, mix

MIN_SIMILARITY = 0.8
REPETITIONS = 3
#: Items held against the documents at once; more are searched in blocks.
ITEMS_PER_BLOCK = 20_000
#: Words around candidates that are looked up at once.
CHECKED_WORDS = 1 << 20
#: By the least number of words of an item: steps of the walk and how many of them are sampled.
#: An item needs room for many windows between its edits, so only long ones take long walks.
WALKS = {5: (4, 3), 10: (6, 4), 25: (18, 6)}
#: Letters and digits make words; case and punctuation make no difference.
WORDS = byte_classes(punctuation=0)
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_WIDE_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


def spaced_words(texts: pa.Array) -> pa.Array:
    """Lower-cased texts with only ASCII punctuation, where each character of a script without spaces is a word."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), _UNSPACED, r" \1 ")
    return pc.replace_substring_regex(spaced, _WIDE_PUNCTUATION, " ")


def walk_hashes(words: np.ndarray, steps: int, sampled: int, repetition: int) -> tuple[np.ndarray, np.ndarray]:
    """For the walk from every word: a hash of the sampled steps, and the word where it ends.

    A walk that reaches the last word stays there.
    """
    chosen = np.random.default_rng([steps, repetition]).choice(steps, sampled, replace=False)
    at = np.arange(len(words))
    hashes = np.zeros(len(words), np.uint64)
    for step in range(steps):
        here = words[at]
        if step in chosen:
            hashes = (hashes ^ here) * np.uint64(0xD6E8FEB86659FD93)
        if step < steps - 1:
            at += ((here >> np.uint64((repetition * steps + step) % 64)) & np.uint64(1)).astype(np.int64)
            np.minimum(at, len(words) - 1, out=at)
    return mix(hashes), at


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from every word that has so many after it."""
    hashes = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for step in range(length):
        hashes = (hashes ^ words[step : step + len(hashes)]) * np.uint64(0xD6E8FEB86659FD93)
    return mix(hashes)


def infix_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn the item into some stretch of the text, and where that stretch ends."""
    places = np.arange(len(text) + 1)
    best = np.zeros(len(text) + 1, np.int64)
    for word in item:
        row = best + 1
        row[1:] = np.minimum(row[1:], best[:-1] + (text != word))
        best = np.minimum.accumulate(row - places) + places
    end = int(np.argmin(best))
    return int(best[end]), end


def may_hold(words: np.ndarray, item: np.ndarray, begins: np.ndarray, slack: int) -> np.ndarray:
    """Those of ``begins`` around which enough words are words of the item; no passage within ``slack`` edits is lost."""
    known, reach = np.unique(item), np.arange(-slack, len(item) + slack)
    kept = [begins[:0]]
    for block in np.array_split(begins, len(begins) * len(reach) // CHECKED_WORDS + 1):
        around = words[(block[:, None] + reach).clip(0, len(words) - 1)]
        shared = known[np.searchsorted(known, around).clip(0, len(known) - 1)] == around
        kept.append(block[shared.sum(1) >= len(item) - slack])
    return np.concatenate(kept)


@dataclass
class Walks:
    """The hashed windows of the items that share one length of walk, for one repetition.

    Without sampled steps, a window is ``steps`` words in a row.
    """

    steps: int
    sampled: int
    repetition: int
    hashes: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    #: One bit for each hash's lowest bits: most windows of the documents end here.
    seen: np.ndarray

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items met in ``words``, and the word where each would begin; each such pair once."""
        if self.sampled:
            hashes, _ = walk_hashes(words, self.steps, self.sampled, self.repetition)
        else:
            hashes = run_hashes(words, self.steps)
        at = np.flatnonzero(self.seen[(hashes & np.uint64(len(self.seen) - 1)).astype(np.int64)])
        left, right = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        entries = np.concatenate([np.arange(a, b) for a, b in zip(left, right)] or [np.zeros(0, np.int64)])
        begins = np.repeat(at, right - left) - self.offsets[entries]
        return self.items[entries], begins


def index_items(items: list[np.ndarray], repetitions: int = REPETITIONS) -> list[Walks]:
    """All windows of all items under each repetition; items are arrays of word hashes."""
    by_walk = defaultdict(list)
    for number, words in enumerate(items):
        lengths = [least for least in WALKS if least <= len(words)]
        if len(words):
            by_walk[WALKS[max(lengths)] if lengths else (len(words), 0)].append(number)
    walks = []
    for (steps, sampled), numbers in by_walk.items():
        for repetition in range(repetitions if sampled else 1):
            found = [] if sampled else [(run_hashes(items[number], steps)[0], number, 0) for number in numbers]
            for number in numbers if sampled else ():
                # One word more than the item has, to see which walks leave it.
                hashes, last = walk_hashes(np.append(items[number], np.uint64(0)), steps, sampled, repetition)
                inside = np.flatnonzero(last < len(items[number]))
                found += [(hashes[i], number, i) for i in inside]
            hashes = np.array([f[0] for f in found], np.uint64)
            order = np.argsort(hashes)
            seen = np.zeros(1 << max(16, (64 * len(found)).bit_length()), bool)
            seen[(hashes & np.uint64(len(seen) - 1)).astype(np.int64)] = True
            numbers_of, offsets = (np.array([f[k] for f in found], np.int64)[order] for k in (1, 2))
            walks.append(Walks(steps, sampled, repetition, hashes[order], numbers_of, offsets, seen))
    return walks


def item_words(texts: pa.Array) -> list[np.ndarray]:
    """Word hashes of each text, regardless of case."""
    return [
        words.hashes[a:b]
        for words in hash_words(spaced_words(texts), WORDS)
        for a, b in zip(words.splits, words.splits[1:])
    ]


def find_items(
    words: np.ndarray, splits: np.ndarray, items: list[np.ndarray], walks: list[Walks], min_similarity: float
) -> dict[int, dict[int, tuple[int, int]]]:
    """By text and item: the fewest edits of any stretch similar to the whole item, and its first word."""
    found: dict[int, dict[int, tuple[int, int]]] = defaultdict(dict)
    pairs = [walk.matches(words) for walk in walks] if len(words) else []
    if not pairs:
        return found
    numbers, begins = (np.concatenate(side) for side in zip(*pairs))
    order = np.lexsort((begins, numbers))
    numbers, begins = numbers[order], begins[order]
    met, starts = np.unique(numbers, return_index=True)
    slacks = {number: math.floor((1 - min_similarity) * len(items[number]) + 1e-9) for number in met.tolist()}
    candidates = [
        (number, begin)
        for number, own in zip(met.tolist(), np.split(begins, starts[1:]))
        for begin in may_hold(words, items[number], np.unique(own), slacks[number]).tolist()
    ]
    distinct = {number: set(items[number].tolist()) for number, _ in candidates}
    for number, begin in candidates:
        item, slack = items[number], slacks[number]
        row = int(np.searchsorted(splits, max(begin, 0) + len(item) // 2, "right")) - 1
        if not 0 <= row < len(splits) - 1:
            continue
        first, last = int(splits[row]), int(splits[row + 1])
        if found[row].get(number, (1, 0))[0] == 0:
            continue
        start = max(first, begin - slack)
        around = words[start : min(last, begin + len(item) + slack)]
        # Every word that the text lacks costs an edit.
        if len(distinct[number].difference(around.tolist())) > slack:
            continue
        edits, end = infix_distance(item, around)
        end += start
        if edits <= slack and edits < found[row].get(number, (len(item), 0))[0]:
            found[row][number] = edits, max(first, end - len(item)) - first
    return found


def contained_items(
    spark: SparkSession,
    text: Column | str,
    items: DataFrame,
    item_id: str = "item_id",
    item_text: str = "text",
    min_similarity: float = MIN_SIMILARITY,
) -> Column:
    """For each text an array of ``item_id, first_word, edits, similarity``: the items it holds.

    An item is held when some stretch of the text differs from the whole item
    by at most ``1 - min_similarity`` of its words, so an item of one word is
    held by every text with that word. In scripts without spaces each character
    counts as a word. Null and empty texts hold none; items without an id or
    without words are left out, and items that repeat are found under each of
    their ids.
    """
    id_type = items.schema[item_id].dataType
    hit = T.StructType([
        T.StructField("item_id", id_type), T.StructField("first_word", T.IntegerType()),
        T.StructField("edits", T.IntegerType()), T.StructField("similarity", T.DoubleType()),
    ])
    known = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).dropna().distinct()
    blocks = max(1, math.ceil(known.count() / ITEMS_PER_BLOCK))

    def search(block: int) -> Column:
        rows = known.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        words = item_words(pa.array([row["text"] for row in rows], pa.string()))
        shared = spark.sparkContext.broadcast(([row["id"] for row in rows], words, index_items(words)))

        @F.arrow_udf(T.ArrayType(hit))
        def contained(texts: pa.Array) -> pa.Array:
            ids, items, walks = shared.value
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            for slice_ in hash_words(spaced_words(texts), WORDS):
                for row, hits in find_items(slice_.hashes, slice_.splits, items, walks, min_similarity).items():
                    found[slice_.first_row + row] = [
                        {"item_id": ids[n], "first_word": at, "edits": edits, "similarity": 1 - edits / len(items[n])}
                        for n, (edits, at) in hits.items()
                    ]
            return pa.array(found, to_arrow_type(T.ArrayType(hit)))

        return contained(text)

    return F.concat(*(search(block) for block in range(blocks)))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and number of edited words."""
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    items = spark.read.parquet(os.path.join(tables, "benchmark.parquet"))
    return docs.select("doc_id", F.inline(contained_items(spark, "text", items)))
