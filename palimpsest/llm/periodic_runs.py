"""Stretches of text that repeat themselves over and over, found on a grammar of the words.

Looping text, such as a generated answer that got stuck, is a run: consecutive words
that repeat with some period. Re-Pair turns the words into a grammar by replacing
frequent pairs of neighbours by new symbols, again and again, until one symbol is
left. Every run crosses the middle of the smallest symbol that covers it. So it is
enough to look for runs across the middle of each distinct symbol once, carry them to
all places where the symbol stands, and keep the largest of those with one period.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palimpsest.llm.word_hashes import mix, row_slices, text_bytes

#: A run has at least so many words and so many periods.
MIN_WORDS = 6
MIN_PERIODS = 4
#: Periods are tried in blocks of so many.
BLOCK = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)


class WordSequence:
    """Word numbers with sums by which any two stretches can be compared at once."""

    def __init__(self, words: np.ndarray):
        self.words = words
        factors = np.full(len(words) + 1, _BASE, np.uint64)
        factors[0] = 1
        self.powers = np.multiply.accumulate(factors)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * self.powers[:-1], out=self.sums[1:])

    def repeats(self, begin: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether ``begin..end`` equals the words one period further on."""
        here, there = self.sums[end] - self.sums[begin], self.sums[end + period] - self.sums[begin + period]
        return here * self.powers[period] == there

    def reach(self, at: np.ndarray, most: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``at`` on, up to ``most``, equal those one period further on; backwards if ``step`` is -1."""
        low, high = np.zeros(len(at), np.int64), most.copy()
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            begin, end = (at, at + middle) if step > 0 else (at - middle, at)
            equal = self.repeats(begin, end, period)
            low = np.where(open_ & equal, middle, low)
            high = np.where(open_ & ~equal, middle - 1, high)
        return low


def runs_across(text: WordSequence, begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """``symbol, start, end, period`` of the runs in ``begin..end`` that reach over ``middle``, for all symbols at once.

    A run of four periods has two of them on one side of the middle, so only
    periods that repeat right beside it need a closer look.
    """
    words, found = text.words, []
    for side in (-1, 1):
        half = middle - begin if side < 0 else end - middle
        periods = np.where(end - begin >= MIN_WORDS, np.minimum(half // (MIN_PERIODS // 2), (end - begin) // MIN_PERIODS), 0)
        ends = np.cumsum(periods)
        for first in range(0, int(ends[-1]) if len(ends) else 0, BLOCK):
            places = np.arange(first, min(first + BLOCK, ends[-1]))
            symbol = np.searchsorted(ends, places, "right")
            period = places - (ends - periods)[symbol] + 1
            edge = middle[symbol] - (side < 0)
            near = words[edge] == words[edge + side * period]
            symbol, period = symbol[near], period[near]
            # The nearer of the two equal stretches that the run has on this side.
            left = middle[symbol] - (2 * period if side < 0 else 0)
            square = text.repeats(left, left + period, period)
            symbol, period, left = symbol[square], period[square], left[square]
            start = left - text.reach(left, left - begin[symbol], period, -1)
            stop = left + 2 * period + text.reach(left + period, end[symbol] - left - 2 * period, period, 1)
            crossing = (start < middle[symbol]) & (stop > middle[symbol])
            crossing &= stop - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
            found.append((symbol[crossing], start[crossing], stop[crossing], period[crossing]))
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def pairs_to_replace(pairs: np.ndarray, counts: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Places of the pairs that are replaced in one round: those more frequent than the pairs they overlap with.

    ``pairs`` numbers the pair at each place, ``counts`` states how often it
    occurs, and ``joined`` is False between stretches. Frequencies are compared by
    powers of two and then by a hash, so that every round shortens the text by a
    good part. In a row of equal words every second pair is taken.
    """
    places = np.flatnonzero(joined)
    own = pairs[places]
    fresh = np.ones(len(places), bool)
    fresh[1:] = (own[1:] != own[:-1]) | (places[1:] != places[:-1] + 1)
    group, firsts = np.cumsum(fresh) - 1, np.flatnonzero(fresh)
    level = np.frexp(counts[own[firsts]].astype(float))[1].astype(np.uint64)
    rank = (level << np.uint64(56)) | (mix(own[firsts].astype(np.uint64) + np.uint64(1)) >> np.uint64(8))
    beside = places[firsts[1:]] == places[firsts[1:] - 1] + 1
    best = np.ones(len(firsts), bool)
    best[1:] &= ~beside | (rank[1:] > rank[:-1])
    best[:-1] &= ~beside | (rank[:-1] >= rank[1:])
    return places[best[group] & ((np.arange(len(places)) - firsts[group]) % 2 == 0)]


def grammar_runs(words: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, end, period`` of all runs in word numbers; ``joined`` is False where a word and the next belong to different stretches."""
    text = WordSequence(words)
    symbols, begins, ends = words.astype(np.int64), np.arange(len(words)), np.arange(1, len(words) + 1)
    joined, found = joined.copy(), []
    joined[-1:] = False
    while joined.any():
        width = int(symbols.max()) + 1
        codes = np.where(joined[:-1], symbols[:-1] * width + symbols[1:], -1)
        _, pairs, counts = np.unique(codes, return_inverse=True, return_counts=True)
        chosen = pairs_to_replace(pairs, counts, joined[:-1])
        new, example, which = np.unique(pairs[chosen], return_index=True, return_inverse=True)
        once = chosen[example]
        symbol, start, end, period = runs_across(text, begins[once], begins[once + 1], ends[once + 1])
        # Every place of a symbol gets the runs found in the one place looked at.
        order = np.argsort(which, kind="stable")
        bounds = np.searchsorted(which[order], np.arange(len(new) + 1))
        copies = np.diff(bounds)[symbol]
        run = np.repeat(np.arange(len(symbol)), copies)
        nth = np.arange(len(run)) - np.repeat(np.cumsum(copies) - copies, copies)
        shift = begins[chosen[order[bounds[symbol[run]] + nth]]] - begins[once[symbol[run]]]
        found.append((start[run] + shift, end[run] + shift, period[run]))
        # The second symbol of each replaced pair goes; the first stands for both.
        symbols[chosen] = width + which
        ends[chosen], joined[chosen] = ends[chosen + 1], joined[chosen + 1]
        kept = np.ones(len(symbols), bool)
        kept[chosen + 1] = False
        symbols, begins, ends, joined = symbols[kept], begins[kept], ends[kept], joined[kept]
        symbols = np.unique(symbols, return_inverse=True)[1]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return largest(*(np.concatenate(column) for column in zip(*found)))


def largest(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs that no other with their period covers, each with its smallest period, by start and period."""
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    # Raised by period, so that the furthest end so far counts within one period only.
    raised = end + (np.unique(period, return_inverse=True)[1] * (end.max(initial=0) + 1))
    outer = np.ones(len(start), bool)
    outer[1:] = raised[1:] > np.maximum.accumulate(raised)[:-1]
    start, end, period = start[outer], end[outer], period[outer]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def text_runs(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, end, period`` of all runs in the word numbers of many texts; ``texts`` numbers each word's text.

    Two neighbours within a run follow each other at least once less often than
    the run has periods. All rarer pairs part the texts into stretches, and those
    too short for a run are left out beforehand.
    """
    places = np.arange(len(words))
    joined = np.zeros(len(words), bool)
    joined[:-1] = texts[1:] == texts[:-1]
    while len(places):
        follows = np.flatnonzero(joined)
        known, numbers = np.unique(words[places], return_inverse=True)
        codes = (texts[places[follows]] * len(known) + numbers[follows]) * len(known) + numbers[follows + 1]
        _, pairs, counts = np.unique(codes, return_inverse=True, return_counts=True)
        joined[follows[counts[pairs] < MIN_PERIODS - 1]] = False
        last = np.flatnonzero(~joined)
        sizes = np.diff(last, prepend=-1)
        long_enough = np.repeat(sizes >= MIN_WORDS, sizes)
        if long_enough.all():
            break
        places, joined = places[long_enough], joined[long_enough]
    start, end, period = grammar_runs(words[places], joined)
    return places[start], places[end - 1] + 1, period


def periodic_runs(text: Column | str) -> Column:
    """Each text's ``runs`` as ``start, length, period`` in words, and the text ``collapsed`` to the first period of each.

    Words are separated by ASCII white space and numbered from 0. A run has at
    least ``MIN_WORDS`` words and ``MIN_PERIODS`` times its smallest period, and no
    neighbouring word continues it. Runs are ordered by start and period. Words
    that any run holds after its first period are left out of ``collapsed``, and
    one space joins the others. Null and empty texts have no runs and collapse to
    an empty text.
    """
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    result = T.StructType([T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])

    @F.arrow_udf(result)
    def find(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        columns, counts, collapsed = [], [], []
        for first, last in row_slices(offsets):
            split = [data[offsets[row] : offsets[row + 1]].tobytes().split() for row in range(first, last)]
            sizes = np.array([len(words) for words in split])
            firsts = np.cumsum(sizes) - sizes
            words = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode().indices.to_numpy()
            owner = np.repeat(np.arange(len(split)), sizes)
            start, end, period = text_runs(words, owner)
            row = owner[start]
            columns.append((start - firsts[row], end - start, period))
            counts.append(np.bincount(row, minlength=len(split)))
            # +1 where a repetition begins and -1 where it ends.
            change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
            repeated = np.cumsum(change) > 0
            touched = set(row.tolist())
            for number, own in enumerate(split):
                if number in touched:
                    gone = repeated[firsts[number] : firsts[number] + len(own)]
                    own = [own[k] for k in np.flatnonzero(~gone)]
                collapsed.append(b" ".join(own))
        ends = np.append(0, np.cumsum(np.concatenate(counts))) if counts else np.zeros(1)
        fields = [np.concatenate(column) for column in zip(*columns)] if columns else [np.zeros(0, np.int64)] * 3
        values = pa.StructArray.from_arrays([pa.array(field, pa.int64()) for field in fields], ["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
        return pa.StructArray.from_arrays([runs, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return find(text)


def find_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row; all rows stay, and columns of these names are replaced."""
    others = [name for name in docs.columns if name not in ("runs", "collapsed")]
    return docs.select(*others, periodic_runs(text).alias("_found")).select(*others, "_found.runs", "_found.collapsed")


def run_summary(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of runs, the run with the most periods, and digests of all runs and of the collapsed text.

    Of several runs with equally many periods that with the smallest start counts,
    then that with the smallest period. Without runs its columns are null.
    """
    found = find_runs(docs.select("doc_id", "text")).drop("text")
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("rank"), r["start"], r["period"], r["length"]))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumns({"_best": F.array_min(ranked), "_lines": F.array_join(lines, "")})
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"_best.{name}").alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(F.col("_lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
