"""64-bit hashes of all words of a column of texts, computed on the raw UTF-8 bytes.

A word is an unbroken run of bytes of one class. All words of a slice of texts
are hashed with a handful of numpy operations, without a Python string for any
of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_BYTE_WEIGHTS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass
class Words:
    """The words of the texts ``first_row`` up to ``first_row + len(splits) - 1``."""

    first_row: int
    hashes: np.ndarray
    kinds: np.ndarray
    #: Words ``splits[i]`` up to ``splits[i + 1]`` belong to text ``first_row + i``.
    splits: np.ndarray

    def rows(self) -> np.ndarray:
        """For every word the number of its text within the slice."""
        return np.repeat(np.arange(len(self.splits) - 1), np.diff(self.splits))


def byte_classes(punctuation: int) -> np.ndarray:
    """Class of each byte: 0 white space and control, 1 letters, digits and non-ASCII, else ``punctuation``."""
    classes = np.full(256, punctuation, np.uint8)
    classes[:33] = 0
    classes[127] = 0
    classes[128:] = 1
    for first, last in (b"09", b"AZ", b"az"):
        classes[first : last + 1] = 1
    return classes


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; null counts as empty."""
    filled = texts.fill_null("").cast(pa.binary()).cast(pa.large_binary())
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def row_slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``SLICE_BYTES`` each."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return of(_BASE), of(pow(_BASE, -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_words(texts: pa.Array, classes: np.ndarray) -> Iterator[Words]:
    """The words of every text in order, slice by slice; class 0 separates words."""
    data, offsets = text_bytes(texts)
    for row, end in row_slices(offsets):
        piece = data[offsets[row] : offsets[end]]
        bounds = offsets[row : end + 1] - offsets[row]
        if not len(piece):
            yield Words(row, np.zeros(0, np.uint64), np.zeros(0, np.uint8), np.zeros(end - row + 1, np.int64))
            continue
        size = max(SLICE_BYTES, 1 << int(len(piece)).bit_length())
        powers, inverses = _powers(size)
        kind = classes[piece]
        cut = np.ones(len(piece), bool)
        np.not_equal(kind[1:], kind[:-1], out=cut[1:])
        cut[bounds[bounds < len(piece)]] = True
        begins = np.flatnonzero(cut)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_WEIGHTS[piece] * powers[: len(piece)], out=sums[1:])
        at = sums[begins]
        hashes = (np.append(at[1:], sums[-1]) - at) * inverses[begins]
        kinds = kind[begins]
        word = kinds > 0
        begins = begins[word]
        yield Words(row, mix(hashes[word]), kinds[word], np.searchsorted(begins, bounds))
