"""Words and word shingles of whole texts as 64-bit hashes, in NumPy.

A word is a run of bytes other than the ASCII white space (space and 0x09 to
0x0D). Texts are hashed many at a time from their Arrow buffer, without a
Python object per word. Two different words, or two different shingles, share a
hash with a chance of about 2**-64, so equal hashes are taken as equal text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in pieces of about this many bytes, which bounds memory
#: and keeps the work in the processor's cache. One longer text is one piece.
PIECE_BYTES = 1 << 19

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_STEP = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits; equal stay equal, different stay different."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the polynomial's base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, PIECE_BYTES + 1)
        tables = []
        for base in (_STEP, _STEP_INVERSE):
            table = np.full(size, base & _MASK, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tables[0], tables[1]
    return _powers


@dataclass
class Words:
    """The words of several texts, one after the other."""

    data: np.ndarray  # the texts' bytes
    text_start: np.ndarray  # for each text its first byte, then the end
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # for each text its first word, then the number of words
    hash: np.ndarray  # 64-bit hash of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text column; NULL becomes the empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def pieces(batch: pa.RecordBatch, column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``size`` bytes, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths.astype(np.int64))
    row = 0
    while row < batch.num_rows:
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(row, stop - row)
        row = stop


def find_words(column: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of each text; ``lower`` folds A-Z to a-z first."""
    data, text_start = text_buffer(column)
    word = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_WHITE[data], out=word[1:-1])
    begins, stops = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    inner = text_start[(text_start > 0) & (text_start < len(data))]  # words never span two texts
    begins[inner] = word[1:-1][inner]
    stops[inner - 1] = word[1:-1][inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1

    power, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * power[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start])
    return Words(data, text_start, start, end, np.searchsorted(start, text_start), hashes)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``width`` words of one text, and each run's first word.

    Runs follow the texts' order; texts of fewer words have none.
    """
    n = len(words.hash)
    if n < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = words.hash[: n - width + 1].copy()
    for k in range(1, width):
        runs *= np.uint64(_STEP)
        runs += words.hash[k : n - width + 1 + k]
    text = np.repeat(np.arange(len(words.first) - 1), words.counts)
    at = np.flatnonzero(text[: n - width + 1] == text[width - 1 :])
    return mix(runs[at]), at


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each lower-cased text, sorted, and where each text's set starts.

    A text of fewer than ``width`` words, but not none, has its whole word
    sequence as its only shingle; one without words has an empty set.
    """
    words = find_words(column, lower=True)
    runs, at = shingles(words, width)
    text = np.searchsorted(words.first, at, side="right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            there = words.counts[short] > k
            whole[there] = whole[there] * np.uint64(_STEP) + words.hash[words.first[short[there]] + k]
        runs = np.concatenate([runs, mix(whole + np.uint64(1) + words.counts[short].astype(np.uint64))])
        text = np.concatenate([text, short])
        order = np.argsort(text, kind="stable")
        runs, text = runs[order], text[order]
    bounds = np.searchsorted(text, np.arange(len(column) + 1))
    for begin, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        runs[begin:stop].sort()
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    runs, text = runs[new], text[new]
    return runs, np.searchsorted(text, np.arange(len(column) + 1))
