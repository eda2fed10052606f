"""Words and word sequences of many texts at once, as numpy arrays.

Texts come as an Arrow string column and are handled as one run of UTF-8 bytes, half
a megabyte at a time, so memory stays bounded whatever a batch holds (a single longer text
is handled alone).  A word's hash is a polynomial over its bytes modulo 2**64, taken from
running sums, then mixed; equal words have equal hashes in every task and session.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
#: ASCII white space: tab to carriage return, and the space.
SPACES = bytes([9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_table(chosen: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chosen)] = True
    return table


IS_SPACE = byte_table(SPACES)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with ASCII letters and the accented capitals of Latin-1 in lower case."""
    lower = LOWER[data]
    capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[1:] != 0x97)
    lower[1:][capital] += 32
    return lower


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The base and its inverse, raised to 0, 1, 2, ... modulo 2**64."""
    if len(_POWERS[0]) < size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS[0][:size], _POWERS[1][:size]


class RunningHash:
    """Hashes of any spans of one sequence of numbers, each from two running sums."""

    def __init__(self, values: np.ndarray):
        powers, self.inverse = _powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spans = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return mix(spans + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a slice of texts: ``start`` and ``end`` are places in ``data``, ``text`` numbers
    the slice's texts from 0, ``first`` holds where each text's words begin (and the end)."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return RunningHash(self.data).of(self.start, self.end)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The start (as a word's number) and hash of each run of ``size`` words of one text."""
        if len(hashes) < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[: len(hashes) - size + 1] == self.text[size - 1:])
        joined = np.zeros(len(at), np.uint64)
        for k in range(size):
            joined = mix(joined * np.uint64(31) + hashes[at + k])
        return at, joined

    def shingles(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``windows``, with each one's text first; a text with fewer words than ``size`` has
        its whole word sequence as one window."""
        at, joined = self.windows(hashes, size)
        short = np.flatnonzero((self.counts > 0) & (self.counts < size))
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            longer = self.counts[short] > k
            whole[longer] = mix(whole[longer] * np.uint64(31) + hashes[self.first[short[longer]] + k])
        return (np.concatenate([self.text[at], short]), np.concatenate([at, self.first[short]]),
                np.concatenate([joined, whole]))


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into (from row, to row, bytes, offsets); a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        to = min(to, len(texts))
        yield row, to, data[offsets[row]: offsets[to]], offsets[row: to + 1] - offsets[row]
        row = to


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds, none of them crossing an offset."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    return (np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1)


def find_words(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = IS_SPACE) -> Words:
    """Words are runs of bytes that ``apart`` doesn't mark."""
    start, end = spans(~apart[data], offsets)
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, offsets, start, end, text, first)


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring offsets."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
