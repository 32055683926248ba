"""64-bit hashes of the words of whole Arrow text columns, without a Python string for any word.

A word is a longest run of bytes other than space and the control characters 9 to
13; A-Z count as a-z. The hash is a polynomial over random 64-bit values of the
bytes, so equal words have equal hashes in every process, and two different words
share one with a chance of about 2^-58.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; the working arrays take about 30 times as much.
BLOCK = 1 << 20


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection on uint64 whose output bits all depend on all input bits."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTES = np.arange(256, dtype=np.uint64)
SPACE = (BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13))
UPPER = (BYTES >= 65) & (BYTES <= 90)
VALUES = np.where(SPACE, np.uint64(0), scramble(np.where(UPPER, BYTES + np.uint64(32), BYTES) + np.uint64(1000)))
BASE = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.full(BLOCK, BASE, np.uint64))
INVERSES = np.cumprod(np.full(BLOCK, pow(BASE, -1, 1 << 64), np.uint64))


def _blocks(data: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of at most BLOCK bytes that cut no word but those longer than that, every BLOCK bytes from their start."""
    at = 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data) and not first[end]:
            ends = np.flatnonzero(first[at + 1:end])
            if len(ends):
                end = at + 1 + int(ends[-1])
        yield at, end
        at = end


class Words(NamedTuple):
    """The words of a text column: those of row i are ``hashes[bounds[i]:bounds[i + 1]]``.

    Word j is ``data[starts[j]:ends[j]]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def hash_words(texts: pa.Array) -> Words:
    """Hash all words of a column. A null row has none. A word longer than BLOCK is hashed in pieces, combined into one hash."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    first[rows] = inside[rows]
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    with np.errstate(over="ignore"):
        for at, end in _blocks(data, first):
            goes_on = inside[at] and not first[at]
            begin = np.flatnonzero(first[at:end])
            if goes_on:
                begin = np.r_[0, begin]
            if len(begin):
                sums = np.add.reduceat(VALUES[data[at:end]] * POWERS[:end - at], begin)
                own = scramble(sums * INVERSES[begin])
                if goes_on:
                    hashes[-1][-1:] = scramble(hashes[-1][-1:] * np.uint64(BASE) + own[:1])
                    own, begin = own[1:], begin[1:]
            if len(begin):
                hashes.append(own)
                starts.append(begin + at)
    starts = np.concatenate(starts)
    inside[:-1] &= ~inside[1:] | first[1:]
    return Words(np.concatenate(hashes), starts, np.flatnonzero(inside) + 1, np.searchsorted(starts, offsets), data)


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, so that working arrays stay small."""
    for batch in batches:
        sizes = pc.binary_length(column(batch, text)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for at, end in zip(edges, edges[1:]):
            if end > at:
                yield batch.slice(at, end - at)


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A column by name; batches may repeat other names."""
    return batch.column(batch.schema.names.index(name))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, by its first word."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(length):
            out = scramble(out * np.uint64(BASE) + words[i:i + n])
    return out
