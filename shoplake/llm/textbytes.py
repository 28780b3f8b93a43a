"""Flat NumPy views of Arrow text columns: slices, words and rolling hashes.

Texts stay in the UTF-8 buffer that Arrow hands over; everything here works on byte positions in
that buffer, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # bytes of text worked on at once; a longer text is a slice of its own

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

SPACES = bytes([0x20, *range(0x09, 0x0E)])
ASCII_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def words_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """For each byte its value within words, in lower case for A-Z if asked for, or 0 if it separates words."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32 * lower
    table[np.isin(table, np.frombuffer(separators, np.uint8))] = 0
    table[0] = 0 if 0 in separators else 0xFF  # a byte that no UTF-8 text has
    return table


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the offset of each text and of the end; a null text is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "" if not pa.types.is_binary(texts.type) else b"")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most `limit` bytes of text, or one row."""
    for batch in batches:
        _, at = flat(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        factor = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, SLICE_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which `span_hashes` takes the hash of any span in constant time."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power("up", len(data)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * _power("down", len(sums))[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """The hash of the `size` bytes at every position that has as many."""
    n = max(0, len(sums) - size)
    return mixed((sums[size : size + n] - sums[:n]) * _power("down", len(sums))[:n])


@dataclass
class Words:
    """Words of a batch of texts: byte spans, hashes, and where each text's words begin."""

    data: np.ndarray  # lower-cased bytes, separators 0
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word, then the number of words
    hashes: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word the row of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def left(self) -> np.ndarray:
        """For each word the number of words from it to the end of its text."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))


def words(texts: pa.Array, table: np.ndarray) -> Words:
    """Words as runs of bytes that `table` maps to other values than 0, never across two texts."""
    raw, at = flat(texts)
    data = table[raw]
    inside = data != 0
    begins, stops = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    begins[:-1], stops[1:] = inside, inside
    begins[1:-1] &= ~inside[:-1]
    stops[1:-1] &= ~inside[1:]
    cuts = at[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    begins[cuts] = stops[cuts] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, starts, ends, np.searchsorted(starts, at), span_hashes(prefix_sums(data), starts, ends))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of the `size` words from each word on, in order; windows past the end are left out."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mixed(out)
