"""Vectorised word and word-sequence hashes over the raw bytes of Arrow text columns.

A text column is handled as one run of bytes.  Words are maximal runs of bytes
other than ASCII white space (space and ``\\x09`` to ``\\x0D``), so multi-byte
characters never split.  All hashes are 64-bit, depend on the words alone and
are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C17
_FOLD = np.uint64(0xBF58476D1CE4E5B9)
_LEFT, _RIGHT = np.uint64(0x94D049BB133111EB), np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_powers = np.empty((2, 0), np.uint64)


def _power_table(n: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2**64, for at least n positions."""
    global _powers
    if _powers.shape[1] < n:
        both = np.empty((2, n), np.uint64)
        for row, factor in zip(both, (_BASE, pow(_BASE, -1, 2**64)), strict=True):
            row[:] = np.uint64(factor)
            row[0] = 1
            np.multiply.accumulate(row, out=row)
        _powers = both
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each hash over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * _FOLD
    return x ^ (x >> np.uint64(29))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of the bytes in each span [start, end) of data; with ``lower``, A-Z count as a-z."""
    up, down = _power_table(len(data) + 1)
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """The words of a block of texts: spans in ``data``, and for text r the words first[r] to first[r + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end, lower)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's bounds in them; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.empty(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, gap: np.ndarray = _IS_SPACE) -> Words:
    """All words of a block of texts; ``gap`` marks the bytes that part words."""
    data, bounds = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~gap[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cut = bounds[:-1][bounds[:-1] < len(data)]  # a word never runs from one text into the next
    starts[cut] = inside[cut]
    ends = ~inside
    ends[bounds] = True
    ends[1:] &= inside[:-1]
    ends[0] = False
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(data, start, end, np.searchsorted(start, bounds))


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a block holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, bounds = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def sequence_hashes(words: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """For each length m, the hash of the m words from every position on.

    Sequences are built by doubling, so a position costs a few operations
    whatever the length.  Entry i of length m is defined for i + m <= len(words).
    """
    def join(a: np.ndarray, b: np.ndarray, shift: int) -> np.ndarray:
        n = max(0, len(b) - shift)
        return mix(a[:n] * _LEFT + b[shift : shift + n] * _RIGHT)

    power, doubled = {1: words}, 1
    while doubled * 2 <= max(lengths):
        power[doubled * 2] = join(power[doubled], power[doubled], doubled)
        doubled *= 2
    out = {}
    for m in lengths:
        have, built = 0, None
        for size in sorted((p for p in power if m & p), reverse=True):
            built = power[size] if built is None else join(built, power[size], have)
            have += size
        out[m] = built
    return out


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Entry i is the least of x[i : i + width]."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:]) if len(x) > step else x[:0]
        have += step
    return x
