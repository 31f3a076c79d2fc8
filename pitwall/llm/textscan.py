"""Array scans over batches of UTF-8 texts, shared by the corpus operators.

Texts arrive as Arrow string columns and are scanned as one byte buffer with
document offsets, so the cost per byte is that of a few NumPy passes.  A null
text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes scanned at a time; bounds the temporary arrays of a task.
SLICE_BYTES = 1 << 18

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and the offset of each text's first byte
    followed by the total length."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of at most ``limit`` bytes (or one longer text):
    first row, end row, bytes, offsets."""
    data, offsets = text_buffer(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every run of non-white bytes, never across texts,
    and each text's first word (with the total as last entry)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~WHITE[data]
    apart = ~solid[1:] | ~solid[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    apart[cuts - 1] = True
    starts = np.flatnonzero(solid & np.concatenate(([True], apart)))
    ends = np.flatnonzero(solid & np.concatenate((apart, [True]))) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power(which: str, n: int) -> np.ndarray:
    """The first n powers of the hash base (``up``) or of its inverse."""
    if len(_powers[which]) < n:
        base = _BASE if which == "up" else pow(_BASE, -1, 2**64)
        row = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        row[0] = 1
        _powers[which] = np.cumprod(row)
    return _powers[which][:n]


def mix(keys: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit keys, so any bits of them spread evenly."""
    keys = keys ^ (keys >> np.uint64(30))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys = keys * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


class SpanHash:
    """64-bit hashes of any byte spans of a buffer, a few operations each."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _power("up", len(data)), out=self.sums[1:])
        self.down = _power("down", len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def runs(counts: np.ndarray) -> np.ndarray:
    """0..count-1 for each count, end to end."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
