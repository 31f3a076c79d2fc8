"""Range asymmetric numeral system for token ids.

One static frequency table serves many blocks.  A block holds ``LANES``
interleaved coders that share a stream of 32-bit words; every ``STRIDE`` steps
the coders' states and the place in the stream are kept as a checkpoint, so
that all stretches between checkpoints can be decoded side by side.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 256
STRIDE = 256
STRETCH = LANES * STRIDE
STRETCHES = 4
#: The frequencies of a table add up to 2 ** SCALE.
SCALE = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, each at least 1."""
    symbols, counts = np.unique(ids, return_counts=True)
    spare = (1 << SCALE) - len(symbols)
    if spare < 0:
        raise ValueError(f"more than {1 << SCALE} distinct ids in one table")
    shares = 1 + counts * spare // counts.sum()
    shares[counts.argmax()] += (1 << SCALE) - shares.sum()
    return symbols.astype(np.uint32), shares.astype(np.uint32)


@dataclass
class Block:
    """``n`` ids: their words, the checkpoints' states and places, a checksum."""

    n: int
    words: bytes
    states: bytes
    places: list[int]
    crc32: int


def encode(ids: np.ndarray, symbols: np.ndarray, shares: np.ndarray) -> list[Block]:
    """Blocks of up to ``STRETCH * STRETCHES`` ids each, coded side by side."""
    blocks, size = [], STRETCH * STRETCHES
    whole = len(ids) // size * size
    for part in (ids[:whole].reshape(-1, size), ids[whole:].reshape(1, -1)):
        if part.size:
            blocks += _encode_equal(part, symbols, shares)
    return blocks


def _encode_equal(parts: np.ndarray, symbols: np.ndarray, shares: np.ndarray) -> list[Block]:
    """Blocks of equal length; a short end is filled up with the commonest id."""
    count, n = parts.shape
    steps = -(-n // STRETCH) * STRIDE
    index = np.full((count, steps * LANES), shares.argmax(), np.int64)
    index[:, :n] = np.searchsorted(symbols, parts)
    index = index.reshape(count, steps, LANES).transpose(1, 0, 2).reshape(steps, -1)
    share = shares.astype(np.uint64)
    below = np.cumsum(share) - share
    limit = share << np.uint64(63 - SCALE)
    state = np.full(count * LANES, _LOW, np.uint64)
    words, lanes, kept = [], [], []
    for step in range(steps - 1, -1, -1):
        at = index[step]
        out = np.flatnonzero(state >= limit[at])
        words.append(state[out].astype(np.uint32))
        lanes.append(out)
        state[out] >>= _WORD
        times, rest = np.divmod(state, share[at])
        state = (times << np.uint64(SCALE)) + rest + below[at]
        if step % STRIDE == 0:
            kept.append(state.copy())
    sizes = np.array([np.bincount(x // LANES, minlength=count) for x in reversed(lanes)])
    before = np.cumsum(sizes, axis=0) - sizes
    block = np.concatenate(lanes[::-1]) // LANES
    stream = np.concatenate(words[::-1])[np.argsort(block, kind="stable")]
    streams = np.split(stream, np.cumsum(sizes.sum(axis=0))[:-1])
    states = np.stack(kept[::-1]).reshape(-1, count, LANES)
    return [
        Block(n, streams[b].tobytes(), states[:, b].tobytes(), before[::STRIDE, b].tolist(), zlib.crc32(np.ascontiguousarray(parts[b], np.uint32)))
        for b in range(count)
    ]


def decode(blocks: list[Block], symbols: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """All ids of some blocks, every stretch at once; raises if a checksum differs."""
    if not blocks:
        return np.zeros(0, np.uint32)
    share = shares.astype(np.uint64)
    below = np.cumsum(share) - share
    slots = np.repeat(np.arange(len(symbols)), shares)
    stream = np.frombuffer(b"".join(b.words for b in blocks) + bytes(4), np.uint32)
    starts = np.cumsum([0, *(len(b.words) // 4 for b in blocks)])
    place = np.concatenate([np.array(b.places) + s for b, s in zip(blocks, starts, strict=False)])
    state = np.frombuffer(b"".join(b.states for b in blocks), np.uint64).reshape(-1, LANES).copy()
    found = np.empty((len(place), STRIDE, LANES), np.uint32)
    for step in range(STRIDE):
        low = state & np.uint64((1 << SCALE) - 1)
        at = slots[low]
        found[:, step] = symbols[at]
        state = share[at] * (state >> np.uint64(SCALE)) + low - below[at]
        short = state < _LOW
        rank = np.cumsum(short, axis=1)
        word = stream[(place[:, None] + rank - 1)[short]]
        state[short] = (state[short] << _WORD) | word
        place = place + rank[:, -1]
    flat, ids, first = found.reshape(-1), [], 0
    for b in blocks:
        ids.append(flat[first : first + b.n])
        first += len(b.places) * STRETCH
        if zlib.crc32(ids[-1]) != b.crc32:
            raise ValueError("a block's checksum does not match its ids")
    return np.concatenate(ids)
