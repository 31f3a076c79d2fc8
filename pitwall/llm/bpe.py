"""Byte-level BPE ids of whole texts through the ``tokenizers`` library.

Such a vocabulary never merges across certain places in a text: where a letter
meets a non-letter, or a visible character meets white space.  Texts are cut
there, each distinct unit is encoded by the library once, and the ids are put
together from a bounded table of units that a worker process keeps.  A token
added to the vocabulary, such as an end-of-text mark, is a unit of its own where
a text spells it out.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pitwall.llm.textscan import WHITE, SpanHash, slices

#: Distinct units a worker process remembers before it starts its table anew.
UNITS_KEPT = 1_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0x80:] = True

_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The process's encoder for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def vocabulary_file(name: str) -> str:
    """A vocabulary file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the texts may be cut without changing their ids."""
    cut = np.zeros(len(data), bool)
    if len(data) > 1:
        white, letter = WHITE[data], _LETTER[data]
        ascii_ = data < 0x80
        cut[1:] = (letter[:-1] & ~letter[1:] & ascii_[1:]) | (_VISIBLE[data[:-1]] & white[1:])
        # Some white space has two or three bytes; no cut behind characters that could be such.
        cut[2:] &= ~((data[:-2] == 0xC2) & ~ascii_[1:-1])
        cut[3:] &= ~((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3) & ~ascii_[2:-1])
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


class KeyTable:
    """Open-addressing table from 64-bit hashes to 0, 1, 2... in order of entry,
    looked up for whole arrays at a time."""

    def __init__(self, most: int):
        bits = int(most * 2).bit_length()
        self.shift, self.mask, self.size = np.uint64(64 - bits), (1 << bits) - 1, 0
        self.keys = np.zeros(1 << bits, np.uint64)
        self.entries = np.full(1 << bits, -1, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The entry of each key, -1 where there is none."""
        at = (keys >> self.shift).astype(np.int64)
        found = self.entries[at]
        open_ = np.flatnonzero((self.keys[at] != keys) & (found >= 0))
        while len(open_):
            at[open_] = (at[open_] + 1) & self.mask
            found[open_] = self.entries[at[open_]]
            open_ = open_[(self.keys[at[open_]] != keys[open_]) & (found[open_] >= 0)]
        return found

    def add(self, keys: np.ndarray) -> None:
        """Enter distinct keys that are not in the table yet."""
        entry = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self.size += len(keys)
        at = (keys >> self.shift).astype(np.int64)
        while len(keys):
            free = np.flatnonzero(self.entries[at] < 0)
            free = free[np.unique(at[free], return_index=True)[1]]
            self.keys[at[free]], self.entries[at[free]] = keys[free], entry[free]
            rest = np.ones(len(keys), bool)
            rest[free] = False
            keys, entry, at = keys[rest], entry[rest], (at[rest] + 1) & self.mask


class UnitEncoder:
    """Ids of whole texts from the ids of their units.

    A subclass says where texts may be cut (``cuts``) and encodes new units
    (``encode_units``).
    """

    def __init__(self) -> None:
        self._forget()

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def encode_units(self, units: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _forget(self) -> None:
        self.known = KeyTable(UNITS_KEPT)
        self.firsts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int32)
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, units: list[str]) -> None:
        ids = self.encode_units(units)
        counts = np.fromiter(map(len, ids), np.int32, len(ids))
        self.known.add(keys)
        self.firsts = np.concatenate((self.firsts, len(self.pool) + np.cumsum(counts) - counts))
        self.counts = np.concatenate((self.counts, counts))
        self.pool = np.concatenate((self.pool, np.fromiter((i for x in ids for i in x), np.uint32, int(counts.sum()))))

    def _entries(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The table entry of every unit, after new ones have been encoded."""
        keys = SpanHash(data)(starts, ends)
        entries = self.known.find(keys)
        missing = np.flatnonzero(entries < 0)
        if len(missing):
            new, first = np.unique(keys[missing], return_index=True)
            if self.known.size and self.known.size + len(new) > UNITS_KEPT:
                self._forget()
                return self._entries(data, starts, ends)
            if len(new) > self.known.mask // 2:
                self.known = KeyTable(len(new))
            whole, first = data.tobytes(), missing[first]
            pairs = zip(starts[first].tolist(), ends[first].tolist(), strict=True)
            self._learn(new, [whole[a:b].decode("utf-8", "replace") for a, b in pairs])
            entries[missing] = self.known.find(keys[missing])
        return entries

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Runs of texts as (first row, ids per text, all ids end to end);
        ``end_id``, if given, closes every text and is counted."""
        for row, _, data, offsets in slices(texts):
            starts = self.cuts(data, offsets)
            entries = self._entries(data, starts, np.append(starts[1:], len(data)))
            counts = self.counts[entries]
            ends = np.cumsum(counts, dtype=np.int64)
            total = int(ends[-1]) if len(ends) else 0
            before = np.concatenate(([0], ends))[np.searchsorted(starts, offsets)]
            ids = self.pool[np.repeat(self.firsts[entries] - ends + counts, counts) + np.arange(total)]
            lengths = np.diff(before)
            if end_id is not None:
                ids = np.insert(ids, before[1:], end_id)
                lengths = lengths + 1
            yield row, lengths, ids


class Encoder(UnitEncoder):
    """The ids that the ``tokenizers`` library gives with a vocabulary file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.library = Tokenizer.from_file(path)
        added = self.library.get_added_tokens_decoder().values()
        if any(x.lstrip or x.rstrip or x.single_word for x in added):
            raise ValueError(f"{path} has added tokens that depend on the text around them")
        self.added = sorted((x.content.encode() for x in added), key=len, reverse=True)
        self.spelled = re.compile(b"|".join(map(re.escape, self.added)))

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts, whole = unit_starts(data, offsets), data.tobytes()
        if not any(x in whole for x in self.added):
            return starts
        cut = np.zeros(len(data) + 1, bool)
        cut[starts] = True
        for a, b in pairwise(offsets.tolist()):
            for found in self.spelled.finditer(whole, a, b):
                cut[found.start() : found.end()] = False
                cut[[found.start(), found.end()]] = True
        return np.flatnonzero(cut[:-1])

    def encode_units(self, units: list[str]) -> list[list[int]]:
        return [x.ids for x in self.library.encode_batch_fast(units, add_special_tokens=False)]
