"""Removal of repeated passages by content-defined chunking.

Texts are cut where the gear hash of the next bytes is the smallest among ``REACH``
neighbouring places, so an insertion moves only the cuts next to it, and a
passage that two texts share is cut alike in both but for less than ``REACH``
bytes and a hashed stretch at its ends.  Chunks are compared by hash; of a
passage whose chunks occur elsewhere, only the first document keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import whole_texts
from pitwall.llm.suffixes import text_key
from pitwall.llm.textscan import SpanHash, slices

#: Places of which the one with the smallest hash becomes a cut; a power of two.
#: Chunks have half as many bytes on average and no more than that, except in
#: text that repeats one short pattern.
REACH = 64
#: Bytes after a place that its gear hash covers; a power of two.
HASHED = 16
_GEAR = np.random.default_rng(3).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash of the ``HASHED`` bytes from each place on: every byte's random
    number, shifted by one bit more for each byte further on."""
    found, span = _GEAR[data], 1
    while span < HASHED:
        found = found[:-span] + (found[span:] << np.uint32(span))
        span *= 2
    return found


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of all chunks of some texts, none across texts or inside a character."""
    ends = offsets[1:][np.diff(offsets) > 0]
    if len(data) < REACH + HASHED:
        return ends
    at = np.arange(len(data) - HASHED + 1)
    high = np.uint64(0xFFFFFFFF00000000)
    names = gear_hashes(data).astype(np.uint64) << np.uint64(32)
    names[(data[: len(at)] & 0xC0) == 0x80] = high
    best = names | at.astype(np.uint64)
    span = 1
    while span < REACH:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    inside = np.repeat(offsets[1:], np.diff(offsets))[: len(best)] >= np.arange(len(best)) + REACH - 1 + HASHED
    cuts = np.unique(best[inside] & ~high).astype(np.int64)
    # A repeated pattern has its smallest hash again and again; the first place will do.
    fresh = np.concatenate(([True], names[cuts[1:]] != names[cuts[:-1]]))[: len(cuts)]
    cuts = cuts[fresh & (names[cuts] != high)]
    return np.union1d(cuts[cuts > 0], ends)


def text_chunks(docs: DataFrame) -> DataFrame:
    """``key`` (``text_key`` of the row), ``doc_id``, ``start``, ``size`` (bytes)
    and ``name`` of every chunk.  The name is a 64-bit hash that also covers the
    bytes that decided on the cut behind it, so that chunks of a few bytes don't
    match everywhere.  Null and empty texts have none."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in slices(batch.column(2)):
                hashed = SpanHash(data)
                ends = chunk_ends(data, offsets)
                if not len(ends):
                    continue
                starts = np.concatenate(([0], ends[:-1]))
                of = np.searchsorted(offsets, starts, side="right") - 1
                names = hashed(starts, np.minimum(ends + HASHED, offsets[of + 1]))
                rows = pa.array(of + row)
                columns = [(starts - offsets[of]).astype(np.int32), (ends - starts).astype(np.int32), names.view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), *map(pa.array, columns)], ["key", "doc_id", "start", "size", "name"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return whole_texts(docs).select(text_key().alias("key"), "doc_id", "text").mapInArrow(split, f"key long, doc_id {kind}, start int, size int, name long")


def repeated_runs(hits: list[tuple[int, int, bool]], least: int) -> list[tuple[int, int, bool]]:
    """Parts (start, end, kept) of one document in runs of adjoining repeated
    chunks that span ``least`` bytes or more.

    ``hits`` are (start, size, first).  A part goes if ``least`` bytes of it in a
    row occur before; a stock phrase inside a passage that is new here stays.
    """
    runs: list[list[list]] = []
    for start, size, first in sorted(hits):
        if not runs or runs[-1][-1][1] != start:
            runs.append([[start, start + size, first]])
        elif runs[-1][-1][2] == first:
            runs[-1][-1][1] = start + size
        else:
            runs[-1].append([start, start + size, first])
    return [(a, b, first or b - a < least) for run in runs if run[-1][1] - run[0][0] >= least for a, b, first in run]


def remove_repeats(docs: DataFrame, least: int = 128) -> DataFrame:
    """Cut passages that occur before, in a document with a smaller id or earlier
    in the same one.

    Returns ``doc_id``, ``text``, ``repeated_bytes`` (in passages found more than
    once, first ones included) and ``removed_bytes``.  Only passages whose
    repeated chunks add up to ``least`` bytes count, which leaves stock phrases
    alone.  As single chunks are shorter, one false match of hashes cuts nothing.

    Repeated rows count as one document, and each of them comes back alike.
    Different texts with the same id are documents of their own; a null id is
    the smallest.  Null texts become empty.  Texts are cut into chunks twice, to
    count and to find them, which spares a stored table of all chunks.
    """
    # Half the key tells texts with one id apart.  Pairs of numbers travel as one, which
    # keeps the two large shuffles small.
    start, size = F.shiftright("span", 32), F.col("span").bitwiseAND((1 << 32) - 1)
    at = F.col("key").bitwiseAND(-(1 << 32)).bitwiseOR(start)
    chunks = text_chunks(docs).select("key", "doc_id", F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("size").cast("long")).alias("span"), "name")
    place = F.struct("doc_id", at.alias("at"))
    shared = chunks.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    hits = chunks.select("key", "span", "name").join(shared.select("name", F.col("first.at").alias("_at")), "name").groupBy(F.col("key").alias("_own"))
    hits = hits.agg(F.collect_set(F.struct(start.alias("start"), size.alias("size"), (at == F.col("_at")).alias("first"))).alias("hits"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, repeated, removed = [], [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                text = (text.as_py() or "").encode()
                runs = repeated_runs([tuple(x.values()) for x in found.as_py()], least) if found.is_valid else []
                kept, last = [], 0
                for a, b, keeps in runs:
                    if not keeps:
                        kept.append(text[last:a])
                        last = b
                texts.append(b"".join([*kept, text[last:]]).decode("utf-8", "replace"))
                repeated.append(sum(b - a for a, b, _ in runs))
                removed.append(sum(b - a for a, b, keeps in runs if not keeps))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(repeated, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "repeated_bytes", "removed_bytes"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = docs.select("doc_id", "text", text_key().alias("key")).join(hits, F.col("key") == F.col("_own"), "left").select("doc_id", "text", "hits")
    return joined.mapInArrow(cut, f"doc_id {kind}, text string, repeated_bytes long, removed_bytes long")


def deduplicated_chunks(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
