"""Near-duplicate documents by SimHash fingerprints.

Each fingerprint is embedded as the numbers of set bits in 32 segments.  Those
vectors differ by no more, in Manhattan distance, than the fingerprints do in
bits.  So of the bands that the segments are dealt into, all but ``max_bits``
have equal counts in a linked pair: fingerprints meet in the grid cell of every
such choice of bands, and are compared bit by bit there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components, stored, whole_texts
from pitwall.llm.textscan import LOWER, mix, runs, slices, word_spans

#: Cells of at most this many fingerprints are compared side by side.
SMALL_CELL = 12


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """64-bit SimHash of each text's word shingles, repeats counted."""
    found = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_intdigest
    for row, end, data, offsets in slices(texts):
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets)
        sizes = ends - starts
        at = np.cumsum(sizes + 1) - sizes - 1
        joined = np.full(int(sizes.sum()) + len(sizes), 0x20, np.uint8)
        inner = runs(sizes)
        joined[np.repeat(at, sizes) + inner] = data[np.repeat(starts, sizes) + inner]
        words = np.diff(first)
        counts = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
        head = np.repeat(first[:-1], counts) + runs(counts)
        tail = np.minimum(head + shingle, np.repeat(first[1:], counts)) - 1
        whole = joined.tobytes()
        spans = zip(at[head].tolist(), (at[tail] + sizes[tail]).tolist(), strict=True)
        hashes = np.fromiter((digest(whole[a:b], 42) for a, b in spans), np.uint64, len(head))
        ends = np.cumsum(counts)
        for k, (a, b) in enumerate(zip((ends - counts).tolist(), ends.tolist(), strict=True), row):
            if b > a:
                bits = np.unpackbits(hashes[a:b].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                most = bits.sum(axis=0, dtype=np.int64) * 2 > b - a
                found[k] = np.packbits(most, bitorder="little").view(np.uint64)[0]
    return found


def grid_cells(prints: np.ndarray, bands: int, max_bits: int) -> np.ndarray:
    """The cells of each fingerprint, a column for each choice of bands."""
    ones = np.uint64(0x5555555555555555)
    counts = prints - ((prints >> np.uint64(1)) & ones)  # 32 counts of 0 to 2, two bits each
    segments = np.array_split(np.arange(32), bands)
    masks = [sum(3 << (2 * int(s)) for b in chosen for s in segments[b]) for chosen in combinations(range(bands), bands - max_bits)]
    return np.stack([mix((counts & np.uint64(m)) ^ mix(np.array([k + 1], np.uint64))) for k, m in enumerate(masks)], axis=1)


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits


def links_in_cells(cells: np.ndarray, prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that connect whatever lies within ``max_bits`` in each run of equal
    cells, as pairs of nodes."""
    cuts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
    sizes = np.diff(cuts)
    size = np.repeat(sizes, sizes)
    place = runs(sizes)
    links = []
    for gap in range(1, min(SMALL_CELL, int(sizes.max(initial=0)))):
        at = np.flatnonzero((size <= SMALL_CELL) & (place + gap < size))
        at = at[_near(prints[at], prints[at + gap], max_bits)]
        links.append(np.stack((nodes[at], nodes[at + gap]), axis=1))
    for first in cuts[:-1][sizes > SMALL_CELL]:
        # Walk from one print to all near ones not yet reached; what is reached leaves the rest.
        rest = np.arange(first, first + size[first])
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                one = reached.pop()
                near = _near(prints[rest], prints[one], max_bits)
                if near.any():
                    hit = rest[near]
                    links.append(np.stack((np.full(len(hit), nodes[one]), nodes[hit]), axis=1))
                    reached += hit.tolist()
                    rest = rest[~near]
    return np.unique(np.concatenate(links), axis=0) if links else np.zeros((0, 2), np.int64)


def near_links(classes: DataFrame, max_bits: int, bands: int) -> DataFrame:
    """Links between distinct fingerprints (``print``, ``node``) within
    ``max_bits``, enough of them to connect every linked pair."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, nodes = (batch.column(i).to_numpy() for i in (0, 1))
            for a in range(0, len(prints), 4096):
                cells = grid_cells(prints[a : a + 4096].view(np.uint64), bands, max_bits)
                times = cells.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (cells.view(np.int64).ravel(), prints[a : a + 4096].repeat(times), nodes[a : a + 4096].repeat(times))],
                    ["cell", "print", "node"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []  # the rows of the last cell, which may go on
        for batch in batches:
            rows = [batch.column(i).to_numpy() for i in range(3)]
            if not len(rows[0]) or (held and held[0][0][0] == rows[0][-1]):
                held += [rows] if len(rows[0]) else []
                continue
            rows = [np.concatenate(x) for x in zip(*held, rows, strict=True)]
            last = int(np.flatnonzero(rows[0] != rows[0][-1]).max(initial=-1)) + 1
            yield _as_links(links_in_cells(*(x[:last] for x in rows), max_bits))
            held = [[x[last:] for x in rows]]
        if held:
            yield _as_links(links_in_cells(*(np.concatenate(x) for x in zip(*held, strict=True)), max_bits))

    cells = classes.select("print", "node").mapInArrow(spread, "cell long, print long, node long")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long").distinct()


def _as_links(pairs: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(pairs[:, i])) for i in (0, 1)], ["a", "b"])


def simhash_components(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, bands: int = 7, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's fingerprint and the smallest id it is linked to.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, one row per
    input row.  A text without words has fingerprint zero and is linked like any
    other.  Equal fingerprints are one class from the start, so copies cost no
    comparisons.  ``bands`` must exceed ``max_bits``; more of them make cells
    smaller and their number larger.  Ids must be whole numbers; a null id keeps
    its row and is its component's id only where no other document is.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle).view(np.int64))

    prints = stored(whole_texts(docs).select(F.col(doc_id).cast("long").alias("doc_id"), fingerprint(F.col(text)).alias("fingerprint")), "fingerprints")
    classes = stored(prints.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("node")), "classes")
    components = connected_components(near_links(classes.where("node is not null"), max_bits, bands))
    classes = classes.join(components, "node", "left").select(
        F.col("print").alias("fingerprint"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, up to 4 bits."""
    found = simhash_components(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
