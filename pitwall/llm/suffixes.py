"""Removal of long repeated strings by sorting suffixes.

Sorting a suffix for every byte would multiply the corpus by the length that is
compared.  Of each window of ``length`` bytes only one suffix is sorted instead:
the one at its anchor, the position whose following ``LEAD`` bytes hash lowest.
Equal windows have the same anchor, so their suffixes share the leading token, a
64-bit name of those bytes.  The second token names the whole stretch of text
that the windows of an anchor cover.

Suffixes are dealt into ranges by sampled splitters, each range is sorted by
multikey quicksort, and neighbours are compared, also across ranges: that decides
what recurs.  A suffix alone with its leading token has only unique windows; where
both tokens equal a neighbour's, all its windows recur.  The few suffixes in between, at the ends of repeated
passages, are taken apart into narrower stretches and sorted again, down to
single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.components import stored, whole_texts
from pitwall.llm.textscan import SpanHash, mix, runs, slices

#: Windows of a stretch after the first and the second division.
NARROWER = (16, 1)

#: Suffixes that one task sorts in memory.
RANGE_ROWS = 1 << 20

_ROW = "key long, anchor int, low int, high int, lead long, whole long"
_NAMES = ["key", "anchor", "low", "high", "lead", "whole"]


def choices(length: int) -> int:
    """Positions among which a window's anchor is chosen, a power of two.  Fewer
    for short windows, whose anchors are still to name a good part of them."""
    return 256 if length >= 300 else 128 if length >= 150 else 16


def anchored_windows(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, SpanHash]:
    """The anchors of all windows inside single texts, with the first and last
    window start that each has."""
    hashed = SpanHash(data)
    lead = length - choices(length) + 1
    if len(data) < length:
        return (*(np.zeros(0, np.int64),) * 3, hashed)
    at = np.arange(len(data) - lead + 1)
    best = (mix((hashed.sums[lead:] - hashed.sums[: len(at)]) * hashed.down[: len(at)]) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span = 1
    while span < choices(length):
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    starts = np.flatnonzero(np.repeat(offsets[1:], np.diff(offsets))[: len(best)] >= np.arange(len(best)) + length)
    anchors = (best[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    opens = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)))) if len(starts) else starts
    closes = np.append(opens[1:], len(starts)) - 1 if len(starts) else starts
    return anchors[opens], starts[opens], starts[closes], hashed


def tokens(hashed: SpanHash, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, core: tuple[np.ndarray, np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of what all windows of a stretch share, and of the stretch itself
    with its place around the anchor."""
    place = ((anchor - low).astype(np.uint64) << np.uint64(32)) | (high - low).astype(np.uint64)
    shared = hashed(*core) + mix((anchor - core[0]).astype(np.uint64))
    return mix(shared).view(np.int64), (hashed(low, high + length) ^ mix(place + np.uint64(1))).view(np.int64)


def _rows(key: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    small = [pa.array(x.astype(np.int32)) for x in columns[:3]]
    return pa.RecordBatch.from_arrays([pa.array(key), *small, *map(pa.array, columns[3:])], _NAMES)


def text_suffixes(keyed: DataFrame, length: int) -> DataFrame:
    """One row per anchor of every text (``key``, ``text``)."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, _, data, offsets in slices(batch.column(1)):
                anchor, low, high, hashed = anchored_windows(data, offsets, length)
                lead, whole = tokens(hashed, anchor, low, high, (anchor, anchor + length - choices(length) + 1), length)
                of = np.searchsorted(offsets, low, side="right") - 1
                yield _rows(keys[row + of], *(x - offsets[of] for x in (anchor, low, high)), lead, whole)

    return keyed.mapInArrow(suffixes, _ROW)


def narrower_suffixes(texts: DataFrame, width: int, length: int) -> DataFrame:
    """The undecided stretches (``open``) of every text, ``width`` windows each."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, open_ in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                hashed = SpanHash(np.frombuffer(text.as_py().encode(), np.uint8))
                anchor, low, high = (open_.values.field(n).to_numpy().astype(np.int64) for n in ("anchor", "low", "high"))
                # Parts are aligned to the anchor, so that equal windows fall into equal parts.
                first, last = (anchor - high) // width, (anchor - low) // width
                times = last - first + 1
                part = np.repeat(first, times) + runs(times)
                anchor, low, high = (np.repeat(x, times) for x in (anchor, low, high))
                near, far = anchor - part * width, anchor - part * width - width + 1
                lead, whole = tokens(hashed, anchor, np.maximum(low, far), np.minimum(high, near), (near, far + length), length)
                yield _rows(np.full(len(anchor), key), anchor, np.maximum(low, far), np.minimum(high, near), lead, whole)

    return texts.select("key", "text", "open").mapInArrow(suffixes, _ROW)


def multikey_order(*keys: np.ndarray) -> np.ndarray:
    """Sort by the first key, then only what is tied by the next, and so on."""
    order = np.argsort(keys[0], kind="stable")
    same = keys[0][order][1:] == keys[0][order][:-1]
    for key in keys[1:]:
        group = np.concatenate(([0], np.cumsum(~same)))
        tied = np.flatnonzero(np.concatenate(([False], same)) | np.concatenate((same, [False])))
        order[tied] = order[tied][np.lexsort((key[order[tied]], group[tied]))]
        same = same & (key[order][1:] == key[order][:-1])
    return order


def compare_neighbours(suffixes: DataFrame, keep_one: bool = False) -> DataFrame:
    """The suffixes that neighbours in sorted order show to recur.

    ``same`` says that the whole stretch recurs.  ``open`` picks the first suffix of
    each distinct stretch where several share a leading token: some of their
    windows may still be equal.  With ``keep_one``, the first of equal stretches by
    ``key`` and place is not ``same``.

    The order ends in key and place, so splitters can part the copies of one passage, and
    no range outgrows ``RANGE_ROWS`` by much.  What the ranges cannot decide alone, as it
    touches their ends, is compared across them.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        order = multikey_order(*(table[n].to_numpy() for n in ("lead", "whole", "key", "anchor")))
        lead, whole, key, anchor = (table[n].to_numpy()[order] for n in ("lead", "whole", "key", "anchor"))
        new_lead = np.concatenate(([True], lead[1:] != lead[:-1]))
        first = new_lead | np.concatenate(([True], whole[1:] != whole[:-1]))
        stretch, group = np.cumsum(first) - 1, np.cumsum(new_lead) - 1
        recurs = (np.bincount(stretch) > 1)[stretch]
        several = (np.bincount(group, weights=first) > 1)[group]
        # A repeated row has the place of the first one and is told by it.
        begin = np.flatnonzero(first)[stretch]
        again = (key != key[begin]) | (anchor != anchor[begin])
        end = first & ((stretch == 0) | (stretch == stretch[-1]))
        keep = np.flatnonzero(end | (first & several) | (recurs & (first | again)))
        found = table.take(pa.array(order[keep]))
        for name, values in (("first", first), ("recurs", recurs), ("several", several), ("end", end)):
            found = found.append_column(name, pa.array(values[keep]))
        yield from found.to_batches()

    ranges = max(suffixes.sparkSession.sparkContext.defaultParallelism, suffixes.count() // RANGE_ROWS + 1)
    dealt = suffixes.select(*_NAMES).repartitionByRange(ranges, "lead", "whole", "key", "anchor")
    found = stored(dealt.mapInArrow(compare, f"{_ROW}, first boolean, recurs boolean, several boolean, end boolean"), "suffixes")
    # Two rows a range at most: its first and last stretch may go on in another.
    alike, equal = Window.partitionBy("lead"), Window.partitionBy("lead", "whole")
    place = F.struct("key", "anchor")
    ends = found.where("end").withColumns({
        "first": place == F.min(place).over(equal),
        "recurs": F.max("recurs").over(equal) | (F.count("*").over(equal) > 1),
        "several": F.max("several").over(alike) | (F.min("whole").over(alike) != F.max("whole").over(alike)),
    })
    same = F.col("recurs") & ~F.col("first") if keep_one else F.col("recurs")
    decided = found.where("not end").union(ends.select(*found.columns))
    return decided.select("key", "anchor", "low", "high", same.alias("same"), (F.col("several") & F.col("first")).alias("open")).where("same or open")


def covered(low: np.ndarray, high: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal byte runs under windows that start in any of the given ranges."""
    order = np.argsort(low)
    low, end = low[order], np.maximum.accumulate(high[order] + length)
    opens = np.flatnonzero(np.concatenate(([True], low[1:] > end[:-1])))
    return low[opens], end[np.append(opens[1:], len(low)) - 1]


def cut_repeats(docs: DataFrame, length: int = 400, keep_one: bool = False) -> DataFrame:
    """Documents in which strings of ``length`` bytes recur, anywhere in the
    corpus, without the bytes that such strings cover.

    Returns ``key`` (``text_key`` of the row), ``kept`` (the remaining UTF-8
    bytes), ``kept_text`` (these without characters cut in two), ``n_removed``
    and ``n_spans``; documents without repeats have no row.
    Texts are compared as they came, so every copy of a passage goes.  With
    ``keep_one``, whatever is cut stays in one place: the first by ``key``, an order
    that does not depend on the data's.  Null and short texts have no such strings; repeated rows are copies of each other.
    """
    keyed = whole_texts(docs).select(text_key().alias("key"), "text")
    found = compare_neighbours(stored(text_suffixes(keyed, length), "anchors"), keep_one)
    stretch = F.struct("anchor", "low", "high")
    gathered = found.groupBy("key").agg(
        F.collect_list(F.when(F.col("same"), F.struct("low", "high"))).alias("whole"), F.collect_list(F.when(F.col("open"), stretch)).alias("open")
    )
    texts = stored(keyed.dropDuplicates(["key"]).join(gathered, "key"), "repeating-texts")
    repeats, open_ = [texts.select("key", F.explode("whole").alias("w")).select("key", "w.*")], texts.where("size(open) > 0")
    for width in NARROWER:
        found = compare_neighbours(stored(narrower_suffixes(open_, width, length), "stretches"), keep_one)
        repeats.append(found.where("same").select("key", "low", "high"))
        left = found.where("open").groupBy("key").agg(F.collect_list(stretch).alias("open"))
        open_ = texts.select("key", "text").join(left, "key")
    spans = repeats[0].union(repeats[1]).union(repeats[2]).groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, number = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                text = text.as_py().encode()
                starts, ends = covered(*(spans.values.field(n).to_numpy().astype(np.int64) for n in ("low", "high")), length)
                edges = zip([0, *ends.tolist()], [*starts.tolist(), len(text)], strict=True)
                kept.append(b"".join(text[a:b] for a, b in edges))
                removed.append(int((ends - starts).sum()))
                number.append(len(starts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array([x.decode("utf-8", "ignore") for x in kept]), pa.array(removed), pa.array(number)],
                ["key", "kept", "kept_text", "n_removed", "n_spans"],
            )

    return texts.select("key", "text").join(spans, "key").select("key", "text", "spans").mapInArrow(cut, "key long, kept binary, kept_text string, n_removed long, n_spans long")


def text_key():
    """What identifies a document here: its id and text together."""
    return F.xxhash64("doc_id", "text")


def without_long_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 400-byte strings that recur."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", text_key().alias("key"), text.alias("text"))
    joined = whole.join(cut_repeats(docs), "key", "left")
    return joined.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.sha2(F.coalesce("kept", F.col("text").cast("binary")), 256).alias("kept_sha256"),
        F.coalesce("kept_text", "text").alias("kept_text"),
    )
