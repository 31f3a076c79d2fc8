"""Packing documents into fixed-length training sequences with little padding.

Minimum bin slack: of the pieces still to place, a bitset subset-sum programme
picks the multiset of lengths that comes closest to filling a sequence, walks
back through its steps for how many of each length it took, and repeats that
choice for as long as the lengths last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.bpe import encoder, vocabulary_file
from pitwall.llm.components import whole_texts

#: Tokens whose pieces are packed together; bounds a task's memory.
LOT_TOKENS = 2_000_000


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take to fill ``room`` as far as it goes.

    ``counts`` has the pieces there are of each length.  Bit s of ``reach`` says
    that some choice so far adds up to s.
    """
    reach, steps, full = 1, [], (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, lot = min(counts[length], room // length), 1
        while left > 0:
            take = min(lot, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & full
            left, lot = left - take, lot * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def fill_sequences(lengths: np.ndarray, capacity: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (piece, first token within it, tokens).

    Each starts with the longest piece left, so none is kept for a lonely end.
    Where the others cannot fill the rest, one of them is cut, so all sequences
    but the last are full.
    """
    waiting: dict[int, list[tuple[int, int]]] = {}
    for piece, length in enumerate(lengths.tolist()):
        waiting.setdefault(length, []).append((piece, 0))
    while waiting:
        longest = max(waiting)
        counts = {k: len(v) - (k == longest) for k, v in waiting.items()}
        chosen = fullest({k: n for k, n in counts.items() if n and k <= capacity - longest}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        slack = capacity - sum(k * n for k, n in chosen.items())
        times = 1 if slack else min(len(waiting[k]) // n for k, n in chosen.items())
        for _ in range(times):
            sequence = [(*waiting[k].pop(), k) for k, n in chosen.items() for _ in range(n)]
            if slack and (longer := [k for k, v in waiting.items() if v and k > slack]):
                piece, first = waiting[longer[0]].pop()
                sequence.append((piece, first, slack))
                waiting.setdefault(longer[0] - slack, []).append((piece, first + slack))
            yield sequence
        waiting = {k: v for k, v in waiting.items() if v}


def _pack_lot(ids: list, texts: list[np.ndarray], capacity: int, sequence: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of one lot of documents, and the next free sequence number."""
    sizes = np.array([len(x) for x in texts], np.int64)
    whole, tails = sizes // capacity, sizes % capacity
    rows = [(d, k * capacity, capacity, s, 0) for s, (d, k) in enumerate(((d, k) for d in np.flatnonzero(whole) for k in range(whole[d])), sequence)]
    sequence += len(rows)
    with_tail = np.flatnonzero(tails)
    for filled in fill_sequences(tails[with_tail], capacity):
        offset = 0
        for piece, first, length in filled:
            d = with_tail[piece]
            rows.append((d, whole[d] * capacity + first, length, sequence, offset))
            offset += length
        sequence += 1
    doc, start, length, seq, offset = (np.array(x, np.int64) for x in zip(*rows, strict=True))
    parts = [texts[d][a : a + n].tobytes() for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
    columns = [pa.chunked_array(ids).take(pa.array(doc)).combine_chunks(), start, length, pa.array(parts, pa.binary()), sizes[doc], seq, offset]
    names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else x.chunk(0) if isinstance(x, pa.ChunkedArray) else pa.array(x) for x in columns], names), sequence


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Cut every document's token ids into pieces and place them in sequences.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the
    document's ids, ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    (with the closing ``end_id``), ``sequence_id`` and ``offset`` there.  A null
    or empty text is its end id alone; repeated rows are packed once each; an
    empty table gives no rows.  Every task packs the documents it reads, so
    nothing is shuffled.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        ids, texts, held = [], [], 0
        for batch in batches:
            for row, lengths, flat in model.encode(batch.column(1), end_id):
                ids.append(batch.column(0).slice(row, len(lengths)))
                texts += np.split(flat, np.cumsum(lengths)[:-1])
                held += len(flat)
                if held >= LOT_TOKENS:
                    packed, sequence = _pack_lot(ids, texts, capacity, sequence)
                    yield packed
                    ids, texts, held = [], [], 0
        if texts:
            yield _pack_lot(ids, texts, capacity, sequence)[0]

    kind = docs.select(F.col(doc_id).alias("doc_id")).schema[0].dataType.simpleString()
    return whole_texts(docs).select(F.col(doc_id), F.col(text)).mapInArrow(
        pack,
        f"doc_id {kind}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long",
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens, with a checksum of each piece."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return pack_documents(docs, vocabulary_file("byte_bpe_50k.json")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
