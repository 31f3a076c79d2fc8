"""A token-id dataset: whole documents in ascending order of their id, encoded
with a byte-level BPE vocabulary and entropy-coded in independent blocks.

Each row of the dataset is a segment: the documents' ids and token counts, one
frequency table, and the blocks it serves.  Parquet is the container, so Spark
commits, lists and splits the files on any store.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm import ans
from pitwall.llm.bpe import encoder, vocabulary_file
from pitwall.llm.components import whole_texts
from pitwall.session import fresh_dir

#: Tokens after which a segment is closed at the end of a document.
SEGMENT_TOKENS = 16 * ans.STRETCH * ans.STRETCHES

_BLOCK = pa.struct(
    [("n", pa.int64()), ("words", pa.binary()), ("states", pa.binary()), ("places", pa.list_(pa.int64())), ("crc32", pa.int64())]
)


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, close it with ``end_id`` and write the dataset.

    A null or empty text is its end id alone; documents with the same id stand
    in the order of their texts; null ids come first.  An empty table writes an
    empty dataset.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, part, segment = encoder(tokenizer), TaskContext.get().partitionId(), 0
        names, lengths, ids = [], [], []

        def close() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            symbols, shares = ans.frequency_table(flat)
            blocks = [vars(b) for b in ans.encode(flat, symbols, shares)]
            docs_ = pa.chunked_array(names).combine_chunks()
            docs_ = docs_.chunk(0) if isinstance(docs_, pa.ChunkedArray) else docs_
            columns = [
                pa.array([part]), pa.array([segment]), pa.array([len(flat)]),
                pa.ListArray.from_arrays(pa.array([0, len(docs_)], pa.int32()), docs_),
                pa.array([np.concatenate(lengths)], pa.list_(pa.int64())),
                pa.array([symbols.tobytes()]), pa.array([shares.tobytes()]), pa.array([blocks], pa.list_(_BLOCK)),
            ]
            return pa.RecordBatch.from_arrays(columns, ["part", "segment", "tokens", "doc_ids", "lengths", "symbols", "shares", "blocks"])

        for batch in batches:
            for row, counts, flat in model.encode(batch.column(1), end_id):
                names.append(batch.column(0).slice(row, len(counts)))
                lengths.append(counts)
                ids.append(flat)
                if sum(map(len, ids)) >= SEGMENT_TOKENS:
                    yield close()
                    segment, names, lengths, ids = segment + 1, [], [], []
        if ids:
            yield close()

    rows = whole_texts(docs).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        segments,
        f"part long, segment long, tokens long, doc_ids array<{kind}>, lengths array<long>, symbols binary, shares binary,"
        "blocks array<struct<n: long, words: binary, states: binary, places: array<long>, crc32: long>>",
    ).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Decode a dataset: one row per document with its segment, the ids before it
    in the segment (``offset``), and its ``token_ids`` (little-endian unsigned
    32-bit)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(k)[i] for k, name in enumerate(batch.schema.names)}
                symbols, shares = (np.frombuffer(row[k].as_py(), np.uint32) for k in ("symbols", "shares"))
                ids = ans.decode([ans.Block(**b) for b in row["blocks"].as_py()], symbols, shares)
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                pieces = pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary())
                same = [pa.array(np.full(len(ends), row[k].as_py())) for k in ("part", "segment")]
                yield pa.RecordBatch.from_arrays(
                    [*same, row["doc_ids"].values, pa.array(ends - lengths), pa.array(lengths), pieces],
                    ["part", "segment", "doc_id", "offset", "n_tokens", "token_ids"],
                )

    stored = spark.read.parquet(path)
    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()
    return stored.select("part", "segment", "doc_ids", "lengths", "symbols", "shares", "blocks").mapInArrow(
        documents, f"part long, segment long, doc_id {kind}, offset long, n_tokens long, token_ids binary"
    )


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """The number of ids before each segment, from the segments' sizes alone."""
    sizes = spark.read.parquet(path).select("part", "segment", "tokens")
    whole = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("tokens").alias("all")).select("part", F.coalesce(F.sum("all").over(whole), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("within", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
    return sizes.join(parts, "part").select("part", "segment", (F.col("before") + F.col("within")).alias("first"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents and report them as read back."""
    path = fresh_dir(spark, "token-ids")
    write_token_ids(spark.read.parquet(f"{root}/documents.parquet"), path, vocabulary_file("byte_bpe_50k.json"))
    found = read_token_ids(spark, path).withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return found.join(segment_starts(spark, path), ["part", "segment"]).select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
