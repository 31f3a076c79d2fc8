"""Token counts of whole texts with a SentencePiece BPE model.

The library encodes a text in one go, which takes one task and much memory for a
huge one.  Such texts are encoded in overlapping chunks, on many tasks, with the
byte offset of every token.  Where two chunks overlap they are spliced at the first
common boundary that no piece of the vocabulary can span in this text.  Merging only
ever makes pieces, so nothing merges across that boundary, and each side of it gets
the tokens that it has in the whole text.  Texts with an overlap that has no such
boundary, as in an endless row of one letter, are encoded again with larger chunks
and overlaps, in the end whole.
"""

from __future__ import annotations

from bisect import bisect_left

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.bpe import vocabulary_file
from pitwall.llm.components import stored
from pitwall.llm.textscan import slices

SPACE = "▁"
#: Bytes of a chunk.  Texts of fewer than two chunks are encoded whole.
CHUNK_BYTES = 1 << 16
#: Bytes that a chunk shares with the next one at first.
OVERLAP_BYTES = 256
#: How much longer chunks and overlaps get where no splice was found.
WIDENING = 8

_models: dict[str, SplicingModel] = {}


def splicing_model(path: str) -> SplicingModel:
    """The process's model of a file."""
    if path not in _models:
        _models[path] = SplicingModel(path)
    return _models[path]


class SplicingModel:
    """The library's model of a file, and its pieces to prove boundaries with."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        sample = " a  \n\tﬁ Ａ é"
        if self.library.normalize(sample).removeprefix(SPACE) != sample.replace(" ", SPACE):
            raise ValueError(f"{path} rewrites texts before encoding them, so offsets in chunks would not be those of the text")
        self.pieces = {self.library.id_to_piece(i) for i in range(self.library.get_piece_size()) if not self.library.is_byte(i)}
        self.longest = max(map(len, self.pieces))

    def count(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.library.encode(texts, num_threads=1)]

    def first_stable(self, overlap: bytes) -> int | None:
        """The first offset in ``overlap`` that is a token boundary in every text
        that holds these bytes; None if there is none."""
        skipped = next((i for i, b in enumerate(overlap) if b & 0xC0 != 0x80), len(overlap))
        plain = overlap[skipped:].decode("utf-8", "ignore")
        text, most = plain.replace(" ", SPACE), self.longest
        for at in range(most - 1, len(text) - most + 2):
            if not any(text[a:b] in self.pieces for a in range(at - most + 1, at) for b in range(at + 1, a + most + 1)):
                return skipped + len(plain[:at].encode())
        return None

    def count_spliced(self, chunk: bytes, head: int, tail: int) -> int | None:
        """Tokens of ``chunk`` between its splices with the chunks around it.

        ``head`` and ``tail`` are the lengths of what it shares with the previous
        and the next one, 0 for none.  None if a splice can't be placed.
        """
        skipped = next((i for i, b in enumerate(chunk) if b & 0xC0 != 0x80), len(chunk))
        tokens = self.library.encode(chunk[skipped:].decode("utf-8", "ignore"), return_type="proto").pieces

        def before(start: int, overlap: bytes) -> int | None:
            at = self.first_stable(overlap)
            if at is None:
                return None
            place = bisect_left(tokens, at + start - skipped, key=lambda token: token.begin)
            return place if place < len(tokens) and tokens[place].begin == at + start - skipped else None

        first = before(0, chunk[:head]) if head else 0
        end = before(len(chunk) - tail, chunk[-tail:]) if tail else len(tokens)
        return None if first is None or end is None else end - first


def _chunk_counts(texts: DataFrame, model: str, size: int, overlap: int) -> DataFrame:
    """``key`` and ``n_tokens`` of each distinct text, null if some overlap was too
    short.  The last chunk of a text takes the rest, so all overlaps are full."""

    @F.arrow_udf("long")
    def spliced(chunks: pa.Array, heads: pa.Array, tails: pa.Array) -> pa.Array:
        found = splicing_model(model)
        return pa.array([found.count_spliced(*(x.as_py() for x in row)) for row in zip(chunks, heads, tails, strict=True)], pa.int64())

    last = F.greatest(F.floor(F.octet_length("text") / size) - 1, F.lit(0)).cast("int")
    placed = texts.select("key", "text", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
    ends = F.when(F.col("chunk") == F.col("last"), F.octet_length("text")).otherwise((F.col("chunk") + 1) * size + overlap)
    part = F.substring(F.col("text").cast("binary"), F.col("chunk") * size + 1, ends - F.col("chunk") * size)
    chunks = placed.select(
        "key", "chunk", part.alias("part"),
        F.when(F.col("chunk") > 0, overlap).otherwise(0).alias("head"), F.when(F.col("chunk") < F.col("last"), overlap).otherwise(0).alias("tail"),
    )
    # Copies of a text count once, and the chunks of one text go to many tasks.
    counted = chunks.dropDuplicates(["key", "chunk"]).select("key", spliced("part", "head", "tail").alias("n_tokens"))
    return counted.groupBy("key").agg(F.when(F.count("*") == F.count("n_tokens"), F.sum("n_tokens")).alias("n_tokens"))


def count_tokens(docs: DataFrame, model: str, chunk_bytes: int = CHUNK_BYTES, overlap_bytes: int = OVERLAP_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes`` (of UTF-8) and ``n_tokens`` of every row of ``docs``.

    The counts are those of the library for the whole text, without begin or end
    tokens.  Null and empty texts have none.  Repeated rows and ids each come back
    with their own count.  Other columns are not read.
    """

    @F.arrow_udf("long")
    def whole(texts: pa.Array) -> pa.Array:
        found = splicing_model(model)
        return pa.array([n for a, b, _, _ in slices(texts) for n in found.count(texts[a:b].to_pylist())], pa.int64())

    size = F.octet_length("text").cast("long")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = rows.where(size < 2 * chunk_bytes).select("doc_id", size.alias("n_bytes"), whole("text").alias("n_tokens"))
    long_ = rows.where(size >= 2 * chunk_bytes).withColumn("key", F.sha2("text", 256))
    counts, open_ = None, long_
    while True:
        found = stored(_chunk_counts(open_, model, chunk_bytes, overlap_bytes), "chunk-counts")
        done = found.where("n_tokens is not null")
        counts = done if counts is None else counts.union(done)
        failed = found.where("n_tokens is null").select("key")
        if failed.isEmpty():
            break
        open_ = long_.join(failed, "key", "left_semi")
        chunk_bytes, overlap_bytes = chunk_bytes * WIDENING, overlap_bytes * WIDENING
    return short.union(long_.select("doc_id", "key", size.alias("n_bytes")).join(counts, "key").select("doc_id", "n_bytes", "n_tokens"))


def token_counts(spark: SparkSession, root: str, limit: int = 4096) -> DataFrame:
    """Token counts of all documents, and whether a context of ``limit`` is too short."""
    counts = count_tokens(spark.read.parquet(f"{root}/documents.parquet"), vocabulary_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
