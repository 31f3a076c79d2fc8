"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as a table with the
columns of ``documents``; the last returns the packed pieces.  An empty table passes
through all stages.  Null texts count as empty and so fail the quality rules; of rows
that share an id and a text one stays.  Ties, such as which copy of a line, document or
passage stays, are decided by source, id or key, never by the order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.bpe import vocabulary_file
from pitwall.llm.boilerplate import remove_boilerplate
from pitwall.llm.components import stored
from pitwall.llm.packing import pack_documents
from pitwall.llm.quality import keep_good
from pitwall.llm.simhash import simhash_components
from pitwall.llm.suffixes import cut_repeats, text_key

#: Bytes that 99 of 100 passages of 51 words have at least; half of them have 314.
PASSAGE_BYTES = 230


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """``docs`` with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.select(*(new[c].alias(c) if c in new else F.col(c) for c in columns))


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs, spark.read.parquet(f"{root}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that many sources share."""
    return _with_text(remove_boilerplate(docs), F.col("text"), docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    first = simhash_components(docs, shingle=4, max_bits=4).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = first.select(F.col("doc_id").alias("_first"))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi").dropDuplicates(["doc_id", "text"])


def passage_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave passages of over 50 words that still recur in one place only."""
    cut = cut_repeats(docs, PASSAGE_BYTES, keep_one=True).select(F.col("key").alias("_key"), F.col("kept_text").alias("_kept"))
    joined = docs.withColumn("_own", text_key()).join(cut, F.col("_own") == F.col("_key"), "left")
    return _with_text(joined, F.coalesce("_kept", "text"), docs.columns)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents in sequences of 1,024."""
    return pack_documents(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("passage dedup", passage_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over ``documents``, each written before the next reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
