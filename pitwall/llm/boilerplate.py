"""Removal of lines that many sites share.

A HyperLogLog sketch for every distinct line counts the sites that have it;
sketches merge as the aggregation does.  Lines whose estimate is too near the
threshold to tell get an exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import stored

#: Binary logarithm of a sketch's size; its standard error is 1.04 / sqrt(2 ** 12).
SKETCH_BITS = 12
_ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line`` and ``keeper`` (the smallest id of a document with it) of the
    lines that at least ``min_sites`` sites have; null sites don't count."""
    spread = lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"), F.min("doc_id").alias("keeper"))
    spread = stored(
        spread.select("line", "keeper", F.hll_sketch_estimate("sites").alias("sites")).where(F.col("sites") >= min_sites * (1 - 4 * _ERROR) - 1),
        "line-spread",
    )
    sure = F.col("sites") > min_sites * (1 + 4 * _ERROR) + 1
    near = spread.where(~sure).select("line", "keeper")
    exact = lines.where("site is not null").join(near, "line").groupBy("line", "keeper").agg(F.count_distinct("site").alias("sites"))
    return spread.where(sure).select("line", "keeper").union(exact.where(F.col("sites") >= min_sites).select("line", "keeper"))


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, and ``removed_lines``.

    A line (between line feeds, compared exactly, with a visible character)
    found on ``min_sites`` sites or more stays only in the document with the
    smallest id that has it, so a page copied to many sites is not lost with its
    copies.  A null text stays null, and an empty one empty; rows with the same
    id count as one document; null ids sort last.
    """
    hashes = F.expr("array_distinct(transform(filter(split(text, '\\n', -1), l -> l rlike '[^\\\\s]'), l -> xxhash64(l, length(l))))")
    lines = stored(docs.select("doc_id", F.col(site).alias("site"), F.explode(hashes).alias("line")), "lines")
    wide = widespread_lines(lines, min_sites)
    drops = lines.join(wide, "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    drops = drops.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_drops"))
    found = docs.join(drops, docs["doc_id"].eqNullSafe(drops["_doc"]), "left")
    kept = F.expr("filter(split(text, '\\n', -1), l -> not array_contains(_drops, xxhash64(l, length(l))))")
    found = found.withColumn("_kept", F.when(F.col("_drops").isNotNull(), kept))
    before = F.size(F.split("text", "\n", -1))
    return found.select(
        *(F.coalesce(F.array_join("_kept", "\n"), "text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "removed_lines"),
        F.when(F.col("_kept").isNull(), 0).otherwise(before - F.size("_kept")).alias("removed_lines"),
    )


def cleaned_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that ten sources or more share."""
    return remove_boilerplate(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "text", "removed_lines")
