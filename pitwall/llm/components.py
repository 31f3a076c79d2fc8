"""Steps that several corpus operators share: stored intermediate tables, batch
sizes for whole texts, and connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import fresh_dir

#: Documents that Spark hands to Python at a time.  Its default, 10,000 rows, is
#: meant for numbers; as many whole texts take much of an executor's memory.
TEXTS_PER_BATCH = "2000"
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so that later
    steps neither repeat its work nor depend on executors that held it."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_texts(docs: DataFrame) -> DataFrame:
    """``docs``, after lowering its session's batch size where that is the default."""
    if docs.sparkSession.conf.get(_BATCH) == "10000":
        docs.sparkSession.conf.set(_BATCH, TEXTS_PER_BATCH)
    return docs


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has long columns ``a`` and ``b``.  Returns ``node`` and
    ``component`` for every node with a link; no links give no rows.  Each turn
    ties a node's larger neighbours to its smallest one, then its smaller
    neighbours, until every component is one star around its smallest node.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    mark = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
    return edges.select("a", "b").union(edges.select("b", "b").distinct()).toDF("node", "component")
