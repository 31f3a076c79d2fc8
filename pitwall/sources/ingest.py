"""Batch ingestion of landed session files into stored, season-partitioned
tables.

Landed files are read with the declared schemas.  Rows failing validation go
to a quarantine table (one folder per source table, tagged with the table
name), never to the stored table.  Valid distinct rows are appended to
``<store>/<table>``, partitioned by season and by the run that wrote them.

A run counts only once its sessions stand in ``<store>/sessions``, a small table
written last.  A session listed there is skipped whole; what a stopped run left
behind is not listed, is not read (:func:`stored_table`), and is ingested anew.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pitwall.sources.tables import SCHEMAS, SESSION_CODES, SK, read_raw

INGESTED_TABLES = ["laps", "weather", "results"]


def validity(name: str) -> Column:
    """True for a row that may be stored; null parts count as invalid."""
    ok = F.col("series").isNotNull() & F.col("season").isNotNull() & F.col("round").isNotNull()
    ok = ok & F.col("session").isin(*SESSION_CODES)
    if name in ("laps", "results"):
        ok = ok & F.col("driver").isNotNull()
    if name == "laps":
        ok = ok & ~F.coalesce(F.col("lap_number") < 1, F.lit(False))
        ok = ok & ~F.coalesce(F.col("lap_ms") <= 0, F.lit(False))
    if "time_ms" in SCHEMAS[name].fieldNames():
        ok = ok & ~F.coalesce(F.col("time_ms") < 0, F.lit(False))
    return F.coalesce(ok, F.lit(False))


def _finished(spark: SparkSession, store_root: str, name: str) -> DataFrame | None:
    """Sessions of finished runs, with their run and row counts."""
    try:
        return spark.read.parquet(f"{store_root}/sessions").where(F.col("table_name") == name)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def stored_table(spark: SparkSession, store_root: str, name: str) -> DataFrame:
    """The stored rows of all finished runs."""
    runs = _finished(spark, store_root, name).select("run").distinct()
    stored = spark.read.parquet(f"{store_root}/{name}")
    return stored.join(runs, "run", "left_semi").select(*SCHEMAS[name].fieldNames())


def _same_session(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    return left.join(right, reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in SK]), how)


def ingest_table(spark: SparkSession, landed_root: str, store_root: str, name: str) -> DataFrame:
    """Ingests one table; returns per-session stored and quarantined counts."""
    run = uuid.uuid4().hex
    landed = read_raw(spark, landed_root, name).distinct().withColumn("_valid", validity(name))
    finished, fresh = _finished(spark, store_root, name), landed
    if finished is not None:
        done = finished.groupBy(*SK).agg(F.sum("stored_rows").alias("_stored"), F.sum("quarantined_rows").alias("_held"))
        joined = _same_session(landed, done, "left")
        # A stored session is done, whatever arrives for it; one with invalid rows only may still get valid ones.
        fresh = joined.where((F.coalesce("_stored", F.lit(0)) == 0) & (F.col("_valid") | (F.coalesce("_held", F.lit(0)) == 0))).select(landed["*"])

    paths = {True: f"{store_root}/{name}", False: f"{store_root}/quarantine/{name}"}
    tagged = fresh.withColumn("run", F.lit(run))
    tagged.where("_valid").drop("_valid").write.mode("append").partitionBy("season", "run").parquet(paths[True])
    invalid = tagged.where("not _valid").drop("_valid").withColumn("table_name", F.lit(name))
    invalid.write.mode("append").partitionBy("run").parquet(paths[False])

    types = {c: SCHEMAS[name][c].dataType for c in SK}
    kinds = ", ".join(f"{c} {types[c].simpleString()}" for c in SCHEMAS[name].fieldNames() if c in SK)
    written = [
        spark.read.schema(f"{kinds}, run string").parquet(path).where(F.col("run") == run).select(*SK, F.lit(valid).alias("valid"))
        for valid, path in paths.items()
    ]
    counts = written[0].union(written[1]).groupBy(*SK).agg(F.count_if("valid").alias("stored_rows"), F.count_if(~F.col("valid")).alias("quarantined_rows"))
    counts = counts.select(F.lit(name).alias("table_name"), F.lit(run).alias("run"), *SK, "stored_rows", "quarantined_rows")
    counts.coalesce(1).write.mode("append").parquet(f"{store_root}/sessions")

    keys = landed.select(*SK).distinct()
    now = _finished(spark, store_root, name).groupBy(*SK).agg(F.sum("stored_rows").alias("stored_rows"), F.sum("quarantined_rows").alias("quarantined_rows"))
    return _same_session(keys, now, "left").select(F.lit(name).alias("table_name"), *(keys[c] for c in SK), "stored_rows", "quarantined_rows")


def ingest_session_files(spark: SparkSession, landed_root: str, store_root: str) -> DataFrame:
    """Ingests laps, weather and results; one report row per table and session."""
    reports = [ingest_table(spark, landed_root, store_root, n) for n in INGESTED_TABLES]
    return reduce(DataFrame.unionByName, reports)
