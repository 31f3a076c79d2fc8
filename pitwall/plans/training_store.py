"""The post-qualifying training set as a stored table that is kept up to date.

The store is a folder with three tables.  ``rows`` has the training rows that each run
wrote, ``events`` the events that it changed, and ``runs`` one row per finished run.  An
event's rows are those of the last finished run that changed it.  A run's row in ``runs``
is written last, in one file, so a run that stops before counts for nothing, and the next
one does its work anew.  Rows of events that did not change are never written again.

Runs must not overlap.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.current import current_results
from pitwall.plans import datasets
from pitwall.session import fresh_dir
from pitwall.sources.tables import DK, EK, read_table

VALUES = [*datasets.POST_QUALIFYING_FEATURES, datasets.LABEL]
ROWS = "series string, season int, round int, driver string, " + ", ".join(
    f"{c} {'int' if c == datasets.LABEL else 'bigint' if c.endswith('count') else 'double'}" for c in VALUES
)
REPORT = "series string, season int, round int, action string, rows_before bigint, rows_after bigint, changed_drivers bigint"
#: Doubles that are closer count as equal; sums may differ in their last digits.
CLOSE = 0.000001


def _finished(spark: SparkSession, store: str) -> DataFrame:
    kind = "run string, version bigint, seen_until timestamp"
    try:
        return spark.read.schema(kind).parquet(f"{store}/runs")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], kind)


def training_rows(spark: SparkSession, store: str) -> DataFrame:
    """The stored training set."""
    runs = _finished(spark, store)
    if runs.isEmpty():
        return spark.createDataFrame([], ROWS)
    last = Window.partitionBy(*EK).orderBy(F.desc("version"))
    events = spark.read.schema(f"{REPORT}, run string").parquet(f"{store}/events").join(runs, "run")
    valid = events.withColumn("_n", F.row_number().over(last)).where("_n = 1").select(*EK, "run")
    return spark.read.schema(f"{ROWS}, run string").parquet(f"{store}/rows").join(valid, [*EK, "run"], "left_semi").drop("run")


def _changed(value: str) -> Column:
    before, after = F.col(f"before.{value}"), F.col(f"after.{value}")
    return ~F.coalesce(F.abs(before - after) < CLOSE, before.isNull() & after.isNull())


def refresh(spark: SparkSession, root: str, store: str, until: dt.datetime | None = None) -> DataFrame:
    """Bring the store up to date with all laps and results, or those that arrived
    before ``until``; returns a row for each event with a changed driver.

    Only events with rows that arrived since the last run are built anew.  These are
    compared with what is stored, so new data that changes nothing changes no event.
    """
    runs = _finished(spark, store)
    seen = runs.agg(F.max("version").alias("version"), F.max("seen_until").alias("until")).first()
    laps, results = read_table(spark, root, "laps").where("session = 'Q'"), read_table(spark, root, "results")
    if until is not None:
        laps, results = (x.where(F.col("received_at") < F.lit(until)) for x in (laps, results))
    # What arrives in the last second seen may still be incomplete, so that second is read again.
    fresh = [x.where(F.col("received_at") >= F.lit(seen["until"])) if seen["until"] else x for x in (laps, results)]
    arrived = fresh[0].select(*EK, "received_at").union(fresh[1].select(*EK, "received_at")).groupBy(*EK).agg(F.max("received_at").alias("at"))

    touched = arrived.select(*EK)
    laps, results = (x.join(touched, EK, "left_semi") for x in (laps, results))
    after = datasets.post_qualifying_dataset(laps, current_results(results)).select(*DK, F.struct(*VALUES).alias("after"))
    before = training_rows(spark, store).join(touched, EK, "left_semi").select(*DK, F.struct(*VALUES).alias("before"))
    differs = reduce(Column.__or__, map(_changed, VALUES), F.col("before").isNull() != F.col("after").isNull())
    compared = before.join(after, DK, "full").withColumn("differs", differs)

    run = uuid.uuid4().hex
    counts = compared.groupBy(*EK).agg(
        F.count("before").alias("rows_before"), F.count("after").alias("rows_after"), F.count_if("differs").alias("changed_drivers")
    )
    action = F.when(F.col("rows_before") == 0, "inserted").when(F.col("rows_after") == 0, "deleted").otherwise("updated")
    report = counts.where("changed_drivers > 0").select(*EK, action.alias("action"), "rows_before", "rows_after", "changed_drivers")
    report.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{store}/events")
    report = spark.read.schema(f"{REPORT}, run string").parquet(f"{store}/events").where(F.col("run") == run).drop("run")
    rows = compared.where("after is not null").join(report, EK, "left_semi").select(*DK, "after.*")
    rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{store}/rows")

    latest = arrived.agg(F.max("at")).first()[0] or seen["until"]
    done = spark.createDataFrame([(run, (seen["version"] or 0) + 1, latest)], "run string, version bigint, seen_until timestamp")
    done.coalesce(1).write.mode("append").parquet(f"{store}/runs")
    return report


def refresh_training_store(spark: SparkSession, root: str, since: dt.datetime | str = "2024-03-26", store: str | None = None) -> DataFrame:
    """Refresh a stored training set and report which events changed.

    A store that does not exist yet is first built from what arrived before ``since``
    (UTC), so the report shows what has happened from then on.
    """
    store = store or fresh_dir(spark, "training-store")
    if _finished(spark, store).isEmpty():
        since = dt.datetime.fromisoformat(since) if isinstance(since, str) else since
        refresh(spark, root, store, since if since.tzinfo else since.replace(tzinfo=dt.timezone.utc))
    return refresh(spark, root, store)
