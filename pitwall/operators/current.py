"""Current views: merge re-published and re-issued rows into one row per key.

Feeds publish revisions: calendars are re-published with moved dates, entry
lists are re-issued with substitutions, and classifications are re-issued
after penalties.  Every downstream job reads the current row of each key.

Each merge is a ``row_number() == 1`` over a window partitioned by the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import position_number, tidy_code
from pitwall.sources.tables import DK, EK, SK


def current_calendar(schedule: DataFrame) -> DataFrame:
    """One current row per event key, with the number of distinct revisions.

    ``schedule`` holds distinct calendar rows.  The current row of an event is
    the latest published one; ties go to the earliest event date, then the
    smallest event name (the remaining columns only make the pick total).
    """
    by_ek = Window.partitionBy(*EK)
    pick = by_ek.orderBy(
        F.col("published_at").desc_nulls_last(),
        F.col("event_date").asc_nulls_last(),
        F.col("event_name").asc_nulls_last(),
        F.col("official_name").asc_nulls_last(),
        F.col("location").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
        F.col("event_format").asc_nulls_last(),
    )
    return (
        schedule.withColumn("revisions", F.count(F.lit(1)).over(by_ek))
        .withColumn("_rn", F.row_number().over(pick))
        .where("_rn = 1")
        .drop("_rn")
    )


def current_results(results: DataFrame) -> DataFrame:
    """Current classification row per session and driver, with its version count.

    Among the distinct rows of a session and driver, the current one has the
    latest ``received_at``; ties go to the smaller position number, then the
    smaller ``position_raw`` (nulls last).  A re-issue replaces every column,
    nulls included.  Adds ``position`` (the position number) and ``versions``.
    """
    keys = SK + ["driver"]
    by_key = Window.partitionBy(*keys)
    pick = by_key.orderBy(
        F.col("received_at").desc_nulls_last(),
        F.col("position").asc_nulls_last(),
        F.col("position_raw").asc_nulls_last(),
        F.col("team").asc_nulls_last(),
        F.col("points").asc_nulls_last(),
        F.col("grid_position").asc_nulls_last(),
        F.col("status").asc_nulls_last(),
    )
    return (
        results.withColumn("position", position_number("position_raw"))
        .withColumn("versions", F.count(F.lit(1)).over(by_key))
        .withColumn("_rn", F.row_number().over(pick))
        .where("_rn = 1")
        .drop("_rn")
    )


def current_results_table(results: DataFrame) -> DataFrame:
    """The published shape of :func:`current_results`."""
    return current_results(results).select(
        *SK,
        "driver",
        "team",
        "position_raw",
        "position",
        "grid_position",
        "points",
        "status",
        "received_at",
        "versions",
    )


def session_results(current: DataFrame, session: str) -> DataFrame:
    """Current rows of one session type (``'Q'``, ``'R'``, ...), keyed by DK."""
    return current.where(F.col("session") == session).drop("session")


def latest_entry_rows(entries: DataFrame) -> DataFrame:
    """The whole latest-published entry list of every event, codes tidied."""
    latest = Window.partitionBy(*EK)
    return (
        entries.withColumn("driver", tidy_code("driver"))
        .withColumn("_latest", F.max("published_at").over(latest))
        .where(F.col("published_at") == F.col("_latest"))
        .drop("_latest")
    )


def current_entry_lists(entries: DataFrame) -> DataFrame:
    """Current entry list per event: one row per event and tidied driver code.

    Earlier lists of an event are replaced, not merged.  When several rows of
    the latest list share a tidied code, the one with the smallest driver
    number, then team, then family name is kept.
    """
    pick = Window.partitionBy(*DK).orderBy(
        F.col("driver_number").asc_nulls_last(),
        F.col("team").asc_nulls_last(),
        F.col("family_name").asc_nulls_last(),
        F.col("given_name").asc_nulls_last(),
    )
    return (
        latest_entry_rows(entries)
        .withColumn("_rn", F.row_number().over(pick))
        .where("_rn = 1")
        .select(
            *DK,
            "driver_number",
            "team",
            "given_name",
            "family_name",
            "published_at",
        )
    )
