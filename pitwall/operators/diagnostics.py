"""Data-quality diagnostics over the raw tables: column profiles, repeated
rows, late arrivals, and per-event readiness for training.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.tables import EK, SK


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: type, rows, non-null count, null flags.

    Each table is scanned once by a single aggregate of ``count(col)`` per
    column, then unpivoted into rows.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(cols)],
        )
        stacked = counts.select(
            F.lit(name).alias("table_name"),
            F.col("_rows").alias("rows"),
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                            F.col(f"_nn_{i}").alias("non_null"),
                        )
                        for i, c in enumerate(cols)
                    ]
                )
            ).alias("_c"),
        )
        parts.append(
            stacked.select(
                "table_name",
                "_c.column_name",
                "_c.data_type",
                "rows",
                "_c.non_null",
                (F.col("_c.non_null") < F.col("rows")).alias("any_null"),
                (F.col("_c.non_null") == 0).alias("all_null"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows per raw table.

    Grouping by every column treats nulls as equal and compares lists
    element-wise; the per-row copy counts are then summed per table.
    """
    parts = []
    for name, df in tables.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            copies.agg(
                F.sum("_copies").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.max("_copies").alias("max_copies"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.col("distinct_rows").cast("bigint"),
                (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
                F.coalesce(F.col("max_copies"), F.lit(0)).cast("bigint").alias("max_copies"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def late_arrivals(tables: dict[str, DataFrame], late_hours: int = 12) -> DataFrame:
    """Per table and session: rows, first arrival, rows later than
    ``late_hours`` after it, and the largest delay in hours.

    Rows are counted per session and arrival time first.  Both the first
    arrival and the late rows come from these counts, so a table is read once
    and a large session meets the join as its few arrival times.
    """
    parts = []
    for name, df in tables.items():
        arrivals = df.groupBy(*SK, "received_at").agg(F.count(F.lit(1)).alias("_n"))
        sessions = arrivals.groupBy(*SK).agg(
            F.sum("_n").alias("rows"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("_last"),
        )
        is_late = F.col("received_at") > F.col("first_received") + F.expr(f"INTERVAL {late_hours} HOURS")
        late = (
            arrivals.join(sessions, SK, "inner")
            .groupBy(*SK, "rows", "first_received", "_last")
            .agg(F.sum(F.when(is_late, F.col("_n")).otherwise(0)).alias("late_rows"))
        )
        delay = (F.unix_micros("_last") - F.unix_micros("first_received")).cast("double") / F.lit(3.6e9)
        parts.append(
            late.select(
                F.lit(name).alias("table_name"),
                *SK,
                "rows",
                "first_received",
                "late_rows",
                delay.alias("max_delay_hours"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def event_readiness(
    calendar: DataFrame,
    laps: DataFrame,
    results: DataFrame,
    post_dataset: DataFrame,
    pre_dataset: DataFrame,
) -> DataFrame:
    """Per calendar event and model mode: 'ready' or the first skip reason.

    Reasons, in order: 'no_qualifying_laps' (post-qualifying only),
    'no_race_results', 'no_labelled_rows'.  ``labelled_rows`` is the number
    of that mode's dataset rows for the event.
    """
    ek = calendar.select(*EK)
    q_laps = laps.where(F.col("session") == "Q").select(*EK).distinct().withColumn("_has_q", F.lit(True))
    r_res = results.where(F.col("session") == "R").select(*EK).distinct().withColumn("_has_r", F.lit(True))
    post = post_dataset.groupBy(*EK).agg(F.count(F.lit(1)).alias("_n")).withColumn("mode", F.lit("post_qualifying"))
    pre = pre_dataset.groupBy(*EK).agg(F.count(F.lit(1)).alias("_n")).withColumn("mode", F.lit("pre_qualifying"))
    modes = ek.select(
        *EK, F.explode(F.array(F.lit("post_qualifying"), F.lit("pre_qualifying"))).alias("mode")
    )
    out = (
        modes.join(q_laps, EK, "left")
        .join(r_res, EK, "left")
        .join(post.unionByName(pre), EK + ["mode"], "left")
    )
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    status = (
        F.when((F.col("mode") == "post_qualifying") & F.col("_has_q").isNull(), F.lit("no_qualifying_laps"))
        .when(F.col("_has_r").isNull(), F.lit("no_race_results"))
        .when(n == 0, F.lit("no_labelled_rows"))
        .otherwise(F.lit("ready"))
    )
    return out.select(*EK, "mode", status.alias("status"), n.alias("labelled_rows"))
