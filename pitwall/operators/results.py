"""Analytics over current classifications: validation, season records,
championship standings, grid-to-finish changes and simple forecasts.

Every operator takes the output of
:func:`pitwall.operators.current.current_results` (which carries the
``position`` number), so re-issued classifications are already resolved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import position_error
from pitwall.sources.tables import DK, EK, SK


def classification_checks(current: DataFrame) -> DataFrame:
    """Per classified session: drivers, numbered drivers, numbers held twice,
    the largest number, and whether the numbers run 1..k without gaps.

    Two aggregates: (session, number) counts, then a session rollup, so the
    check never gathers a session's rows into one task.
    """
    per_number = (
        current.where(F.col("position").isNotNull())
        .groupBy(*SK, "position")
        .agg(F.count(F.lit(1)).alias("_holders"))
    )
    numbers = per_number.groupBy(*SK).agg(
        F.count(F.when(F.col("_holders") > 1, 1)).alias("duplicate_numbers"),
        F.count(F.lit(1)).alias("_distinct"),
        F.max("position").alias("max_position"),
        F.min("position").alias("_min_position"),
    )
    drivers = current.groupBy(*SK).agg(
        F.count(F.lit(1)).alias("drivers"),
        F.count("position").alias("numbered"),
    )
    out = drivers.join(numbers, SK, "left")
    contiguous = (
        (F.coalesce("duplicate_numbers", F.lit(0)) == 0)
        & (F.coalesce("_distinct", F.lit(0)) == F.col("numbered"))
        & (
            (F.col("numbered") == 0)
            | ((F.col("_min_position") == 1) & (F.col("max_position") == F.col("numbered")))
        )
    )
    return out.select(
        *SK,
        "drivers",
        "numbered",
        F.coalesce("duplicate_numbers", F.lit(0)).cast("bigint").alias("duplicate_numbers"),
        F.col("max_position").cast("int"),
        contiguous.alias("contiguous"),
    )


def race_results(current: DataFrame) -> DataFrame:
    return current.where(F.col("session") == "R")


def driver_season_summary(current: DataFrame) -> DataFrame:
    """Season record per series, season and driver over current race rows."""
    r = race_results(current)
    return r.groupBy("series", "season", "driver").agg(
        F.count(F.lit(1)).alias("races"),
        F.count("position").alias("classified"),
        F.count(F.when(F.col("position") == 1, 1)).alias("wins"),
        F.count(F.when(F.col("position") <= 3, 1)).alias("podiums"),
        F.sum(F.coalesce("points", F.lit(0.0))).alias("points"),
        F.avg("position").alias("avg_finish"),
        F.min("position").alias("best_finish"),
    )


def driver_standings(current: DataFrame, calendar: DataFrame) -> DataFrame:
    """Championship table after every race of each series season.

    Races are the events with current race rows that appear in the current
    calendar, ordered by event date then round.  A driver is in the table of
    every race from their first race of the season on, with running points
    (null as 0) and wins.  ``standing`` ranks by points, wins, then code.

    The driver-by-race grid is an equi-join on (series, season) limited to
    races at or after the driver's first: exactly the output rows, no more.
    """
    r = race_results(current).select(
        *DK, F.coalesce("points", F.lit(0.0)).alias("_pts"), (F.col("position") == 1).alias("_win")
    )
    races = (
        r.select(*EK)
        .distinct()
        .join(calendar.select(*EK, "event_date"), EK, "inner")
        .withColumn(
            "_race_idx",
            F.row_number().over(Window.partitionBy("series", "season").orderBy("event_date", "round")),
        )
    )
    scored = r.join(races, EK, "inner")
    first = scored.groupBy("series", "season", "driver").agg(F.min("_race_idx").alias("_first_idx"))
    grid = first.join(races, ["series", "season"], "inner").where(
        F.col("_race_idx") >= F.col("_first_idx")
    )
    dense = grid.join(
        scored.select(*DK, "_pts", "_win"), DK, "left"
    )
    running = Window.partitionBy("series", "season", "driver").orderBy("_race_idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = dense.select(
        *DK,
        F.sum(F.coalesce("_pts", F.lit(0.0))).over(running).alias("points_to_date"),
        F.sum(F.when(F.col("_win"), 1).otherwise(0)).over(running).cast("bigint").alias("wins_to_date"),
    )
    rank = Window.partitionBy(*EK).orderBy(
        F.col("points_to_date").desc(), F.col("wins_to_date").desc(), F.col("driver")
    )
    return totals.withColumn("standing", F.row_number().over(rank).cast("int"))


def pole_to_win_rate(current: DataFrame) -> DataFrame:
    """Share of races won by the pole sitter, per series and season."""
    def holder_of_p1(session: str, name: str) -> DataFrame:
        return (
            current.where((F.col("session") == session) & (F.col("position") == 1))
            .groupBy(*EK)
            .agg(F.min("driver").alias(name))
        )

    races = holder_of_p1("Q", "_pole").join(holder_of_p1("R", "_winner"), EK, "inner")
    return races.groupBy("series", "season").agg(
        F.count(F.lit(1)).alias("races"),
        F.count(F.when(F.col("_pole") == F.col("_winner"), 1)).alias("pole_wins"),
    ).withColumn("pole_win_rate", F.col("pole_wins") / F.col("races"))


def positions_gained(current: DataFrame) -> DataFrame:
    """Grid slot minus finishing position for every current race row.

    Null unless both are known and the driver did not start from the pit
    lane (grid 0).  Positive means the driver moved forward.
    """
    r = race_results(current)
    gained = F.when(
        F.col("grid_position").isNotNull() & F.col("position").isNotNull() & (F.col("grid_position") > 0),
        F.col("grid_position") - F.col("position"),
    )
    return r.select(
        *DK,
        "grid_position",
        F.col("position").alias("finish_position"),
        gained.cast("int").alias("positions_gained"),
    )


def rain_effect(current: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean absolute grid-to-finish change in wet versus dry races.

    A race is an R session with weather samples; it is wet when any sample
    reports rain.  Drivers count when both grid slot (> 0) and finishing
    number are known.
    """
    races = (
        weather.where(F.col("session") == "R")
        .groupBy(*EK)
        .agg(F.coalesce(F.max(F.col("rainfall").cast("int")) == 1, F.lit(False)).alias("wet"))
    )
    drivers = race_results(current).where(
        F.col("grid_position").isNotNull() & (F.col("grid_position") > 0) & F.col("position").isNotNull()
    )
    joined = drivers.join(races, EK, "inner")
    return joined.groupBy("series", "season", "wet").agg(
        F.countDistinct("round").alias("races"),
        F.count(F.lit(1)).alias("drivers"),
        F.avg(F.abs(F.col("grid_position") - F.col("position")).cast("double")).alias("mean_abs_change"),
    )


def qualifying_positions(current: DataFrame, default: float = 25.0) -> DataFrame:
    """Qualifying position per driver and event, as a double (keyed by DK).

    Returns only drivers with a current Q row; callers left-join it and fill
    the ``default`` for drivers without a row or without a number.
    """
    return current.where(F.col("session") == "Q").select(
        *DK, F.col("position").cast("double").alias("_qpos")
    )


def with_qualifying_position(features: DataFrame, current: DataFrame, default: float = 25.0) -> DataFrame:
    """Adds ``qualifying_position``: the current Q number, else ``default``."""
    q = qualifying_positions(current)
    return features.join(q, DK, "left").withColumn(
        "qualifying_position", F.coalesce(F.col("_qpos"), F.lit(float(default)))
    ).drop("_qpos")


def race_positions(current: DataFrame) -> DataFrame:
    """Current race position number per DK, only where it is known."""
    return race_results(current).where(F.col("position").isNotNull()).select(*DK, "position")


def rank_by_score(df: DataFrame, score: str, out: str = "predicted_position") -> DataFrame:
    """Ranks each event's rows by ascending score, ties by driver code, 1..n."""
    w = Window.partitionBy(*EK).orderBy(F.col(score).asc_nulls_last(), F.col("driver"))
    return df.withColumn(out, F.row_number().over(w).cast("int"))


def compare_with_actual(predicted: DataFrame, current: DataFrame) -> DataFrame:
    """Per-driver error against the actual race position and per-event MAE.

    Inner join on DK: drivers without a numbered race result drop out and
    ranks are not recomputed.  ``error`` is predicted minus actual.
    """
    actual = race_positions(current).withColumnRenamed("position", "actual_position")
    joined = predicted.select(*DK, "predicted_position").join(actual, DK, "inner")
    err = position_error()
    return (
        joined.withColumn("error", err)
        .withColumn("event_mae", F.avg(F.abs(F.col("error")).cast("double")).over(Window.partitionBy(*EK)))
        .select(*DK, "predicted_position", F.col("actual_position").cast("int"), "error", "event_mae")
    )


def finishing_order(df: DataFrame, position_col: str = "predicted_position") -> DataFrame:
    """Sorts rows by event key, then the given position column."""
    return df.orderBy(*EK, position_col)


def qualifying_order_baseline(qualifying: DataFrame, current: DataFrame) -> DataFrame:
    """Forecast that the race finishes in qualifying order, scored per driver.

    Candidates are drivers with qualifying features at events that have any
    current race row, ranked by qualifying position (else 25), ties by code.
    """
    raced = race_results(current).select(*EK).distinct()
    cands = with_qualifying_position(qualifying.select(*DK), current).join(raced, EK, "left_semi")
    ranked = rank_by_score(cands, "qualifying_position")
    return finishing_order(compare_with_actual(ranked, current))


def qualifying_consistency_check(fastest: DataFrame, current: DataFrame) -> DataFrame:
    """Does each qualifying classification agree with the lap timing?

    Drivers with both a fastest valid lap and a numbered Q result are ranked
    by fastest lap (ties by code); counts drivers whose number differs.
    """
    q = current.where((F.col("session") == "Q") & F.col("position").isNotNull()).select(
        *SK, "driver", "position"
    )
    both = fastest.where(F.col("session") == "Q").select(*SK, "driver", "best_lap_sec").join(
        q, SK + ["driver"], "inner"
    )
    lap_rank = F.row_number().over(Window.partitionBy(*SK).orderBy("best_lap_sec", "driver"))
    diff = both.withColumn("_diff", F.abs(F.col("position") - lap_rank))
    return diff.groupBy(*SK).agg(
        F.count(F.lit(1)).alias("drivers"),
        F.count(F.when(F.col("_diff") != 0, 1)).alias("mismatches"),
        F.max("_diff").cast("int").alias("max_abs_diff"),
    )
