"""How races unfold lap by lap: running order, pit stops and team-mates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_seconds
from pitwall.operators.laps import fastest_laps
from pitwall.sources.tables import SK

DRIVER = [*SK, "driver"]


def _placed_laps(laps: DataFrame) -> DataFrame:
    """Race laps with their end on the session clock (``end_ms``) and place on that lap.

    Rows of one lap number are merged, each column to its greatest value.  A lap without
    a time ends where the lap times since the last timed one lead; if one of them
    is missing, it has neither end nor place.
    """
    lap = laps.where(F.col("session").isin("R", "S")).groupBy(*DRIVER, "lap_number").agg(
        *(F.max(c).alias(c) for c in ("time_ms", "lap_ms", "pit_in_ms", "pit_out_ms")), F.max(F.upper(F.trim("compound"))).alias("compound")
    )
    so_far = Window.partitionBy(*DRIVER).orderBy("lap_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Laps driven, counted in rows with a lap time; a gap in them shows against the lap number.
    sums = F.struct("time_ms", "lap_number", F.coalesce(F.sum("lap_ms").over(so_far), F.lit(0)).alias("ms"), F.count("lap_ms").over(so_far).alias("laps"))
    lap = lap.withColumn("_now", sums).withColumn("_timed", F.last(F.when(F.col("time_ms").isNotNull(), F.col("_now")), ignorenulls=True).over(so_far))
    whole = F.col("_now.laps") - F.col("_timed.laps") == F.col("lap_number") - F.col("_timed.lap_number")
    end = F.when(whole, F.col("_timed.time_ms") + F.col("_now.ms") - F.col("_timed.ms"))
    lap = lap.withColumn("end_ms", F.coalesce("time_ms", end)).drop("_now", "_timed")
    order = Window.partitionBy(*SK, "lap_number").orderBy(F.col("end_ms").asc_nulls_last(), "driver")
    return lap.withColumns({
        "position": F.when(F.col("end_ms").isNotNull(), F.row_number().over(order)),
        "leader_ms": F.first("end_ms").over(order),
        "ahead_ms": F.lag("end_ms").over(order),
    })


def _neighbour(column: str, step: int):
    """A column's value on the driver's lap ``step`` numbers away, if there is one."""
    order = Window.partitionBy(*DRIVER).orderBy("lap_number")
    return F.when(F.lag("lap_number", -step).over(order) == F.col("lap_number") + step, F.lag(column, -step).over(order))


def race_lap_chart(laps: DataFrame) -> DataFrame:
    """Running order of every race lap, gaps to the leader and the car ahead, and places gained."""
    placed = _placed_laps(laps).withColumn("places_gained", _neighbour("position", -1) - F.col("position"))
    return placed.where("end_ms is not null").select(
        *DRIVER, "lap_number", "position",
        lap_seconds(F.col("end_ms") - F.col("leader_ms")).alias("gap_to_leader_sec"),
        lap_seconds(F.col("end_ms") - F.col("ahead_ms")).alias("interval_sec"),
        "places_gained",
    )


def pit_stop_report(laps: DataFrame) -> DataFrame:
    """Every pit stop of every race: time in the pit lane, tyre change and places lost.

    A stop lies between two laps in a row, of which the first enters the pits or the
    second leaves them.  Retiring into the pits is no stop.
    """
    after = {c: _neighbour(c, 1) for c in ("pit_out_ms", "compound", "position", "lap_number")}
    both = _placed_laps(laps).withColumns({f"next_{c}": x for c, x in after.items()} | {"position_before": _neighbour("position", -1)})
    stops = both.where("next_lap_number is not null and (pit_in_ms is not null or next_pit_out_ms is not null)")
    known = lambda c: F.when(F.col(c) != "UNKNOWN", F.col(c))
    return stops.select(
        *DRIVER,
        F.row_number().over(Window.partitionBy(*DRIVER).orderBy("lap_number")).alias("stop"),
        F.col("lap_number").alias("in_lap"),
        lap_seconds(F.col("next_pit_out_ms") - F.col("pit_in_ms")).alias("pit_lane_sec"),
        known("compound").alias("compound_before"),
        known("next_compound").alias("compound_after"),
        (F.col("next_position") - F.col("position_before")).alias("places_lost"),
    )


def teammate_comparison(laps: DataFrame, current: DataFrame) -> DataFrame:
    """Who of two team-mates qualifies and finishes ahead over a season, and the median
    gap between their best qualifying laps (negative: ``driver_a`` was faster)."""
    best = fastest_laps(laps.where("session = 'Q'")).select(*DRIVER, "best_lap_sec")
    rows = current.where(F.col("session").isin("Q", "R")).select(*DRIVER, "team", "position").join(best, DRIVER, "left")
    side = lambda x: rows.select(*SK, "team", *(F.col(c).alias(f"{c}_{x}") for c in ("driver", "position", "best_lap_sec")))
    pairs = side("a").join(side("b"), [*SK, "team"]).where("driver_a < driver_b")
    ahead = lambda session, x, y: F.count_if((F.col("session") == session) & (F.col(f"position_{x}") < F.col(f"position_{y}")))
    return pairs.groupBy("series", "season", "team", "driver_a", "driver_b").agg(
        ahead("Q", "a", "b").alias("qualifying_a"),
        ahead("Q", "b", "a").alias("qualifying_b"),
        ahead("R", "a", "b").alias("race_a"),
        ahead("R", "b", "a").alias("race_b"),
        F.median(F.col("best_lap_sec_a") - F.col("best_lap_sec_b")).alias("median_gap_sec"),
    )
