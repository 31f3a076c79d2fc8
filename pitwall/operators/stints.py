"""Tyre stints and ideal laps from lap rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_seconds
from pitwall.sources.tables import SK


def tyre_stint_summary(laps: DataFrame) -> DataFrame:
    """One row per stint: compound, length, mean lap and tyre degradation.

    Rows of one lap number are merged, each column to its greatest value.  A
    stint starts at the first lap, at a pit exit, and where the tyres are not
    older than on the lap before.  Pace counts accurate timed laps only;
    degradation is the least-squares slope of lap time over tyre life.
    """
    driver = [*SK, "driver"]
    lap = laps.groupBy(*driver, "lap_number").agg(
        *(F.max(c).alias(c) for c in ("pit_out_ms", "tyre_life", "lap_ms", "is_accurate")),
        F.max(F.upper(F.trim("compound"))).alias("compound"),
    )
    order = Window.partitionBy(*driver).orderBy("lap_number")
    before = F.lag("tyre_life").over(order)
    starts = (F.row_number().over(order) == 1) | F.col("pit_out_ms").isNotNull() | F.coalesce(F.col("tyre_life") <= before, F.lit(False))
    stints = lap.withColumn("_starts", starts.cast("int")).withColumn("stint", F.sum("_starts").over(order).cast("int"))
    clean = F.col("lap_ms").isNotNull() & F.coalesce(F.col("is_accurate"), F.lit(False))
    seconds = F.when(clean, lap_seconds("lap_ms"))
    aged = F.when(clean, F.col("tyre_life").cast("double"))
    per_compound = stints.withColumn("_known", F.when(F.col("compound") != "UNKNOWN", F.col("compound")))
    named = Window.partitionBy(*driver, "stint", "_known")
    per_compound = per_compound.withColumn("_laps", F.count("_known").over(named))
    return per_compound.groupBy(*driver, "stint").agg(
        F.min_by("_known", F.when(F.col("_known").isNotNull(), F.struct((-F.col("_laps")).alias("n"), "_known"))).alias("compound"),
        F.min("lap_number").alias("first_lap"),
        F.count(F.lit(1)).alias("laps"),
        F.avg(seconds).alias("mean_lap_sec"),
        F.when(F.min(aged) < F.max(aged), F.regr_slope(seconds, aged)).alias("degradation_sec_per_lap"),
    )


def sector_ideal_lap(laps: DataFrame) -> DataFrame:
    """Each driver's best sectors added up, against the best actual lap of the
    session.  An ideal lap slower than an actual one shows a timing fault."""
    standing = laps.where(~F.coalesce(F.col("is_deleted"), F.lit(False)))
    best = standing.groupBy(*SK, "driver").agg(
        (F.min("sector1_ms") + F.min("sector2_ms") + F.min("sector3_ms")).alias("_ideal"), F.min("lap_ms").alias("_best")
    )
    return best.select(
        *SK,
        "driver",
        lap_seconds("_ideal").alias("ideal_lap_sec"),
        lap_seconds("_best").alias("best_lap_sec"),
        lap_seconds(F.col("_best") - F.col("_ideal")).alias("gap_sec"),
        (F.col("_ideal") > F.col("_best")).alias("inconsistent"),
    )
