"""Lap statistics: per-driver session stats, qualifying features, fastest-lap
leaderboards and approximate pace summaries.

All of them are hash aggregates keyed by session and driver, so the shuffle
carries partial aggregates (one row per key and map task), and the hot
multi-day test event spreads over its many session and driver keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_seconds, mean_seconds, sample_std_or_zero
from pitwall.sources.tables import DK, EK, SK


def timed_laps(laps: DataFrame) -> DataFrame:
    """Laps that carry a lap time (no outlier filter)."""
    return laps.where(F.col("lap_ms").isNotNull())


def session_lap_stats(laps: DataFrame) -> DataFrame:
    """Per session and driver over timed laps of distinct lap rows.

    Mean, sample deviation (0.0 for one lap) and best lap in seconds, the
    timed-lap count and the number of timed laps that left the pit lane.
    Deleted laps count; drivers without a timed lap get no row.
    """
    t = timed_laps(laps).withColumn("_sec", lap_seconds("lap_ms"))
    return t.groupBy(*SK, "driver").agg(
        mean_seconds("lap_ms").alias("avg_lap_sec"),
        sample_std_or_zero("_sec").alias("std_lap_sec"),
        F.min("_sec").alias("best_lap_sec"),
        F.count(F.lit(1)).alias("timed_laps"),
        F.count("pit_out_ms").alias("pit_out_laps"),
    )


def qualifying_lap_features(laps: DataFrame, session: str = "Q") -> DataFrame:
    """Five lap features per driver and event from one session type.

    Over the driver's timed laps: mean, sample deviation (0.0 for one lap)
    and best lap seconds, timed-lap count and timed laps with a pit exit.
    Drivers with only untimed laps drop out, unless the whole session has no
    timed lap: then every driver in it gets a row with all five null.

    The session-level check is a second aggregate joined back on the event
    key, rather than a window over the whole session, so a large session is
    never one task.
    """
    q = laps.where(F.col("session") == session)
    timed = F.col("lap_ms").isNotNull()
    sec = F.when(timed, lap_seconds("lap_ms"))
    per_driver = q.groupBy(*DK).agg(
        mean_seconds(F.when(timed, F.col("lap_ms"))).alias("q_avg_lap_time"),
        F.when(F.count(sec) == 1, F.lit(0.0)).otherwise(F.stddev_samp(sec)).alias("q_std_lap_time"),
        F.min(sec).alias("q_best_lap_time"),
        F.count(sec).alias("q_lap_count"),
        F.count(F.when(timed, F.col("pit_out_ms"))).alias("q_pit_stop_count"),
    )
    session_timed = per_driver.groupBy(*EK).agg(F.max("q_lap_count").alias("_session_timed"))
    untimed_session = F.col("_session_timed") == 0
    return (
        per_driver.join(session_timed, EK, "inner")
        .where((F.col("q_lap_count") > 0) | untimed_session)
        .select(
            *DK,
            "q_avg_lap_time",
            "q_std_lap_time",
            "q_best_lap_time",
            F.when(~untimed_session, F.col("q_lap_count")).alias("q_lap_count"),
            F.when(~untimed_session, F.col("q_pit_stop_count")).alias("q_pit_stop_count"),
        )
    )


def fastest_laps(laps: DataFrame) -> DataFrame:
    """Session leaderboard of each driver's fastest valid lap.

    A valid lap is timed and not struck off (a null ``is_deleted`` counts as
    not deleted).  The best lap and its smallest lap number come from one
    ``min`` over a (lap_ms, lap_number) struct; exact repeats cannot change a
    minimum, so no distinct pass is needed.  ``session_rank`` orders drivers
    by best lap then code; ``gap_sec`` is the distance to the session's best.
    """
    valid = laps.where(F.col("lap_ms").isNotNull() & ~F.coalesce(F.col("is_deleted"), F.lit(False)))
    best = valid.groupBy(*SK, "driver").agg(
        F.min(F.struct("lap_ms", "lap_number")).alias("_best")
    )
    by_session = Window.partitionBy(*SK)
    return best.select(
        *SK,
        "driver",
        lap_seconds("_best.lap_ms").alias("best_lap_sec"),
        F.col("_best.lap_number").alias("best_lap_number"),
        F.row_number().over(by_session.orderBy(F.col("_best.lap_ms"), "driver")).alias("session_rank"),
        (
            lap_seconds("_best.lap_ms") - lap_seconds(F.min("_best.lap_ms").over(by_session))
        ).alias("gap_sec"),
    )


def lap_time_quantiles_approx(laps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile lap seconds per session.

    ``percentile_approx`` keeps a mergeable quantile summary per key, so the
    shuffle carries summaries, not laps; each returned value is a lap time
    present in the session, within 1/accuracy of the exact rank.
    """
    t = timed_laps(laps).withColumn("_sec", lap_seconds("lap_ms"))
    agg = t.groupBy(*SK).agg(
        F.count(F.lit(1)).alias("timed_laps"),
        F.percentile_approx("_sec", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        *SK,
        "timed_laps",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def distinct_drivers_approx(laps: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct driver codes per series and season, with the exact
    number of distinct lap rows for scale.

    Uses a mergeable HLL sketch (lgK=14, about 0.8% standard error); small
    cardinalities stay in the sketch's exact list/set mode.  ``laps`` must
    hold distinct lap rows for ``exact_laps`` to be exact.
    """
    return laps.groupBy("series", "season").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("driver", lg_config_k)).alias("drivers_approx"),
        F.count(F.lit(1)).alias("exact_laps"),
    )
