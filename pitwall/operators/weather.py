"""Laps with weather: exact-time attachment with feed-order fills, the as-of
attachment, and per-session weather summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_seconds, mean_seconds
from pitwall.operators.fill import forward_fill
from pitwall.sources.tables import SK

WEATHER_FILL_COLUMNS = ["track_temp", "rainfall", "wind_speed", "wind_direction"]

# Feed order of joined lap-weather rows inside a session (driver leads it):
# lap number, time, lap arrival, sample arrival and track temperature, then
# the other sample measures and lap times so that rows never tie.
_ORDER_AFTER_DRIVER = [
    "lap_number",
    "time_ms",
    "_lap_received_at",
    "_sample_received_at",
    "_sample_track_temp",
    "_sample_air_temp",
    "_sample_humidity",
    "_sample_pressure",
    "_sample_rainfall",
    "_sample_wind_speed",
    "_sample_wind_direction",
    "lap_ms",
    "pit_out_ms",
]


def exact_time_rows(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Each lap joined to every sample of its session with the same time_ms.

    A lap with no match, or a null time_ms, keeps one row with null weather;
    several matching samples give one row each.  The ordering columns of the
    feed order are kept with a leading underscore.
    """
    lap_cols = laps.select(
        *SK,
        "driver",
        "lap_number",
        "time_ms",
        "lap_ms",
        "pit_out_ms",
        F.col("received_at").alias("_lap_received_at"),
    )
    samples = weather.select(
        *SK,
        "time_ms",
        F.col("received_at").alias("_sample_received_at"),
        F.col("track_temp").alias("_sample_track_temp"),
        F.col("air_temp").alias("_sample_air_temp"),
        F.col("humidity").alias("_sample_humidity"),
        F.col("pressure").alias("_sample_pressure"),
        F.col("rainfall").alias("_sample_rainfall"),
        F.col("wind_speed").alias("_sample_wind_speed"),
        F.col("wind_direction").alias("_sample_wind_direction"),
        *WEATHER_FILL_COLUMNS,
    )
    return lap_cols.join(samples, SK + ["time_ms"], "left")


def _filled_rows(
    laps: DataFrame, weather: DataFrame, raw_laps: DataFrame | None, raw_weather: DataFrame | None, both_ways: bool = False
) -> DataFrame:
    return forward_fill(
        exact_time_rows(laps, weather),
        exact_time_rows(laps if raw_laps is None else raw_laps, weather if raw_weather is None else raw_weather),
        WEATHER_FILL_COLUMNS,
        partition_by=SK,
        sub_group=["driver"],
        order_by=_ORDER_AFTER_DRIVER,
        backfill=both_ways,
    )


def _session_laps_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        *SK,
        "driver",
        "lap_number",
        "time_ms",
        lap_seconds("lap_ms").alias("lap_sec"),
        *WEATHER_FILL_COLUMNS,
    )


def session_laps(
    laps: DataFrame, weather: DataFrame, raw_laps: DataFrame | None = None, raw_weather: DataFrame | None = None
) -> DataFrame:
    """Laps with lap seconds and weather on exact session time, filled forward.

    Within each session, rows are ordered by driver, lap number, time, lap
    arrival, sample arrival and track temperature (nulls first).  Each weather
    column keeps its value or takes the last non-null value of an earlier row
    of the session; the fill runs across drivers, as the lap feed
    did, and leading nulls stay null.

    Here and below, ``raw_laps`` and ``raw_weather`` are the same tables with
    their repeated rows, if they are at hand: values that pass from driver to driver
    are found in a few of their columns, without removing repeats first.
    """
    return _session_laps_columns(_filled_rows(laps, weather, raw_laps, raw_weather))


def weather_fill_both_ways(
    laps: DataFrame, weather: DataFrame, raw_laps: DataFrame | None = None, raw_weather: DataFrame | None = None
) -> DataFrame:
    """Exact-time weather filled forward, then backward, within each session.

    After the forward fill only a session's leading nulls remain, so the
    backward half is the session's first non-null value per column.  A column
    stays null only when its session has no value at all.
    """
    return _session_laps_columns(_filled_rows(laps, weather, raw_laps, raw_weather, both_ways=True))


def lap_weather_summary(
    laps: DataFrame, weather: DataFrame, raw_laps: DataFrame | None = None, raw_weather: DataFrame | None = None
) -> DataFrame:
    """Per-driver session summary over the two-way-filled rows.

    Lap pace over all rows (multiplied rows count separately), pit exits over
    all laps (untimed included), mean track temperature and rain share; any
    missing value becomes 0.
    """
    rows = _filled_rows(laps, weather, raw_laps, raw_weather, both_ways=True).withColumn("_sec", lap_seconds("lap_ms"))
    agg = rows.groupBy(*SK, "driver").agg(
        mean_seconds("lap_ms").alias("avg_lap_time"),
        F.stddev_samp("_sec").alias("std_lap_time"),
        F.count("pit_out_ms").alias("pit_count"),
        F.avg("track_temp").alias("avg_track_temp"),
        F.avg(F.col("rainfall").cast("double")).alias("avg_rainfall"),
    )
    return agg.select(
        *SK,
        "driver",
        F.coalesce("avg_lap_time", F.lit(0.0)).alias("avg_lap_time"),
        F.coalesce(F.nanvl("std_lap_time", F.lit(None).cast("double")), F.lit(0.0)).alias("std_lap_time"),
        "pit_count",
        F.coalesce("avg_track_temp", F.lit(0.0)).alias("avg_track_temp"),
        F.coalesce("avg_rainfall", F.lit(0.0)).alias("avg_rainfall"),
    )


def lap_weather_asof(
    laps: DataFrame,
    weather: DataFrame,
    bucket_ms: int = 600_000,
    raw_laps: DataFrame | None = None,
    raw_weather: DataFrame | None = None,
) -> DataFrame:
    """Attach to every lap the latest sample of its session at or before it.

    Among samples with ``time_ms`` at or before the lap's, the greatest time
    wins; ties go to the later arrival, then the larger track temperature
    (nulls first), then the other measures (nulls first) so two sensors'
    samples never tie.  The whole sample is taken as is.  Laps with a null time or
    no earlier sample get null sample columns.

    Laps and samples are merged in time order inside each (session, time
    bucket), so one long session is not one task.  What a bucket inherits
    from earlier ones comes from the samples alone.
    """
    measures = ["air_temp", "track_temp", "rainfall", "wind_speed", "wind_direction"]
    order = ["_t", "_kind", "_s_recv", "_s_temp", "_s_rest"]
    bucket = F.floor(F.col("time_ms") / F.lit(bucket_ms))
    # Untimed laps meet no sample; they are spread over buckets before all others.
    untimed = F.lit(-(2**63)) + F.pmod(F.xxhash64("driver", "lap_number"), F.lit(64))

    def samples(rows: DataFrame) -> DataFrame:
        return rows.where("time_ms is not null").select(
            *SK,
            bucket.alias("_bucket"),
            F.col("time_ms").alias("_t"),
            F.lit(0).alias("_kind"),
            F.col("received_at").alias("_s_recv"),
            F.col("track_temp").alias("_s_temp"),
            F.struct("air_temp", "humidity", "pressure", "rainfall", "wind_speed", "wind_direction").alias("_s_rest"),
            F.struct(F.col("time_ms").alias("sample_time_ms"), *measures).alias("_sample"),
        )

    lap_rows = laps.select(
        *SK,
        F.coalesce(bucket, untimed).alias("_bucket"),
        F.col("time_ms").alias("_t"),
        F.lit(1).alias("_kind"),
        "driver",
        "lap_number",
        "received_at",
    )
    buckets = (laps if raw_laps is None else raw_laps).where("time_ms is not null").select(*SK, bucket.alias("_bucket")).distinct()
    filled = forward_fill(
        samples(weather).unionByName(lap_rows, allowMissingColumns=True),
        samples(weather if raw_weather is None else raw_weather).unionByName(buckets, allowMissingColumns=True),
        ["_sample"],
        partition_by=SK,
        sub_group=["_bucket"],
        order_by=order,
    )
    return filled.where(F.col("_kind") == 1).select(
        *SK, "driver", "lap_number", F.col("_t").alias("time_ms"), "received_at", "_sample.*"
    )


def session_weather_summary(weather: DataFrame) -> DataFrame:
    """Conditions of every session from its distinct samples."""
    return weather.groupBy(*SK).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("air_temp").alias("avg_air_temp"),
        F.avg("track_temp").alias("avg_track_temp"),
        F.min("track_temp").alias("min_track_temp"),
        F.max("track_temp").alias("max_track_temp"),
        F.avg("wind_speed").alias("avg_wind_speed"),
        F.avg(F.col("rainfall").cast("double")).alias("rain_share"),
        F.coalesce(F.max(F.col("rainfall").cast("int")) == 1, F.lit(False)).alias("wet"),
    )


def session_preview(
    laps: DataFrame,
    weather: DataFrame,
    series: str,
    season: int,
    round_: int,
    session: str,
    n: int = 5,
) -> DataFrame:
    """First ``n`` rows of one session's filled laps, in feed order.

    The session filter is applied to both inputs first, so it reaches the
    Parquet scans; the top-n is a bounded ``TakeOrderedAndProject``.
    """
    where = (
        (F.col("series") == series)
        & (F.col("season") == season)
        & (F.col("round") == round_)
        & (F.col("session") == session)
    )
    rows = _filled_rows(laps.where(where), weather.where(where), None, None)
    order = [F.col(c).asc_nulls_first() for c in ["driver"] + _ORDER_AFTER_DRIVER]
    top = rows.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("seq"),
        "driver",
        lap_seconds("lap_ms").alias("lap_sec"),
        "track_temp",
        "rainfall",
    )
