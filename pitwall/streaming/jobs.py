"""Runnable streaming jobs: ``job(spark, source)`` drains the arriving files
in ``source`` (trigger ``availableNow``) and returns the resulting table.

Stores, changelogs and checkpoints go to fresh folders under the session's
shared work folder unless ``work`` names one; running again with the same
``work`` folder resumes from the checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import fresh_dir
from pitwall.streaming import live


def _work(spark: SparkSession, work: str | None, purpose: str) -> str:
    return work.rstrip("/") if work else fresh_dir(spark, purpose)


def stream_ingest_laps(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    """Stored laps after ingesting the lap feed: each distinct row exactly once."""
    w = _work(spark, work, "stream-ingest-laps")
    return live.ingest_stream(spark, source, "laps", f"{w}/laps", f"{w}/_checkpoints/ingest")


def stream_session_lap_stats(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    """Running lap statistics, fed by the deduplicating lap ingest."""
    w = _work(spark, work, "stream-session-lap-stats")
    live.ingest_stream(spark, source, "laps", f"{w}/laps", f"{w}/_checkpoints/ingest")
    return live.session_lap_stats_stream(spark, f"{w}/laps", f"{w}/stats", f"{w}/_checkpoints/stats")


def stream_timing_board(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    """Live timing board of every session."""
    w = _work(spark, work, "stream-timing-board")
    return live.timing_board_stream(spark, source, f"{w}/board", f"{w}/_checkpoints/board")


def stream_weather_latest(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    """Latest weather sample of every session."""
    w = _work(spark, work, "stream-weather-latest")
    return live.weather_latest_stream(spark, source, f"{w}/latest", f"{w}/_checkpoints/latest")


def stream_results_upsert(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    """Current-results table maintained by upsert from the classification feed."""
    w = _work(spark, work, "stream-results-upsert")
    return live.results_upsert_stream(spark, source, f"{w}/current", f"{w}/_checkpoints/current")


def stream_windowed_lap_counts(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    """Laps per session in five-minute session-time windows; a lap over an hour late
    in its session is left out."""
    w = _work(spark, work, "stream-windowed-lap-counts")
    live.ingest_stream(spark, source, "laps", f"{w}/laps", f"{w}/_checkpoints/ingest")
    return live.windowed_lap_counts_stream(spark, f"{w}/laps", f"{w}/counts", f"{w}/_checkpoints/counts")


def stream_laps_with_weather(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    """Every lap with the latest weather sample taken before it ended."""
    w = _work(spark, work, "stream-laps-with-weather")
    for name in ("weather", "laps"):
        live.ingest_stream(spark, source, name, f"{w}/{name}", f"{w}/_checkpoints/ingest-{name}")
    return live.laps_with_weather_stream(spark, f"{w}/laps", f"{w}/weather", f"{w}/laps_with_weather", f"{w}/_checkpoints/joined")
