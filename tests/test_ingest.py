"""Batch ingestion: invalid rows go to quarantine, valid distinct rows are
stored by season, and a rerun changes neither the store nor the report."""

from pyspark.sql import functions as F

from builders import frame
from pitwall.sources import ingest
from pitwall.sources.tables import SCHEMAS


def _land(spark, folder):
    laps = frame(spark, "laps", [
        dict(driver="AAA", lap_number=1, lap_ms=80000, time_ms=1000),
        dict(driver="AAA", lap_number=1, lap_ms=80000, time_ms=1000),   # exact repeat
        dict(driver="AAA", lap_number=0, lap_ms=80000),                 # lap number below 1
        dict(driver=None, lap_number=2, lap_ms=81000),                  # no driver
        dict(session="XX", driver="BBB", lap_number=1, lap_ms=81000),   # unknown session code
        dict(season=2025, driver="BBB", lap_number=1, lap_ms=-5),       # non-positive lap time
    ])
    weather = frame(spark, "weather", [dict(time_ms=0, track_temp=30.0), dict(time_ms=-1, track_temp=30.0)])
    results = frame(spark, "results", [dict(driver="AAA", position_raw="1"), dict(driver="BBB", position_raw="2")])
    for name, df in [("laps", laps), ("weather", weather), ("results", results)]:
        df.write.parquet(f"{folder}/{name}.parquet")


def test_ingest_quarantines_and_is_idempotent(spark, scratch):
    _land(spark, f"{scratch}/landed")
    store = f"{scratch}/store"
    first = sorted(ingest.ingest_session_files(spark, f"{scratch}/landed", store).collect())
    stored = spark.read.schema(SCHEMAS["laps"]).parquet(f"{store}/laps")
    assert stored.count() == 1
    q = spark.read.parquet(f"{store}/quarantine/laps")
    assert q.count() == 4 and q.select("table_name").distinct().first()[0] == "laps"
    by_key = {(r.table_name, r.season, r.session): (r.stored_rows, r.quarantined_rows) for r in first}
    assert by_key[("laps", 2024, "Q")] == (1, 2)
    assert by_key[("laps", 2024, "XX")] == (0, 1)
    assert by_key[("weather", 2024, "Q")] == (1, 1)
    assert by_key[("results", 2024, "Q")] == (2, 0)
    second = sorted(ingest.ingest_session_files(spark, f"{scratch}/landed", store).collect())
    assert first == second
    assert spark.read.schema(SCHEMAS["laps"]).parquet(f"{store}/laps").count() == 1
    assert spark.read.parquet(f"{store}/quarantine/laps").count() == 4
    assert {p.name for p in __import__("pathlib").Path(f"{store}/laps").iterdir() if p.is_dir()} == {"season=2024"}


def test_half_written_session_is_stored_once(spark, scratch):
    laps = [dict(driver="AAA", lap_number=n, lap_ms=80000) for n in range(1, 5)]
    frame(spark, "laps", laps).write.parquet(f"{scratch}/landed/laps.parquet")
    store = f"{scratch}/store"
    # What a run leaves that stopped while it moved its files into place.
    half = frame(spark, "laps", laps[:2]).withColumn("run", F.lit("stopped"))
    half.write.partitionBy("season", "run").parquet(f"{store}/laps")
    for _ in range(2):
        report = ingest.ingest_table(spark, f"{scratch}/landed", store, "laps").collect()
        assert [(r.stored_rows, r.quarantined_rows) for r in report] == [(4, 0)]
        assert ingest.stored_table(spark, store, "laps").count() == 4
