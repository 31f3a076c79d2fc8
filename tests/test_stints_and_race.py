"""Stints, ideal laps, exact medians and the race model on worked-out cases."""

import random
import statistics

from builders import frame
from pitwall.functions.columns import duration_seconds
from pitwall.operators import stints
from pitwall.plans import preprocess


def test_stints_split_at_pit_exits_and_fresher_tyres(spark):
    def lap(n, life, ms=None, **more):
        return dict(driver="AAA", lap_number=n, tyre_life=life, lap_ms=ms, is_accurate=ms is not None, **more)

    laps = frame(spark, "laps", [
        lap(1, 1, 80000, compound="soft"), lap(1, 1, 80000, compound="soft"), lap(2, 2, 80500, compound=" SOFT "), lap(3, 3, 81000),
        lap(4, 1, pit_out_ms=5, compound="HARD"), lap(5, 2, 82000, compound="UNKNOWN"), lap(6, 2, 83000, compound=None),
    ])
    rows = [tuple(r)[4:] for r in stints.tyre_stint_summary(laps).orderBy("stint").collect()]
    assert [r[:5] for r in rows] == [("AAA", 1, "SOFT", 1, 3), ("AAA", 2, "HARD", 4, 2), ("AAA", 3, None, 6, 1)]
    assert [r[5] for r in rows] == [80.5, 82.0, 83.0]
    assert abs(rows[0][6] - 0.5) < 1e-9 and rows[1][6] is None and rows[2][6] is None


def test_ideal_lap_leaves_out_deleted_laps_and_flags_faults(spark):
    laps = frame(spark, "laps", [
        dict(driver="AAA", lap_ms=90000, sector1_ms=30000, sector2_ms=31000, sector3_ms=29000),
        dict(driver="AAA", lap_number=2, sector1_ms=29500),
        dict(driver="AAA", lap_number=3, lap_ms=10, sector1_ms=1, sector2_ms=1, sector3_ms=1, is_deleted=True),
        dict(driver="BBB", lap_ms=80000, sector1_ms=30000, sector2_ms=31000, sector3_ms=29000),
        dict(driver="CCC", lap_ms=80000, sector1_ms=30000),
    ])
    found = {r.driver: tuple(r)[5:] for r in stints.sector_ideal_lap(laps).collect()}
    assert found == {"AAA": (89.5, 90.0, 0.5, False), "BBB": (90.0, 80.0, -10.0, True), "CCC": (None, 80.0, None, None)}


def test_medians_stay_exact_when_the_middle_must_be_closed_in_on(spark, monkeypatch):
    monkeypatch.setattr(preprocess, "SORTED_VALUES", 50)
    draw = random.Random(3)
    rows = [(draw.gauss(0, 1), float(draw.randint(0, 3)), None if i % 3 else float(i), None) for i in range(4000)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    found = preprocess.column_medians(df, ["a", "b", "c", "d"])
    for k, name in enumerate("abc"):
        assert found[name] == statistics.median(r[k] for r in rows if r[k] is not None), name
    assert found["d"] is None


def test_durations_in_milliseconds_and_intervals(spark):
    row = spark.sql("SELECT 83456L AS ms, INTERVAL '1:23.456' MINUTE TO SECOND AS span")
    assert tuple(row.select(duration_seconds("ms"), duration_seconds("span")).first()) == (83.456, 83.456)
