"""Ratings, the stored training set, feature importance and forecasts without a model,
on small worked-out cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import T0, frame
from pitwall.plans import jobs, preprocess, training_store
from pitwall.sources import ingest

VALUES = "round(q_avg_lap_time, 6)", "round(q_std_lap_time, 6)", "q_best_lap_time", "q_lap_count", "q_pit_stop_count", "qualifying_position", "position"


def write(spark, root, races, teams=("Team A.B.", "Team C"), received=T0, also=()):
    """Tables with a qualifying session and a race for each (round, date, drivers in order)."""
    laps, results = [], []
    for round_, _, drivers in races:
        for place, driver in enumerate(drivers, 1):
            common = dict(round=round_, driver=driver, team=teams[place % len(teams)], received_at=received)
            laps += [dict(common, lap_number=n, lap_ms=80_000 + 100 * place + n, time_ms=90_000 * n) for n in (1, 2)]
            results += [dict(common, session=s, position_raw=str(place), points=1.0, grid_position=place) for s in "QR"]
    schedule = [dict(round=r, event_date=d, event_name=f"Race {r} Grand Prix") for r, d, _ in races]
    weather = [dict(round=r, time_ms=0, air_temp=20.0, track_temp=30.0, rainfall=False) for r, *_ in races]
    for name, rows in dict(laps=laps, results=results, schedule=schedule, weather=weather, entries=[]).items():
        frame(spark, name, rows + [x for n, x in also if n == name]).write.mode("append").parquet(f"{root}/{name}.parquet")


def test_training_store_follows_late_and_changed_data(spark, scratch, monkeypatch):
    root, store = f"{scratch}/data", f"{scratch}/store"
    races = [(r, dt.date(2024, 3, r), ["A", "B", "C"]) for r in (1, 2, 3)]
    write(spark, root, races)
    assert training_store.refresh(spark, root, store).count() == 3

    def refreshed():
        report = {r["round"]: tuple(r)[3:] for r in training_store.refresh_training_store(spark, root, store=store).collect()}
        stored, whole = (x.selectExpr("round", "driver", *VALUES) for x in (training_store.training_rows(spark, store), jobs.post_qualifying_dataset(spark, root)))
        assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()
        return report

    assert refreshed() == {}
    late = T0 + dt.timedelta(days=2)
    # A new race, a re-issued result that moves one driver, and one that takes the last numbers away.
    again = [("results", dict(round=2, session="R", driver="C", position_raw="1", received_at=late))]
    again += [("results", dict(round=3, session="R", driver=d, position_raw="DQ", received_at=late)) for d in "ABC"]
    write(spark, root, [(4, dt.date(2024, 3, 4), ["A", "B"])], received=late, also=again)

    real = spark.createDataFrame
    with monkeypatch.context() as stopped:  # the run ends before it is recorded
        stopped.setattr(type(spark), "createDataFrame", lambda self, *a, **b: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            training_store.refresh(spark, root, store)
    assert spark.createDataFrame == real and training_store.training_rows(spark, store).count() == 9
    assert refreshed() == {2: ("updated", 3, 3, 1), 3: ("deleted", 3, 0, 3), 4: ("inserted", 0, 2, 2)}
    assert refreshed() == {}


def test_partners_are_a_permutation(spark):
    rows = spark.range(1000).withColumn("value", F.col("id") * 2)
    pairs = [preprocess.with_partners(rows.repartition(n), ["id"]).selectExpr("own.id", "partner.value").collect() for n in (2, 7)]
    assert sorted(pairs[0]) == sorted(pairs[1])
    assert sorted(r.value for r in pairs[0]) == [2 * i for i in range(1000)]
    assert sum(2 * r.id == r.value for r in pairs[0]) < 10


def test_stored_session_is_skipped_whole(spark, scratch):
    lap = dict(driver="AAA", lap_number=1, lap_ms=80000)
    frame(spark, "laps", [lap]).write.parquet(f"{scratch}/landed/laps.parquet")
    report = lambda: [(r.stored_rows, r.quarantined_rows) for r in ingest.ingest_table(spark, f"{scratch}/landed", f"{scratch}/store", "laps").collect()]
    assert report() == [(1, 0)]
    frame(spark, "laps", [dict(lap, lap_number=0), dict(lap, lap_number=2)]).write.mode("append").parquet(f"{scratch}/landed/laps.parquet")
    assert report() == [(1, 0)]
