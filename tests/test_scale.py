"""Steps that must stay small on large tables: removing repeats, and fitting many models."""

import itertools
import threading
from pitwall.sources.tables import LAPS, SK, read_narrow
from pitwall.streaming import live


def _laps(spark, *rows):
    key = {"series": "A", "season": 2024, "round": 1, "session": "R", "driver": "X"}
    return spark.createDataFrame([key | r for r in rows], LAPS)


def test_narrow_rows_keep_what_differs_elsewhere(spark, scratch):
    rows = [{"lap_ms": 1, "sector1_ms": 5}, {"lap_ms": 1, "sector2_ms": 5}, {"lap_ms": 1, "sector2_ms": 5}, {"lap_ms": 2}]
    _laps(spark, *rows).write.parquet(f"{scratch}/laps.parquet")
    narrow = read_narrow(spark, scratch, "laps", [*SK, "lap_ms"])
    assert sorted(r.lap_ms for r in narrow.collect()) == [1, 1, 2]


def test_stored_laps_are_moved_once(spark, scratch):
    batch = _laps(spark, {"lap_ms": 1}, {"lap_ms": 1}, {"lap_ms": 2})
    plan = live._by_event(batch, [(2024, 1, 3)]).distinct()
    assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    live.append_new_rows(f"{scratch}/store", "laps")(batch, 0)
    assert sorted(r.lap_ms for r in spark.read.parquet(f"{scratch}/store").collect()) == [1, 2]
