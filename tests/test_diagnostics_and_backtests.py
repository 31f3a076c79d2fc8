"""Brute-force checks for the column profile and the walk-forward backtests."""

import duckdb
import pytest
from pyspark.sql import functions as F

from pitwall.operators import calendar as cal_ops
from pitwall.plans import datasets, jobs
from pitwall.sources.tables import EK, SCHEMAS


def test_table_profile_counts_every_column(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {(r.table_name, r.column_name): r for r in jobs.table_profile(spark, root).collect()}
    con = duckdb.connect()
    for name, schema in SCHEMAS.items():
        path = f"{root}/{name}.parquet"
        rows = con.sql(f"SELECT count(*) FROM read_parquet('{path}')").fetchall()[0][0]
        for field in schema.fields:
            nn = con.sql(f'SELECT count("{field.name}") FROM read_parquet(\'{path}\')').fetchall()[0][0]
            r = got[(name, field.name)]
            assert (r.rows, r.non_null, r.any_null, r.all_null) == (rows, nn, nn < rows, nn == 0)
            assert r.data_type == field.dataType.simpleString()
    assert len(got) == sum(len(s.fields) for s in SCHEMAS.values())


def test_walk_forward_backtest_rows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    t = jobs.Tables(spark, root)
    out = {tuple(r[:3]): r for r in jobs.walk_forward_backtest(spark, root).collect()}
    ds = datasets.post_qualifying_dataset(t.laps, t.current)
    cal = {tuple(r[:3]): r.event_date for r in t.calendar.select(*EK, "event_date").collect()}
    targets = {tuple(r) for r in ds.where("season >= 2020").select(*EK).distinct().collect() if tuple(r) in cal}
    assert set(out) == targets
    baseline = {tuple(r[:3]): r.event_mae for r in jobs.qualifying_order_baseline(spark, root).collect()}
    for k, r in out.items():
        events = cal_ops.training_events(t.calendar, cal[k]).select(*EK)
        assert r.training_rows == ds.join(events, EK, "left_semi").count()
        assert k not in {tuple(e) for e in events.collect()}
        if r.training_rows == 0:
            assert r.model_mae is None
        else:
            assert r.model_mae is not None and 0 <= r.model_mae <= 40
        if baseline.get(k) is None:
            assert r.baseline_mae is None
        else:
            assert r.baseline_mae == pytest.approx(baseline[k])


def test_pre_qualifying_backtest_rows(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    t = jobs.Tables(spark, root)
    out = jobs.pre_qualifying_backtest(spark, root).collect()
    ds = datasets.pre_qualifying_dataset(t.current, t.calendar)
    sizes = {tuple(r[:3]): r["count"] for r in ds.where("season >= 2020").groupBy(*EK).count().collect()}
    assert {tuple(r[:3]) for r in out} <= set(sizes)
    for r in out:
        assert r.drivers == sizes[tuple(r[:3])]
        if r.training_rows == 0:
            assert r.model_mae is None
