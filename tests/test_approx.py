"""Approximate jobs stay inside their stated error bounds, checked against
brute-force exact answers computed on the Spark driver from small data."""

import math

from pyspark.sql import functions as F

from pitwall.plans import jobs, datasets


def test_lap_time_quantiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {tuple(r[:4]): r for r in jobs.lap_time_quantiles_approx(spark, root).collect()}
    laps = jobs.Tables(spark, root).laps.where("lap_ms IS NOT NULL").select("series", "season", "round", "session", "lap_ms").collect()
    by_sk = {}
    for r in laps:
        by_sk.setdefault(tuple(r[:4]), []).append(r.lap_ms / 1000.0)
    assert set(by_sk) == set(got)
    for sk, vals in by_sk.items():
        vals.sort()
        n = len(vals)
        row = got[sk]
        assert row.timed_laps == n and row.p10 <= row.p50 <= row.p90
        tol = max(1, 0.01 * n)
        for q, v in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= tol


def test_distinct_drivers_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = jobs.distinct_drivers_approx(spark, root)
    exact = jobs.Tables(spark, root).laps.groupBy("series", "season").agg(
        F.countDistinct("driver").alias("exact"), F.count(F.lit(1)).alias("rows"))
    for r in got.join(exact, ["series", "season"]).collect():
        assert r.exact_laps == r.rows
        if r.exact < 100:
            assert r.drivers_approx == r.exact
        else:
            assert abs(r.drivers_approx - r.exact) <= 0.05 * r.exact


def test_approximate_median_fill_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = jobs.impute_median_approx(spark, root).collect()
    exact = jobs.imputed_training_set(spark, root).collect()
    t = jobs.Tables(spark, root)
    rows = jobs._training_rows(t, datasets.post_qualifying_dataset(t.laps, t.current), jobs.DEFAULT_AS_OF).collect()
    assert len(approx) == len(exact) == len(rows)
    for c in datasets.POST_QUALIFYING_FEATURES:
        vals = sorted(float(r[c]) for r in rows if r[c] is not None)
        if not vals:
            assert all(r[c] is None for r in approx)
            continue
        nulls = [r for r in rows if r[c] is None]
        keyed = {tuple(r[:4]): r for r in approx}
        fills = {keyed[tuple(r[:4])][c] for r in nulls}
        assert len(fills) <= 1
        for v in fills:
            n = len(vals)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - (n + 1) / 2) for k in ranks) <= max(1, 0.01 * n)
