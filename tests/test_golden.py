"""Golden cases with expected values worked out by hand."""

import datetime as dt

import pytest

from builders import T0, frame
from pitwall.operators import calendar, current, laps as lap_ops, results as res_ops, weather
from pitwall.plans import datasets, preprocess


def test_lap_statistics_and_untimed_fallback(spark):
    rows = [
        dict(driver="AAA", lap_number=1, lap_ms=80000, pit_out_ms=10),
        dict(driver="AAA", lap_number=2, lap_ms=82000),
        dict(driver="AAA", lap_number=3, lap_ms=84000),
        dict(driver="AAA", lap_number=4, lap_ms=None, pit_out_ms=20),
        dict(driver="BBB", lap_number=1, lap_ms=81500),
        dict(driver="CCC", lap_number=1, lap_ms=None, pit_out_ms=30),
        # a second event whose qualifying has no timed lap at all
        dict(round=2, driver="AAA", lap_number=1, lap_ms=None),
        dict(round=2, driver="BBB", lap_number=1, lap_ms=None),
    ]
    got = {(r["round"], r["driver"]): r for r in datasets.qualifying_features(frame(spark, "laps", rows)).collect()}
    assert set(got) == {(1, "AAA"), (1, "BBB"), (2, "AAA"), (2, "BBB")}
    a = got[(1, "AAA")]
    assert (a.q_avg_lap_time, a.q_std_lap_time, a.q_best_lap_time, a.q_lap_count, a.q_pit_stop_count) == (82.0, 2.0, 80.0, 3, 1)
    b = got[(1, "BBB")]
    assert (b.q_avg_lap_time, b.q_std_lap_time, b.q_best_lap_time, b.q_lap_count, b.q_pit_stop_count) == (81.5, 0.0, 81.5, 1, 0)
    for k in [(2, "AAA"), (2, "BBB")]:
        r = got[k]
        assert [r.q_avg_lap_time, r.q_std_lap_time, r.q_best_lap_time, r.q_lap_count, r.q_pit_stop_count] == [None] * 5


def test_qualifying_position_default(spark):
    feats = spark.createDataFrame(
        [("Test Series", 2024, 1, "AAA"), ("Test Series", 2024, 1, "BBB"), ("Test Series", 2024, 1, "CCC")],
        "series string, season int, round int, driver string",
    )
    res = frame(spark, "results", [dict(driver="AAA", position_raw="1"), dict(driver="BBB", position_raw="NC")])
    cur = current.current_results(res)
    got = {r.driver: r.qualifying_position for r in res_ops.with_qualifying_position(feats, cur).collect()}
    assert got == {"AAA": 1.0, "BBB": 25.0, "CCC": 25.0}


def test_weather_fills_and_asof(spark):
    laps = frame(spark, "laps", [
        dict(driver="AAA", lap_number=1, time_ms=30000),
        dict(driver="AAA", lap_number=2, time_ms=60000),
        dict(driver="AAA", lap_number=3, time_ms=125000),
        dict(driver="BBB", lap_number=1, time_ms=45000),
        dict(driver="BBB", lap_number=2, time_ms=120000),
    ])
    wx = frame(spark, "weather", [dict(time_ms=60000, track_temp=30.0), dict(time_ms=120000, track_temp=32.0)])
    key = lambda r: (r.driver, r.lap_number)
    exact = {key(r): r.track_temp for r in weather.session_laps(laps, wx).collect()}
    assert exact == {("AAA", 1): None, ("AAA", 2): 30.0, ("AAA", 3): 30.0, ("BBB", 1): 30.0, ("BBB", 2): 32.0}
    both = {key(r): r.track_temp for r in weather.weather_fill_both_ways(laps, wx).collect()}
    assert both == {("AAA", 1): 30.0, ("AAA", 2): 30.0, ("AAA", 3): 30.0, ("BBB", 1): 30.0, ("BBB", 2): 32.0}
    asof = {key(r): r.track_temp for r in weather.lap_weather_asof(laps, wx, bucket_ms=50000).collect()}
    assert asof == {("AAA", 1): None, ("AAA", 2): 30.0, ("AAA", 3): 32.0, ("BBB", 1): None, ("BBB", 2): 32.0}


def _history_inputs(spark):
    def ev(season, rnd, month):
        return dict(season=season, round=rnd, event_date=dt.date(season, month, 10), event_name=f"Round {rnd} Grand Prix",
                    event_format="conventional")
    sched = [ev(2023, r, r + 2) for r in range(1, 7)] + [ev(2024, r, r + 2) for r in range(1, 9)]
    res = []
    for r, pos in zip(range(1, 7), [10, 11, 12, 13, 14, 15]):
        res.append(dict(season=2023, round=r, session="R", driver="AAA", position_raw=str(pos), points=0.0, grid_position=5))
    for r, pos, pts, grid in zip(range(1, 8), ["1", "2", "NC", "3", "4", "5", "9"], [25, 18, 0, 15, 12, 10, 2], [1, 1, 1, 2, 3, 4, 5]):
        res.append(dict(season=2024, round=r, session="R", driver="AAA", position_raw=pos, points=float(pts), grid_position=grid))
    cal = current.current_calendar(frame(spark, "schedule", sched))
    cur = current.current_results(frame(spark, "results", res))
    roster = spark.createDataFrame(
        [("Test Series", 2024, 1, "AAA"), ("Test Series", 2024, 3, "AAA"), ("Test Series", 2024, 8, "AAA"),
         ("Test Series", 2024, 8, "ZZZ"), ("Test Series", 2024, 9, "AAA")],
        "series string, season int, round int, driver string",
    )
    return roster, cur, cal


def test_ranking_and_error(spark):
    scored = spark.createDataFrame(
        [("S", 2024, 1, "CCC", 1.0), ("S", 2024, 1, "BBB", 2.5), ("S", 2024, 1, "AAA", 2.5), ("S", 2024, 1, "DDD", 7.0)],
        "series string, season int, round int, driver string, score double",
    )
    ranked = {r.driver: r.predicted_position for r in res_ops.rank_by_score(scored, "score").collect()}
    assert ranked == {"CCC": 1, "AAA": 2, "BBB": 3, "DDD": 4}
    res = frame(spark, "results", [
        dict(series="S", session="R", driver="CCC", position_raw="NC"),
        dict(series="S", session="R", driver="BBB", position_raw="3.0"),
        dict(series="S", session="R", driver="AAA", position_raw="1"),
        dict(series="S", session="R", driver="DDD", position_raw="2"),
    ])
    out = res_ops.finishing_order(res_ops.compare_with_actual(res_ops.rank_by_score(scored, "score"), current.current_results(res))).collect()
    assert [(r.driver, r.error) for r in out] == [("AAA", 1), ("BBB", 0), ("DDD", 2)]
    assert out[0].event_mae == pytest.approx(1.0)


def test_feature_preparation(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (4.0, None), (10.0, None), (None, None)], "x double, y double")
    filled, med = preprocess.impute_median(df, ["x", "y"])
    assert med == {"x": 3.0, "y": None}
    assert sorted(r.x for r in filled.collect()) == [1.0, 2.0, 3.0, 4.0, 10.0]
    assert all(r.y is None for r in filled.collect())
    ev = spark.createDataFrame(
        [("S", 2024, 1, "A", 1.0), ("S", 2024, 1, "B", 3.0), ("S", 2024, 1, "C", None),
         ("S", 2024, 2, "A", 10.0), ("S", 2024, 2, "B", 30.0), ("S", 2024, 2, "C", None),
         ("S", 2024, 3, "A", None)],
        "series string, season int, round int, driver string, x double",
    )
    got = {(r["round"], r.driver): r.x for r in preprocess.impute_event_median(ev, ["x"], {"x": 7.0}).collect()}
    assert got[(1, "C")] == 2.0 and got[(2, "C")] == 20.0 and got[(3, "A")] == 7.0
    teams = spark.createDataFrame([("soft",), ("hard",), (None,)], "tyre string")
    levels = preprocess.category_levels(teams, "tyre")
    assert [(r.tyre, r.level_index) for r in levels.orderBy("level_index").collect()] == [("hard", 0), ("soft", 1)]
    scoring = spark.createDataFrame([("wet",), (None,)], "tyre string")
    enc = preprocess.encode_category(scoring, levels, "tyre").collect()
    assert all(r.level_index is None and r.levels == 2 for r in enc)
    aligned = preprocess.align_features(spark.createDataFrame([("k", 5.0, 9.0)], "driver string, b double, c double"), ["a", "b"], keys=["driver"])
    assert aligned.columns == ["driver", "a", "b"] and tuple(aligned.first()) == ("k", 0.0, 5.0)


def test_calendar_selection(spark):
    rows = [
        dict(season=2022, round=1, event_name="North Grand Prix", event_date=dt.date(2022, 3, 10)),
        dict(season=2023, round=1, event_name="North Grand Prix", event_date=dt.date(2023, 3, 10)),
        dict(season=2024, round=0, event_name="Pre-Season Testing", event_date=dt.date(2024, 2, 20), event_format="testing"),
        dict(season=2024, round=1, event_name="Far North Grand Prix", event_date=dt.date(2024, 3, 10)),
        dict(season=2024, round=2, event_name="North Grand Prix", event_date=dt.date(2024, 4, 10)),
        dict(season=2024, round=2, event_name="North Grand Prix", event_date=dt.date(2024, 4, 10)),
        dict(season=2024, round=3, event_name="South Grand Prix", event_date=dt.date(2024, 6, 1)),
    ]
    sched = frame(spark, "schedule", rows).distinct()
    cal = current.current_calendar(sched)
    kept = {(r.season, r["round"]) for r in calendar.training_events(cal, "2024-06-01").collect()}
    assert kept == {(2023, 1), (2024, 1), (2024, 2)}
    assert calendar.season_window("2024-02-15", True) == (2022, 2023)
    assert calendar.season_window("2024-02-15", False) == (2023, 2024)
    req = spark.createDataFrame(
        [("Test Series", 2024, "3"), ("Test Series", 2024, "North Grand Prix"), ("Test Series", 2024, "north"), ("Test Series", 2024, "West")],
        "series string, season int, identifier string",
    )
    got = {r.identifier: r.resolved_round for r in calendar.resolve_event(req, cal).collect()}
    assert got == {"3": 3, "North Grand Prix": 2, "north": 1, "West": None}


def test_unicode_case_insensitive_pattern(spark):
    cal = current.current_calendar(frame(spark, "schedule", [dict(round=4, event_name="SÃO PAULO Grand Prix")]))
    req = spark.createDataFrame([("Test Series", 2024, "são paulo")], "series string, season int, identifier string")
    assert calendar.resolve_event(req, cal).first().resolved_round == 4


def test_current_results_reissue_replaces_all_columns(spark):
    res = frame(spark, "results", [
        dict(session="R", driver="AAA", position_raw="1", points=25.0, received_at=T0),
        dict(session="R", driver="AAA", position_raw="DQ", points=None, received_at=T0 + dt.timedelta(days=2)),
        dict(session="R", driver="BBB", position_raw="3.0", received_at=T0),
        dict(session="R", driver="BBB", position_raw="3", received_at=T0),
    ])
    got = {r.driver: r for r in current.current_results_table(res).collect()}
    assert (got["AAA"].position_raw, got["AAA"].position, got["AAA"].points, got["AAA"].versions) == ("DQ", None, None, 2)
    assert (got["BBB"].position_raw, got["BBB"].position) == ("3", 3)
    again = current.current_results_table(
        current.current_results_table(res).drop("versions", "position").join(res.select("driver", "driver_number", "full_name", "q1_ms", "q2_ms", "q3_ms").distinct(), "driver")
        .select(*res.columns)
    ).drop("versions").collect()
    assert sorted(again) == sorted(current.current_results_table(res).drop("versions").collect())


def test_scalar_helpers_and_scans(spark, data_dir):
    from pitwall.functions import columns as C
    from pitwall.sources.tables import scan, scan_calendar

    df = spark.createDataFrame([("3",), (" 7.0 ",), ("NaN",), ("1d",), ("DNF",), (None,), ("-2.5",)], "v string")
    assert [r[0] for r in df.select(C.coerce_numeric("v")).collect()] == [3.0, 7.0, None, None, None, None, -2.5]
    assert [r[0] for r in df.select(C.position_number("v")).collect()] == [3, 7, None, None, None, None, None]
    iv = spark.sql("SELECT INTERVAL '1:23.456' MINUTE TO SECOND AS d")
    assert iv.select(C.duration_seconds("d")).first()[0] == 83.456
    root = f"{data_dir}/sf0.01"
    q = scan(spark, root, "laps", seasons=[2024], sessions="Q")
    assert q.select("season", "session").distinct().collect() == [(2024, "Q")]
    assert scan_calendar(spark, root, include_testing=False).where("event_format = 'testing'").count() == 0


def test_feature_columns_follow_types(spark):
    from pitwall.plans.preprocess import feature_columns

    df = spark.createDataFrame([("S", 2024, 1, "AAA", 1.0, "soft", 3, 1)],
                               "series string, season int, round int, driver string, x double, tyre string, position int, first_seq bigint")
    assert feature_columns(df) == (["x"], ["tyre"])
