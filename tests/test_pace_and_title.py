"""Race pace against plain least squares, and title odds on small seasons, all made up for the tests."""

import datetime as dt
import random

import numpy as np

from builders import frame
from pitwall.operators import current as cur_ops
from pitwall.operators.pace import race_pace
from pitwall.operators.title import championship_odds


def _laps(draw, round_, compounds="SMH", **more):
    rows = []
    for driver in "ABCDE":
        age = draw.randint(1, 5)
        for n in range(1, 31):
            age = 1 if n in (10, 21) else age + 1
            compound = compounds[(ord(driver) + n // 10) % len(compounds)]
            ms = 80_000 + 300 * ord(driver) % 700 + 40 * age - 30 * n + draw.randint(-200, 200)
            rows.append(dict(session="R", round=round_, driver=driver, lap_number=n, tyre_life=age, compound=compound, lap_ms=ms, is_accurate=True, track_status="1") | more)
    return rows


def test_race_pace_equals_least_squares(spark):
    rows = _laps(random.Random(1), 1)
    faulty = [dict(r, lap_number=99, lap_ms=10_000) | fault for r, fault in zip(rows, [{"is_accurate": False}, {"is_deleted": True}, {"track_status": "4"}, {"compound": "unknown "}, {"tyre_life": None}])]
    design = np.array([[r["driver"] == d for d in "ABCDE"] + [r["compound"] == c for c in "SMH"] + [r["tyre_life"], r["lap_number"]] for r in rows], float)
    terms = np.linalg.lstsq(design, np.array([r["lap_ms"] / 1000 for r in rows]), rcond=None)[0][:5]
    found = {r.driver: r for r in race_pace(frame(spark, "laps", [*rows, *rows[:40], *faulty])).collect()}
    assert [found[d].clean_laps for d in "ABCDE"] == [30] * 5
    assert np.allclose([found[d].pace_gap_sec for d in "ABCDE"], terms - terms.min(), atol=1e-6)
    assert sorted(found, key=lambda d: found[d].pace_rank) == ["ABCDE"[i] for i in np.argsort(terms)]


def test_drivers_on_tyres_of_their_own_have_no_gap(spark):
    # Each driver keeps to one compound, so the tyre may be all that makes the difference.
    rows = [r | {"compound": "SMHIW"[ord(r["driver"]) - 65]} for r in _laps(random.Random(2), 2)]
    alone = [r | {"round": 3} for r in rows if r["driver"] == "A"]
    found = race_pace(frame(spark, "laps", rows + alone)).collect()
    assert [(r.pace_gap_sec, r.pace_rank) for r in found if r.round == 2] == [(None, None)] * 5
    assert [(r.clean_laps, r.pace_gap_sec, r.pace_rank) for r in found if r.round == 3] == [(30, 0.0, 1)]
    assert race_pace(frame(spark, "laps", [])).count() == 0


def _odds(spark, races, planned):
    day = lambda n: dt.date(2024, 3, 1) + dt.timedelta(7 * n)
    calendar = cur_ops.current_calendar(frame(spark, "schedule", [dict(round=n, event_date=day(n)) for n in range(1, planned + 1)]))
    rows = [dict(session="R", round=n, driver=d, position_raw=str(p), points=x) for n, order in enumerate(races, 1) for p, (d, x) in enumerate(zip(order, (10.0, 4.0, 0.0)), 1)]
    found = championship_odds(cur_ops.current_results(frame(spark, "results", rows)), calendar).collect()
    return {(r.round, r.driver): (r.points_to_date, r.title_chance) for r in found}


def test_title_chances(spark):
    found = _odds(spark, ["AB", "AB", "BA"], 3)
    for n in (1, 2, 3):
        assert abs(sum(c for (r, _), (_, c) in found.items() if r == n) - 1) < 1e-9
    # A leads 20:8 with one race left, so not even a win helps B.
    assert found[2, "A"] == (20.0, 1.0) and found[3, "A"] == (24.0, 1.0) and found[3, "B"] == (18.0, 0.0)
    # After race 1, B needs both wins; ratings are then 1516 and 1484.
    loses = 1 / (1 + 10 ** (32 / 400))
    assert abs(found[1, "B"][1] - loses**2) < 0.02
    # Races run later change nothing earlier.
    assert all(found[k] == v for k, v in _odds(spark, ["AB"], 3).items())
