"""Lap charts, pit stops and team-mates on worked-out cases (made up for the tests)."""

from builders import frame
from pitwall.operators import current as cur_ops
from pitwall.operators import race_story


def laps(spark):
    row = lambda driver, n, time, lap=None, **more: dict(session="R", driver=driver, lap_number=n, time_ms=time, lap_ms=lap, **more)
    return frame(spark, "laps", [
        row("A", 1, 100_000), row("A", 2, 190_000, pit_in_ms=189_000, compound="soft "), row("A", 3, 300_000, pit_out_ms=212_500, compound="HARD"),
        # Lap 2 has no time of its own; lap 4 follows a gap, so its end is not known.
        row("B", 1, 101_000), row("B", 2, None, 92_000), row("B", 2, None), row("B", 4, None, 90_000),
        row("C", 1, 99_000), row("C", 2, 193_000), row("C", 3, 290_000, pit_in_ms=289_000),
    ])


def test_lap_chart(spark):
    found = {(r.driver, r.lap_number): tuple(r)[6:] for r in race_story.race_lap_chart(laps(spark)).collect()}
    assert found == {
        ("C", 1): (1, 0.0, None, None), ("A", 1): (2, 1.0, 1.0, None), ("B", 1): (3, 2.0, 1.0, None),
        ("A", 2): (1, 0.0, None, 1), ("B", 2): (2, 3.0, 3.0, 1), ("C", 2): (3, 3.0, 0.0, -2),
        ("C", 3): (1, 0.0, None, 2), ("A", 3): (2, 10.0, 10.0, -1),
    }


def test_pit_stops(spark):
    found = [tuple(r)[4:] for r in race_story.pit_stop_report(laps(spark)).collect()]
    assert found == [("A", 1, 2, 23.5, "SOFT", "HARD", 0)]


def test_team_mates(spark):
    results = [("Q", 1, "A", "2"), ("Q", 1, "B", "1"), ("Q", 2, "A", "1"), ("Q", 2, "B", "DQ"), ("R", 1, "A", "3"), ("R", 1, "B", "5")]
    rows = [dict(session=s, round=n, driver=d, position_raw=p) for s, n, d, p in results] + [dict(session="R", driver="C", position_raw="1", team="Team B")]
    times = frame(spark, "laps", [dict(round=n, driver=d, lap_ms=x) for n, d, x in [(1, "A", 80_500), (1, "B", 80_000), (2, "A", 80_000), (2, "B", 81_000)]])
    found = race_story.teammate_comparison(times, cur_ops.current_results(frame(spark, "results", rows))).collect()
    assert [tuple(r)[2:] for r in found] == [("Team A", "A", "B", 0, 1, 1, 0, -0.25)]
