, lap AS (
  SELECT series, season, round, session, driver, lap_number, max(time_ms) AS time_ms, max(lap_ms) AS lap_ms,
    max(pit_in_ms) AS pit_in_ms, max(pit_out_ms) AS pit_out_ms, max(upper(trim(compound))) AS compound
  FROM d_laps WHERE session IN ('R', 'S') GROUP BY ALL),
timed AS (
  SELECT l.series, l.season, l.round, l.session, l.driver, l.lap_number, max(t.lap_number) AS last_timed
  FROM lap l JOIN lap t USING (series, season, round, session, driver)
  WHERE t.time_ms IS NOT NULL AND t.lap_number <= l.lap_number GROUP BY ALL),
ends AS (
  SELECT w.series, w.season, w.round, w.session, w.driver, w.lap_number,
    any_value(t.time_ms) + coalesce(sum(s.lap_ms), 0) AS end_ms
  FROM timed w
  JOIN lap t ON (t.series, t.season, t.round, t.session, t.driver, t.lap_number) = (w.series, w.season, w.round, w.session, w.driver, w.last_timed)
  LEFT JOIN lap s ON (s.series, s.season, s.round, s.session, s.driver) = (w.series, w.season, w.round, w.session, w.driver)
    AND s.lap_number > w.last_timed AND s.lap_number <= w.lap_number
  GROUP BY w.series, w.season, w.round, w.session, w.driver, w.lap_number, w.last_timed
  HAVING count(s.lap_ms) = w.lap_number - w.last_timed),
chart AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY series, season, round, session, lap_number ORDER BY end_ms, driver) AS INTEGER) AS position
  FROM ends)
SELECT a.series, a.season, a.round, a.session, a.driver,
  CAST(row_number() OVER (PARTITION BY a.series, a.season, a.round, a.session, a.driver ORDER BY a.lap_number) AS INTEGER) AS stop,
  a.lap_number AS in_lap, CAST(b.pit_out_ms - a.pit_in_ms AS DOUBLE) / 1000 AS pit_lane_sec,
  nullif(a.compound, 'UNKNOWN') AS compound_before, nullif(b.compound, 'UNKNOWN') AS compound_after, later.position - earlier.position AS places_lost
FROM lap a
JOIN lap b ON (b.series, b.season, b.round, b.session, b.driver, b.lap_number) = (a.series, a.season, a.round, a.session, a.driver, a.lap_number + 1)
LEFT JOIN chart later ON (later.series, later.season, later.round, later.session, later.driver, later.lap_number) = (a.series, a.season, a.round, a.session, a.driver, a.lap_number + 1)
LEFT JOIN chart earlier ON (earlier.series, earlier.season, earlier.round, earlier.session, earlier.driver, earlier.lap_number) = (a.series, a.season, a.round, a.session, a.driver, a.lap_number - 1)
WHERE a.pit_in_ms IS NOT NULL OR b.pit_out_ms IS NOT NULL
