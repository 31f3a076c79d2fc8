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
SELECT c.series, c.season, c.round, c.session, c.driver, c.lap_number, c.position,
  CAST(c.end_ms - first.end_ms AS DOUBLE) / 1000 AS gap_to_leader_sec,
  CAST(c.end_ms - ahead.end_ms AS DOUBLE) / 1000 AS interval_sec, before.position - c.position AS places_gained
FROM chart c
JOIN chart first ON (first.series, first.season, first.round, first.session, first.lap_number, first.position) = (c.series, c.season, c.round, c.session, c.lap_number, 1)
LEFT JOIN chart ahead ON (ahead.series, ahead.season, ahead.round, ahead.session, ahead.lap_number, ahead.position) = (c.series, c.season, c.round, c.session, c.lap_number, c.position - 1)
LEFT JOIN chart before ON (before.series, before.season, before.round, before.session, before.driver, before.lap_number) = (c.series, c.season, c.round, c.session, c.driver, c.lap_number - 1)
