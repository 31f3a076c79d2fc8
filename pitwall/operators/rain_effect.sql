, wet_races AS (
  SELECT series, season, round, coalesce(bool_or(rainfall), false) AS wet
  FROM d_weather WHERE session = 'R' GROUP BY ALL),
drv AS (
  SELECT c.*, r.wet FROM cur c JOIN wet_races r USING (series, season, round)
  WHERE c.session = 'R' AND c.grid_position IS NOT NULL AND c.grid_position > 0 AND c.position IS NOT NULL)
SELECT series, season, wet, count(DISTINCT round) AS races, count(*) AS drivers,
  avg(CAST(abs(grid_position - position) AS DOUBLE)) AS mean_abs_change
FROM drv GROUP BY series, season, wet
