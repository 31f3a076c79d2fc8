, r AS (
  SELECT series, season, round, driver, coalesce(points, 0.0) AS pts, position = 1 AS win
  FROM cur WHERE session = 'R'),
race AS (
  SELECT x.*, row_number() OVER (PARTITION BY series, season ORDER BY event_date, round) AS idx FROM (
    SELECT DISTINCT r.series, r.season, r.round, c.event_date
    FROM r JOIN cal c USING (series, season, round)) x),
scored AS (SELECT r.*, race.idx FROM r JOIN race USING (series, season, round)),
dense AS (
  SELECT race.series, race.season, race.round, race.idx, d.driver
  FROM (SELECT series, season, driver, min(idx) AS first_idx FROM scored GROUP BY ALL) d
  JOIN race ON race.series = d.series AND race.season = d.season AND race.idx >= d.first_idx),
tot AS (
  SELECT d.series, d.season, d.round, d.driver,
    sum(coalesce(s.pts, 0.0)) OVER w AS points_to_date,
    CAST(sum(CASE WHEN s.win THEN 1 ELSE 0 END) OVER w AS BIGINT) AS wins_to_date
  FROM dense d LEFT JOIN scored s USING (series, season, round, driver)
  WINDOW w AS (PARTITION BY d.series, d.season, d.driver ORDER BY d.idx
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *, CAST(row_number() OVER (PARTITION BY series, season, round
  ORDER BY points_to_date DESC, wins_to_date DESC, driver) AS INTEGER) AS standing
FROM tot
