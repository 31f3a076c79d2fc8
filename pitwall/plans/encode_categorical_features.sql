, rows_ AS (
  SELECT p.series, p.season, p.round, p.driver, c.team FROM post_ds p
  LEFT JOIN (SELECT series, season, round, driver, team FROM cur WHERE session = 'Q') c
    USING (series, season, round, driver)),
lv AS (
  SELECT team, CAST(row_number() OVER (ORDER BY team) - 1 AS INTEGER) AS level_index
  FROM (SELECT DISTINCT team FROM rows_ WHERE team IS NOT NULL))
SELECT r.series, r.season, r.round, r.driver, r.team, lv.level_index,
  CAST((SELECT count(*) FROM lv) AS INTEGER) AS levels
FROM rows_ r LEFT JOIN lv USING (team)
