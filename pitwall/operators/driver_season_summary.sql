SELECT series, season, driver, count(*) AS races, count(position) AS classified,
  count(CASE WHEN position = 1 THEN 1 END) AS wins, count(CASE WHEN position <= 3 THEN 1 END) AS podiums,
  sum(coalesce(points, 0.0)) AS points, avg(position) AS avg_finish, min(position) AS best_finish
FROM cur WHERE session = 'R' GROUP BY series, season, driver
