, pole AS (SELECT series, season, round, min(driver) AS d FROM cur WHERE session = 'Q' AND position = 1 GROUP BY ALL),
win AS (SELECT series, season, round, min(driver) AS d FROM cur WHERE session = 'R' AND position = 1 GROUP BY ALL)
SELECT series, season, count(*) AS races, count(CASE WHEN p.d = w.d THEN 1 END) AS pole_wins,
  count(CASE WHEN p.d = w.d THEN 1 END) / count(*) AS pole_win_rate
FROM pole p JOIN win w USING (series, season, round) GROUP BY series, season
