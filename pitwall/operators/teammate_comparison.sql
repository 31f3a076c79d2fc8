, best AS (
  SELECT series, season, round, session, driver, CAST(min(lap_ms) AS DOUBLE) / 1000 AS sec
  FROM d_laps WHERE session = 'Q' AND NOT coalesce(is_deleted, false) GROUP BY ALL HAVING min(lap_ms) IS NOT NULL)
SELECT a.series, a.season, a.team, a.driver AS driver_a, b.driver AS driver_b,
  count(*) FILTER (a.session = 'Q' AND a.position < b.position) AS qualifying_a, count(*) FILTER (a.session = 'Q' AND a.position > b.position) AS qualifying_b,
  count(*) FILTER (a.session = 'R' AND a.position < b.position) AS race_a, count(*) FILTER (a.session = 'R' AND a.position > b.position) AS race_b,
  median(x.sec - y.sec) AS median_gap_sec
FROM cur a
JOIN cur b ON (a.series, a.season, a.round, a.session, a.team) = (b.series, b.season, b.round, b.session, b.team) AND a.driver < b.driver
LEFT JOIN best x ON (x.series, x.season, x.round, x.session, x.driver) = (a.series, a.season, a.round, a.session, a.driver)
LEFT JOIN best y ON (y.series, y.season, y.round, y.session, y.driver) = (b.series, b.season, b.round, b.session, b.driver)
WHERE a.session IN ('Q', 'R') GROUP BY ALL
