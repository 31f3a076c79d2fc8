, nxt AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY event_date, round) AS rn
    FROM cal WHERE NOT coalesce(event_format = 'testing', false) AND event_date >= DATE '2025-09-15')
  WHERE rn = 1),
latest AS (
  SELECT e.* FROM d_entries e
  WHERE published_at = (SELECT max(published_at) FROM d_entries x
                        WHERE x.series = e.series AND x.season = e.season AND x.round = e.round)),
entered AS (
  SELECT series, season, round, count(DISTINCT upper(trim(driver))) AS n FROM latest GROUP BY ALL)
SELECT n.series, n.season, n.round, n.event_name, n.event_date, CAST(coalesce(e.n, 0) AS BIGINT) AS entered_drivers
FROM nxt n LEFT JOIN entered e USING (series, season, round)
