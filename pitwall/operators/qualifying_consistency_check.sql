, best AS (
  SELECT series, season, round, session, driver, min(lap_ms) AS b FROM d_laps
  WHERE session = 'Q' AND lap_ms IS NOT NULL AND NOT coalesce(is_deleted, false) GROUP BY ALL),
both_ AS (
  SELECT b.*, c.position FROM best b JOIN cur c USING (series, season, round, session, driver)
  WHERE c.position IS NOT NULL),
r AS (
  SELECT *, abs(position - row_number() OVER (PARTITION BY series, season, round, session ORDER BY b, driver)) AS diff
  FROM both_)
SELECT series, season, round, session, count(*) AS drivers, count(CASE WHEN diff <> 0 THEN 1 END) AS mismatches,
  CAST(max(diff) AS INTEGER) AS max_abs_diff
FROM r GROUP BY series, season, round, session
