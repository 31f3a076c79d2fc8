, c AS (
  SELECT 'schedule' AS table_name, n FROM (SELECT *, count(*) AS n FROM schedule GROUP BY ALL)
  UNION ALL SELECT 'laps', n FROM (SELECT *, count(*) AS n FROM laps GROUP BY ALL)
  UNION ALL SELECT 'weather', n FROM (SELECT *, count(*) AS n FROM weather GROUP BY ALL)
  UNION ALL SELECT 'results', n FROM (SELECT *, count(*) AS n FROM results GROUP BY ALL)
  UNION ALL SELECT 'entries', n FROM (SELECT *, count(*) AS n FROM entries GROUP BY ALL))
SELECT table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
  CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(max(n) AS BIGINT) AS max_copies
FROM c GROUP BY table_name
