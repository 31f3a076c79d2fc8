, t AS (
  SELECT 'laps' AS table_name, series, season, round, session, received_at FROM d_laps
  UNION ALL
  SELECT 'weather', series, season, round, session, received_at FROM d_weather),
f AS (
  SELECT table_name, series, season, round, session, min(received_at) AS first_received, max(received_at) AS last_received
  FROM t GROUP BY ALL)
SELECT t.table_name, t.series, t.season, t.round, t.session, count(*) AS rows, f.first_received,
  count(CASE WHEN t.received_at > f.first_received + INTERVAL 12 HOUR THEN 1 END) AS late_rows,
  CAST(epoch_us(f.last_received) - epoch_us(f.first_received) AS DOUBLE) / 3.6e9 AS max_delay_hours
FROM t JOIN f USING (table_name, series, season, round, session)
GROUP BY t.table_name, t.series, t.season, t.round, t.session, f.first_received, f.last_received
