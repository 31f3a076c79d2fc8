, firsts AS (
  SELECT * FROM (
    SELECT series, season, round, event_date AS first_event_date,
      row_number() OVER (PARTITION BY series, season, round ORDER BY published_at, event_date) AS rn
    FROM d_schedule) WHERE rn = 1),
counts AS (
  SELECT series, season, round, count(DISTINCT event_date) AS dates, count(*) AS revisions
  FROM d_schedule GROUP BY ALL)
SELECT c.series, c.season, c.round, f.first_event_date, cal.event_date AS current_event_date,
  CAST(cal.event_date - f.first_event_date AS INTEGER) AS shift_days, CAST(c.revisions AS BIGINT) AS revisions
FROM counts c JOIN firsts f USING (series, season, round) JOIN cal USING (series, season, round)
WHERE c.dates >= 2
