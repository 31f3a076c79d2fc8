, best AS (
  SELECT series, season, round, session, driver, lap_ms, lap_number FROM (
    SELECT *, row_number() OVER (PARTITION BY series, season, round, session, driver
      ORDER BY lap_ms, lap_number) AS rn
    FROM d_laps WHERE lap_ms IS NOT NULL AND NOT coalesce(is_deleted, false)) WHERE rn = 1)
SELECT series, season, round, session, driver, CAST(lap_ms AS DOUBLE) / 1000 AS best_lap_sec,
  lap_number AS best_lap_number,
  CAST(row_number() OVER (PARTITION BY series, season, round, session ORDER BY lap_ms, driver) AS INTEGER) AS session_rank,
  CAST(lap_ms AS DOUBLE) / 1000 - CAST(min(lap_ms) OVER (PARTITION BY series, season, round, session) AS DOUBLE) / 1000 AS gap_sec
FROM best
