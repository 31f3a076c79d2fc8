SELECT series, season, round, session, driver,
  CAST(sum(lap_ms) AS DOUBLE) / count(lap_ms) / 1000 AS avg_lap_sec,
  CASE WHEN count(*) = 1 THEN CAST(0 AS DOUBLE) ELSE stddev_samp(CAST(lap_ms AS DOUBLE) / 1000) END AS std_lap_sec,
  min(CAST(lap_ms AS DOUBLE) / 1000) AS best_lap_sec, count(*) AS timed_laps, count(pit_out_ms) AS pit_out_laps
FROM d_laps WHERE lap_ms IS NOT NULL GROUP BY series, season, round, session, driver
