, j AS (
  SELECT l.series, l.season, l.round, l.session, l.driver, l.lap_number, l.time_ms, l.lap_ms, l.pit_out_ms,
    l.received_at AS lr, w.received_at AS wr, w.track_temp AS st, w.air_temp AS sa, w.humidity AS sh, w.pressure AS sp, w.rainfall AS sr, w.wind_speed AS sw, w.wind_direction AS sd,
    w.track_temp, w.rainfall, w.wind_speed, w.wind_direction
  FROM d_laps l LEFT JOIN d_weather w
    ON w.series = l.series AND w.season = l.season AND w.round = l.round AND w.session = l.session
   AND w.time_ms = l.time_ms)
SELECT series, season, round, session, driver, lap_number, time_ms, CAST(lap_ms AS DOUBLE) / 1000 AS lap_sec,
  last_value(track_temp IGNORE NULLS) OVER w AS track_temp,
  last_value(rainfall IGNORE NULLS) OVER w AS rainfall,
  last_value(wind_speed IGNORE NULLS) OVER w AS wind_speed,
  last_value(wind_direction IGNORE NULLS) OVER w AS wind_direction
FROM j
WINDOW w AS (PARTITION BY series, season, round, session
  ORDER BY driver NULLS FIRST, lap_number NULLS FIRST, time_ms NULLS FIRST, lr NULLS FIRST, wr NULLS FIRST, st NULLS FIRST, sa NULLS FIRST, sh NULLS FIRST, sp NULLS FIRST, sr NULLS FIRST, sw NULLS FIRST, sd NULLS FIRST, lap_ms NULLS FIRST, pit_out_ms NULLS FIRST
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
