, j AS (
  SELECT l.series, l.season, l.round, l.session, l.driver, l.lap_number, l.time_ms, l.lap_ms, l.pit_out_ms,
    l.received_at AS lr, w.received_at AS wr, w.track_temp AS st, w.air_temp AS sa, w.humidity AS sh, w.pressure AS sp, w.rainfall AS sr, w.wind_speed AS sw, w.wind_direction AS sd, w.track_temp, w.rainfall
  FROM d_laps l LEFT JOIN d_weather w
    ON w.series = l.series AND w.season = l.season AND w.round = l.round AND w.session = l.session
   AND w.time_ms = l.time_ms),
filled AS (
  SELECT series, season, round, session, driver, lap_ms, pit_out_ms,
    coalesce(last_value(track_temp IGNORE NULLS) OVER f, first_value(track_temp IGNORE NULLS) OVER a) AS track_temp,
    coalesce(last_value(rainfall IGNORE NULLS) OVER f, first_value(rainfall IGNORE NULLS) OVER a) AS rainfall
  FROM j
  WINDOW f AS (PARTITION BY series, season, round, session
    ORDER BY driver NULLS FIRST, lap_number NULLS FIRST, time_ms NULLS FIRST, lr NULLS FIRST, wr NULLS FIRST, st NULLS FIRST, sa NULLS FIRST, sh NULLS FIRST, sp NULLS FIRST, sr NULLS FIRST, sw NULLS FIRST, sd NULLS FIRST, lap_ms NULLS FIRST, pit_out_ms NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
  a AS (PARTITION BY series, season, round, session
    ORDER BY driver NULLS FIRST, lap_number NULLS FIRST, time_ms NULLS FIRST, lr NULLS FIRST, wr NULLS FIRST, st NULLS FIRST, sa NULLS FIRST, sh NULLS FIRST, sp NULLS FIRST, sr NULLS FIRST, sw NULLS FIRST, sd NULLS FIRST, lap_ms NULLS FIRST, pit_out_ms NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT series, season, round, session, driver,
  coalesce(CAST(sum(lap_ms) AS DOUBLE) / count(lap_ms) / 1000, 0.0) AS avg_lap_time,
  coalesce(stddev_samp(CAST(lap_ms AS DOUBLE) / 1000), 0.0) AS std_lap_time,
  count(pit_out_ms) AS pit_count,
  coalesce(avg(track_temp), 0.0) AS avg_track_temp,
  coalesce(avg(CAST(rainfall AS DOUBLE)), 0.0) AS avg_rainfall
FROM filled GROUP BY series, season, round, session, driver
