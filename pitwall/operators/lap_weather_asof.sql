, pick AS (
  SELECT l.series, l.season, l.round, l.session, l.driver, l.lap_number, l.time_ms, l.received_at,
    w.time_ms AS sample_time_ms, w.air_temp, w.track_temp, w.rainfall, w.wind_speed, w.wind_direction,
    row_number() OVER (PARTITION BY l.rid ORDER BY w.time_ms DESC NULLS LAST, w.received_at DESC NULLS LAST,
      w.track_temp DESC NULLS LAST, w.air_temp DESC NULLS LAST, w.humidity DESC NULLS LAST,
      w.pressure DESC NULLS LAST, w.rainfall DESC NULLS LAST, w.wind_speed DESC NULLS LAST, w.wind_direction DESC NULLS LAST) AS rn
  FROM (SELECT *, row_number() OVER () AS rid FROM d_laps) l
  LEFT JOIN d_weather w
    ON w.series = l.series AND w.season = l.season AND w.round = l.round AND w.session = l.session
   AND w.time_ms <= l.time_ms)
SELECT series, season, round, session, driver, lap_number, time_ms, received_at, sample_time_ms,
  air_temp, track_temp, rainfall, wind_speed, wind_direction
FROM pick WHERE rn = 1
