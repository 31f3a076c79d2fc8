SELECT series, season, round, session, count(*) AS samples, avg(air_temp) AS avg_air_temp,
  avg(track_temp) AS avg_track_temp, min(track_temp) AS min_track_temp, max(track_temp) AS max_track_temp,
  avg(wind_speed) AS avg_wind_speed, avg(CAST(rainfall AS DOUBLE)) AS rain_share,
  coalesce(bool_or(rainfall), false) AS wet
FROM d_weather GROUP BY series, season, round, session
