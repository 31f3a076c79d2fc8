, m AS (
  SELECT median(q_avg_lap_time) AS m1, median(q_std_lap_time) AS m2, median(q_best_lap_time) AS m3,
    median(CAST(q_lap_count AS DOUBLE)) AS m4, median(CAST(q_pit_stop_count AS DOUBLE)) AS m5,
    median(qualifying_position) AS m6
  FROM train_rows)
SELECT series, season, round, driver,
  coalesce(q_avg_lap_time, m1) AS q_avg_lap_time, coalesce(q_std_lap_time, m2) AS q_std_lap_time,
  coalesce(q_best_lap_time, m3) AS q_best_lap_time, coalesce(CAST(q_lap_count AS DOUBLE), m4) AS q_lap_count,
  coalesce(CAST(q_pit_stop_count AS DOUBLE), m5) AS q_pit_stop_count,
  coalesce(qualifying_position, m6) AS qualifying_position, position
FROM train_rows, m
