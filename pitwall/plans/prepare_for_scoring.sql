, m AS (
  SELECT series, season, round, median(qualifying_position) AS m1, median(q_best_lap_time) AS m2,
    median(q_avg_lap_time) AS m3, median(q_std_lap_time) AS m4, median(CAST(q_lap_count AS DOUBLE)) AS m5
  FROM post_feats GROUP BY ALL)
SELECT p.series, p.season, p.round, p.driver,
  coalesce(qualifying_position, m1) AS qualifying_position, coalesce(q_best_lap_time, m2) AS q_best_lap_time,
  coalesce(q_avg_lap_time, m3) AS q_avg_lap_time, coalesce(q_std_lap_time, m4) AS q_std_lap_time,
  coalesce(CAST(q_lap_count AS DOUBLE), m5) AS q_lap_count, CAST(0 AS DOUBLE) AS grid_hint
FROM post_feats p JOIN m USING (series, season, round)
