SELECT p.series, p.season, p.round, p.driver, q_avg_lap_time, q_std_lap_time, q_best_lap_time,
  q_lap_count, q_pit_stop_count, qualifying_position, hist_avg_finish_last_5, hist_points_total_season,
  hist_poles_season, hist_wins_season, driver_age, driver_experience_years
FROM post_feats p LEFT JOIN hist h USING (series, season, round, driver)
