SELECT h.series, h.season, h.round, h.driver, hist_avg_finish_last_5, hist_points_total_season,
  hist_poles_season, hist_wins_season, driver_age, driver_experience_years
FROM roster_entries r JOIN hist h USING (series, season, round, driver)
