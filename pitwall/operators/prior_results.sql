SELECT p.series, p.season, p.round, p.driver, CAST(prior_season AS INTEGER) AS prior_season,
  CAST(prior_round AS INTEGER) AS prior_round, prior_event_date, CAST(position AS INTEGER) AS position,
  CAST(points AS DOUBLE) AS points
FROM prior p JOIN roster_entries r USING (series, season, round, driver)
