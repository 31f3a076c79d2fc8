SELECT series, season, round, session, driver, team, position_raw, position, grid_position, points,
  status, received_at, CAST(versions AS BIGINT) AS versions
FROM cur
