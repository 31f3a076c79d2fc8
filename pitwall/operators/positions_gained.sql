SELECT series, season, round, driver, grid_position, position AS finish_position,
  CAST(CASE WHEN grid_position IS NOT NULL AND position IS NOT NULL AND grid_position > 0
       THEN grid_position - position END AS INTEGER) AS positions_gained
FROM cur WHERE session = 'R'
