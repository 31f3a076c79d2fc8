SELECT series, season, round, event_name, event_date FROM (
  SELECT *, row_number() OVER (PARTITION BY series, season, round
    ORDER BY event_date ASC NULLS LAST, event_name ASC NULLS LAST) AS rn
  FROM d_schedule
  WHERE NOT coalesce(event_format = 'testing', false)
    AND coalesce(contains(lower(event_name), 'grand prix'), false)
    AND NOT coalesce(season = 2025 AND event_date >= DATE '2025-06-01', false))
WHERE rn = 1
