SELECT series, season, round, event_name FROM cal
WHERE coalesce(contains(lower(event_name), 'grand prix'), false)
