SELECT series, season, round, event_name, official_name, country, location, event_date,
  event_format, session_names, published_at, revisions
FROM cal
